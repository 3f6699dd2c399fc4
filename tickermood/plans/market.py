"""Market-side jobs and queries: bar landing, indicators, the merged table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickermood import workspace
from tickermood.operators import bars as B
from tickermood.operators import indicators as I
from tickermood.operators.asof import asof_join_daily, one_per_day_first, one_per_day_pooled
from tickermood.operators.backfill import missing_ranges
from tickermood.plans import common as C
from tickermood.sources.tables import read_table

SUMMARY_VALUES = ["count_negative", "count_positive", "count_total", "positive_ratio", "activity_count"]


def _indicator_query(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return C.indicator_bars(C.clean_bars(spark, tables_dir)).select("ticker", "date", *columns)


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-row simple moving average of each ticker's close."""
    bars = C.clean_bars(spark, tables_dir, ["close"])
    return bars.select("ticker", "date", I.sma(F.col("close"), 14).alias("sma_14"))


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-span exponential average of close, seeded with the first close."""
    bars = C.clean_bars(spark, tables_dir, ["close"])
    return I.with_exponential_averages(bars).select("ticker", "date", "ema_14")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = C.clean_bars(spark, tables_dir, ["close"])
    return bars.select("ticker", "date", I.rsi(F.col("close"), 14).alias("rsi_14"))


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = C.clean_bars(spark, tables_dir, ["close"])
    return I.with_exponential_averages(bars).select("ticker", "date", "macd", "macd_signal", "macd_diff")


def bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = C.clean_bars(spark, tables_dir, ["close"])
    upper, lower = I.bollinger(F.col("close"), 20, 2.0)
    return bars.select("ticker", "date", upper.alias("bb_upper"), lower.alias("bb_lower"))


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = C.clean_bars(spark, tables_dir, ["close"])
    return bars.select("ticker", "date", I.momentum(F.col("close"), 10).alias("momentum_10"))


def obv(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = C.clean_bars(spark, tables_dir, ["close", "volume"])
    return bars.select("ticker", "date", I.obv(F.col("close"), F.col("volume")).alias("obv"))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, NULL prices and volume take the latest earlier present value."""
    cols = ["open", "high", "low", "close", "volume"]
    bars = C.clean_bars(spark, tables_dir, cols)
    return B.forward_fill(bars, cols).select("ticker", "date", *cols)


def land_price_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing job: quarantine failing rows, write the clean bars table."""
    out_dir = out_dir or workspace.table_dir(spark, "land_price_bars", tables_dir)
    raw = read_table(spark, tables_dir, "price_bars")
    C.write_table(B.quality_reasons(raw), workspace.join(out_dir, "quarantine"))
    return C.write_table(B.land_bars(raw), workspace.join(out_dir, "clean_bars"))


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.quality_reasons(read_table(spark, tables_dir, "price_bars"))


def backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tickers, start and end dates of the next price fetch."""
    return missing_ranges(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "instruments"))


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.normalize_dates(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "instruments"))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.keep_first_bars(read_table(spark, tables_dir, "price_bars"))


def price_history(
    spark: SparkSession,
    tables_dir: str,
    exchange: str = "NXS",
    start: _dt.date = _dt.date(2010, 12, 3),
    end: _dt.date = _dt.date(2026, 12, 1),
) -> DataFrame:
    """Clean bars of the listed tickers (those on ``exchange``) in [start, end)."""
    from tickermood.sources.archive import price_history as select_history

    listed = read_table(spark, tables_dir, "instruments").where(F.col("exchange") == exchange).select("ticker")
    return select_history(read_table(spark, tables_dir, "price_bars"), listed, start, end)


def indicator_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  bars: DataFrame | None = None) -> DataFrame:
    """All ten indicators on every clean bar, written as the indicator table. Pass
    clean ``bars`` where they are already landed."""
    out_dir = out_dir or workspace.table_dir(spark, "indicator_job", tables_dir)
    ind = C.indicator_bars(C.clean_bars(spark, tables_dir) if bars is None else bars)
    return C.write_table(ind, workspace.join(out_dir, "indicator_bars"))


def asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean bar with the latest one-community-per-day summary row."""
    summary = one_per_day_first(C.sentiment_summary(C.raw_posts(spark, tables_dir)))
    out = asof_join_daily(C.clean_bars(spark, tables_dir, []), summary)
    return out.select("ticker", "date", "sentiment_date", "community", *SUMMARY_VALUES)


def asof_join_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``asof_join`` with all communities of a day pooled."""
    summary = one_per_day_pooled(C.sentiment_summary(C.raw_posts(spark, tables_dir)))
    out = asof_join_daily(C.clean_bars(spark, tables_dir, []), summary)
    return out.select("ticker", "date", "sentiment_date", *SUMMARY_VALUES)


def close_sma_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close, its 14-row average and the latest known positive ratio per bar."""
    bars = C.clean_bars(spark, tables_dir, ["close"])
    left = bars.select("ticker", "date", "close", I.sma(F.col("close"), 14).alias("sma_14"))
    summary = one_per_day_first(C.sentiment_summary(C.raw_posts(spark, tables_dir))).select("date", "positive_ratio")
    return asof_join_daily(left, summary, matched_date=None).select("ticker", "date", "close", "sma_14", "positive_ratio")


def merge_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              indicators: DataFrame | None = None, summary: DataFrame | None = None) -> DataFrame:
    """The merge job: writes the merged table and the per-ticker row counts
    before and after the merge; returns the merged table. Pass the ``indicators``
    and the daily ``summary`` where they are already written."""
    out_dir = out_dir or workspace.table_dir(spark, "merge_market_sentiment", tables_dir)
    bars = C.clean_bars(spark, tables_dir, []) if indicators is None else indicators
    indicators = C.indicator_bars(C.clean_bars(spark, tables_dir)) if indicators is None else indicators
    summary = C.sentiment_summary(C.raw_posts(spark, tables_dir)) if summary is None else summary
    merged = C.write_table(C.merge_market_sentiment(indicators, summary), workspace.join(out_dir, "merged"))
    counts = C.count_per_ticker(bars, "clean_rows").join(C.count_per_ticker(merged, "merged_rows"), "ticker", "full")
    C.write_table(counts, workspace.join(out_dir, "row_counts"))
    return merged


def merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.merged_table(spark, tables_dir)


def series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: landed rows, clean rows and merged rows (0 if none)."""
    raw = read_table(spark, tables_dir, "price_bars")
    bars = C.clean_bars(spark, tables_dir, [])
    merged_rows = C.count_per_ticker(C.merged_table(spark, tables_dir), "merged_rows")
    return (
        C.count_per_ticker(raw, "raw_rows")
        .join(C.count_per_ticker(bars, "clean_rows"), "ticker", "left")
        .join(merged_rows, "ticker", "left")
        .select(
            "ticker", "raw_rows",
            F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
            F.coalesce("merged_rows", F.lit(0)).alias("merged_rows"),
        )
    )


def sort_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged table sorted by ticker then date, written in that order."""
    out_dir = out_dir or workspace.table_dir(spark, "sort_series", tables_dir)
    ordered = B.sort_series(C.merged_table(spark, tables_dir).select("ticker", "date", "close"))
    path = workspace.join(out_dir, "sorted")
    ordered.write.mode("overwrite").parquet(path)
    # Part files are numbered in range order, so reading the folder and sorting
    # again costs one sort of an already ordered table.
    return B.sort_series(spark.read.parquet(path))


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the clean bars as CSV twice into one folder (the second write
    replaces the first) and reads them back with the clean-bars schema."""
    from tickermood.schemas import CLEAN_BARS
    from tickermood.sources.csv_io import csv_scan, csv_sink

    path = workspace.join(out_dir or workspace.job_dir(spark, "csv_sink"), "clean_bars_csv")
    bars = C.clean_bars(spark, tables_dir)
    csv_sink(bars, path)
    csv_sink(bars, path)
    return csv_scan(spark, path, CLEAN_BARS, multi_line=False)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the landed tables (registered as views under their names),
# stating what a query returns; tests compare each query with its SQL. NaN is
# tested through its text form: DuckDB's isnan() trusts Parquet statistics that
# leave NaN out.

_CLEAN_BARS_CTE = """
WITH ranked AS (
  SELECT *, CAST(timezone('UTC', bar_time) AS DATE) AS date,
         row_number() OVER (PARTITION BY ticker, CAST(timezone('UTC', bar_time) AS DATE)
                            ORDER BY fetched_at DESC, bar_time DESC) AS rn
  FROM price_bars),
clean AS (
  SELECT ticker, date,
         CASE WHEN CAST(open AS VARCHAR) LIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) LIKE '%nan' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) LIKE '%nan' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close,
         volume, dividends, stock_splits
  FROM ranked WHERE rn = 1)
"""

LAND_PRICE_BARS_SQL = _CLEAN_BARS_CTE + "SELECT * FROM clean"

DEDUP_KEEP_FIRST_SQL = """
SELECT ticker, date, CASE WHEN CAST(close AS VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close, volume, fetched_at
FROM (
  SELECT *, CAST(timezone('UTC', bar_time) AS DATE) AS date,
         row_number() OVER (PARTITION BY ticker, CAST(timezone('UTC', bar_time) AS DATE)
                            ORDER BY fetched_at, bar_time) AS rn
  FROM price_bars) t
WHERE rn = 1
"""

NORMALIZE_DATE_SQL = """
SELECT b.ticker, b.bar_time, b.fetched_at,
       CAST(timezone('UTC', b.bar_time) AS DATE) AS date_utc,
       CAST(timezone(i.exchange_tz, b.bar_time) AS DATE) AS date_local
FROM price_bars b LEFT JOIN instruments i ON b.ticker = i.ticker
"""

BACKFILL_RANGES_SQL = """
WITH bars AS (
  SELECT i.exchange, b.ticker, CAST(timezone(i.exchange_tz, b.bar_time) AS DATE) AS date, b.close
  FROM price_bars b JOIN instruments i USING (ticker)
  QUALIFY row_number() OVER (PARTITION BY b.ticker, date ORDER BY b.fetched_at DESC, b.bar_time DESC) = 1),
days AS (SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS place FROM (SELECT DISTINCT exchange, date FROM bars)),
missed AS (
  SELECT i.ticker, d.date, d.place - row_number() OVER (PARTITION BY i.ticker ORDER BY d.place) AS run
  FROM instruments i JOIN days d USING (exchange) LEFT JOIN bars b ON b.ticker = i.ticker AND b.date = d.date
  WHERE d.date >= i.listed_on AND (b.close IS NULL OR CAST(b.close AS VARCHAR) = 'nan'))
SELECT ticker, min(date) AS start_date, CAST(max(date) + 1 AS DATE) AS end_date, count(*) AS missing_dates
FROM missed GROUP BY ticker, run
"""

MOMENTUM_SQL = _CLEAN_BARS_CTE + """
SELECT ticker, date, close - lag(close, 10) OVER (PARTITION BY ticker ORDER BY date) AS momentum_10
FROM clean
"""

OBV_SQL = _CLEAN_BARS_CTE + """
SELECT ticker, date, CAST(sum(step) OVER (PARTITION BY ticker ORDER BY date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv
FROM (SELECT ticker, date,
             CASE WHEN close > lag(close) OVER (PARTITION BY ticker ORDER BY date) THEN coalesce(volume, 0)
                  WHEN close < lag(close) OVER (PARTITION BY ticker ORDER BY date) THEN -coalesce(volume, 0)
                  ELSE 0 END AS step
      FROM clean) s
"""

FORWARD_FILL_SQL = _CLEAN_BARS_CTE + """
SELECT ticker, date,
       last_value(open IGNORE NULLS) OVER w AS open,
       last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low,
       last_value(close IGNORE NULLS) OVER w AS close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM clean
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PRICE_HISTORY_SQL = _CLEAN_BARS_CTE + """
SELECT * FROM clean
WHERE ticker IN (SELECT ticker FROM instruments WHERE exchange = 'NXS')
  AND date >= DATE '2010-12-03' AND date < DATE '2026-12-01'
"""

BAR_QUALITY_REPORT_SQL = """
WITH b AS (
  SELECT ticker, bar_time, fetched_at, CAST(timezone('UTC', bar_time) AS DATE) AS date, volume,
         CASE WHEN CAST(open AS VARCHAR) LIKE '%nan' THEN NULL ELSE open END AS o,
         CASE WHEN CAST(high AS VARCHAR) LIKE '%nan' THEN NULL ELSE high END AS h,
         CASE WHEN CAST(low AS VARCHAR) LIKE '%nan' THEN NULL ELSE low END AS l,
         CASE WHEN CAST(close AS VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS c
  FROM price_bars),
r AS (
  SELECT *, 'missing_price' AS reason FROM b WHERE o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL
  UNION ALL SELECT *, 'nonpositive_price' FROM b WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
  UNION ALL SELECT *, 'high_below' FROM b WHERE h < greatest(coalesce(o, l, c), coalesce(l, o, c), coalesce(c, o, l))
  UNION ALL SELECT *, 'low_above' FROM b WHERE l > least(coalesce(o, h, c), coalesce(h, o, c), coalesce(c, o, h))
  UNION ALL SELECT *, 'missing_volume' FROM b WHERE volume IS NULL
  UNION ALL SELECT *, 'negative_volume' FROM b WHERE volume < 0)
SELECT DISTINCT ticker, bar_time, fetched_at, date, reason FROM r
"""
