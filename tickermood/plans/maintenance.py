"""Maintenance of stored tables: bars and posts fetched again, indicators of changed
bars, labels written batch by batch, and the whole chain resumed where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tickermood import workspace
from tickermood.operators import bars as B
from tickermood.operators import indicators as I
from tickermood.operators import sentiment as S
from tickermood.plans import common as C
from tickermood.plans import forecasting, forum, market
from tickermood.plans.stored import id_range, parts_of, read_stored, replace_parts, upsert, year_of
from tickermood.schemas import CLEAN_BARS, FORUM_POSTS

# Stored bars keep the fetch time and bar time that decide later merges.
STORED_BARS = T.StructType([*CLEAN_BARS.fields, T.StructField("fetched_at", T.TimestampType()), T.StructField("bar_time", T.TimestampType())])
INDICATOR_BARS = T.StructType([*CLEAN_BARS.fields, *(
    T.StructField(c, T.LongType() if c == "obv" else T.DoubleType()) for c in I.INDICATOR_COLUMNS)])


def upsert_bars(path: str, raw: DataFrame) -> None:
    """Merge landed bars into the clean bars table at ``path``, keyed by ticker and UTC
    date; the latest fetch, then the latest bar_time, wins. NaN prices become null."""
    upsert(path, STORED_BARS, B.prices_nan_to_null(B.with_utc_date(raw)), ["ticker", "date"], ["fetched_at", "bar_time"], year_of())


def stored_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, STORED_BARS).select(*B.CLEAN_COLUMNS)


def upsert_posts(path: str, batch: DataFrame) -> None:
    """Merge landed posts into the table at ``path``; the latest fetch of a post wins."""
    upsert(path, FORUM_POSTS, batch, ["post_id"], ["fetched_at"], id_range("post_id"))


def stored_posts(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, FORUM_POSTS).drop("_part")


# ---------------------------------------------------------------- indicators


def changed_from(bars: DataFrame, indicators: DataFrame) -> DataFrame:
    """``(ticker, from_date)``: the first date on which a ticker's bar isn't the one that its
    stored indicators were computed from."""
    old = indicators.select("ticker", "date", F.struct(*B.BAR_VALUES).alias("old"))
    joined = bars.select("ticker", "date", F.struct(*B.BAR_VALUES).alias("new")).join(old, ["ticker", "date"], "left")
    return joined.where(~F.col("new").eqNullSafe(F.col("old"))).groupBy("ticker").agg(F.min("date").alias("from_date"))


def recomputed_indicators(bars: DataFrame, changed: DataFrame) -> DataFrame:
    """Indicators of the changed tickers from their first changed date on. The recursive
    averages need a ticker's whole series, which the calendar bounds."""
    return C.indicator_bars(bars.join(changed.select("ticker"), "ticker", "left_semi")).join(changed, "ticker").where("date >= from_date").drop("from_date")


def replace_from(path: str, schema: T.StructType, rows: DataFrame, changed: DataFrame) -> None:
    """Put ``rows`` in the place of each changed ticker's stored rows from its
    ``from_date`` on. Other rows of the same years are copied as they are."""
    rows = rows.select(schema.names).withColumn("_part", year_of()).checkpoint()
    stored = read_stored(rows.sparkSession, path, schema).where(F.col("_part").isin(parts_of(rows)))
    kept = stored.join(changed, "ticker", "left").where("from_date is null or date < from_date").drop("from_date")
    replace_parts(kept.unionByName(rows).checkpoint(), path)


def refresh_indicators(spark: SparkSession, bars_path: str, indicators_path: str) -> None:
    """Bring the indicator table up to date with the stored bars.

    What changed is found by comparing the two tables, so it makes no difference how
    many batches were merged in between or where an earlier refresh stopped.
    """
    bars = stored_bars(spark, bars_path)
    changed = changed_from(bars, read_stored(spark, indicators_path, INDICATOR_BARS)).checkpoint()
    replace_from(indicators_path, INDICATOR_BARS, recomputed_indicators(bars, changed), changed)


# ---------------------------------------------------------------- resumable labels

LABELS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("community", T.StringType()),
    T.StructField("pos_hits", T.IntegerType()),
    T.StructField("neg_hits", T.IntegerType()),
    T.StructField("sentiment", T.StringType()),
])


def label_in_batches(path: str, raw: DataFrame, batches: int = 8, only: list[int] | None = None) -> DataFrame:
    """Label raw posts batch by batch (or those of ``only``) and return the stored labels.

    A hash of its id puts each post into one batch, which is one partition of the table: it is
    there as a whole or not at all, so a run that starts again does the missing batches.
    """
    spark, batch = raw.sparkSession, F.pmod(F.xxhash64("post_id"), F.lit(batches)).cast("int")
    done = parts_of(read_stored(spark, path, LABELS))
    for b in range(batches) if only is None else only:
        if b not in done:
            labels = C.labelled_posts(S.clean_posts(raw.where(batch == b)))
            replace_parts(labels.select(LABELS.names).withColumn("_part", F.lit(b)), path)
    return read_stored(spark, path, LABELS).drop("_part")


# ---------------------------------------------------------------- end to end

STAGES = [
    "land_price_bars", "land_forum_posts", "clean_forum_posts", "daily_sentiment_job",
    "indicator_job", "merge_market_sentiment", "train_next_day_model", "forecast_next_day_job",
]
FINISHED = T.StructType([T.StructField("stage", T.StringType())])


def end_to_end_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       stop_before: str | None = None) -> DataFrame | None:
    """Runs every stage in order, each reading only what earlier stages wrote.

    Finished stages are noted beside the tables. A run that stopped is continued by the next one with
    the same folder, by default that of ``tables_dir``; after a whole run the next
    starts anew. ``stop_before`` ends the run before that stage, as a scheduler's
    partial run would. Returns the merged table's key columns.
    """
    out_dir = out_dir or workspace.table_dir(spark, "end_to_end_refresh", tables_dir)
    notes = workspace.join(out_dir, "unfinished_run")
    done = {r["stage"] for r in read_stored(spark, notes, FINISHED).select("stage").collect()}

    def path(name: str) -> str:
        return workspace.join(out_dir, name)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(path(name))

    steps = {
        "land_price_bars": lambda: market.land_price_bars(spark, tables_dir, out_dir),
        "land_forum_posts": lambda: forum.land_forum_posts(spark, tables_dir, out_dir),
        "clean_forum_posts": lambda: forum.clean_forum_posts(spark, tables_dir, out_dir, read("raw_posts")),
        "daily_sentiment_job": lambda: forum.daily_sentiment_job(spark, tables_dir, out_dir, read("cleaned_posts")),
        "indicator_job": lambda: market.indicator_job(spark, tables_dir, out_dir, read("clean_bars")),
        "merge_market_sentiment": lambda: market.merge_job(spark, tables_dir, out_dir, read("indicator_bars"), read("daily_summary")),
        "train_next_day_model": lambda: forecasting.train_from_merged(spark, read("merged"), path("model")),
        "forecast_next_day_job": lambda: forecasting.forecast_from_store(spark, read("merged"), path("model"), path("forecast")),
    }
    for number, name in enumerate(STAGES):
        if name == stop_before:
            return None
        if name not in done:
            steps[name]()
            replace_parts(spark.createDataFrame([(name, number)], "stage string, _part int"), notes)
    spark.createDataFrame([], "stage string, _part int").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_part").parquet(notes)
    return read("merged").select("ticker", "date", "close", "sma_14", "rsi_14", "obv", "community", "positive_ratio")
