"""Landing, cleaning and validation of daily price bars.

Raw bars arrive once per fetch: exact repeats, later restatements, NaN prices
and rows in fetch order. These operators turn them into one row per ticker and
trading date. Every reduction is a keyed aggregate (partial aggregation before
the shuffle), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickermood.functions.dates import utc_date, zone_date
from tickermood.functions.stats import nan_to_null

PRICES = ["open", "high", "low", "close"]
BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
CLEAN_COLUMNS = ["ticker", "date"] + BAR_VALUES


def with_utc_date(raw: DataFrame, ts: str = "bar_time", name: str = "date") -> DataFrame:
    """Add the UTC calendar date of ``ts`` (a bar stamped at venue midnight east
    of UTC lands on the previous calendar day)."""
    return raw.withColumn(name, utc_date(F.col(ts)))


def prices_nan_to_null(df: DataFrame, cols=PRICES) -> DataFrame:
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def _pick(raw: DataFrame, keys: list[str], values: list[str], order: list[str], latest: bool) -> DataFrame:
    pick = F.max_by if latest else F.min_by
    row = F.struct(*[F.col(c) for c in values])
    rank = F.struct(*[F.col(c) for c in order])
    return raw.groupBy(*keys).agg(pick(row, rank).alias("_row")).select(*keys, "_row.*")


def land_bars(raw: DataFrame, values=BAR_VALUES) -> DataFrame:
    """Clean bars: one row per (ticker, UTC date), the latest fetch then latest
    bar_time winning; NaN prices become NULL, everything else is copied.

    ``values`` names the bar columns to carry: fields inside the aggregate's
    struct are not pruned by the optimizer, so a query that needs only the close
    should say so and the scan then reads only that column."""
    values = list(values)
    dated = with_utc_date(raw)
    picked = _pick(dated, ["ticker", "date"], values, ["fetched_at", "bar_time"], latest=True)
    return prices_nan_to_null(picked, [c for c in PRICES if c in values]).select("ticker", "date", *values)


def keep_first_bars(raw: DataFrame, columns=("close", "volume", "fetched_at")) -> DataFrame:
    """First landed row per (ticker, UTC date): earliest fetch, then earliest bar_time."""
    dated = with_utc_date(raw)
    cols = list(dict.fromkeys(list(columns) + ["fetched_at"]))
    picked = _pick(dated, ["ticker", "date"], cols, ["fetched_at", "bar_time"], latest=False)
    picked = prices_nan_to_null(picked, [c for c in PRICES if c in cols])
    return picked.select("ticker", "date", *columns)


def normalize_dates(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each raw bar with its UTC date and the date in its venue's own zone."""
    zones = instruments.select("ticker", F.col("exchange_tz").alias("_tz"))
    return (
        raw.join(zones, "ticker", "left")
        .select(
            "ticker",
            "bar_time",
            "fetched_at",
            utc_date(F.col("bar_time")).alias("date_utc"),
            F.when(F.col("_tz").isNotNull(), zone_date(F.col("bar_time"), F.col("_tz"))).alias("date_local"),
        )
    )


def _present(c: str) -> Column:
    return nan_to_null(F.col(c))


def quality_reasons(raw: DataFrame) -> DataFrame:
    """Every (row, reason) a raw bar fails; repeats of a row give one entry."""
    o, h, l, c = (_present(x) for x in PRICES)
    checks = [
        ("missing_price", o.isNull() | h.isNull() | l.isNull() | c.isNull()),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)),
        ("high_below", h < F.greatest(o, l, c)),
        ("low_above", l > F.least(o, h, c)),
        ("missing_volume", F.col("volume").isNull()),
        ("negative_volume", F.col("volume") < 0),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return (
        raw.select("ticker", "bar_time", "fetched_at", F.explode(reasons).alias("reason"))
        .dropDuplicates(["ticker", "bar_time", "fetched_at", "reason"])
        .select("ticker", "bar_time", "fetched_at", utc_date(F.col("bar_time")).alias("date"), "reason")
    )


def forward_fill(df: DataFrame, cols, by=("ticker",), order=("date",)) -> DataFrame:
    """Fill each NULL of ``cols`` from the latest earlier present value within the
    same ``by`` group; leading NULLs stay."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def sort_series(df: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """Export order: ascending by the keys (binary order for strings), NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
