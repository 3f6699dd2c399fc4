"""Model inputs: numeric coercion, complete rows, the global min-max scaler and
30-row training windows per ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# The forecaster's twenty input features, in model order.
FEATURES = [
    "open", "high", "low", "close", "volume", "sma_14", "ema_14", "rsi_14", "macd",
    "macd_signal", "macd_diff", "bb_upper", "bb_lower", "momentum_10", "obv",
    "count_negative", "count_positive", "count_total", "positive_ratio", "activity_count",
]
TARGET = "close"
WINDOW = 30

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^[\s\p{Z}\x1C-\x1F\x85]+|[\s\p{Z}\x1C-\x1F\x85]+$"


def parse_number(c: Column) -> Column:
    """Text to double: a finite decimal number after trimming white space, else NULL."""
    t = F.regexp_replace(c.cast("string"), _EDGE_SPACE, "")
    v = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def coerce_numeric(df: DataFrame, columns=FEATURES) -> DataFrame:
    return df.withColumns({c: parse_number(F.col(c)) for c in columns})


def complete_rows(df: DataFrame, columns=FEATURES) -> DataFrame:
    """Rows where every feature (and so the target) is present."""
    return df.na.drop(subset=list(dict.fromkeys(list(columns) + [TARGET])))


def history_counts(complete: DataFrame, n: int = WINDOW, by: str = "ticker") -> DataFrame:
    """Series with at least ``n`` complete rows, and their count."""
    return complete.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= n)


def with_min_history(complete: DataFrame, n: int = WINDOW, by: str = "ticker") -> DataFrame:
    """Rows of series having at least ``n`` complete rows."""
    return complete.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(by))).where(F.col("_n") >= n).drop("_n")


def last_n(complete: DataFrame, n: int = WINDOW, by: str = "ticker", order: str = "date") -> DataFrame:
    """The newest ``n`` rows per series with their rank (1 = newest)."""
    w = Window.partitionBy(by).orderBy(F.desc(order))
    return complete.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def fit_minmax(complete: DataFrame, columns=FEATURES) -> DataFrame:
    """One (feature, position, min, max) row per feature over all rows together."""
    one = complete.agg(*[
        agg(F.col(c).cast("double")).alias(f"_{name}{i}")
        for i, c in enumerate(columns)
        for name, agg in (("lo", F.min), ("hi", F.max))
    ])
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def scaler_params(scaler: DataFrame) -> list[tuple[str, float, float]]:
    """The fitted scaler as (feature, min, max) in position order: one row per
    feature, so it is bounded by the model's width, not by the data."""
    return [(r["feature"], r["min"], r["max"]) for r in scaler.orderBy("position").collect()]


def scale(c: Column, lo: float, hi: float) -> Column:
    """``(x - min)/(max - min)``, dividing by 1 when the range is zero."""
    rng = (hi - lo) if hi != lo else 1.0
    return (c.cast("double") - F.lit(lo)) / F.lit(rng)


def unscale(c: Column, lo: float, hi: float) -> Column:
    rng = (hi - lo) if hi != lo else 1.0
    return c * F.lit(rng) + F.lit(lo)


def scaled_features(complete: DataFrame, params, keep=("ticker", "date")) -> DataFrame:
    """Complete rows with ``features`` (scaled, model order) and ``close_scaled``."""
    by_name = {f: (lo, hi) for f, lo, hi in params}
    feats = F.array(*[scale(F.col(f), lo, hi) for f, lo, hi in params])
    lo, hi = by_name[TARGET]
    return complete.select(*keep, feats.alias("features"), scale(F.col(TARGET), lo, hi).alias("close_scaled"))


def sequence_windows(scaled: DataFrame, n: int = WINDOW, by: str = "ticker", order: str = "date") -> DataFrame:
    """For each row with ``n`` earlier rows in its series: the previous ``n`` rows'
    features flattened oldest first (float), and the row's scaled close (float)."""
    series = Window.partitionBy(by).orderBy(order)
    # Made float before they are collected, as each row is part of n windows.
    prev = F.collect_list(F.col("features").cast("array<float>")).over(series.rowsBetween(-n, -1))
    # Rows are chosen by number, so that a count or a list of dates builds no windows.
    return (
        scaled.withColumns({"_prev": prev, "_row": F.row_number().over(series)})
        .where(F.col("_row") > n)
        .select(
            by,
            order,
            F.flatten("_prev").alias("features"),
            F.col("close_scaled").cast("float").alias("target"),
        )
    )


def last_window(scaled: DataFrame, n: int = WINDOW, by: str = "ticker", order: str = "date") -> DataFrame:
    """Per series with at least ``n`` rows: its newest ``n`` rows' features,
    oldest first, as one flat array (kept in double precision)."""
    newest = last_n(with_min_history(scaled, n, by), n, by, order)
    return newest.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order), F.col("features")))).alias("_rows")
    ).select(by, F.flatten(F.transform("_rows", lambda r: r["features"])).alias("features"))
