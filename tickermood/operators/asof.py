"""Backward as-of join of a daily table onto dated rows.

Each left row gets the right row with the greatest date not after its own.
Spark has no as-of join, and a plain inequality join plans as a nested loop, so
the right side is expanded to one row per calendar day between consecutive
right dates and joined on equality. Left dates beyond the last right date are
clamped to it. The expanded side has one row per day of the right side's span,
a bound set by the calendar, not by the data volume; it is broadcast only after
that span is measured, and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickermood.operators.sentiment import summarize_counts

# Broadcast the expanded calendar up to this many days (about 550 years).
MAX_BROADCAST_DAYS = 200_000


def one_per_day_first(summary: DataFrame, date_col: str = "date", order_col: str = "community") -> DataFrame:
    """One summary row per date: the one whose ``order_col`` is smallest in
    binary order (capitals before lower case)."""
    values = [c for c in summary.columns if c != date_col]
    return (
        summary.groupBy(date_col)
        .agg(F.min_by(F.struct(*[F.col(c) for c in values]), F.col(order_col)).alias("_row"))
        .select(date_col, "_row.*")
    )


def one_per_day_pooled(summary: DataFrame, date_col: str = "date") -> DataFrame:
    """One summary row per date with the counts of all communities summed and the
    ratio recomputed."""
    counts = summary.groupBy(date_col).agg(
        F.sum("count_negative").alias("count_negative"),
        F.sum("count_positive").alias("count_positive"),
    )
    return summarize_counts(counts).select(
        date_col, "count_negative", "count_positive", "count_total", "positive_ratio", "activity_count"
    )


def asof_join_daily(
    left: DataFrame,
    right: DataFrame,
    left_date: str = "date",
    right_date: str = "date",
    matched_date: str = "sentiment_date",
    max_broadcast_days: int = MAX_BROADCAST_DAYS,
) -> DataFrame:
    """Left rows with the columns of the latest right row dated on or before them.

    ``right`` must hold at most one row per date. Returns every left row exactly
    once; rows before the first right date get NULLs. The right date comes back
    as ``matched_date`` (dropped when it is None).
    """
    spark = left.sparkSession
    right = right.withColumnRenamed(right_date, "_rdate")
    value_cols = [c for c in right.columns if c != "_rdate"]
    right = right.checkpoint()  # small and reused: measured here, joined below
    span = right.agg(F.min("_rdate").alias("lo"), F.max("_rdate").alias("hi")).first()
    if span is None or span["lo"] is None:
        empty = {c: F.lit(None).cast(right.schema[c].dataType) for c in value_cols}
        if matched_date:
            empty[matched_date] = F.lit(None).cast("date")
        return left.withColumns(empty)

    nxt = F.lead("_rdate").over(Window.orderBy("_rdate"))  # one row per date: bounded
    calendar = right.withColumn("_next", nxt).select(
        F.explode(
            F.sequence(
                F.col("_rdate"),
                F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_rdate")),
            )
        ).alias("_day"),
        "_rdate",
        *value_cols,
    )
    days = (span["hi"] - span["lo"]).days + 1
    if days <= max_broadcast_days:
        calendar = F.broadcast(calendar)
    key = F.least(F.col(left_date), F.lit(span["hi"]))
    joined = left.withColumn("_asof_key", key).join(
        calendar, F.col("_asof_key") == F.col("_day"), "left"
    )
    out = joined.drop("_asof_key", "_day")
    if matched_date:
        out = out.withColumnRenamed("_rdate", matched_date)
    else:
        out = out.drop("_rdate")
    return out


def asof_join_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str = "date",
    right_date: str = "date",
    matched_date: str = "matched_date",
) -> DataFrame:
    """Keyed backward as-of join: each left row gets the right row of the same
    ``key`` with the greatest date not after its own; earlier rows get NULLs.

    ``right`` must hold at most one row per (key, date). Each right row is
    expanded to the days until the key's next right date (the last one until the
    key's last left date), so the join is an equi-join on (key, day). The
    expansion is bounded per key by that key's span of left dates, the size of
    the left side itself, and both sides are shuffled by the key.
    """
    r = right.withColumnRenamed(right_date, "_rdate")
    value_cols = [c for c in r.columns if c not in (key, "_rdate")]
    last_left = left.groupBy(key).agg(F.max(left_date).alias("_lmax"))
    nxt = F.lead("_rdate").over(Window.partitionBy(key).orderBy("_rdate"))
    ends = r.withColumn("_next", nxt).join(last_left, key, "left")
    end = F.greatest(
        F.col("_rdate"),
        F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_lmax"), F.col("_rdate")),
    )
    calendar = ends.select(
        key, F.explode(F.sequence(F.col("_rdate"), end)).alias("_day"), "_rdate", *value_cols
    ).withColumnRenamed(key, "_rkey")
    joined = left.join(
        calendar, (F.col(key) == F.col("_rkey")) & (F.col(left_date) == F.col("_day")), "left"
    ).drop("_rkey", "_day")
    return joined.withColumnRenamed("_rdate", matched_date)


def asof_join_times(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    matched_time: str = "matched_time",
    range_seconds: int = 86_400,
) -> DataFrame:
    """Each left row with the values of the latest right row of its ``key`` at or before its
    timestamp, and that row's time; NULLs if there is none, or if key or time is NULL.

    Of right rows at the same time, the one with the greatest values in column order counts. Both
    sides are merged in time ranges of ``range_seconds``, so a busy key is spread over as many tasks
    as it has ranges; the last right row before each range is carried into it. Either side may be of
    any size. Both are read twice, and their other columns must have different names.
    """
    values = [c for c in right.columns if c not in (key, right_time)]

    def placed(df: DataFrame, time: str, row) -> DataFrame:
        span = F.floor(F.unix_micros(time) / (range_seconds * 1_000_000))
        return df.select(F.col(key).alias("_key"), span.alias("_range"), F.col(time).alias("_at"), row)

    lefts = placed(left, left_time, F.struct(*left.columns).alias("_left"))
    known = F.struct(F.col(right_time).alias("_time"), *values).alias("_right")
    rights = placed(right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()), right_time, known)
    # One row per key and range that either side has.
    last = rights.select("_key", "_range", "_right").unionByName(lefts.select("_key", "_range"), allowMissingColumns=True)
    last = last.groupBy("_key", "_range").agg(F.max("_right").alias("_right"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("_right", F.last("_right", ignorenulls=True).over(earlier)).where(
        F.col("_right").isNotNull() & F.col("_range").isNotNull())
    # Within a range: the carried row, then right rows before left rows of the same time.
    events = lefts.unionByName(rights, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_range").orderBy(F.asc_nulls_first("_at"), F.col("_left").isNotNull(), "_right").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("_found", F.last("_right", ignorenulls=True).over(so_far)).where(F.col("_left").isNotNull())
    return matched.select("_left.*", F.col("_found._time").alias(matched_time), *[F.col("_found")[c].alias(c) for c in values])
