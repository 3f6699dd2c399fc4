"""Profiles of a table: column info, descriptive statistics, missing values,
correlations, daily series and trend lines.

Each report is one aggregation pass over the table (partial aggregation per
task, one small final merge), with results unpivoted to one row per column or
pair. Nothing is collected to the driver except the schema.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from tickermood.functions.stats import nan_to_null, normal_interval, pearson


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def table_info(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, non-NULL count, type name and the row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column"),
            F.col(f"_c{i}").alias("non_null"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_n").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(_rows(rows))


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: NULL count and its percentage of the rows (NULL on an empty table)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(f.name).isNull()).alias(f"_m{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col(f"_m{i}").alias("missing_count"),
            F.try_divide(F.lit(100.0) * F.col(f"_m{i}"), F.col("_n").cast("double")).alias("missing_percent"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(_rows(rows))


QUARTILES = (0.25, 0.5, 0.75)


def _bucket_of(df: DataFrame, buckets: int) -> DataFrame:
    """``_b`` = number of cut points in ``_bounds`` strictly below ``value``, by a
    binary search of log2(buckets) steps rather than a scan of every cut point."""
    levels = max(1, (buckets - 1).bit_length())
    steps = F.array(*[F.lit(1 << lv) for lv in reversed(range(levels))])

    def step(acc, width):
        probe = acc + width  # 1-based position of the cut point to test
        below = (probe <= F.size("_bounds")) & (F.element_at("_bounds", probe.cast("int")) < F.col("value"))
        return F.when(below, probe).otherwise(acc)

    return df.withColumn("_b", F.aggregate(steps, F.lit(0), step))


def exact_quantiles(df: DataFrame, columns: list[str], qs=QUARTILES, buckets: int = 1024) -> DataFrame:
    """Exact quantiles of ``columns``, one row per column: see ``quantiles_of_values``."""
    return quantiles_of_values(unpivot({c: F.col(c) for c in columns}, df), qs, buckets)


def unpivot(values: dict[str, Column], df: DataFrame) -> DataFrame:
    """``(column, value)`` for every present value."""
    entries = [F.struct(F.lit(name).alias("column"), value.cast("double").alias("value")) for name, value in values.items()]
    return df.select(_rows(entries)).where(F.col("value").isNotNull())


def quantiles_of_values(long: DataFrame, qs=QUARTILES, buckets: int = 1024) -> DataFrame:
    """Exact quantiles with linear interpolation at ``q*(n-1)``, one row per ``column``
    of ``long`` (``column``, ``count`` and ``q0``, ``q1``, ... in the order of ``qs``).

    Distributed selection instead of one buffer of every distinct value:
    approximate quantiles cut each column into about ``buckets`` value ranges;
    per-range counts give each range's rank offset; only values in the ranges
    holding a wanted rank are shuffled, as (value, count), and ranked exactly. All
    columns share these passes, however many there are.
    """
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", cuts, 10 * buckets).alias("_bounds"),
    )
    # One row per column: bounded by the column count.
    placed = _bucket_of(long.join(F.broadcast(bounds.select("column", "_bounds")), "column"), buckets)
    per_bucket = placed.groupBy("column", "_b").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy("column").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    # Wanted 0-based ranks: floor and ceil of q*(n-1) for each q.
    wanted = bounds.select(
        "column", "n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("qi"), (F.lit(q) * (F.col("n") - 1)).alias("pos")) for i, q in enumerate(qs)])).alias("_w"),
    ).select("column", "n", "_w.qi", "_w.pos")
    ranks = wanted.select("column", F.explode(F.array_distinct(F.array(F.floor("pos"), F.ceil("pos")))).alias("rank"))
    hit = offsets.join(F.broadcast(ranks), "column").where(
        (F.col("rank") >= F.col("_off")) & (F.col("rank") < F.col("_off") + F.col("_bc"))
    ).select("column", "_b", "_off", "rank")
    # At most two ranges for each column and quantile.
    ranges = F.broadcast(hit.select("column", "_b", "_off").distinct())
    dv = placed.join(ranges, ["column", "_b"]).groupBy("column", "_b", "_off", "value").agg(F.count(F.lit(1)).alias("_c"))
    inside = Window.partitionBy("column", "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    located = dv.withColumn("_first", F.col("_off") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    at_rank = located.join(hit.select("column", "_b", "rank"), ["column", "_b"]).where(
        (F.col("rank") >= F.col("_first")) & (F.col("rank") < F.col("_first") + F.col("_c"))
    ).select("column", "rank", "value")
    lo = at_rank.select("column", F.col("rank").alias("_lo"), F.col("value").alias("_vlo"))
    hi = at_rank.select("column", F.col("rank").alias("_hi"), F.col("value").alias("_vhi"))
    interp = (
        wanted.withColumn("_lo", F.floor("pos")).withColumn("_hi", F.ceil("pos"))
        .join(lo, ["column", "_lo"]).join(hi, ["column", "_hi"])
        .select(
            "column", "n", "qi",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo"))
            .otherwise((F.col("_hi") - F.col("pos")) * F.col("_vlo") + (F.col("pos") - F.col("_lo")) * F.col("_vhi"))
            .alias("q"),
        )
    )
    return interp.groupBy("column").agg(
        F.first("n").alias("count"),
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(qs))],
    )


def describe(df: DataFrame, columns: list[str] | None = None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, min, quartiles, max and sample deviation per numeric column.

    ``exact`` quartiles interpolate between order statistics at ``q*(n-1)``
    (distributed selection, see ``exact_quantiles``); otherwise they come from
    Spark's quantile sketch (``accuracy`` bounds the rank error to
    ``n/accuracy``), one pass with flat memory.
    """
    cols = columns or numeric_columns(df)
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_avg{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
            F.stddev_samp(x).alias(f"_sd{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, qs, accuracy).alias(f"_q{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_n{i}").alias("count"),
            F.col(f"_avg{i}").alias("mean"),
            F.col(f"_min{i}").alias("min"),
            *([] if exact else [F.col(f"_q{i}")[k].cast("double").alias(f"q{k}") for k in range(3)]),
            F.col(f"_max{i}").alias("max"),
            F.col(f"_sd{i}").alias("std"),
        )
        for i, c in enumerate(cols)
    ]
    stats = one.select(_rows(rows))
    if exact:
        quart = exact_quantiles(df, cols).drop("count")
        stats = stats.join(F.broadcast(quart), "column", "left")
    return stats.select(
        "column", "count", "mean", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
        "max", "std",
    )


def seconds_or_number(field: T.StructField) -> Column | None:
    """A column as double: numbers as they are but for NaN, dates and times as seconds
    since 1970-01-01 UTC, None for other types."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.NumericType):
        return nan_to_null(c.cast("double"))
    if isinstance(field.dataType, T.DateType):
        return F.unix_date(c) * F.lit(86_400.0)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c) / F.lit(1e6)
    if isinstance(field.dataType, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c) / F.lit(1e6)
    return None


def stored_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: its rows, missing values (NULL or NaN) and the
    statistics of ``describe``, for dates and times in seconds and without deviation.

    Each table is aggregated once for everything but the quartiles, and the
    quartiles of all columns of all tables are selected together. Text and list
    columns, and columns without values, have NULL statistics; an empty table has a
    row for each of its columns.
    """
    reports, values = [], []
    for name, df in tables.items():
        numbers = {f.name: seconds_or_number(f) for f in df.schema.fields}
        aggs, rows = [F.count(F.lit(1)).alias("_rows")], []
        none = F.lit(None).cast("double")
        for i, f in enumerate(df.schema.fields):
            x = numbers[f.name]
            aggs.append(F.count(F.col(f"`{f.name}`") if x is None else x).alias(f"_n{i}"))
            stats = {"mean": none, "min": none, "max": none, "std": none}
            if x is not None:
                kinds = {"mean": F.avg, "min": F.min, "max": F.max} | ({"std": F.stddev_samp} if isinstance(f.dataType, T.NumericType) else {})
                aggs += [kind(x).alias(f"_{stat}{i}") for stat, kind in kinds.items()]
                stats |= {stat: F.col(f"_{stat}{i}") for stat in kinds}
            missing = F.col("_rows") - F.col(f"_n{i}")
            rows.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column"), F.col("_rows").alias("row_count"), missing.alias("missing_count"),
                F.try_divide(F.lit(100.0) * missing, F.col("_rows").cast("double")).alias("missing_percent"),
                *[c.alias(stat) for stat, c in stats.items()],
            ))
        reports.append(df.agg(*aggs).select(_rows(rows)))
        present = {f"{name}.{c}": x for c, x in numbers.items() if x is not None}
        values.append(unpivot(present or {name: F.lit(None)}, df))
    report = functools.reduce(DataFrame.unionAll, reports)
    found = quantiles_of_values(functools.reduce(DataFrame.unionAll, values)).withColumnRenamed("column", "_of")
    # One row for each column.
    return report.join(F.broadcast(found), F.concat_ws(".", "table_name", "column") == F.col("_of"), "left").select(
        "table_name", "column", "row_count", "missing_count", "missing_percent", "mean", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max", "std",
    )


def approx_quartiles(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    return describe(df, columns, exact=False, accuracy=accuracy).select("column", "count", "p25", "p50", "p75")


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair (self-pairs included) over the rows
    where both are present; NULL when undefined.

    Each row is unpivoted to one (pair, x, y) entry per unordered pair and the
    pairs are aggregated with partial aggregation, so the shuffle carries one
    small buffer per pair and task, and the plan stays small however many
    columns there are. Each unordered pair is computed once and mirrored.
    """
    cols = columns or numeric_columns(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    long = df.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
            )
            for a, b in pairs
        ]))
    )
    y, x = F.col("y"), F.col("x")
    g = long.groupBy("col_a", "col_b").agg(F.regr_count(y, x).alias("n"), pearson(y, x).alias("r"))
    r = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r"))
    g = g.withColumn("r", r)
    fwd = F.struct(F.col("col_a"), F.col("col_b"), F.col("n"), F.col("r"))
    back = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), F.col("n"), F.col("r"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(fwd)).otherwise(F.array(fwd, back))
    return g.select(F.inline(both))


def daily_means(df: DataFrame, measures: list[str], date_col: str = "date") -> DataFrame:
    """Per (date, measure): count, mean and a closed-form 95% normal interval of
    the present values; measures absent from the table are skipped."""
    present = [m for m in measures if m in df.columns]
    long = df.select(
        date_col,
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in present])),
    ).where(F.col("value").isNotNull())
    stats = long.groupBy(date_col, "measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_sd")
    )
    lower, upper = normal_interval(F.col("mean"), F.col("_sd"), F.col("n"))
    return stats.select(date_col, "measure", "n", "mean", lower.alias("lower"), upper.alias("upper"))


def overlay(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Daily mean close beside the daily mean positive ratio and activity."""
    return df.groupBy(date_col).agg(
        F.avg("close").alias("mean_close"),
        F.avg("positive_ratio").alias("mean_positive_ratio"),
        F.avg(F.col("activity_count").cast("double")).alias("mean_activity"),
    )


def trend_fit(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Least-squares line of y on x per (x, y) pair over rows where both are present.
    NULL fit for fewer than two rows or constant x; r2 NULL for constant y."""
    aggs = []
    for k, (xc, yc) in enumerate(pairs):
        y, x = F.col(yc).cast("double"), F.col(xc).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"_n{k}"),
            F.regr_sxx(y, x).alias(f"_sxx{k}"),
            F.regr_syy(y, x).alias(f"_syy{k}"),
            F.regr_slope(y, x).alias(f"_b{k}"),
            F.regr_intercept(y, x).alias(f"_a{k}"),
            pearson(y, x).alias(f"_r{k}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for k, (xc, yc) in enumerate(pairs):
        ok = (F.col(f"_n{k}") >= 2) & (F.col(f"_sxx{k}") > 0)
        rows.append(
            F.struct(
                F.lit(xc).alias("x"),
                F.lit(yc).alias("y"),
                F.col(f"_n{k}").alias("n"),
                F.when(ok, F.col(f"_b{k}")).alias("slope"),
                F.when(ok, F.col(f"_a{k}")).alias("intercept"),
                F.when(ok & (F.col(f"_syy{k}") > 0), F.col(f"_r{k}") * F.col(f"_r{k}")).alias("r2"),
            )
        )
    return one.select(_rows(rows))


def rolling_corr(df: DataFrame, x: str, ys: dict[str, str], n: int = 30, by=("ticker",), order=("date",)) -> DataFrame:
    """Per row: Pearson correlation of ``x`` with each ``ys`` column over the row and
    the ``n-1`` before it in the same series; NULL unless all ``n`` rows hold both."""
    f = Window.partitionBy(*by).orderBy(*order).rowsBetween(-(n - 1), Window.currentRow)
    out = {}
    for name, y in ys.items():
        yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
        out[name] = F.when(F.regr_count(yy, xx).over(f) == n, pearson(yy, xx, f))
    return df.withColumns(out)
