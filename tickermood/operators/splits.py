"""Exact-size splits of the examples without a single-partition sort.

A global rank comes from buckets that are monotone in the order: count rows per
bucket, turn the counts into offsets (a table with one row per bucket), and
number rows within their bucket. Buckets are hash prefixes for the random split
(uniform, so no bucket is hot) and dates for the time-ordered split (a date holds
at most one row per ticker).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HASH_BUCKET_BITS = 10


def global_rank(df: DataFrame, bucket: Column, order: list[Column], rank_col: str = "_rank") -> DataFrame:
    """Add a 1-based rank over (bucket, *order) and the total row count ``_total``."""
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("_total"),
    )
    within = Window.partitionBy("_bucket").orderBy(*order)
    # One row per bucket: bounded by the bucket scheme (hash prefixes or dates),
    # so it is broadcast rather than joined by shuffle.
    ranked = b.withColumn("_rn", F.row_number().over(within)).join(F.broadcast(offsets), "_bucket")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_rn")).drop("_bucket", "_rn", "_offset")


def assign_split(ranked: DataFrame, train: int = 8, val: int = 1, parts: int = 10, rank_col: str = "_rank") -> DataFrame:
    """'train' for the first floor(train/parts * N) ranks, 'val' for the next
    floor(val/parts * N), 'test' for the rest."""
    n = F.col("_total")
    n_train = (n * train - F.pmod(n * train, F.lit(parts))) / parts
    n_val = (n * val - F.pmod(n * val, F.lit(parts))) / parts
    r = F.col(rank_col)
    split = F.when(r <= n_train, "train").when(r <= n_train + n_val, "val").otherwise("test")
    return ranked.withColumn("split", split).drop(rank_col, "_total")


def _random_order(seed: int, keys) -> tuple[Column, list[Column]]:
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.shiftrightunsigned(h, 64 - HASH_BUCKET_BITS), [h] + [F.col(k) for k in keys]


def random_split(examples: DataFrame, seed: int = 42, keys=("ticker", "date")) -> DataFrame:
    """Seeded random split into exactly 80% / 10% / rest; repeatable and
    independent of input order and partitioning."""
    return assign_split(global_rank(examples, *_random_order(seed, keys)))


def random_split_in_place(examples: DataFrame, seed: int = 42, keys=("ticker", "date")) -> DataFrame:
    """The same as ``random_split`` for wide rows with unique keys: only the keys are shuffled and ranked.
    Rows stay where they are and are compared with the last key of each part. ``examples`` is read twice."""
    bucket, order = _random_order(seed, keys)
    place = F.struct(bucket, *order)
    ranked = random_split(examples.select(*keys), seed, keys)
    last = ranked.agg(*[F.max(F.when(F.col("split") == s, place)).alias(f"_{s}") for s in ("train", "val")])
    split = F.when(place <= F.col("_train"), "train").when(place <= F.col("_val"), "val").otherwise("test")
    return examples.crossJoin(F.broadcast(last)).withColumn("split", split).drop("_train", "_val")


def time_split(examples: DataFrame, date_col: str = "date", tie: str = "ticker") -> DataFrame:
    """Time-ordered split: by date then ticker, first 80% train, next 10% val."""
    return assign_split(global_rank(examples, F.col(date_col), [F.col(tie)]))
