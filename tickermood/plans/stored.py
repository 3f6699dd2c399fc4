"""Stored tables that new rows are merged into.

A table is a Parquet folder with one partition for each value of ``_part``, and a merge rewrites
only the partitions that its rows belong to, through Spark's dynamic partition overwrite.
The greatest row of each key wins, whatever order batches come in, so a batch that
is merged again changes nothing and a job that stopped is simply started again.
Spark swaps the partitions when the write's job ends. One job may write a table at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def latest_wins(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest ``order``; an idempotent, order-free merge."""
    values = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def year_of(date: str = "date") -> Column:
    """Bars by calendar year: recent fetches rewrite the current year only."""
    return F.year(date)


def id_range(col: str, width: int = 1_000_000) -> Column:
    """Rows by ranges of an id that grows with creation time."""
    return F.floor(F.col(col) / F.lit(width)).cast("int")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows and their ``_part``; none if it was never written."""
    schema = T.StructType([*schema.fields, T.StructField("_part", T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of the partitions they belong to. They must not be read
    from the table at this point; checkpoint them first."""
    # Rebalancing writes small partitions with one task and large ones with several.
    rows.hint("rebalance", F.col("_part")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(path)


def parts_of(rows: DataFrame) -> list[int]:
    """The partitions that ``rows`` belong to: as many as years or id ranges at most."""
    return [r[0] for r in rows.select("_part").distinct().collect()]


def upsert(path: str, schema: T.StructType, batch: DataFrame, keys: list[str], order: list[str], part: Column) -> None:
    """Merge ``batch`` into the table at ``path``: the greatest ``order`` of each key stays.
    ``part`` is computed from the keys, which must not be null."""
    batch = latest_wins(batch.select(schema.names), keys, order).withColumn("_part", part).checkpoint()
    stored = read_stored(batch.sparkSession, path, schema).where(F.col("_part").isin(parts_of(batch)))
    replace_parts(latest_wins(stored.unionByName(batch), keys, order).checkpoint(), path)
