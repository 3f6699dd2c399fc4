"""Reading tables, and columns every operator handles alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood.workspace import ship_package


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``, whatever columns it has."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str) -> Column:
    """A text column with null read as the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8(name: str) -> Column:
    """The bytes of a text column, null read as none."""
    return text_or_empty(name).cast("binary")
