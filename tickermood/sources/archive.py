"""Re-aimed fetchers: selections over landed archives instead of remote APIs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickermood.functions.dates import midnight_epoch_seconds
from tickermood.operators.bars import land_bars


def price_history(raw_bars: DataFrame, tickers: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Clean bars for the tickers in ``tickers`` (one ``ticker`` column) with
    start <= date < end. The date range becomes a range on ``bar_time`` (the UTC
    date is its day), which the Parquet scan can skip on."""
    lo = F.timestamp_seconds(F.lit(midnight_epoch_seconds(start)))
    hi = F.timestamp_seconds(F.lit(midnight_epoch_seconds(end)))
    selected = raw_bars.where((F.col("bar_time") >= lo) & (F.col("bar_time") < hi))
    selected = selected.join(tickers.distinct(), "ticker", "left_semi")
    return land_bars(selected)


def union_series(spark: SparkSession, root: str, schema, key: str = "ticker") -> DataFrame:
    """Append per-series Parquet folders laid out as ``<root>/<key>=<value>/``,
    tagging each row with the series its folder names. Repeats are kept. Columns
    of ``schema`` have its types, others follow them, and a column missing from
    some files reads as NULL there."""
    reader = spark.read.option("basePath", root)
    there = reader.option("mergeSchema", "true").parquet(root).schema
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    extra = [field for field in there if field.name not in declared.names]
    return reader.schema(T.StructType([*declared, *extra])).parquet(root)
