"""Keep the clean bars table current from a stream of landed bar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood import workspace
from tickermood.plans import maintenance as MN
from tickermood.schemas import PRICE_BARS
from tickermood.streaming.common import run_available


def bar_upsert_stream(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Merge every new file under ``source_dir`` into the bars table under ``root``
    (latest fetch, then latest bar_time, wins); returns the table."""
    path = workspace.join(root, "bars")
    stream = spark.readStream.schema(PRICE_BARS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    run_available(stream, lambda batch, _: MN.upsert_bars(path, batch), workspace.join(root, "checkpoint"), "bar_upsert")
    return MN.stored_bars(spark, path)
