"""Keep each post's rolled-up comment string current as comments stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tickermood import workspace
from tickermood.operators import posts as P
from tickermood.plans.common import ROLLUP_COLUMNS
from tickermood.plans.stored import latest_wins, read_stored
from tickermood.schemas import FORUM_COMMENTS
from tickermood.streaming.common import run_available

ROLLUP = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("comments", T.StringType()),
    T.StructField("n_joined", T.IntegerType()),
    T.StructField("n_top_level", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def comment_rollup_stream(spark: SparkSession, source_dir: str, root: str, cap: int = 100,
                          files_per_batch: int = 1) -> DataFrame:
    """Each micro-batch adds its comments to those fetched before, then rolls up only the
    posts it touched. Late and repeated comments replace earlier fetches.

    Fetches and roll-ups are stored under the number of their batch and never rewritten; a post's newest roll-up
    counts. A batch that runs again replaces only what it wrote."""
    comments, rollups = workspace.join(root, "comments"), workspace.join(root, "rollups")
    stream = spark.readStream.schema(FORUM_COMMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def store(rows: DataFrame, number: int, path: str) -> None:
        rows = rows.withColumn("_part", F.lit(number).cast("int"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(path)

    def apply(batch: DataFrame, number: int) -> None:
        store(batch, number, comments)
        fetched = read_stored(batch.sparkSession, comments, FORUM_COMMENTS)
        touched = batch.select("post_id").distinct()
        current = P.latest_comments(fetched.join(touched, "post_id", "left_semi"), ROLLUP_COLUMNS)
        # A comment whose newest fetch names another post has left this one.
        posts = fetched.groupBy("comment_id").agg(F.max_by("post_id", "fetched_at").alias("now_in"), F.min("post_id").alias("_low"), F.max("post_id").alias("_high"))
        current = current.join(posts.where("_low < _high").select("comment_id", "now_in"), "comment_id", "left").where("now_in is null or now_in = post_id")
        rolled = P.comment_rollup(current, cap=cap).withColumn("batch", F.lit(number).cast("long"))
        store(rolled, number, rollups)

    run_available(stream, apply, workspace.join(root, "checkpoint"), "comment_rollup")
    return latest_wins(read_stored(spark, rollups, ROLLUP).drop("_part"), ["post_id"], ["batch"]).drop("batch")
