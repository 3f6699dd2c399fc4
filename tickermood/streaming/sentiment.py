"""Maintain the daily sentiment summary as posts stream in, counting each post once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tickermood import workspace
from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.plans import common as C
from tickermood.plans.stored import read_stored, replace_parts
from tickermood.schemas import FORUM_POSTS
from tickermood.streaming.common import run_available

COUNTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("community", T.StringType()),
    T.StructField("count_negative", T.LongType()),
    T.StructField("count_positive", T.LongType()),
])


def daily_sentiment_stream(spark: SparkSession, source_dir: str, comments: DataFrame, forums: DataFrame,
                           root: str, files_per_batch: int = 1) -> DataFrame:
    """Each micro-batch labels the posts not seen before (community matched to a
    forum ignoring case, comments rolled up from the static comments table) and stores
    their counts as a partition of its own, so that a repeated batch counts once.
    Spark's state store remembers the ids of earlier posts."""
    path = workspace.join(root, "counts")
    # Comments are static here: roll them up once, then each batch only joins.
    rolled = P.comment_rollup(P.latest_comments(comments), with_counts=False).checkpoint()
    stream = spark.readStream.schema(FORUM_POSTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def apply(new: DataFrame, number: int) -> None:
        raw = P.post_records(P.canonical_community(new, forums), rolled)
        counts = S.daily_summary(C.labelled_posts(S.clean_posts(raw))).select(COUNTS.names)
        replace_parts(counts.withColumn("_part", F.lit(number).cast("int")), path)

    run_available(stream.dropDuplicates(["post_id"]), apply, workspace.join(root, "checkpoint"), "daily_sentiment")
    counts = read_stored(spark, path, COUNTS).groupBy("date", "community").agg(*[F.sum(c).alias(c) for c in COUNTS.names[2:]])
    return S.summarize_counts(counts).select(S.SUMMARY_COLUMNS)
