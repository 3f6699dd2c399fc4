"""Flag the days on which an instrument is named far more often than usual, as posts stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from tickermood import workspace
from tickermood.functions.dates import SECONDS_PER_DAY
from tickermood.operators import posts as P
from tickermood.plans.stored import id_range, read_stored, upsert
from tickermood.schemas import FORUM_POSTS
from tickermood.streaming.common import run_available

#: Which instruments the latest fetch of a post names; posts that name none are kept, as an earlier fetch may come later.
NAMED = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("fetched_at", T.TimestampType()),
])
USUAL_DAYS = 30
SURGE_FACTOR = 3
SURGE_MINIMUM = 3


def named_instruments(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """The latest fetch of each post with the tickers it names (``NAMED``)."""
    posts = P.latest_posts(posts, ["post_id", "title", "body", "created_utc", "fetched_at"])
    tickers = P.mentions(posts, aliases).groupBy("post_id").agg(F.collect_set("ticker").alias("tickers"))
    date = F.date_from_unix_date(F.floor(F.col("created_utc") / SECONDS_PER_DAY).cast("int"))
    return posts.join(tickers, "post_id", "left").select("post_id", date.alias("date"), "tickers", "fetched_at")


def mention_surges(named: DataFrame) -> DataFrame:
    """Per instrument and day with mentions: their number, that of the 30 days before, and
    whether it is at least 3 and over three times those days' mean."""
    daily = named.select(F.explode("tickers").alias("ticker"), "date").groupBy("ticker", "date").agg(F.count("*").alias("mentions"))
    # One row per day: bounded by the calendar.
    before = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-USUAL_DAYS, -1)
    surge = (F.col("mentions") >= SURGE_MINIMUM) & (F.col("mentions") * USUAL_DAYS > F.col("prior_mentions") * SURGE_FACTOR)
    return daily.withColumn("prior_mentions", F.coalesce(F.sum("mentions").over(before), F.lit(0))).withColumn("is_surge", surge)


def mention_surge_stream(spark: SparkSession, source_dir: str, instruments: DataFrame, root: str, files_per_batch: int = 1) -> DataFrame:
    """Each micro-batch stores which instruments its posts name, in place of earlier fetches
    of the same posts; returns the surges among all posts so far."""
    path, aliases = workspace.join(root, "named"), P.instrument_aliases(instruments)
    stream = spark.readStream.schema(FORUM_POSTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def apply(batch: DataFrame, _: int) -> None:
        upsert(path, NAMED, named_instruments(batch, aliases), ["post_id"], ["fetched_at"], id_range("post_id"))

    run_available(stream, apply, workspace.join(root, "checkpoint"), "mention_surges")
    return mention_surges(read_stored(spark, path, NAMED))
