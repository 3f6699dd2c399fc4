"""A stream of posts against the same work done at once."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.plans import common as C
from tickermood.sources.tables import read_table
from tickermood.streaming.comments import comment_rollup_stream
from tickermood.streaming.sentiment import daily_sentiment_stream


def test_streamed_summary_counts_each_post_once(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    comments, forums = read_table(spark, odd, "forum_comments"), read_table(spark, odd, "forums")
    posts = P.latest_posts(read_table(spark, odd, "forum_posts")).checkpoint()
    source = f"{root}/source"
    posts.where("post_id % 2 = 0").coalesce(1).write.parquet(source)
    daily_sentiment_stream(spark, source, comments, forums, f"{root}/job")
    # After a restart all posts arrive, half of them again.
    posts.coalesce(1).write.mode("append").parquet(source)
    got = daily_sentiment_stream(spark, source, comments, forums, f"{root}/job")
    raw = P.post_records(P.canonical_community(posts, forums), P.comment_rollup(P.latest_comments(comments), with_counts=False))
    want = S.daily_summary(C.labelled_posts(S.clean_posts(raw))).select(got.columns)
    assert got.count() > 1 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_comments_are_stored_once_and_the_newest_fetch_wins(spark):
    """Made-up comments; the second file has newer fetches, one of them under another post."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive(*rows):
        made_up = spark.createDataFrame(rows, "comment_id long, post_id long, position int, body string, day int")
        made_up.select("*", F.timestamp_seconds(F.col("day") * 86400).alias("fetched_at")).coalesce(1).write.mode("append").parquet(f"{root}/source")
        out = comment_rollup_stream(spark, f"{root}/source", f"{root}/job")
        return {r["post_id"]: (r["comments"], r["n_joined"], r["n_top_level"]) for r in out.collect()}

    assert arrive((1, 10, 0, "a", 1), (2, 10, 1, "b", 1), (3, 20, 0, "c", 1)) == {10: ("a ||| b", 2, 2), 20: ("c", 1, 1)}
    first = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/job/comments/*/*.parquet")}
    assert arrive((1, 10, 0, "new", 2), (2, 20, 1, "b", 2), (3, 20, 0, "old", 0)) == {10: ("new", 1, 1), 20: ("c ||| b", 2, 2)}
    assert first and first.items() <= {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/job/comments/*/*.parquet")}.items()
