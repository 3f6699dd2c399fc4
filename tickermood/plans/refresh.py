"""The stored merged table kept up to date with new bars, posts and comments.

New rows are merged into stored bars, posts and comments. What follows from them is found by
comparing each stored result with what it should now be: a post whose comments changed
gets a new label, a new post can push another out of its community's newest, and labels change
the days they are counted on. Merged rows are then rewritten from a ticker's first changed
bar, or from the first changed day on.

Results are stored from the last to the first: the merged table, then indicators,
daily summary and labels. A change thus stays visible until all that follows from it is written, and a
refresh that stopped anywhere is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tickermood import workspace
from tickermood.functions.dates import epoch_seconds_to_ntz
from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.operators.asof import one_per_day_first
from tickermood.plans import common as C
from tickermood.plans import maintenance as MN
from tickermood.plans.stored import id_range, read_stored, upsert

# Only comments decide a label, so posts are stored without their text.
POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("community", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("wanted", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])
COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("digest", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])
# ``comments`` is a digest of the comments that a label was given for.
LABELS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("sentiment", T.StringType()),
])
SUMMARY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("community", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("count_negative", "count_positive", "count_total")],
    T.StructField("positive_ratio", T.DoubleType()),
    T.StructField("activity_count", T.LongType()),
])
MERGED = T.StructType([*MN.INDICATOR_BARS.fields, *[SUMMARY[c] for c in C.MERGED_COLUMNS if c in SUMMARY.names and c != "date"]])


def upsert_candidates(path: str, posts: DataFrame, forums: DataFrame, instruments: DataFrame) -> None:
    """Merge landed posts, marking those that are wanted: of a known community, in whose spelling it is
    stored, and naming an instrument."""
    posts = P.latest_posts(posts, ["post_id", "community", "title", "body", "created_utc", "fetched_at"]).checkpoint()
    wanted = P.match_keywords(P.canonical_community(posts, forums), P.instrument_aliases(instruments))
    wanted = wanted.select("post_id", F.col("community").alias("forum"), F.lit(True).alias("wanted"))
    rows = posts.join(wanted, "post_id", "left").withColumns({"community": F.coalesce("forum", "community"), "wanted": F.coalesce("wanted", F.lit(False))})
    upsert(path, POSTS, rows, ["post_id"], ["fetched_at"], id_range("post_id"))


def upsert_comments(path: str, comments: DataFrame) -> None:
    rows = comments.withColumn("digest", F.xxhash64("comment_id", "position", "body"))
    upsert(path, COMMENTS, rows, ["comment_id"], ["fetched_at"], id_range("comment_id"))


def newest_posts(posts: DataFrame) -> DataFrame:
    """The posts that count: the newest wanted ones of each community."""
    wanted = P.lookback_filter(posts.where("wanted"), C.AS_OF, C.LOOKBACK_DAYS).checkpoint()
    return P.newest_per_group(wanted, "community", C.POSTS_PER_COMMUNITY).select("post_id", "community", epoch_seconds_to_ntz(F.col("created_utc")).alias("timestamp"))


def current_labels(posts: DataFrame, comments: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``LABELS`` of all ``posts``, and the part of them that is new.

    A stored label stays as long as the post's top-level comments are the same.
    """
    top = comments.where("parent_id is null")
    digests = top.join(posts.select("post_id"), "post_id", "left_semi").groupBy("post_id").agg(F.xxhash64(F.bit_xor("digest"), F.count("*")).alias("comments"))
    wanted = posts.join(digests, "post_id", "left").fillna(0, "comments").select("post_id", "comments").checkpoint()
    stale = wanted.join(stored, ["post_id", "comments"], "left_anti").checkpoint()
    rolled = P.comment_rollup(top.join(stale, "post_id", "left_semi"), C.COMMENT_CAP, with_counts=False)
    texts = stale.join(rolled.select("post_id", F.col("comments").alias("text")), "post_id", "left")
    texts = S.clean_posts(texts, [("text", "cleaned_comments")]).withColumns({"timestamp": F.lit(None).cast("date"), "community": F.lit(None).cast("string")})
    fresh = C.labelled_posts(texts).join(stale, "post_id").select(LABELS.names).checkpoint()
    return stored.join(wanted, ["post_id", "comments"], "left_semi").select(LABELS.names).union(fresh), fresh


def first_changed_day(summary: DataFrame, stored: DataFrame) -> dt.date | None:
    """The first day whose row for the merged table isn't the stored one."""
    new, old = one_per_day_first(summary), one_per_day_first(stored)
    return new.exceptAll(old).union(old.exceptAll(new)).agg(F.min("date")).first()[0]


def refresh(spark: SparkSession, root: str, bars: DataFrame, posts: DataFrame, comments: DataFrame, forums: DataFrame, instruments: DataFrame) -> DataFrame:
    """Take in newly landed rows and return the merged table, which then equals one
    built from all rows at once. The first refresh builds everything; rows may come again in any later one.

    Under ``root``, the table ``refreshes`` gets a row for each refresh: how many posts were
    labelled, and how many merged rows written from which date on.
    """
    path = {name: workspace.join(root, name) for name in ("bars", "posts", "comments", "labels", "daily_summary", "indicator_bars", "merged", "refreshes")}
    MN.upsert_bars(path["bars"], bars)
    upsert_candidates(path["posts"], posts, forums, instruments)
    upsert_comments(path["comments"], comments)

    selected = newest_posts(read_stored(spark, path["posts"], POSTS)).checkpoint()
    labels, fresh = current_labels(selected, read_stored(spark, path["comments"], COMMENTS), stored_rows(spark, path["labels"], LABELS))
    labels = labels.checkpoint()
    dated = selected.join(labels, "post_id").withColumn("date", F.to_date("timestamp"))
    summary = S.daily_summary(dated).checkpoint()

    clean, indicators, merged = MN.stored_bars(spark, path["bars"]), read_stored(spark, path["indicator_bars"], MN.INDICATOR_BARS), read_stored(spark, path["merged"], MERGED)
    changed = MN.changed_from(clean, indicators).checkpoint()
    recomputed = MN.recomputed_indicators(clean, changed).checkpoint()
    absent = clean.join(merged, ["ticker", "date"], "left_anti").groupBy("ticker").agg(F.min("date").alias("from_date"))
    rewritten = changed.union(absent)
    if day := first_changed_day(summary, stored_rows(spark, path["daily_summary"], SUMMARY)):
        rewritten = rewritten.union(clean.where(F.col("date") >= day).groupBy("ticker").agg(F.min("date")))
    rewritten = rewritten.groupBy("ticker").agg(F.min("from_date").alias("from_date")).checkpoint()

    same = indicators.drop("_part").join(changed, "ticker", "left").where("from_date is null or date < from_date").drop("from_date")
    rows = same.unionByName(recomputed).join(rewritten.select("ticker"), "ticker", "left_semi")
    rows = C.merge_market_sentiment(rows, summary).join(rewritten, "ticker").where("date >= from_date").drop("from_date").checkpoint()
    MN.replace_from(path["merged"], MERGED, rows, rewritten)
    MN.replace_from(path["indicator_bars"], MN.INDICATOR_BARS, recomputed, changed)
    summary.write.mode("overwrite").parquet(path["daily_summary"])
    labels.write.mode("overwrite").parquet(path["labels"])
    written = rows.agg(F.lit(fresh.count()).alias("posts_labelled"), F.count("*").alias("rows_written"), F.min("date").alias("from_date"))
    written.write.mode("append").parquet(path["refreshes"])
    return merged_table(spark, root)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_stored(spark, path, schema).select(schema.names)


def merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged table as the last refresh under ``root`` left it."""
    return read_stored(spark, workspace.join(root, "merged"), MERGED).select(C.MERGED_COLUMNS)
