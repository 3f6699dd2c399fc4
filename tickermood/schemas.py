"""Declared schemas of the landed tables and of the tables the jobs write.

Reads always pass a schema, so a drifting file fails loudly instead of being
re-inferred.
"""

from pyspark.sql import types as T

FORUMS = T.StructType([
    T.StructField("community", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("language", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("exchange_tz", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("listed_on", T.DateType()),
])

PRICE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FORUM_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("community", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("flair", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FORUM_COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCORER_PIECES = T.StructType([
    T.StructField("piece", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])

SCORER_UNITS = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

# Clean bars: one row per ticker and UTC trading date.
CLEAN_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
])

# Raw posts as the sentiment job reads them.
RAW_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("community", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("comments", T.StringType()),
])

LANDED = {
    "forums": FORUMS,
    "instruments": INSTRUMENTS,
    "price_bars": PRICE_BARS,
    "forum_posts": FORUM_POSTS,
    "forum_comments": FORUM_COMMENTS,
    "scorer_pieces": SCORER_PIECES,
    "scorer_units": SCORER_UNITS,
}
