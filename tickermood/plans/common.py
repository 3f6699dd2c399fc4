"""Shared table builders: each returns a lazy DataFrame over the landed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickermood.operators import bars as B
from tickermood.operators import indicators as I
from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.operators.asof import asof_join_daily, one_per_day_first
from tickermood.sources.tables import read_table

AS_OF = _dt.date(2026, 12, 1)
LOOKBACK_DAYS = 5840
POSTS_PER_COMMUNITY = 3000
COMMENT_CAP = 100

MERGED_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume", "dividends", "stock_splits",
    "sma_14", "ema_14", "rsi_14", "macd", "macd_signal", "macd_diff", "bb_upper", "bb_lower",
    "momentum_10", "obv", "community", "count_negative", "count_positive", "count_total",
    "positive_ratio", "activity_count",
]
INDICATOR_BAR_COLUMNS = B.CLEAN_COLUMNS + I.INDICATOR_COLUMNS


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and return
    the written table read back (which also cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_bars(spark: SparkSession, tables_dir: str, values=B.BAR_VALUES) -> DataFrame:
    return B.land_bars(read_table(spark, tables_dir, "price_bars"), values)


def indicator_bars(bars: DataFrame) -> DataFrame:
    return I.with_indicators(bars).select(*INDICATOR_BAR_COLUMNS)


def current_posts(spark: SparkSession, tables_dir: str, columns=P.POST_COLUMNS) -> DataFrame:
    return P.latest_posts(read_table(spark, tables_dir, "forum_posts"), columns)


# What a comment roll-up needs of each comment.
ROLLUP_COLUMNS = ["comment_id", "post_id", "parent_id", "position", "body"]


def current_comments(spark: SparkSession, tables_dir: str, columns=P.COMMENT_COLUMNS) -> DataFrame:
    return P.latest_comments(read_table(spark, tables_dir, "forum_comments"), columns)


def rollup(spark: SparkSession, tables_dir: str, cap: int = COMMENT_CAP, with_counts: bool = True,
           posts: DataFrame | None = None) -> DataFrame:
    """Comment roll-up per post, for every post or only for ``posts`` (a table with
    ``post_id``), which keeps the per-post work proportional to the selection.
    With counts, the current top-level comments are checkpointed: the capped list
    and the per-post count both read them, and the dedup of the largest table
    should run once."""
    top = P.top_level(current_comments(spark, tables_dir, ROLLUP_COLUMNS))
    if posts is not None:
        top = top.join(posts.select("post_id"), "post_id", "left_semi")
    if with_counts:
        top = top.checkpoint()
    return P.comment_rollup(top, cap=cap, with_counts=with_counts)


def raw_posts(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.date = AS_OF,
    days: int = LOOKBACK_DAYS,
    limit: int = POSTS_PER_COMMUNITY,
) -> DataFrame:
    """The raw posts the sentiment job reads: current posts of the known
    communities (forum spelling) in the look-back window that name an
    instrument, the newest ``limit`` per community, with comments rolled up."""
    keep = ["post_id", "community", "title", "body", "score", "num_comments", "created_utc", "url"]
    posts = P.latest_posts(read_table(spark, tables_dir, "forum_posts"), keep)
    posts = P.lookback_filter(posts, as_of, days)
    posts = P.canonical_community(posts, read_table(spark, tables_dir, "forums"))
    aliases = P.instrument_aliases(read_table(spark, tables_dir, "instruments"))
    # Written before the selection, which reads them twice, and after it, as both
    # the comment roll-up and the output read the selected posts.
    posts = P.match_keywords(posts, aliases).checkpoint()
    posts = P.newest_per_group(posts, "community", limit).drop("rank").checkpoint()
    rolled = rollup(spark, tables_dir, with_counts=False, posts=posts)
    return P.post_records(posts, rolled).select(*P.RAW_POST_COLUMNS)


def labelled_posts(cleaned: DataFrame) -> DataFrame:
    return S.lexicon_labels(cleaned)


def sentiment_summary(raw: DataFrame) -> DataFrame:
    return S.daily_summary(labelled_posts(S.clean_posts(raw)))


def merge_market_sentiment(indicators: DataFrame, summary: DataFrame) -> DataFrame:
    """Indicator bars as-of joined to one summary row per date, then forward
    filled per ticker in date order."""
    daily = one_per_day_first(summary)
    joined = asof_join_daily(indicators, daily, matched_date=None)
    fill = [c for c in MERGED_COLUMNS if c not in ("ticker", "date")]
    return B.forward_fill(joined, fill).select(*MERGED_COLUMNS)


def merged_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_market_sentiment(
        indicator_bars(clean_bars(spark, tables_dir)),
        sentiment_summary(raw_posts(spark, tables_dir)),
    )


def count_per_ticker(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("ticker").agg(F.count(F.lit(1)).alias(name))
