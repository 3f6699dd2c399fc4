"""Forum posts and comments: current rows, comment roll-ups, search and top-k.

Every landed row is one fetch, so the first step is always "latest fetch per
id", a keyed aggregate with partial aggregation. Per-post and per-community work
is bounded before it is shuffled: comment roll-ups keep at most ``cap`` comments
per post, and the newest posts of a community are ranked only from the day on which
it has enough, so neither a megathread nor a busy community lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickermood.functions.dates import epoch_seconds_to_ntz, midnight_epoch_seconds
from tickermood.functions.text import lower_words

POST_COLUMNS = [
    "post_id", "community", "author", "title", "body", "score", "num_comments",
    "created_utc", "url", "flair", "fetched_at",
]
COMMENT_COLUMNS = [
    "comment_id", "post_id", "parent_id", "position", "author", "body", "score",
    "created_utc", "fetched_at",
]
RAW_POST_COLUMNS = [
    "post_id", "community", "title", "body", "score", "num_comments", "timestamp", "url", "comments",
]
SEPARATOR = " ||| "


def latest_by_key(df: DataFrame, key: str, columns: list[str], order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (ties are copies),
    carrying ``columns``."""
    values = [c for c in columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_row"))
        .select(key, "_row.*")
    )


def latest_posts(posts: DataFrame, columns=POST_COLUMNS) -> DataFrame:
    """Current row per post. Pass only the ``columns`` a query needs: fields inside
    the aggregate's struct are not pruned, and post text is the bulk of a row."""
    return latest_by_key(posts, "post_id", list(columns))


def latest_comments(comments: DataFrame, columns=COMMENT_COLUMNS) -> DataFrame:
    return latest_by_key(comments, "comment_id", list(columns))


def top_level(comments: DataFrame, *more: str) -> DataFrame:
    """Top-level comments (no parent) with the columns a roll-up needs, and ``more``."""
    return comments.where(F.col("parent_id").isNull()).select("post_id", "position", "comment_id", "body", "parent_id", *more)


def comment_rollup(comments: DataFrame, cap: int = 100, separator: str = SEPARATOR,
                   with_counts: bool = True, by: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Per post (or other group ``by``): its first ``cap`` top-level comments by (position, comment_id)
    joined with ``separator``; NULL bodies count as ''. ``comments`` must already
    hold one row per comment and group. Returns the group, comments, n_joined and, with
    ``with_counts``, n_top_level (the count before the cap)."""
    top = comments.where(F.col("parent_id").isNull()).select(*by, "position", "comment_id", "body")
    w = Window.partitionBy(*by).orderBy("position", "comment_id")
    # row_number <= cap plans as a partial WindowGroupLimit before the shuffle.
    firsts = top.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
    joined = firsts.groupBy(*by).agg(
        F.array_sort(
            F.collect_list(F.struct("position", "comment_id", F.coalesce(F.col("body"), F.lit("")).alias("body")))
        ).alias("_items")
    )
    out = joined.select(
        *by,
        F.array_join(F.transform("_items", lambda s: s["body"]), separator).alias("comments"),
        F.size("_items").alias("n_joined"),
    )
    if not with_counts:
        return out
    counts = top.groupBy(*by).agg(F.count(F.lit(1)).alias("n_top_level"))
    return out.join(counts, [*by])


def post_records(posts_latest: DataFrame, rollup: DataFrame) -> DataFrame:
    """The eight fields a raw post keeps plus its id: epoch seconds become a UTC
    wall-clock timestamp and comments the roll-up ('' when there is none)."""
    return posts_latest.join(rollup.select("post_id", "comments"), "post_id", "left").select(
        "post_id", "community", "title", "body", "score", "num_comments",
        epoch_seconds_to_ntz(F.col("created_utc")).alias("timestamp"),
        "url",
        F.coalesce(F.col("comments"), F.lit("")).alias("comments"),
    )


def lookback_filter(posts: DataFrame, as_of, days: int = 5840, seconds_col: str = "created_utc") -> DataFrame:
    """Rows created at or after midnight UTC of ``as_of - days`` (no upper bound).
    The bound is a literal on the epoch column, so it reaches the file scan."""
    import datetime as _dt

    start = as_of - _dt.timedelta(days=days)
    return posts.where(F.col(seconds_col) >= F.lit(midnight_epoch_seconds(start)))


def newest_per_group(df: DataFrame, group: str, n: int, seconds: str = "created_utc", key: str = "post_id",
                     rank_col: str = "rank") -> DataFrame:
    """The ``n`` newest rows per group, ties by descending ``key``, with their
    1-based rank. Rows without a time are the oldest, and a null group is a group.

    Rows are first counted per group and day. Only rows from the day on which a
    group reaches ``n`` are ranked, so a group's older rows are never sorted or
    shuffled, however many it has. ``df`` is read twice.
    """
    day = F.coalesce(F.floor(F.col(seconds) / 86400), F.lit(-(1 << 62)))
    newer_days = Window.partitionBy("_group").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(F.col(group).alias("_group"), day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    days = days.withColumn("_newer", F.coalesce(F.sum("_n").over(newer_days), F.lit(0))).where(F.col("_newer") < n)
    since = days.groupBy("_group").agg(F.min("_day").alias("_since"))
    recent = df.join(since, F.col(group).eqNullSafe(F.col("_group"))).where(day >= F.col("_since")).drop("_group", "_since")
    newest = Window.partitionBy(group).orderBy(F.desc(seconds), F.desc(key))
    return recent.withColumn(rank_col, F.row_number().over(newest)).where(F.col(rank_col) <= n)


def instrument_aliases(instruments: DataFrame) -> DataFrame:
    """(ticker, word): each instrument's aliases lower-cased, empty ones dropped."""
    return (
        instruments.select("ticker", F.explode("aliases").alias("alias"))
        .where(F.col("alias").isNotNull() & (F.length("alias") > 0))
        .select("ticker", F.lower("alias").alias("word"))
        .distinct()
    )


def post_words(posts: DataFrame) -> DataFrame:
    """(post_id, word): distinct lower-cased words of title and body. NULL text
    has no words."""
    text = F.concat_ws(" ", F.col("title"), F.col("body"))
    return posts.select("post_id", F.explode(lower_words(text)).alias("word"))


def mentions(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """(post_id, ticker) for every instrument a post names by one of its aliases,
    compared as whole words ignoring case. An equi-join on the word, so keywords
    are literal text and the alias table is a small build side."""
    return post_words(posts).join(aliases, "word").select("post_id", "ticker").distinct()


def match_keywords(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Posts with at least one word equal to a keyword (a one-column ``word``
    table, lower-cased)."""
    hits = post_words(posts).join(keywords.select("word").distinct(), "word", "left_semi").select("post_id").distinct()
    return posts.join(hits, "post_id", "left_semi")


def canonical_community(posts: DataFrame, forums: DataFrame, col: str = "community") -> DataFrame:
    """Keep posts whose community equals a forum's ignoring case, spelled as the forum."""
    names = forums.select(F.lower("community").alias("_lc"), F.col("community").alias("_canon"))
    return (
        posts.withColumn("_lc", F.lower(col))
        .join(names, "_lc")
        .withColumn(col, F.col("_canon"))
        .drop("_lc", "_canon")
    )
