"""Forum-side jobs and queries: post landing, cleaning, labels, daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickermood import workspace
from tickermood.functions import text as X
from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.operators.scoring import model_scores
from tickermood.plans import common as C
from tickermood.sources.tables import read_table


def dedup_forum_comments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per comment (latest fetch), written as the comments table."""
    out_dir = out_dir or workspace.table_dir(spark, "dedup_forum_comments", tables_dir)
    return C.write_table(C.current_comments(spark, tables_dir), workspace.join(out_dir, "comments"))


def comment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rollup(spark, tables_dir)


def post_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current post with its eight kept fields and rolled-up comments."""
    keep = ["post_id", "community", "title", "body", "score", "num_comments", "created_utc", "url"]
    return P.post_records(C.current_posts(spark, tables_dir, keep), C.rollup(spark, tables_dir, with_counts=False))


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = C.current_posts(spark, tables_dir, ["post_id", "created_utc"])
    return P.lookback_filter(posts, C.AS_OF, C.LOOKBACK_DAYS).select("post_id", "created_utc")


def newest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = C.current_posts(spark, tables_dir, ["post_id", "community", "created_utc"])
    return P.newest_per_group(posts, "community", C.POSTS_PER_COMMUNITY).select(
        "community", "post_id", "created_utc", "rank"
    )


def post_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts of the known communities (any case) that name a keyword
    (any instrument alias) as a whole word of title or body."""
    posts = C.current_posts(spark, tables_dir, ["post_id", "community", "title", "body"])
    forums = read_table(spark, tables_dir, "forums").select(F.lower("community").alias("_lc"))
    posts = posts.withColumn("_lc", F.lower("community")).join(forums, "_lc", "left_semi")
    keywords = P.instrument_aliases(read_table(spark, tables_dir, "instruments")).select("word")
    return P.match_keywords(posts, keywords).select("post_id", "community")


def land_forum_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the raw posts table the sentiment job reads."""
    out_dir = out_dir or workspace.table_dir(spark, "land_forum_posts", tables_dir)
    return C.write_table(C.raw_posts(spark, tables_dir), workspace.join(out_dir, "raw_posts"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = C.current_posts(spark, tables_dir, ["post_id", "title", "body"])
    return posts.select(
        "post_id",
        X.normalize_text(F.col("title")).alias("norm_title"),
        X.normalize_text(F.col("body")).alias("norm_body"),
    )


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = C.current_posts(spark, tables_dir, ["post_id", "body"])
    return posts.select("post_id", X.clean_text(F.col("body")).alias("clean_body"))


def clean_forum_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      raw: DataFrame | None = None) -> DataFrame:
    """Cleaned posts (raw columns kept), written as the cleaned posts table. Pass
    ``raw`` posts where they are already landed."""
    out_dir = out_dir or workspace.table_dir(spark, "clean_forum_posts", tables_dir)
    raw = C.raw_posts(spark, tables_dir) if raw is None else raw
    return C.write_table(S.clean_posts(raw), workspace.join(out_dir, "cleaned_posts"))


def lexicon_sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.labelled_posts(S.clean_posts(C.raw_posts(spark, tables_dir)))


def sentiment_label_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = S.clean_posts(C.raw_posts(spark, tables_dir))
    return S.probability_labels(C.labelled_posts(cleaned), cleaned)


def daily_sentiment_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        cleaned: DataFrame | None = None) -> DataFrame:
    """Cleans raw posts, labels them, counts labels per day and community.
    Writes the cleaned posts, the labelled posts and the daily summary. Pass
    ``cleaned`` posts where they are already written."""
    out_dir = out_dir or workspace.table_dir(spark, "daily_sentiment_job", tables_dir)
    cleaned = clean_forum_posts(spark, tables_dir, out_dir) if cleaned is None else cleaned
    labelled = C.write_table(C.labelled_posts(cleaned), workspace.join(out_dir, "labelled_posts"))
    return C.write_table(S.daily_summary(labelled), workspace.join(out_dir, "daily_summary"))


def ticker_mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and day: raw posts naming it, split by label."""
    raw = C.raw_posts(spark, tables_dir)
    labelled = C.labelled_posts(S.clean_posts(raw))
    aliases = P.instrument_aliases(read_table(spark, tables_dir, "instruments"))
    return S.mention_counts(P.mentions(raw, aliases), labelled).select(
        "ticker", "date", "mentions", "count_positive", "count_negative"
    )


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the landed tables, stating what a query returns; tests compare
# each query with its SQL.

_CURRENT_POSTS_CTE = """
WITH posts AS (
  SELECT * FROM forum_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
"""

LOOKBACK_FILTER_SQL = _CURRENT_POSTS_CTE + """
SELECT post_id, created_utc FROM posts
WHERE created_utc >= epoch(TIMESTAMP '2010-12-03 00:00:00')
"""

NEWEST_POSTS_SQL = _CURRENT_POSTS_CTE + """
SELECT community, post_id, created_utc, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY community ORDER BY created_utc DESC, post_id DESC) AS rank
      FROM posts) t
WHERE rank <= 3000
"""

DEDUP_FORUM_COMMENTS_SQL = """
SELECT comment_id, post_id, parent_id, position, author, body, score, created_utc, fetched_at
FROM forum_comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
"""

COMMENT_ROLLUP_SQL = """
WITH c AS (
  SELECT * FROM forum_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
top AS (
  SELECT post_id, position, comment_id, coalesce(body, '') AS body,
         row_number() OVER (PARTITION BY post_id ORDER BY position, comment_id) AS rn,
         count(*) OVER (PARTITION BY post_id) AS n_top
  FROM c WHERE parent_id IS NULL)
SELECT post_id, string_agg(body, ' ||| ' ORDER BY position, comment_id) AS comments,
       CAST(count(*) AS INTEGER) AS n_joined, CAST(max(n_top) AS BIGINT) AS n_top_level
FROM top WHERE rn <= 100
GROUP BY post_id
"""


def model_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw post's cleaned comments scored by the model in ``scorer_pieces`` and
    ``scorer_units``: first 512 tokens, softmax, top class and the two-label rule."""
    cleaned = S.clean_posts(C.raw_posts(spark, tables_dir), [("comments", "cleaned_comments")])
    return model_scores(cleaned, read_table(spark, tables_dir, "scorer_pieces"), read_table(spark, tables_dir, "scorer_units"))


def ticker_sentiment_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar of the merged table with the latest daily mention sentiment of its
    own instrument (as of the bar's date), beside the community-wide ratio the
    merged table carries. Tickers never mentioned so far get NULLs."""
    from tickermood.operators.asof import asof_join_by_key

    raw = C.raw_posts(spark, tables_dir)
    labelled = C.labelled_posts(S.clean_posts(raw))
    aliases = P.instrument_aliases(read_table(spark, tables_dir, "instruments"))
    counts = S.mention_counts(P.mentions(raw, aliases), labelled).select(
        "ticker", "date",
        F.col("mentions").alias("ticker_mentions"),
        F.col("count_positive").alias("ticker_count_positive"),
        F.col("count_negative").alias("ticker_count_negative"),
        (F.col("count_positive") / F.greatest(F.col("mentions"), F.lit(1))).cast("double").alias("ticker_positive_ratio"),
    )
    merged = C.merged_table(spark, tables_dir).select("ticker", "date", "close", "positive_ratio")
    out = asof_join_by_key(merged, counts, "ticker", matched_date="ticker_mention_date")
    return out.select(
        "ticker", "date", "close", "positive_ratio", "ticker_mention_date", "ticker_mentions",
        "ticker_count_positive", "ticker_count_negative", "ticker_positive_ratio",
    )
