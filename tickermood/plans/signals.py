"""What prices did after posts naming an instrument, as one could have traded on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickermood import workspace
from tickermood.functions.dates import MICROS_PER_DAY
from tickermood.functions.text import clean_text
from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.operators.asof import asof_join_times
from tickermood.plans import common as C
from tickermood.sources.tables import read_table

#: Bars after the entry whose returns are reported.
HOLD = (1, 5)


def known_closes(bars: DataFrame) -> DataFrame:
    """Closes above 0 by ticker, with the moments (epoch microseconds) at which each and the one
    before it are known, a day after their bars, and the returns from it to later ones."""
    current = bars.groupBy("ticker", "bar_time").agg(F.max_by("close", "fetched_at").alias("entry_close"))
    valid = current.where((F.col("entry_close") > 0) & (F.col("entry_close") < float("inf")))
    # One series is bounded by the calendar.
    series = Window.partitionBy("ticker").orderBy("bar_time")
    return valid.select(
        "ticker", "entry_close",
        (F.unix_micros("bar_time") + MICROS_PER_DAY).alias("known"),
        (F.unix_micros(F.lag("bar_time").over(series)) + MICROS_PER_DAY).alias("known_before"),
        *[(F.lead("entry_close", n).over(series) / F.col("entry_close") - 1).alias(f"return_{n}") for n in HOLD],
    )


def entries(named: DataFrame, closes: DataFrame) -> DataFrame:
    """Each ``(post_id, ticker, created_utc)`` with the first close known at or after the post;
    none if there isn't one, or if no close was known before.

    The time between two closes is cut at midnights, so posts find theirs by ticker and day, and
    an instrument that many posts name is spread over its days.
    """
    day = lambda micros: F.floor(F.col(micros) / MICROS_PER_DAY)
    spans = closes.where(F.col("known_before").isNotNull()).withColumn("_day", F.explode(F.sequence(day("known_before"), day("known"))))
    at = named.withColumn("_at", F.col("created_utc") * 1_000_000).withColumn("_day", day("_at"))
    found = at.join(spans, ["ticker", "_day"]).where((F.col("_at") > F.col("known_before")) & (F.col("_at") <= F.col("known")))
    return found.withColumn("entry_time", F.timestamp_micros("known")).select("post_id", "ticker", "entry_time", "entry_close", *[f"return_{n}" for n in HOLD])


def signal_returns(posts: DataFrame, comments: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per post and instrument that it names, where one could have traded: the entry, the
    sentiment of the comments written until then, and the returns. ``posts`` and ``comments`` hold one row each."""
    named = P.mentions(posts, P.instrument_aliases(instruments)).join(posts.select("post_id", "created_utc"), "post_id")
    # Read for the comments to take and again for the result.
    traded = entries(named, known_closes(bars)).checkpoint()
    moments = traded.select("post_id", "entry_time").distinct()
    in_time = P.top_level(comments, "created_utc").join(moments, "post_id").where(
        F.col("created_utc") * 1_000_000 <= F.unix_micros("entry_time"))
    said = P.comment_rollup(in_time, cap=C.COMMENT_CAP, with_counts=False, by=("post_id", "entry_time"))
    labels = said.select("post_id", "entry_time", S.lexicon_sentiment(clean_text(F.col("comments"))).alias("sentiment"))
    # A post without comments so far is blank, which counts as negative.
    return traded.join(labels, ["post_id", "entry_time"], "left").select(
        "post_id", "ticker", "entry_time", "entry_close", F.coalesce("sentiment", F.lit("Negative")).alias("sentiment"), *[f"return_{n}" for n in HOLD])


def sentiment_signal_returns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Returns after positive and negative posts; their means and counts per instrument and sentiment
    are written beside them, as ``summary``."""
    out_dir = out_dir or workspace.table_dir(spark, "sentiment_signal_returns", tables_dir)
    posts = C.current_posts(spark, tables_dir, ["post_id", "title", "body", "created_utc"])
    comments = C.current_comments(spark, tables_dir, [*C.ROLLUP_COLUMNS, "created_utc"])
    found = signal_returns(posts, comments, read_table(spark, tables_dir, "instruments"), read_table(spark, tables_dir, "price_bars"))
    found = C.write_table(found, workspace.join(out_dir, "signals"))
    means = [f(F.col(f"return_{n}")).alias(f"{name}_{n}") for n in HOLD for name, f in (("mean_return", F.avg), ("n_return", F.count))]
    C.write_table(found.groupBy("ticker", "sentiment").agg(F.count("*").alias("n_posts"), *means), workspace.join(out_dir, "summary"))
    return found


def last_close_at_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post and instrument that it names, with the latest close known when it was written."""
    posts = C.current_posts(spark, tables_dir, ["post_id", "title", "body", "created_utc"]).checkpoint()
    named = P.mentions(posts, P.instrument_aliases(read_table(spark, tables_dir, "instruments")))
    named = named.join(posts.select("post_id", F.timestamp_seconds("created_utc").alias("created_at")), "post_id")
    closes = known_closes(read_table(spark, tables_dir, "price_bars"))
    closes = closes.select("ticker", F.timestamp_micros("known").alias("known_at"), F.col("entry_close").alias("last_close"))
    return asof_join_times(named, closes, "ticker", "created_at", "known_at", "close_known_at")
