"""The chain from fetched rows to the merged table for many watchlists at once.

A run is a row of parameters: ``run``, a name; ``tickers``, ``keywords`` and ``communities``,
arrays; ``start`` and ``end``, dates of which the end is left out; and ``post_limit``, the newest posts taken
from each community. All runs share each scan, and a post that serves several is labelled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickermood import workspace
from tickermood.operators import bars as B
from tickermood.operators import indicators as I
from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.operators.asof import asof_join_by_key
from tickermood.plans import common as C
from tickermood.sources.tables import read_table

SENTIMENT = ["count_negative", "count_positive", "count_total", "positive_ratio", "activity_count"]


def select_posts(posts: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run, post_id, created_utc)`` of the posts that each run takes: from its communities in any case,
    created from its start on, naming one of its keywords; the newest of each community."""
    places = runs.select("run", (F.unix_date("start") * 86400).alias("since"), "post_limit", F.explode(F.array_distinct(F.transform("communities", lambda c: F.lower(c)))).alias("place"))
    words = runs.select("run", F.explode("keywords").alias("word")).select("run", F.lower("word").alias("word")).where("word <> ''").distinct()
    posts = posts.withColumn("place", F.lower("community"))
    known = posts.join(places.groupBy("place").agg(F.min("since").alias("earliest")), "place").where("created_utc >= earliest")
    named = P.post_words(known).join(words, "word").select("post_id", "run").distinct()
    taken = known.select("post_id", "place", "created_utc").join(named, "post_id").join(places, ["run", "place"]).where("created_utc >= since")
    taken = taken.withColumn("feed", F.struct("run", "place")).checkpoint()
    most = runs.agg(F.max("post_limit")).first()[0] or 0
    return P.newest_per_group(taken, "feed", most).where("rank <= post_limit").select("run", "post_id", "created_utc")


def daily_sentiment(selected: DataFrame, comments: DataFrame) -> DataFrame:
    """Label counts per run and day, all of the run's communities together."""
    posts = selected.select("post_id", "created_utc").distinct()
    rolled = P.comment_rollup(P.top_level(comments).join(posts, "post_id", "left_semi"), C.COMMENT_CAP, with_counts=False)
    texts = posts.join(rolled, "post_id", "left").withColumns({"timestamp": F.timestamp_seconds("created_utc"), "community": F.lit(None).cast("string")})
    labels = C.labelled_posts(S.clean_posts(texts, [("comments", "cleaned_comments")])).select("post_id", "sentiment")
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int"))
    counts = selected.join(labels, "post_id").groupBy("run", day.alias("date")).agg(
        F.count_if(F.col("sentiment") == "Negative").alias("count_negative"), F.count_if(F.col("sentiment") == "Positive").alias("count_positive"))
    return S.summarize_counts(counts).select("run", "date", *SENTIMENT)


def merge_runs(bars: DataFrame, posts: DataFrame, comments: DataFrame, runs: DataFrame) -> DataFrame:
    """The merged table of every run, from clean bars and current posts and comments.

    Indicators start afresh at the first bar within a run's dates, and a bar sees only the
    sentiment of its own run. A ticker may be in several runs.
    """
    runs = runs.checkpoint()
    listed = runs.select("run", "start", "end", F.explode(F.array_distinct("tickers")).alias("ticker"))
    bars = bars.join(listed, "ticker").where("date >= start and date < end").drop("start", "end")
    series = ["run", "ticker"]
    sentiment = daily_sentiment(select_posts(posts, runs).checkpoint(), comments).checkpoint()
    merged = asof_join_by_key(I.with_indicators(bars, by=series), sentiment, "run").drop("matched_date")
    columns = B.BAR_VALUES + I.INDICATOR_COLUMNS + SENTIMENT
    return B.forward_fill(merged, columns, by=series).select(*series, "date", *columns)


def sector_runs(instruments: DataFrame, forums: DataFrame, start: dt.date = dt.date(2020, 1, 1), end: dt.date = C.AS_OF, post_limit: int = 1000, language: str = "en") -> DataFrame:
    """A run for each sector, and one for instruments without any, over the forums of one language."""
    names = [r["community"] for r in forums.where(F.col("language") == language).select("community").collect()]
    return instruments.groupBy("sector").agg(F.collect_set("ticker").alias("tickers"), F.flatten(F.collect_list("aliases")).alias("keywords")).select(
        F.to_json(F.struct("sector")).alias("run"), "tickers", "keywords", F.array(*map(F.lit, names)).cast("array<string>").alias("communities"),
        F.lit(start).alias("start"), F.lit(end).alias("end"), F.lit(post_limit).alias("post_limit"))


def sector_watchlist_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged table of every sector's own run, written in place of the previous one."""
    out_dir = out_dir or workspace.table_dir(spark, "sector_watchlist_merge", tables_dir)
    instruments = read_table(spark, tables_dir, "instruments")
    posts = C.current_posts(spark, tables_dir, ["post_id", "community", "title", "body", "created_utc"])
    merged = merge_runs(C.clean_bars(spark, tables_dir), posts, C.current_comments(spark, tables_dir, C.ROLLUP_COLUMNS), sector_runs(instruments, read_table(spark, tables_dir, "forums")))
    merged = merged.withColumn("sector", F.get_json_object("run", "$.sector")).drop("run")
    return C.write_table(merged.select("sector", *[c for c in merged.columns if c != "sector"]), workspace.join(out_dir, "merged"))
