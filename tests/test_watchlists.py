"""Runs with their own parameters, against the operators of a single chain."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickermood.operators import posts as P
from tickermood.operators import sentiment as S
from tickermood.operators.asof import asof_join_daily, one_per_day_pooled
from tickermood.plans import common as C
from tickermood.plans import watchlists as WL
from tickermood.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, odd):
    posts = C.current_posts(spark, odd, ["post_id", "community", "title", "body", "score", "num_comments", "created_utc", "url"])
    return [t.checkpoint() for t in (C.clean_bars(spark, odd), posts, C.current_comments(spark, odd, C.ROLLUP_COLUMNS), read_table(spark, odd, "instruments"), read_table(spark, odd, "forums"))]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_run_equals_its_own_chain(spark, tables):
    bars, posts, comments, instruments, forums = tables
    tickers = [r["ticker"] for r in instruments.orderBy("ticker").collect()]
    words = [w for r in instruments.collect() for w in r["aliases"]]
    places = [r["community"] for r in forums.orderBy("community").collect()]
    day = dt.date(2026, 3, 2)
    runs = [("a", tickers[:2], words, places[::2], dt.date(2015, 1, 1), dt.date(2026, 12, 1), 3), ("b", tickers[1:], words[:2], places, day, dt.date(2026, 11, 1), 50), ("none", [], [], [], day, day, 1)]
    frame = spark.createDataFrame(runs, "run string, tickers array<string>, keywords array<string>, communities array<string>, start date, end date, post_limit int")
    merged = WL.merge_runs(bars, posts, comments, frame).checkpoint()
    assert {r["run"] for r in merged.select("run").distinct().collect()} == {"a", "b"}
    for name, mine, keys, feeds, start, end, limit in runs[:2]:
        some = P.canonical_community(posts, forums.where(F.col("community").isin(feeds)))
        some = P.match_keywords(some.where(F.col("created_utc") >= P.midnight_epoch_seconds(start)), spark.createDataFrame([(k.lower(),) for k in keys], "word string"))
        some = P.newest_per_group(some.checkpoint(), "community", limit)
        summary = one_per_day_pooled(C.sentiment_summary(P.post_records(some, P.comment_rollup(comments, with_counts=False))))
        assert summary.count() > 1
        own = C.indicator_bars(bars.where(F.col("ticker").isin(mine) & (F.col("date") >= start) & (F.col("date") < end)))
        want = C.B.forward_fill(asof_join_daily(own, summary, matched_date=None), C.B.BAR_VALUES + C.I.INDICATOR_COLUMNS + WL.SENTIMENT)
        got = merged.where(F.col("run") == name).drop("run")
        assert got.count() > 0 and _same(got, want.select(got.columns))
        assert _same(WL.merge_runs(bars, posts, comments, frame.where(F.col("run") == name)).drop("run"), got)


def test_sectors_cover_every_bar_within_the_dates_once(spark, odd):
    merged = WL.sector_watchlist_merge(spark, odd)
    bars = C.clean_bars(spark, odd, []).where("date >= '2020-01-01' and date < '2026-12-01'").join(read_table(spark, odd, "instruments").select("ticker", "sector"), "ticker")
    assert _same(merged.select("sector", "ticker", "date"), bars.select("sector", "ticker", "date"))
