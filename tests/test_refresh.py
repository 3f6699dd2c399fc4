"""The merged table after several loads, against one built from all rows at once."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tickermood.plans import common as C
from tickermood.plans import refresh as RF
from tickermood.plans.stored import read_stored
from tickermood.sources.tables import read_table

TABLES = ["price_bars", "forum_posts", "forum_comments"]


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _refresh(spark, folder, root, **only):
    """Refresh with the rows of ``folder`` that fit the condition given for their table, or none."""
    rows = [read_table(spark, folder, name).where(only.get(name, "false")) for name in TABLES]
    return RF.refresh(spark, root, *rows, read_table(spark, folder, "forums"), read_table(spark, folder, "instruments"))


def _last(spark, root):
    return [tuple(r) for r in spark.read.parquet(f"{root}/refreshes").collect()]


def test_equal_to_a_full_build_after_halves_repeats_and_a_stop(spark, odd, root, monkeypatch):
    monkeypatch.setattr(C, "POSTS_PER_COMMUNITY", 5)  # new posts push out older ones
    middle = {name: read_table(spark, odd, name).select(F.expr("percentile_disc(0.5) within group (order by unix_micros(fetched_at))")).first()[0] for name in TABLES}
    _refresh(spark, odd, root, **{name: f"unix_micros(fetched_at) < {at}" for name, at in middle.items()})
    late = {name: f"unix_micros(fetched_at) >= {at}" for name, at in middle.items()}
    write = RF.MN.replace_from

    def stop(path, *rest):
        if path.endswith("indicator_bars"):
            raise KeyboardInterrupt
        write(path, *rest)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RF.MN, "replace_from", stop)
        _refresh(spark, odd, root, **late)
    merged = _refresh(spark, odd, root, **late).checkpoint()
    want = RF.C.merge_market_sentiment(C.indicator_bars(C.clean_bars(spark, odd)), C.sentiment_summary(C.raw_posts(spark, odd, limit=5)))
    assert _same(merged, want)
    assert _same(_refresh(spark, odd, root, **late), want)
    assert (0, 0, None) in _last(spark, root)  # the repeat labelled and wrote nothing


def test_only_what_follows_from_a_change_is_redone(spark, odd, root):
    _refresh(spark, odd, root, **dict.fromkeys(TABLES, "true"))
    before = read_stored(spark, f"{root}/merged", RF.MERGED).checkpoint()
    bars = read_table(spark, odd, "price_bars")
    ticker, n = before.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").first()
    day = before.where(F.col("ticker") == ticker).orderBy(F.desc("date")).limit(4).agg(F.min("date")).first()[0]
    # The fourth bar from the end of one ticker is restated.
    restated = C.B.with_utc_date(bars).where((F.col("ticker") == ticker) & (F.col("date") == day)).drop("date").limit(1)
    restated = restated.withColumns({"close": F.lit(123.0), "fetched_at": F.lit(dt.datetime(2030, 1, 1))})
    none = [read_table(spark, odd, name).limit(0) for name in TABLES[1:]]
    known = [read_table(spark, odd, name) for name in ("forums", "instruments")]
    after = RF.refresh(spark, root, restated, *none, *known)
    assert (0, 4, day) in _last(spark, root)
    assert {(r["ticker"], r["date"] >= day) for r in after.exceptAll(before.drop("_part")).collect()} == {(ticker, True)}
    # A late comment on one post relabels this post alone.
    post = read_stored(spark, f"{root}/labels", RF.LABELS).first()["post_id"]
    comment = spark.createDataFrame([(10**9, post, None, 10**6, "crash " * 9, dt.datetime(2030, 1, 1))], "comment_id long, post_id long, parent_id long, position long, body string, fetched_at timestamp")
    RF.refresh(spark, root, bars.limit(0), none[0], comment, *known)
    assert sum(r[0] == 1 for r in _last(spark, root)) == 1
