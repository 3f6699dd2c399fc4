"""Stored tables after batches in any order, repeats and stops, against the same work done at once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickermood.operators import sentiment as S
from tickermood.plans import common as C
from tickermood.plans import maintenance as MN
from tickermood.plans import market
from tickermood.plans.stored import read_stored
from tickermood.sources.tables import read_table


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_upsert_bars_equals_landing_in_any_order(spark, odd):
    raw = read_table(spark, odd, "price_bars").withColumn("_b", F.pmod(F.xxhash64("fetched_at"), F.lit(3)))
    path = _root()
    for b in (2, 2, 0, 2, 1):
        MN.upsert_bars(path, raw.where(f"_b = {b}"))
    assert _same(MN.stored_bars(spark, path), C.clean_bars(spark, odd))


def test_upsert_posts_latest_fetch_wins(spark, odd):
    raw, path = read_table(spark, odd, "forum_posts"), _root()
    MN.upsert_posts(path, raw.where(F.col("fetched_at") >= F.lit("2020-01-01")))
    MN.upsert_posts(path, raw.where(F.col("fetched_at") < F.lit("2020-01-01")))
    assert _same(MN.stored_posts(spark, path), C.current_posts(spark, odd))


def test_merge_rewrites_only_the_years_it_touches(spark, odd):
    raw, path = read_table(spark, odd, "price_bars"), _root()
    MN.upsert_bars(path, raw)
    before = _files(path)
    year = MN.stored_bars(spark, path).select(F.max(F.year("date"))).first()[0]
    late = raw.where(F.year("bar_time") == year)
    MN.upsert_bars(path, late.withColumns({"close": F.lit(7.0), "fetched_at": F.col("fetched_at") + F.expr("interval 9 years")}))
    rewritten = {f.split("_part=")[1].split("/")[0] for f in before - _files(path)}
    assert rewritten and rewritten <= {str(year), str(year - 1)}
    assert MN.stored_bars(spark, path).count() == C.clean_bars(spark, odd).count()
    assert MN.stored_bars(spark, path).where("close = 7.0").count() > 0


def test_refreshed_indicators_equal_a_full_recompute(spark, odd):
    raw, root = read_table(spark, odd, "price_bars"), _root()
    bars, indicators = f"{root}/bars", f"{root}/indicators"
    cut = raw.select(F.expr("percentile_disc(0.5) within group (order by unix_micros(fetched_at))")).first()[0]
    MN.upsert_bars(bars, raw.where(F.unix_micros("fetched_at") < cut))
    MN.refresh_indicators(spark, bars, indicators)
    MN.upsert_bars(bars, raw.where(F.unix_micros("fetched_at") >= cut))
    changed = MN.changed_from(MN.stored_bars(spark, bars), read_stored(spark, indicators, MN.INDICATOR_BARS)).checkpoint()
    full = C.indicator_bars(C.clean_bars(spark, odd))
    assert 0 < MN.recomputed_indicators(MN.stored_bars(spark, bars), changed).count() < full.count()
    MN.refresh_indicators(spark, bars, indicators)
    stored = read_stored(spark, indicators, MN.INDICATOR_BARS)
    assert MN.changed_from(MN.stored_bars(spark, bars), stored).count() == 0
    assert _same(stored.drop("_part"), full)


def test_labels_resume_after_a_stop(spark, odd, monkeypatch):
    raw, path = C.raw_posts(spark, odd).checkpoint(), _root()
    MN.label_in_batches(path, raw, batches=5, only=[1, 3])
    done = _files(path)
    write = MN.replace_parts

    def stop(rows, where):
        if rows.select("_part").first()[0] == 2:
            raise KeyboardInterrupt
        write(rows, where)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MN, "replace_parts", stop)
        MN.label_in_batches(path, raw, batches=5)
    got = MN.label_in_batches(path, raw, batches=5)
    assert done <= _files(path)  # finished batches aren't written again
    assert _same(got, C.labelled_posts(S.clean_posts(raw)).select(got.columns)) and got.count() == raw.count()


def test_end_to_end_resumes_at_unfinished_stage(spark, sf001):
    out = _root()
    assert MN.end_to_end_refresh(spark, sf001, out, stop_before="merge_market_sentiment") is None
    landed = _files(f"{out}/clean_bars")
    merged = MN.end_to_end_refresh(spark, sf001, out)
    assert _files(f"{out}/clean_bars") == landed
    want = C.merged_table(spark, sf001).select(*merged.columns)
    assert _same(merged, want)
    written = {name: spark.read.parquet(os.path.join(out, name)) for name in (
        "quarantine", "clean_bars", "raw_posts", "cleaned_posts", "labelled_posts", "daily_summary", "row_counts", "forecast", "model/metrics")}
    assert _same(written["quarantine"], market.bar_quality_report(spark, sf001))
    assert written["labelled_posts"].count() == written["cleaned_posts"].count() == written["raw_posts"].count() > 0
    counts = written["row_counts"].collect()
    assert sum(r["merged_rows"] for r in counts) == merged.count() and all(r["clean_rows"] == r["merged_rows"] for r in counts)
    tickers = [r["ticker"] for r in written["forecast"].collect()]
    assert len(tickers) == len(set(tickers)) > 0 and set(tickers) <= {r["ticker"] for r in counts}
    assert written["model/metrics"].where("scope = 'overall'").count() == 1
    # The run is over, so the next one begins anew.
    assert MN.end_to_end_refresh(spark, sf001, out, stop_before="land_forum_posts") is None
    assert _files(f"{out}/clean_bars") != landed
