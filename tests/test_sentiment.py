import pytest
from pyspark.sql import functions as F

from tickermood.operators import sentiment as S
from tickermood.operators.asof import asof_join_daily, one_per_day_first, one_per_day_pooled


def test_label_rule_examples(spark):
    rows = [(0.65, 0.05, 0.30, "Positive"), (0.64, 0.35, 0.01, "Negative"), (0.30, 0.40, 0.30, "Positive"),
            (0.10, 0.20, 0.70, "Negative"), (0.45, 0.45, 0.10, "Negative")]
    df = spark.createDataFrame(rows, "n double, p double, g double, want string")
    out = df.select("want", S.label_rule(F.col("n"), F.col("p"), F.col("g"), F.lit(False)).alias("got")).collect()
    assert all(r["got"] == r["want"] for r in out)
    blank = df.select(S.label_rule(F.col("n"), F.col("p"), F.col("g"), F.lit(True)).alias("got")).collect()
    assert {r["got"] for r in blank} == {"Negative"}


def test_softmax_is_stable_for_large_logits(spark):
    df = spark.createDataFrame([(1.0, 5000.0, 2.0)], "a double, b double, c double")
    p = df.select(*S.softmax3(F.col("a"), F.col("b"), F.col("c"))).first()
    assert p[1] == pytest.approx(1.0) and p[0] == pytest.approx(0.0)


def test_lexicon_labels(spark):
    import datetime as dt

    # Made-up cleaned comments for the test.
    rows = [(1, "rally gain crash", "A"), (2, "crash sell", "A"), (3, "rally crash", "A"), (4, "nothing here", "A"), (5, "", "A")]
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), c, t) for i, t, c in rows],
                               "post_id long, timestamp timestamp_ntz, community string, cleaned_comments string")
    got = {r["post_id"]: r["sentiment"] for r in S.lexicon_labels(df).collect()}
    assert got == {1: "Positive", 2: "Negative", 3: "Negative", 4: "Positive", 5: "Negative"}


def test_summary_always_has_both_counts(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "A", "Positive"), (2, dt.date(2024, 1, 1), "A", "Positive")],
                               "post_id long, date date, community string, sentiment string")
    r = S.daily_summary(df).first()
    assert (r["count_negative"], r["count_positive"], r["count_total"], r["positive_ratio"]) == (0, 2, 2, 1.0)


def _summary(spark):
    import datetime as dt

    d = dt.date
    rows = [(d(2024, 1, 3), "Zeta", 1, 0), (d(2024, 1, 3), "alpha", 0, 3), (d(2024, 1, 6), "alpha", 1, 1)]
    counts = spark.createDataFrame(rows, "date date, community string, count_negative bigint, count_positive bigint")
    return S.summarize_counts(counts)


def test_asof_worked_example(spark):
    import datetime as dt

    bars = spark.createDataFrame([("T", dt.date(2024, 1, x)) for x in (2, 3, 5, 9)], "ticker string, date date")
    first = asof_join_daily(bars, one_per_day_first(_summary(spark)))
    pool = asof_join_daily(bars, one_per_day_pooled(_summary(spark)))
    got_first = [r["positive_ratio"] for r in first.orderBy("date").collect()]
    got_pool = [r["positive_ratio"] for r in pool.orderBy("date").collect()]
    assert got_first == [None, 0.0, 0.0, 0.5]
    assert got_pool == [None, 0.75, 0.75, 0.5]
    assert [r["community"] for r in first.orderBy("date").collect()] == [None, "Zeta", "Zeta", "alpha"]


def test_asof_empty_right_keeps_every_bar(spark):
    import datetime as dt

    bars = spark.createDataFrame([("T", dt.date(2024, 1, 2))], "ticker string, date date")
    empty = _summary(spark).where("false")
    out = asof_join_daily(bars, one_per_day_first(empty)).collect()
    assert len(out) == 1 and out[0]["positive_ratio"] is None


def test_asof_matches_pandas_merge_asof(spark, sf01):
    import pandas as pd

    from tickermood.plans import common as C

    bars = C.clean_bars(spark, sf01).select("ticker", "date")
    summary = one_per_day_first(C.sentiment_summary(C.raw_posts(spark, sf01)))
    got = asof_join_daily(bars, summary).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    left = bars.toPandas()
    right = summary.toPandas().rename(columns={"date": "sentiment_date"})
    left["k"] = pd.to_datetime(left["date"])
    right["k"] = pd.to_datetime(right["sentiment_date"])
    want = pd.merge_asof(left.sort_values("k"), right.sort_values("k"), on="k", direction="backward")
    want = want.sort_values(["ticker", "date"]).reset_index(drop=True)
    assert len(got) == len(left)
    def norm(col):
        return [None if pd.isna(v) else str(v) for v in col]

    assert norm(got["sentiment_date"]) == norm(want["sentiment_date"])
    assert list(got["community"].fillna("")) == list(want["community"].fillna(""))


def test_asof_join_is_a_broadcast_equi_join(spark, sf01):
    from tickermood.plans import common as C

    bars = C.clean_bars(spark, sf01).select("ticker", "date")
    out = asof_join_daily(bars, one_per_day_first(_summary(spark)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_keyed_asof_matches_pandas_by_key(spark):
    import datetime as dt
    import random

    import pandas as pd

    from tickermood.operators.asof import asof_join_by_key

    rnd = random.Random(5)
    d0 = dt.date(2024, 1, 1)
    left = [(t, d0 + dt.timedelta(days=i)) for t in ("A", "B", "C") for i in range(0, 60) if rnd.random() < 0.7]
    right = sorted({(t, d0 + dt.timedelta(days=rnd.randint(5, 70))) for t in ("A", "B", "D") for _ in range(8)})
    lf = spark.createDataFrame(left, "ticker string, date date")
    rf = spark.createDataFrame([(t, d, i) for i, (t, d) in enumerate(right)], "ticker string, date date, v int")
    got = asof_join_by_key(lf, rf, "ticker").toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    lp = pd.DataFrame(left, columns=["ticker", "date"])
    rp = pd.DataFrame([(t, d, i) for i, (t, d) in enumerate(right)], columns=["ticker", "matched_date", "v"])
    lp["k"] = pd.to_datetime(lp["date"])
    rp["k"] = pd.to_datetime(rp["matched_date"])
    want = pd.merge_asof(lp.sort_values("k"), rp.sort_values("k"), on="k", by="ticker", direction="backward")
    want = want.sort_values(["ticker", "date"]).reset_index(drop=True)
    assert len(got) == len(lp)
    assert [None if pd.isna(v) else int(v) for v in got["v"]] == [None if pd.isna(v) else int(v) for v in want["v"]]
