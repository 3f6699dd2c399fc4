import pytest
from pyspark.sql import functions as F

from tickermood.operators import metrics as MT
from tickermood.operators import profile as R


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = R.describe(df).first()
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and r["std"] == pytest.approx(4.0824829, rel=1e-6)


def test_constant_and_empty_columns_do_not_throw(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None)], "a double, c double, e double")
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in R.correlation_matrix(df).collect()}
    assert corr[("a", "a")] == 1.0 and corr[("a", "c")] is None and corr[("a", "e")] is None
    stats = {r["column"]: r for r in R.describe(df).collect()}
    assert stats["e"]["count"] == 0 and stats["e"]["mean"] is None and stats["c"]["std"] == 0.0
    fit = R.trend_fit(df, [("c", "a"), ("a", "c")]).collect()
    assert fit[0]["slope"] is None
    assert fit[1]["slope"] == 0.0 and fit[1]["intercept"] == 5.0 and fit[1]["r2"] is None


def test_missing_report(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    got = {r["column"]: (r["missing_count"], r["missing_percent"]) for r in R.missing_report(df).collect()}
    assert got == {"a": (0, 0.0), "b": (1, 50.0)}


def test_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0, "test"), (2.0, 2.0, "test"), (3.0, 5.0, "test")], "target double, prediction double, split string")
    m = MT.regression_metrics(df).first()
    assert m["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert m["mae"] == pytest.approx(0.666667, abs=1e-6)
    assert m["r2"] == pytest.approx(-1.0)
    assert MT.huber_by_split(df).first()["huber"] == pytest.approx(0.5)


def test_metrics_null_rules(spark):
    one = spark.createDataFrame([(1.0, 1.0)], "target double, prediction double")
    assert MT.regression_metrics(one).first()["r2"] is None
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "target double, prediction double")
    assert MT.regression_metrics(const).first()["r2"] == 1.0
    empty = one.where("false")
    r = MT.regression_metrics(empty).first()
    assert r["n"] == 0 and r["rmse"] is None and r["r2"] is None


def test_rolling_corr_needs_full_window(spark):
    import datetime as dt

    rows = [("T", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i), float(i % 7), 5.0) for i in range(40)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, y double, k double")
    out = R.rolling_corr(df, "close", {"ry": "y", "rk": "k"}, n=30).orderBy("date").collect()
    assert all(r["ry"] is None for r in out[:29]) and out[29]["ry"] is not None
    assert all(r["rk"] is None for r in out)


def test_exact_quantiles_match_spark_percentile_with_heavy_repeats(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # A third of the rows share one value; the rest are spread with repeats.
        a = 5.0 if i % 3 == 0 else float(rnd.randint(0, 400))
        b = rnd.gauss(0, 1) if i % 11 else None
        rows.append((a, b, 1.0))
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r["column"]: r for r in R.exact_quantiles(df, ["a", "b", "c"], buckets=16).collect()}
    want = df.select(*[F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in "abc"]).first()
    for c in "abc":
        assert [got[c]["q0"], got[c]["q1"], got[c]["q2"]] == pytest.approx(list(want[c]), rel=1e-12, abs=1e-12)
        assert got[c]["count"] == df.where(F.col(c).isNotNull()).count()
