import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickermood.operators import features as FT
from tickermood.operators import network as NN
from tickermood.operators import splits as SP
from tickermood.plans import forecasting as FC


def _examples(spark, n, tickers=("A", "B", "C")):
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(n) for t in tickers][:n]
    return spark.createDataFrame(rows, "ticker string, date date")


def test_split_sizes_exact_and_repeatable(spark):
    ex = _examples(spark, 105)
    a = {(r["ticker"], r["date"]): r["split"] for r in SP.random_split(ex, seed=42).collect()}
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "val", "test")}
    assert counts == {"train": 84, "val": 10, "test": 11}
    b = {(r["ticker"], r["date"]): r["split"] for r in SP.random_split(ex.repartition(7), seed=42).collect()}
    assert a == b
    c = {(r["ticker"], r["date"]): r["split"] for r in SP.random_split(ex, seed=7).collect()}
    assert a != c


def test_rows_are_split_where_they_are(spark):
    ex = _examples(spark, 104).unionByName(spark.createDataFrame([(None, dt.date(2020, 1, 1))], "ticker string, date date")).repartition(3)
    got = SP.random_split_in_place(ex.withColumn("at", F.spark_partition_id()), seed=42).withColumn("now", F.spark_partition_id())
    assert all(r["at"] == r["now"] for r in got.collect())
    assert sorted(map(str, got.drop("at", "now").collect())) == sorted(map(str, SP.random_split(ex, seed=42).collect()))


def test_time_split_is_ordered(spark):
    ex = _examples(spark, 105)
    got = sorted((r["date"], r["ticker"], r["split"]) for r in SP.time_split(ex).collect())
    assert [s for *_, s in got] == ["train"] * 84 + ["val"] * 10 + ["test"] * 11


def test_parse_number(spark):
    vals = [" 1.5 ", "abc", "NaN", "1e999", "-2E3", "1d", "", None, "Infinity", "7"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(FT.parse_number(F.col("v"))).collect()]
    assert got == [1.5, None, None, None, -2000.0, None, None, None, None, 7.0]


def test_scaling_round_trip_and_constant_feature(spark):
    df = spark.createDataFrame([(1.0, 3.0), (5.0, 3.0), (3.0, 3.0)], "close double, k double")
    scaler = FT.fit_minmax(df, ["close", "k"])
    params = FT.scaler_params(scaler)
    out = df.select(
        FT.scale(F.col("close"), *params[0][1:]).alias("s"),
        FT.scale(F.col("k"), *params[1][1:]).alias("sk"),
        FT.unscale(FT.scale(F.col("close"), *params[0][1:]), *params[0][1:]).alias("back"),
        "close",
    ).collect()
    assert sorted(r["s"] for r in out) == [0.0, 0.5, 1.0]
    assert all(r["sk"] == 0.0 for r in out) and all(r["back"] == r["close"] for r in out)


def test_windows_never_span_tickers(spark):
    rows = []
    for t, n in (("A", 29), ("B", 30), ("C", 31)):
        for i in range(n):
            rows.append((t, dt.date(2020, 1, 1) + dt.timedelta(days=i), [float(i)] * 20, float(i)))
    scaled = spark.createDataFrame(rows, "ticker string, date date, features array<double>, close_scaled double")
    ex = FT.sequence_windows(scaled).collect()
    assert [r["ticker"] for r in ex] == ["C"]
    assert len(ex[0]["features"]) == 600 and ex[0]["features"][0] == 0.0 and ex[0]["features"][-1] == 29.0


def test_each_number_of_a_series_is_made_float_once(spark):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), [i / 3, None], i / 3) for i in range(5)]
    scaled = spark.createDataFrame(rows, "ticker string, date date, features array<double>, close_scaled double")
    ex = FT.sequence_windows(scaled, n=3)
    assert ex.schema["features"].dataType.elementType.simpleString() == "float"
    assert ex.orderBy("date").first()["features"] == [v for i in range(3) for v in (float(np.float32(i / 3)), None)]
    # A function applied to whole windows would convert each number once for every window that it is part of.
    assert "lambda" not in ex._jdf.queryExecution().optimizedPlan().toString()


def test_fixed_weights_forward(spark):
    w = NN.fixed_weights()
    assert w["w1"].shape == (64, 600) and w["w1"][0, 1] == pytest.approx(np.sin(1) / 100)
    assert w["w1"][1, 0] == pytest.approx(np.sin(600) / 100)
    x = np.linspace(0, 1, 600)
    df = spark.createDataFrame([(x.tolist(),)], "features array<double>")
    got = NN.predict(df, w).first()["prediction"]
    h1 = np.maximum(w["w1"] @ x + 0.01, 0)
    h2 = np.maximum(w["w2"] @ h1 + 0.01, 0)
    assert got == pytest.approx(float(w["w3"] @ h2 + 0.5), rel=1e-12)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    w = NN.init_weights(1, inputs=5, hidden=4)
    x = rng.normal(size=(7, 5))
    y = rng.normal(size=7)
    _, grads = NN._step_grads(x, y, w)

    def loss(ww):
        e = NN.forward(x, ww) - y
        a = np.abs(e)
        return np.mean(np.where(a <= 1, 0.5 * e * e, a - 0.5))

    for name in NN.LAYERS:
        flat = np.ravel(w[name]).copy()
        for k in range(min(3, flat.size)):
            plus = {n: v.copy() for n, v in w.items()}
            minus = {n: v.copy() for n, v in w.items()}
            up, down = flat.copy(), flat.copy()
            up[k] += 1e-6
            down[k] -= 1e-6
            plus[name] = up.reshape(np.shape(w[name]))
            minus[name] = down.reshape(np.shape(w[name]))
            num = (loss(plus) - loss(minus)) / 2e-6
            assert np.ravel(grads[name])[k] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_training_learns_and_keeps_best(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        x = rng.uniform(0, 1, size=600)
        rows.append(("T", dt.date(2000, 1, 1) + dt.timedelta(days=i), x.astype(np.float32).tolist(), float(x[583])))
    df = spark.createDataFrame(rows, "ticker string, date date, features array<float>, target float")
    split = SP.random_split(df, seed=1)
    train = split.where("split = 'train'").cache()
    val = split.where("split = 'val'")
    weights, history = NN.train(train, val, epochs=6, seed=5)
    assert sum(1 for h in history if h[4]) == 1
    best = min(history, key=lambda h: (h[2], h[0]))
    assert best[4]
    assert NN.mean_loss(val, weights) == pytest.approx(best[2], rel=1e-9)
    mean_t = train.agg(F.avg("target")).first()[0]
    baseline = val.select(F.avg(0.5 * (F.col("target") - mean_t) ** 2)).first()[0]
    assert best[2] < baseline


def test_training_with_parameter_averaging_over_partitions(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(1200):
        x = rng.uniform(0, 1, size=600)
        rows.append(("T", dt.date(2000, 1, 1) + dt.timedelta(days=i), x.astype(np.float32).tolist(), float(x[583])))
    df = spark.createDataFrame(rows, "ticker string, date date, features array<float>, target float")
    split = SP.random_split(df, seed=2)
    train = split.where("split = 'train'").repartition(4, "ticker", "date").cache()
    val = split.where("split = 'val'")
    weights, history = NN.train(train, val, epochs=8, seed=3)
    best = min(history, key=lambda h: (h[2], h[0]))
    mean_t = train.agg(F.avg("target")).first()[0]
    baseline = val.select(F.avg(0.5 * (F.col("target") - mean_t) ** 2)).first()[0]
    assert best[2] < baseline
    assert all(h[3] <= 1e-3 for h in history)


def test_each_epoch_trains_once_though_the_rate_falls(spark, monkeypatch):
    x = np.random.default_rng(4).uniform(size=(40, 600)).astype(np.float32)
    rows = [("T", dt.date(2000, 1, 1) + dt.timedelta(days=i), v.tolist(), float(v[583])) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "ticker string, date date, features array<float>, target float").coalesce(1)
    trained, one_round = [], NN.run_round
    monkeypatch.setattr(NN, "run_round", lambda *a: trained.append(a[-1]) or one_round(*a))
    # Steps this small change no weight, so no epoch makes progress after the first.
    _, history = NN.train(df.where("date < '2000-02-01'"), df.where("date >= '2000-02-01'"), epochs=7, lr=1e-12)
    assert [h[3] for h in history] == [1e-12] * 5 + [5e-13] * 2
    assert trained.count(True) == 7


def test_parameters_are_added_up_after_one_small_shuffle(spark):
    sent = [("", "p", i % 3, *range(i, i + NN.COLUMNS)) for i in range(6)]
    sums = NN.added_up(spark.createDataFrame(sent, NN.STATE_SCHEMA))
    assert {r["chunk"]: r["c1"] for r in sums.collect()} == {0: 5, 1: 7, 2: 9}
    plan = sums._jdf.queryExecution().sparkPlan().toString()
    before_shuffle = plan[plan.index("Exchange" if "Exchange" in plan else "Repartition"):]
    assert "Aggregate" in plan and "Aggregate" not in before_shuffle


def test_successive_windows_are_kept_once():
    days = np.random.default_rng(2).normal(size=(100, 20)).astype(np.float32)
    ends = [30, 31, 34, 35, 60, 99]
    windows = np.stack([days[e - 30:e].ravel() for e in ends] + [np.full(600, np.nan, np.float32)])
    values, starts = NN.overlaid(windows)
    # Days 0 to 59, then 69 to 98, which continue none of them, and the missing values.
    assert len(values) == (60 + 30 + 30) * 20
    np.testing.assert_array_equal(np.stack([values[s:s + 600] for s in starts]), windows)


def test_more_examples_lengthen_tasks_beyond_a_number():
    assert [FC.training_tasks(n) for n in (0, 2000, 2001, 50_000_000)] == [1, 1, 2, FC.MOST_TASKS]
