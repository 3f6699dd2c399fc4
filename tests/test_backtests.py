"""Backtest and forecasts of several days on made-up series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickermood.operators import features as FT
from tickermood.operators import network as NN
from tickermood.plans import backtests as BT


def made_up_rows(spark, days=90, tickers=("A", "B"), jump_from=None):
    """Complete merged rows; from the day ``jump_from`` on they are a thousandfold."""
    pick, rows = np.random.default_rng(4), []
    for t, ticker in enumerate(tickers):
        close = 50 * (t + 1) + np.cumsum(pick.normal(size=days))
        for d in range(days):
            factor = 1000.0 if jump_from is not None and d >= jump_from else 1.0
            values = [float(v) * factor for v in pick.uniform(1, 2, len(FT.FEATURES))]
            values[FT.FEATURES.index("close")] = float(close[d]) * factor
            rows.append((ticker, dt.date(2024, 1, 1) + dt.timedelta(days=d), *values))
    return spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{f} double" for f in FT.FEATURES))


def test_folds_learn_only_from_earlier_dates(spark, tmp_path):
    plain = BT.backtest(made_up_rows(spark), str(tmp_path / "plain"), epochs=2).collect()
    assert sorted((r["fold"], r["feature_set"], r["n_train"], r["n_test"]) for r in plain) == [(k, s, 24 * k, 24) for k in range(1, 5) for s in ("all", "no_sentiment")]
    # 60 examples a ticker: fold 3 tests from day 30 + 36 on.
    start = dt.date(2024, 1, 1) + dt.timedelta(days=66)
    assert {r["test_from"] for r in plain if r["fold"] == 3} == {start}
    assert all(0 <= r["mae"] <= r["rmse"] and 0 <= r["last_close_mae"] <= r["last_close_rmse"] for r in plain)
    BT.backtest(made_up_rows(spark, jump_from=66), str(tmp_path / "jump"), epochs=2)
    first = [spark.read.parquet(str(tmp_path / name / "predictions")).where((F.col("fold") == 3) & (F.col("date") == start)) for name in ("plain", "jump")]
    # The first test window lies wholly before the jump, so the same weights predict the same.
    plain, jump = ({(r["ticker"], r["feature_set"]): r["prediction"] for r in rows.collect()} for rows in first)
    assert len(plain) == 4 and plain == jump


def test_too_few_dates_give_no_folds(spark, tmp_path):
    assert BT.backtest(made_up_rows(spark, days=31), str(tmp_path), epochs=1).collect() == []
    assert BT.backtest(made_up_rows(spark, days=5), str(tmp_path), epochs=1).collect() == []


def test_horizons_pair_windows_with_later_closes(spark, tmp_path):
    rows = made_up_rows(spark, days=60, tickers=("A",)).unionByName(made_up_rows(spark, days=20, tickers=("short",)))
    out = BT.forecast_horizons(rows, str(tmp_path), epochs=2).collect()
    assert sorted((r["ticker"], r["horizon"]) for r in out) == [("A", h) for h in range(1, 6)]
    close = [r["close"] for r in rows.where("ticker = 'A'").orderBy("date").collect()]
    low, high = rows.agg(F.min("close"), F.max("close")).first()
    for r in out:
        h = r["horizon"]
        pairs = [(close[t], close[t + h]) for t in range(29, 60 - h)]
        test = pairs[len(pairs) * 8 // 10 + len(pairs) // 10:]
        assert r["last_close_rmse"] == pytest.approx(np.sqrt(np.mean([(a - b) ** 2 for a, b in test])) / (high - low))
        assert r["last_close"] == close[-1] and np.isfinite([r["predicted_close"], r["test_rmse"]]).all()
    assert spark.read.parquet(str(tmp_path / "weights")).count() == 5 * len(NN.LAYERS)


def test_weights_do_not_depend_on_the_order_of_sums():
    values = np.random.default_rng(1).normal(size=(50, 300))
    parts = [NN.whole_numbers(v / 50, "p") for v in values]
    total = sum(parts)
    assert (total == sum(reversed(parts))).all()
    assert total.ravel()[:300] / 2.0 ** NN.DIGITS["p"] == pytest.approx(values.mean(axis=0), abs=1e-11)
