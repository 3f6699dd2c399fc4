import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickermood.operators import indicators as I
from tickermood.plans import common as C

SCHEMA = "ticker string, date date, close double, volume bigint"


def _series(spark, closes, volumes=None, ticker="T"):
    import datetime as dt

    volumes = volumes or [100 * (i + 1) for i in range(len(closes))]
    rows = [(ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c), v) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, SCHEMA)


def _col(df, name):
    return [r[name] for r in df.orderBy("ticker", "date").collect()]


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_worked_example_window_three(spark):
    df = _series(spark, [10, 12, 12, 9, 15, 15, 15, 15])
    c = F.col("close")
    up, _ = I.bollinger(c, 3, 2.0)
    out = df.select(
        "ticker", "date",
        I.sma(c, 3).alias("sma"), I.rsi(c, 3).alias("rsi"), up.alias("bb_upper"),
        I.momentum(c, 2).alias("mom"), I.obv(c, F.col("volume")).alias("obv"),
    )
    expect = {
        "sma": [None, None, 11.333333, 11, 12, 13, 15, 15],
        "rsi": [None, None, 100, 40, 66.666667, 66.666667, 100, None],
        "bb_upper": [None, None, 13.642734, 14.464102, 18, 19.928203, 15, 15],
        "mom": [None, None, 2, -3, 3, 6, 0, 0],
        "obv": [0, 200, 200, -200, 300, 300, 300, 300],
    }
    for name, want in expect.items():
        got = _col(out, name)
        assert all(_close(g, w) for g, w in zip(got, want)), (name, got)


def test_ema_seed_and_null_gaps():
    got = I.ema_values(np.array([10, 12, 12, 9, 15], dtype=float), 3)
    assert np.allclose(got, [10, 11, 11.5, 10.25, 12.625])
    got = I.ema_values(np.array([np.nan, 10, np.nan, 20, 30]), 4)
    assert math.isnan(got[0])
    assert np.allclose(got[1:], [10, 10, 15.263158, 21.157895], atol=1e-6)


def test_ema_matches_pandas_ewm():
    x = np.array([5.0, np.nan, 7.0, 7.5, np.nan, np.nan, 3.0, 4.0])
    want = pd.Series(x).ewm(span=14, adjust=False).mean().to_numpy()
    assert np.allclose(I.ema_values(x, 14), want, equal_nan=True)


def test_tickers_never_mix(spark):
    a = _series(spark, [10.0 + i for i in range(40)], ticker="A")
    b = _series(spark, [1000.0 - 3 * i for i in range(40)], ticker="B")
    both = C.indicator_bars(
        a.unionByName(b).withColumns({c: F.lit(1.0) for c in ["open", "high", "low", "dividends", "stock_splits"]})
    )
    alone = C.indicator_bars(a.withColumns({c: F.lit(1.0) for c in ["open", "high", "low", "dividends", "stock_splits"]}))
    x = sorted(both.where("ticker = 'A'").collect())
    y = sorted(alone.collect())
    assert x == y


def test_indicators_match_pandas_on_landed_bars(spark, sf01):
    bars = C.clean_bars(spark, sf01)
    ind = C.indicator_bars(bars).toPandas().sort_values(["ticker", "date"])
    for _, g in ind.groupby("ticker"):
        close = g["close"].astype(float)
        sma = close.rolling(14).mean()
        sd = close.rolling(20).std()
        mom = close - close.shift(10)
        assert np.allclose(g["sma_14"].astype(float), sma, equal_nan=True, rtol=1e-9)
        assert np.allclose(g["bb_upper"].astype(float), close.rolling(20).mean() + 2 * sd, equal_nan=True, rtol=1e-9)
        assert np.allclose(g["momentum_10"].astype(float), mom, equal_nan=True)
        ema = close.ewm(span=14, adjust=False).mean()
        first = close.first_valid_index()
        ema[close.index < first] = np.nan
        assert np.allclose(g["ema_14"].astype(float), ema, equal_nan=True, rtol=1e-9)
    leading = ind.groupby("ticker").head(13)
    assert leading["sma_14"].isna().all() and leading["rsi_14"].isna().all()
    assert ind["obv"].notna().all()


def test_one_exchange_serves_all_indicators(spark, sf01):
    plan = C.indicator_bars(C.clean_bars(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    # The landing aggregate and the grouped pass may each shuffle; the windows reuse it.
    assert plan.count("Exchange hashpartitioning") <= 2, plan
    assert "BatchEvalPython" not in plan


def test_unkeyed_series_agrees_on_one_ticker(spark):
    from tickermood.operators import indicators as IND

    a = _series(spark, [10.0 + (i % 7) - (i % 3) for i in range(45)], ticker="A").withColumns(
        {c: F.lit(1.0) for c in ["open", "high", "low", "dividends", "stock_splits"]}
    )
    keyed = sorted(IND.with_indicators(a).collect())
    unkeyed = sorted(IND.with_indicators(a, by=()).collect())
    assert keyed == unkeyed
