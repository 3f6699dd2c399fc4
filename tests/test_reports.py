"""The merged table and its reports against pandas / NumPy brute force at sf0.01."""

import numpy as np
import pandas as pd
import pytest

from tickermood.operators import features as FT
from tickermood.operators import network as NN
from tickermood.operators import profile as R
from tickermood.plans import analysis, common as C, forecasting

NUMERIC = [c for c in C.MERGED_COLUMNS if c not in ("ticker", "date", "community")]


@pytest.fixture(scope="module")
def merged(spark, sf01):
    return C.merged_table(spark, sf01).checkpoint()


@pytest.fixture(scope="module")
def merged_pd(merged):
    return merged.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)


def _close(a, b, tol=1e-9):
    a, b = np.asarray(a, dtype=float), np.asarray(b, dtype=float)
    return np.allclose(a, b, rtol=tol, atol=tol, equal_nan=True)


def test_merged_equals_pandas_asof_and_fill(spark, sf01, merged_pd):
    bars = C.indicator_bars(C.clean_bars(spark, sf01)).toPandas()
    summary = C.sentiment_summary(C.raw_posts(spark, sf01)).toPandas()
    daily = summary.sort_values(["date", "community"]).groupby("date", as_index=False).head(1)
    bars["k"] = pd.to_datetime(bars["date"])
    daily = daily.rename(columns={"date": "sdate"})
    daily["k"] = pd.to_datetime(daily["sdate"])
    joined = pd.merge_asof(bars.sort_values("k"), daily.sort_values("k"), on="k", direction="backward")
    joined = joined.sort_values(["ticker", "date"]).reset_index(drop=True)
    fill = [c for c in C.MERGED_COLUMNS if c not in ("ticker", "date")]
    joined[fill] = joined.groupby("ticker")[fill].ffill()
    assert len(joined) == len(merged_pd)
    assert list(joined["community"].fillna("")) == list(merged_pd["community"].fillna(""))
    for c in NUMERIC:
        assert _close(joined[c], merged_pd[c]), c


def test_describe_matches_pandas(merged, merged_pd):
    got = {r["column"]: r for r in R.describe(merged).collect()}
    assert set(got) == set(NUMERIC)
    for c in NUMERIC:
        s = merged_pd[c].astype(float).dropna()
        r = got[c]
        assert r["count"] == len(s)
        if len(s):
            want = [s.mean(), s.min(), s.quantile(0.25), s.quantile(0.5), s.quantile(0.75), s.max()]
            have = [r["mean"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]]
            assert _close(have, want), c
        if len(s) > 1:
            assert _close(r["std"], s.std()), c


def test_approx_quartiles_within_rank_error(merged, merged_pd):
    for r in R.approx_quartiles(merged).collect():
        s = np.sort(merged_pd[r["column"]].astype(float).dropna().to_numpy())
        n = len(s)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo = np.searchsorted(s, v, side="left") + 1
            hi = np.searchsorted(s, v, side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_correlation_matches_pandas(merged, merged_pd):
    want = merged_pd[NUMERIC].astype(float).corr(min_periods=2)
    for r in R.correlation_matrix(merged).collect():
        w = want.loc[r["col_a"], r["col_b"]]
        if r["r"] is None:
            # Undefined: constant column or too few rows.
            a, b = merged_pd[r["col_a"]].astype(float), merged_pd[r["col_b"]].astype(float)
            both = a.notna() & b.notna()
            assert both.sum() < 2 or a[both].nunique() < 2 or b[both].nunique() < 2
        else:
            assert abs(r["r"] - w) < 1e-9, (r["col_a"], r["col_b"])


def test_trend_fit_matches_numpy(merged, merged_pd):
    for r in R.trend_fit(merged, analysis.TREND_PAIRS).collect():
        d = merged_pd[[r["x"], r["y"]]].astype(float).dropna()
        assert r["n"] == len(d)
        if len(d) >= 2 and d[r["x"]].nunique() > 1:
            slope, intercept = np.polyfit(d[r["x"]], d[r["y"]], 1)
            assert _close([r["slope"], r["intercept"]], [slope, intercept], 1e-7)
            if d[r["y"]].nunique() > 1:
                assert _close(r["r2"], np.corrcoef(d[r["x"]], d[r["y"]])[0, 1] ** 2, 1e-9)


def test_daily_means_match_pandas(merged, merged_pd):
    got = R.daily_means(merged, analysis.DAILY_MEASURES).toPandas().set_index(["date", "measure"]).sort_index()
    for m in analysis.DAILY_MEASURES:
        g = merged_pd[["date", m]].dropna().astype({m: float})
        stats = g.groupby("date")[m].agg(["count", "mean", "std"])
        for d, row in stats.iterrows():
            r = got.loc[(d, m)]
            assert r["n"] == row["count"] and _close(r["mean"], row["mean"])
            if row["count"] >= 2:
                assert _close(r["lower"], row["mean"] - 1.96 * row["std"] / np.sqrt(row["count"]), 1e-8)


def test_rolling_corr_matches_pandas(merged, merged_pd):
    got = R.rolling_corr(merged, "close", analysis.ROLLING).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    for name, y in analysis.ROLLING.items():
        want = merged_pd.groupby("ticker", group_keys=False)[["close", y]].apply(
            lambda g: g["close"].astype(float).rolling(30).corr(g[y].astype(float))
        ).reset_index(drop=True)
        have = got[name].astype(float)
        mask = have.notna()
        assert np.allclose(have[mask], want[mask], atol=1e-6)
        assert have.iloc[:29].isna().all()


def test_missing_report_and_info(merged, merged_pd):
    miss = {r["column"]: r["missing_count"] for r in R.missing_report(merged).collect()}
    assert miss == {c: int(merged_pd[c].isna().sum()) for c in C.MERGED_COLUMNS}
    info = R.table_info(merged).orderBy("position").collect()
    assert [r["column"] for r in info] == C.MERGED_COLUMNS
    assert {r["row_count"] for r in info} == {len(merged_pd)}


def test_windows_and_forecast_match_numpy(spark, sf01):
    _, _, params, scaled = forecasting.model_inputs(spark, sf01)
    sp = scaled.toPandas().sort_values(["ticker", "date"])
    ex = FT.sequence_windows(scaled).toPandas().set_index(["ticker", "date"])
    w = NN.fixed_weights()
    fc = {r["ticker"]: r["next_day_close"] for r in forecasting.forecast(scaled, params, w).collect()}
    lo, hi = {f: (a, b) for f, a, b in params}["close"]
    for t, g in sp.groupby("ticker"):
        feats = np.stack(g["features"].to_numpy())
        for k in range(30, len(g)):
            row = ex.loc[(t, g["date"].iloc[k])]
            assert np.allclose(row["features"], feats[k - 30:k].ravel().astype(np.float32))
            assert np.float32(g["close_scaled"].iloc[k]) == row["target"]
        assert len(ex.loc[t]) == max(len(g) - 30, 0)
        if len(g) >= 30:
            p = NN.forward(feats[-30:].ravel()[None, :], w)[0]
            assert fc[t] == pytest.approx(p * ((hi - lo) or 1.0) + lo, rel=1e-12)
