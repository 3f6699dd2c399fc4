"""Small operators on series, against values worked out by hand."""

import datetime as dt
import math

import pandas as pd
import pytest

from tickermood.operators import bars as B
from tickermood.operators import features as FT
from tickermood.operators import metrics as M
from tickermood.operators import profile as PR
from tickermood.plans import common as C
from tickermood.plans import market


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


@pytest.fixture(scope="module")
def rows(spark):
    made = [("B", day(2), 1.0, 5.0), ("A", day(3), None, 6.0), ("A", day(1), 2.0, 7.0), ("A", day(2), 3.0, 8.0), ("C", day(1), 4.0, None)]
    return spark.createDataFrame(made, "ticker string, date date, open double, close double")


def keys(df):
    return [(r["ticker"], r["date"].day) for r in df.select("ticker", "date").collect()]


def test_rows_without_a_feature_or_target_go(rows):
    assert set(keys(FT.complete_rows(rows, ["open"]))) == {("B", 2), ("A", 1), ("A", 2)}


def test_short_series_go(rows):
    complete = FT.complete_rows(rows, ["open"])
    assert set(keys(FT.with_min_history(complete, 2))) == {("A", 1), ("A", 2)}
    assert [tuple(r) for r in FT.history_counts(complete, 2).collect()] == [("A", 2)]
    assert FT.with_min_history(complete, 3).count() == 0


def test_last_rows_are_ranked_from_the_newest(rows):
    got = {(r["ticker"], r["date"].day, r["rank"]) for r in FT.last_n(rows, 2).collect()}
    assert got == {("A", 3, 1), ("A", 2, 2), ("B", 2, 1), ("C", 1, 1)}


def test_series_are_sorted_by_ticker_and_date(rows, spark, odd):
    assert keys(B.sort_series(rows.repartition(3))) == [("A", 1), ("A", 2), ("A", 3), ("B", 2), ("C", 1)]
    exported = keys(market.sort_series(spark, odd))
    assert len(exported) > 1 and [t for t, _ in exported] == sorted(t for t, _ in exported)


def test_overlay_averages_each_day(spark):
    df = spark.createDataFrame(
        [(day(1), 2.0, 0.5, 1), (day(1), 4.0, None, 4), (day(2), 7.0, None, None)],
        "date date, close double, positive_ratio double, activity_count long")
    assert {tuple(r) for r in PR.overlay(df).collect()} == {(day(1), 3.0, 0.5, 2.5), (day(2), 7.0, None, None)}


def test_metrics_of_each_series(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0), ("A", 4.0, 4.0), ("B", 3.0, 1.0)], "ticker string, prediction double, target double")
    got = {r["ticker"]: r for r in M.regression_metrics(df, ["ticker"]).collect()}
    assert got["A"]["n"] == 2 and math.isclose(got["A"]["rmse"], math.sqrt(0.5)) and got["A"]["mae"] == 0.5 and math.isclose(got["A"]["r2"], 0.5)
    assert got["B"]["n"] == 1 and got["B"]["rmse"] == 2.0 and got["B"]["r2"] is None


def test_series_counts(spark, odd):
    raw = pd.read_parquet(f"{odd}/price_bars.parquet").groupby("ticker").size().to_dict()
    got = market.series_counts(spark, odd).collect()
    assert {r["ticker"]: r["raw_rows"] for r in got} == raw
    merged = {r["ticker"]: r["n"] for r in C.count_per_ticker(C.merged_table(spark, odd), "n").collect()}
    assert all(r["merged_rows"] == r["clean_rows"] == merged.get(r["ticker"], 0) for r in got)
