"""The report on stored tables against pandas."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from tickermood.operators import profile as R
from tickermood.sources.tables import read_table

STATS = ["mean", "min", "p25", "p50", "p75", "max", "std"]


def expected(values, is_time):
    s = pd.Series([v for v in values if v is not None and not math.isnan(v)], dtype=float)
    if s.empty:
        return [None] * 7
    std = None if is_time or len(s) < 2 else s.std()
    return [s.mean(), s.min(), *s.quantile([0.25, 0.5, 0.75]), s.max(), std]


def same(row, wanted):
    pairs = zip((row[s] for s in STATS), wanted, strict=True)
    return all(got is want if None in (got, want) else math.isclose(got, want, rel_tol=1e-9) for got, want in pairs)


def test_dates_and_times_count_as_seconds_and_gaps_as_missing(spark):
    utc = dt.timezone.utc
    rows = [
        (1.0, 5, dt.date(1969, 12, 31), dt.datetime(2024, 1, 1, 0, 0, 0, 250_000, utc), dt.datetime(1970, 1, 2), "", None),
        (math.nan, None, dt.date(1970, 1, 2), None, dt.datetime(1970, 1, 1, 0, 0, 1), None, None),
        (10.0, 7, None, dt.datetime(2024, 1, 1, 0, 0, 1, 0, utc), None, "x", None),
    ]
    schema = "`a.b` double, n long, day date, at timestamp, wall timestamp_ntz, word string, none double"
    df = spark.createDataFrame(rows, schema)
    got = {(r["table_name"], r["column"]): r for r in R.stored_columns({"t": df, "empty": df.limit(0), "words": df.select("word")}).collect()}
    assert len(got) == 15
    midnight = 1_704_067_200.0
    values = {"a.b": [1.0, 10.0], "n": [5, 7], "day": [-86400, 86400], "at": [midnight + 0.25, midnight + 1], "wall": [86400, 1], "word": [], "none": []}
    for name, present in values.items():
        row = got["t", name]
        assert (row["row_count"], row["missing_count"]) == (3, 1 if name == "word" else 3 - len(present))
        assert same(row, expected(present, name in ("day", "at", "wall")))
        assert [got["empty", name][c] for c in ("row_count", "missing_count", "missing_percent", "mean", "p50")] == [0, 0, None, None, None]


def test_landed_bars_equal_pandas(spark, odd):
    bars = read_table(spark, odd, "price_bars")
    got = {r["column"]: r for r in R.stored_columns({"price_bars": bars}).collect()}
    local = bars.withColumn("bar_time", F.unix_micros("bar_time") / 1e6).select("bar_time", "open", "close", "volume").toPandas()
    for name in local:
        values = local[name].astype(float)
        assert got[name]["missing_count"] == values.isna().sum()
        assert same(got[name], expected(values, name == "bar_time"))
