"""The as-of join on timestamps against pandas."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickermood.operators.asof import asof_join_times


@pytest.fixture(scope="module")
def sides(spark):
    """Made-up rows: a key with most rows, repeated times, long gaps, and keys that only one side has."""
    rng = random.Random(4)
    times = lambda: rng.choice([rng.randrange(9 * 86_400), rng.randrange(40) * 3_600, -rng.randrange(10**7)])
    left = pd.DataFrame([(i, rng.choice("aaaabl"), times()) for i in range(600)], columns=["id", "key", "t"])
    right = pd.DataFrame([(rng.choice("aaaabr"), times(), rng.randrange(100)) for _ in range(300)], columns=["key", "t", "value"])
    return left, right


def joined(spark, left, right, **options):
    at = lambda df, name: df.withColumn(name, F.timestamp_seconds("t")).drop("t")
    return asof_join_times(at(left, "at"), at(right, "seen"), "key", "at", "seen", **options)


@pytest.mark.parametrize("seconds", [3_600, 86_400, 10**9])
def test_equals_pandas_for_ranges_of_any_length(spark, sides, seconds):
    left, right = sides
    want = pd.merge_asof(left.sort_values("t"), right.sort_values(["t", "value"]).assign(seen=lambda d: d["t"]), on="t", by="key").sort_values("id")
    got = joined(spark, spark.createDataFrame(left), spark.createDataFrame(right), range_seconds=seconds)
    got = got.withColumn("matched_time", F.unix_seconds("matched_time")).orderBy("id").toPandas()
    assert len(got) == len(left) and want["value"].isna().any()
    pd.testing.assert_frame_equal(got[["value", "matched_time"]].astype(float), want[["value", "seen"]].astype(float).set_axis(["value", "matched_time"], axis=1).reset_index(drop=True))


def test_missing_keys_and_times_match_nothing(spark):
    left = spark.createDataFrame([(1, None, 5), (2, "a", None), (3, "a", 5), (3, "a", 5)], "id long, key string, t long")
    right = spark.createDataFrame([(None, 1, 1), ("a", None, 2), ("a", 5, None), ("a", 4, 4)], "key string, t long, value long")
    got = joined(spark, left, right).orderBy("id").collect()
    assert [(r["id"], r["value"], r["matched_time"] is None) for r in got] == [(1, None, True), (2, None, True), (3, None, False), (3, None, False)]
    assert [r["value"] for r in joined(spark, left, right.limit(0)).collect()] == [None] * 4
    assert joined(spark, left.limit(0), right).count() == 0


def test_a_busy_key_is_spread_over_tasks(spark, sides):
    left, right = (spark.createDataFrame(side[side["key"] == "a"]) for side in sides)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert joined(spark, left, right).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
