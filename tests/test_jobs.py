"""What jobs leave behind, and what they need."""

import pytest

from tickermood import workspace
from tickermood.plans import forecasting, market
from tickermood.sources.archive import union_series


def test_series_files_may_have_more_or_fewer_columns(spark, tmp_path):
    root = str(tmp_path / "series")
    spark.createDataFrame([(1, 2.0)], "day int, close double").write.parquet(f"{root}/ticker=007")
    spark.createDataFrame([(1, "x")], "day int, note string").write.parquet(f"{root}/ticker=B.X")
    rows = union_series(spark, root, "ticker string, day int, close double").select("ticker", "day", "close", "note").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [("007", 1, 2.0, None), ("B.X", 1, None, "x")]


def test_second_run_replaces_the_table(spark, sf001):
    folder = workspace.table_dir(spark, "land_price_bars", sf001)
    runs = [market.land_price_bars(spark, sf001).count() for _ in range(2)]
    assert spark.read.parquet(f"{folder}/clean_bars").count() == runs[0] == runs[1]


def test_forecast_without_a_model_says_so(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_next_day_model"):
        forecasting.forecast_next_day_job(spark, sf001, model_dir=str(tmp_path / "none"))
