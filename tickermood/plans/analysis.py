"""Reports over the merged table: profile, statistics, correlations, daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood import workspace
from tickermood.operators import profile as R
from tickermood.plans import common as C
from tickermood.sources.tables import read_table

DAILY_MEASURES = ["close", "count_positive", "count_negative", "count_total", "positive_ratio", "activity_count"]
TREND_PAIRS = [("positive_ratio", "close"), ("activity_count", "close"), ("count_total", "close")]
ROLLING = {"roll_corr_pos": "positive_ratio", "roll_corr_activity": "activity_count"}


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.table_info(C.merged_table(spark, tables_dir))


def describe_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The statistics pass and the exact quartile selection both read the table.
    return R.describe(C.merged_table(spark, tables_dir).checkpoint())


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_quartiles(C.merged_table(spark, tables_dir))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.missing_report(C.merged_table(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.correlation_matrix(C.merged_table(spark, tables_dir))


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_means(C.merged_table(spark, tables_dir), DAILY_MEASURES)


def overlay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.overlay(C.merged_table(spark, tables_dir))


def trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trend_fit(C.merged_table(spark, tables_dir), TREND_PAIRS)


def rolling_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = C.merged_table(spark, tables_dir)
    return R.rolling_corr(merged, "close", ROLLING).select("ticker", "date", *ROLLING)


def profile_job(spark: SparkSession, merged: DataFrame, out_dir: str) -> DataFrame:
    """Every report of the merged table, each written as its own table; returns
    the missing-value report."""
    reports = {
        "table_info": R.table_info(merged),
        "describe_stats": R.describe(merged),
        "correlation_matrix": R.correlation_matrix(merged),
        "daily_means": R.daily_means(merged, DAILY_MEASURES),
        "rolling_corr": R.rolling_corr(merged, "close", ROLLING).select("ticker", "date", *ROLLING),
        "trend_fit": R.trend_fit(merged, TREND_PAIRS),
    }
    for name, df in reports.items():
        C.write_table(df, workspace.join(out_dir, name))
    return C.write_table(R.missing_report(merged), workspace.join(out_dir, "missing_report"))


def profile_merged_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report job: reads the merged table once (written first) and writes
    every report."""
    out_dir = out_dir or workspace.table_dir(spark, "profile_merged_table", tables_dir)
    merged = C.write_table(C.merged_table(spark, tables_dir), workspace.join(out_dir, "merged"))
    return profile_job(spark, merged, out_dir)


def stored_table_report(spark: SparkSession, tables_dir: str, merged_path: str | None = None) -> DataFrame:
    """Rows, missing values and statistics of every column of the landed tables and of
    the merged table that the merge job has written, as they are stored."""
    merged_path = merged_path or workspace.join(workspace.table_dir(spark, "merge_market_sentiment", tables_dir), "merged")
    landed = ("price_bars", "forum_posts", "forum_comments", "forums", "instruments")
    tables = {name: read_table(spark, tables_dir, name) for name in landed}
    return R.stored_columns(tables | {"merged": spark.read.parquet(merged_path)})
