"""Regression losses and metrics as single aggregation passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def huber(prediction: Column, target: Column, delta: float = 1.0) -> Column:
    e = F.abs(prediction - target)
    return F.when(e <= delta, F.lit(0.5) * e * e).otherwise(F.lit(delta) * (e - F.lit(0.5 * delta)))


def huber_by_split(df: DataFrame, prediction: str = "prediction", target: str = "target", split: str = "split") -> DataFrame:
    """Mean Huber loss over rows (not batches) per split."""
    p, t = F.col(prediction).cast("double"), F.col(target).cast("double")
    return df.groupBy(split).agg(F.count(F.lit(1)).alias("n"), F.avg(huber(p, t)).alias("huber"))


def regression_metrics(df: DataFrame, group=(), prediction: str = "prediction", target: str = "target") -> DataFrame:
    """n, RMSE, MAE and R^2 = 1 - SSE/SST per group (overall when ``group`` is empty).
    R^2 is NULL below two rows; with SST = 0 it is 1 if SSE = 0 else 0."""
    p, t = F.col(prediction).cast("double"), F.col(target).cast("double")
    e = p - t
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.avg(F.abs(e)).alias("mae"),
        F.regr_syy(t, t).alias("_sst"),
    ]
    g = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    n, sse, sst = F.col("n"), F.col("_sse"), F.col("_sst")
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    rmse = F.when(n > 0, F.sqrt(sse / n))
    return g.select(*group, "n", rmse.alias("rmse"), "mae", r2.alias("r2"))
