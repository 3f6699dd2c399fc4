"""Model jobs and queries: features, scaler, windows, splits, metrics, training
and the next-day forecast."""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from tickermood import workspace
from tickermood.operators import features as FT
from tickermood.operators import metrics as MT
from tickermood.operators import network as NN
from tickermood.operators import splits as SP
from tickermood.plans import common as C

SEED = 42
# The naive forecaster predicts the window's last close: row 29, feature 3.
LAST_CLOSE_INDEX = (FT.WINDOW - 1) * len(FT.FEATURES) + FT.FEATURES.index("close")


def complete_rows(merged: DataFrame) -> DataFrame:
    """Complete merged rows, checkpointed: the scaler fit and every model query
    read them more than once."""
    return FT.complete_rows(merged).checkpoint()


def model_inputs(spark: SparkSession, tables_dir: str):
    """(complete rows, fitted scaler table, scaler params, scaled rows)."""
    return inputs_from_merged(C.merged_table(spark, tables_dir))


def inputs_from_merged(merged: DataFrame):
    complete = complete_rows(merged)
    scaler = FT.fit_minmax(complete)
    params = FT.scaler_params(scaler)
    return complete, scaler, params, FT.scaled_features(complete, params)


def examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, scaled = model_inputs(spark, tables_dir)
    return FT.sequence_windows(scaled)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.complete_rows(C.merged_table(spark, tables_dir)).select("ticker", "date")


def min_history_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.history_counts(FT.complete_rows(C.merged_table(spark, tables_dir)))


def last_n_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.last_n(FT.complete_rows(C.merged_table(spark, tables_dir))).select("ticker", "date", "rank")


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.fit_minmax(FT.complete_rows(C.merged_table(spark, tables_dir)))


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_inputs(spark, tables_dir)[3]


def minmax_inverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete, _, params, _ = model_inputs(spark, tables_dir)
    lo, hi = {f: (a, b) for f, a, b in params}["close"]
    scaled_close = FT.scale(F.col("close"), lo, hi)
    return complete.select("ticker", "date", "close", FT.unscale(scaled_close, lo, hi).alias("restored"))


def sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples(spark, tables_dir)


def train_val_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.random_split(examples(spark, tables_dir).select("ticker", "date"), seed=SEED).select("ticker", "date", "split")


def holdout_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.time_split(examples(spark, tables_dir).select("ticker", "date")).select("ticker", "date", "split")


def naive_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples with the time-ordered split and the last-close prediction."""
    ex = examples(spark, tables_dir)
    pred = ex.select(
        "ticker", "date", "target",
        F.col("features")[LAST_CLOSE_INDEX].cast("double").alias("prediction"),
    )
    return SP.time_split(pred)


def huber_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.huber_by_split(naive_predictions(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = naive_predictions(spark, tables_dir).where(F.col("split") == "test")
    return MT.regression_metrics(test)


def regression_metrics_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = naive_predictions(spark, tables_dir).where(F.col("split") == "test")
    return MT.regression_metrics(test, group=["ticker"])


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = examples(spark, tables_dir)
    return NN.predict(ex, NN.fixed_weights()).select("ticker", "date", "target", "prediction")


def forecast(scaled: DataFrame, params, weights) -> DataFrame:
    """One next-day close per ticker with at least a full window of complete rows."""
    lo, hi = {f: (a, b) for f, a, b in params}["close"]
    windows = FT.last_window(scaled)
    pred = NN.predict(windows, weights, out="_p")
    return pred.select("ticker", FT.unscale(F.col("_p"), lo, hi).alias("next_day_close"))


def forecast_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, params, scaled = model_inputs(spark, tables_dir)
    return forecast(scaled, params, NN.fixed_weights())


# ---------------------------------------------------------------- model store


def save_model(spark: SparkSession, model_dir: str, scaler: DataFrame, weights: dict) -> None:
    """Store the scaler and the weights as two tables, replacing earlier state."""
    scaler.select("feature", "position", "min", "max").write.mode("overwrite").parquet(workspace.join(model_dir, "scaler"))
    NN.weights_frame(spark, weights).write.mode("overwrite").parquet(workspace.join(model_dir, "weights"))


def load_model(spark: SparkSession, model_dir: str):
    scaler = spark.read.parquet(workspace.join(model_dir, "scaler"))
    weights = NN.weights_from_frame(spark.read.parquet(workspace.join(model_dir, "weights")))
    return scaler, weights


def model_store_roundtrip(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Saves the fitted scaler and the fixed weights, reloads both, checks the
    weights bit for bit and returns the reloaded scaler."""
    model_dir = model_dir or workspace.job_dir(spark, "model_store")
    scaler = FT.fit_minmax(complete_rows(C.merged_table(spark, tables_dir)))
    weights = NN.fixed_weights()
    save_model(spark, model_dir, scaler, weights)
    save_model(spark, model_dir, scaler, weights)  # saving again replaces the state
    reloaded, w2 = load_model(spark, model_dir)
    for name, arr in weights.items():
        if w2[name].shape != arr.shape or not np.array_equal(w2[name], arr):
            raise AssertionError(f"weights of layer {name} changed in storage")
    return reloaded


# ---------------------------------------------------------------- training


def _training_sets(spark: SparkSession, ex: DataFrame, out_dir: str):
    split = SP.random_split_in_place(ex, seed=SEED)
    split = C.write_table(split, workspace.join(out_dir, "examples"))
    train, val = deal(split.where(F.col("split") == "train")), deal(split.where(F.col("split") == "val"), 8 * EXAMPLES_PER_TASK)
    test = split.where(F.col("split") == "test")
    return split, train, val, test


#: 5 MB of features: many optimiser steps per task between averages.
EXAMPLES_PER_TASK = 2000
#: After each epoch every task sends a whole model, about 1 MB. With more examples the tasks get longer, not more.
MOST_TASKS = 48


def training_tasks(examples: int, per_task: int = EXAMPLES_PER_TASK) -> int:
    """The data alone decide the number of tasks, so that a cluster of any size trains the same weights."""
    return min(MOST_TASKS, max(1, -(-examples // per_task)))


def deal(examples: DataFrame, per_task: int = EXAMPLES_PER_TASK) -> DataFrame:
    """Examples in as many tasks as their number asks for, each series' by quarters: their windows overlap."""
    return examples.repartition(training_tasks(examples.count(), per_task), "ticker", F.trunc("date", "quarter"))


HISTORY_SCHEMA = "epoch int, train_loss double, val_loss double, learning_rate double, is_best boolean"


def train_model(spark: SparkSession, merged: DataFrame, out_dir: str):
    """Fit the scaler, build and split the examples, train; writes scaler, best
    weights, examples and the loss history under ``out_dir``."""
    _, scaler, params, scaled = inputs_from_merged(merged)
    ex = FT.sequence_windows(scaled)
    split, train, val, test = _training_sets(spark, ex, out_dir)
    weights, history = NN.train(train, val, seed=SEED)
    save_model(spark, out_dir, scaler, weights)
    hist = spark.createDataFrame(history, HISTORY_SCHEMA)
    hist = C.write_table(hist, workspace.join(out_dir, "history"))
    return weights, hist, test


def train_forecaster(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or workspace.job_dir(spark, "train_forecaster")
    return train_model(spark, C.merged_table(spark, tables_dir), out_dir)[1]


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return workspace.table_dir(spark, "models", tables_dir)


def train_from_merged(spark: SparkSession, merged: DataFrame, model_dir: str) -> DataFrame:
    """The training job over a merged table: stores scaler and best weights under
    ``model_dir``, writes test metrics overall and per ticker, returns them."""
    _, _, test = train_model(spark, merged, model_dir)
    _, stored = load_model(spark, model_dir)
    pred = NN.predict(test, stored).select("ticker", "target", "prediction").checkpoint()
    overall = MT.regression_metrics(pred).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("ticker"), "n", "rmse", "mae", "r2"
    )
    per = MT.regression_metrics(pred, group=["ticker"]).select(
        F.lit("ticker").alias("scope"), "ticker", "n", "rmse", "mae", "r2"
    )
    return C.write_table(overall.unionByName(per), workspace.join(model_dir, "metrics"))


def forecast_from_store(spark: SparkSession, merged: DataFrame, model_dir: str, out_path: str) -> DataFrame:
    """The prediction job over a merged table with the stored scaler and weights;
    writes the forecast file (CSV with header) and returns the forecast."""
    from tickermood.sources.csv_io import csv_sink

    scaler, weights = load_model(spark, model_dir)
    params = FT.scaler_params(scaler)
    scaled = FT.scaled_features(complete_rows(merged), params)
    out = C.write_table(forecast(scaled, params, weights), out_path)
    csv_sink(out.coalesce(1), out_path + "_csv")
    return out


def train_next_day_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training job: stores scaler and best weights, writes test metrics
    overall and per ticker, and returns them."""
    out_dir = out_dir or default_model_dir(spark, tables_dir)
    return train_from_merged(spark, C.merged_table(spark, tables_dir), out_dir)


def forecast_next_day_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """The prediction job: reloads the scaler and weights that
    ``train_next_day_model`` stored, forecasts every ticker and writes the forecast."""
    model_dir = model_dir or default_model_dir(spark, tables_dir)
    merged = C.merged_table(spark, tables_dir)
    try:
        load_model(spark, model_dir)
    except AnalysisException as missing:
        raise FileNotFoundError(f"no model in {model_dir}; run train_next_day_model first") from missing
    return forecast_from_store(spark, merged, model_dir, out_dir or workspace.join(model_dir, "forecast"))
