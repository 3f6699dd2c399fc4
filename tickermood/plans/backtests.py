"""How well forecasts hold up over time: a backtest with and without sentiment, and forecasts
several trading days ahead with their errors. All networks of a job are trained side by side."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickermood import workspace
from tickermood.operators import features as FT
from tickermood.operators import network as NN
from tickermood.operators import splits as SP
from tickermood.plans import common as C
from tickermood.plans import forecasting as FC
from tickermood.sources.csv_io import csv_sink

FOLDS = 5
SENTIMENT = ["count_negative", "count_positive", "count_total", "positive_ratio", "activity_count"]
EPOCHS = 15
HORIZONS = range(1, 6)
BACKTEST = "fold int, feature_set string, test_from date, n_train long, n_test long, rmse double, mae double, last_close_rmse double, last_close_mae double"


def rms(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


# ---------------------------------------------------------------- backtest


def fold_dates(examples: DataFrame) -> dict[int, tuple]:
    """First and last test date of each fold: the distinct dates, one for each trading
    day, in five equal parts, of which all but the first are tested in turn."""
    dates = sorted(r["date"] for r in examples.select("date").distinct().collect())
    cut = [k * len(dates) // FOLDS for k in range(FOLDS + 1)]
    return {k: (dates[cut[k]], dates[cut[k + 1] - 1]) for k in range(1, FOLDS) if 0 < cut[k] < cut[k + 1]}


def fold_lens(fold: int, scaler: DataFrame, with_sentiment: bool) -> NN.Lens:
    """A fold's own scaling, and the features that its network may read."""
    known = FT.scaler_params(scaler)
    low, width = np.array([lo for _, lo, _ in known]), np.array([hi - lo if hi != lo else 1.0 for _, lo, hi in known])
    read = [i for i, f in enumerate(FT.FEATURES * FT.WINDOW) if with_sentiment or f not in SENTIMENT]
    close = FT.FEATURES.index(FT.TARGET)
    return NN.Lens("target", f"split_{fold}", np.array(read), np.tile(low, FT.WINDOW), np.tile(width, FT.WINDOW), low[close], width[close])


def backtest(complete: DataFrame, out_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """One row per fold and feature set, from complete merged rows.

    A fold learns from the examples before its first test date and is scaled by the rows before it. A
    tenth of these examples, chosen by a hash, picks the epoch whose weights are kept. Every
    test prediction is written to ``predictions``, in the fold's scaled units.
    """
    spark = complete.sparkSession
    unscaled = FT.scaled_features(complete, [(f, 0.0, 1.0) for f in FT.FEATURES])
    examples = FT.sequence_windows(unscaled)
    folds, chosen = fold_dates(examples), F.pmod(F.xxhash64("ticker", "date"), F.lit(10)) == 0
    if not folds:
        return C.write_table(spark.createDataFrame([], BACKTEST), workspace.join(out_dir, "backtest"))
    sizes = examples.agg(*[F.count_if(F.col("date") < start).alias(str(k)) for k, (start, _) in folds.items()]).first().asDict()
    for k, (start, end) in folds.items():
        picks = chosen if sizes[str(k)] >= 100 else F.lit(False)
        part = F.when(F.col("date") < start, F.when(picks, "val").otherwise("train")).when(F.col("date") <= end, "test")
        examples = examples.withColumn(f"split_{k}", part)
    examples, lenses = FC.deal(examples).checkpoint(), {}
    for k, (start, _) in folds.items():
        scaler = FT.fit_minmax(complete.where(F.col("date") < start)).checkpoint()
        lenses |= {(k, name): fold_lens(k, scaler, name == "all") for name in ("all", "no_sentiment")}
    weights = NN.train_side_by_side(examples, {f"{k} {name}": lens for (k, name), lens in lenses.items()}, epochs)

    def tested(k: int, name: str, lens: NN.Lens) -> DataFrame:
        scaled = lambda c: (c.cast("double") - float(lens.target_low)) / float(lens.target_width)
        rows = NN.predict(examples.where(F.col(lens.split) == "test"), weights[f"{k} {name}"], lens=lens)
        return rows.select(F.lit(k).alias("fold"), F.lit(name).alias("feature_set"), "ticker", "date", scaled(F.col("target")).alias("target"), "prediction",
                           scaled(F.col("features")[FC.LAST_CLOSE_INDEX]).alias("last_close"))

    predictions = C.write_table(reduce(DataFrame.union, [tested(*key, lens) for key, lens in lenses.items()]), workspace.join(out_dir, "predictions"))
    known = spark.createDataFrame([(k, start, sizes[str(k)]) for k, (start, _) in folds.items()], "fold int, test_from date, n_train long")
    error, naive = F.col("prediction") - F.col("target"), F.col("last_close") - F.col("target")
    result = predictions.groupBy("fold", "feature_set").agg(
        F.count("*").alias("n_test"), rms(error).alias("rmse"), F.avg(F.abs(error)).alias("mae"), rms(naive).alias("last_close_rmse"), F.avg(F.abs(naive)).alias("last_close_mae"))
    columns = [c.split()[0] for c in BACKTEST.split(", ")]
    return C.write_table(result.join(known, "fold").select(columns), workspace.join(out_dir, "backtest"))


def sentiment_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors of next-day forecasts with and without the forum's sentiment, on four later stretches of time."""
    out_dir = out_dir or workspace.table_dir(spark, "sentiment_backtest", tables_dir)
    return backtest(FC.complete_rows(C.merged_table(spark, tables_dir)), out_dir)


# ---------------------------------------------------------------- several days ahead


def horizon_examples(scaled: DataFrame, low: float, high: float) -> DataFrame:
    """Each row with a full window up to and including it, and its ``close``. For each
    horizon h there are the date and close h rows later, null where there are none yet, and the share
    ``change_h`` by which the close changes until then. Closes are unscaled again by ``low`` and ``high``."""
    series = Window.partitionBy("ticker").orderBy("date")
    window = F.collect_list("features").over(series.rowsBetween(1 - FT.WINDOW, 0))
    rows, later = scaled.withColumn("close", FT.unscale(F.col("close_scaled"), low, high)), {}
    for h in HORIZONS:
        after = F.lead("close", h).over(series)
        later |= {f"date_{h}": F.lead("date", h).over(series), f"close_{h}": after, f"change_{h}": F.coalesce(F.try_divide(after, "close") - 1, F.lit(0.0))}
    # Rows are chosen by number, so that the dates of a holdout are found without building windows.
    rows = rows.withColumns({"_window": window, "_row": F.row_number().over(series), **later}).where(F.col("_row") >= FT.WINDOW)
    return rows.withColumn("features", F.transform(F.flatten("_window"), lambda v: v.cast("float"))).drop("_window", "_row", "close_scaled")


def with_holdout(examples: DataFrame, h: int) -> DataFrame:
    """Add ``split_h``, by the target's date: the first 80% are 'train', the next 10% 'val'."""
    targets = examples.where(F.col(f"date_{h}").isNotNull()).select("ticker", F.col(f"date_{h}").alias("date"))
    last = SP.time_split(targets).groupBy("split").agg(F.max(F.struct("date", "ticker")).alias("last"))
    last = {r["split"]: r["last"] for r in last.collect()}
    at, split = F.struct(F.col(f"date_{h}"), F.col("ticker")), F.when(F.col(f"date_{h}").isNull(), None)
    for name in ("train", "val"):
        if name in last:
            split = split.when(at <= F.struct(F.lit(last[name]["date"]), F.lit(last[name]["ticker"])), name)
    return examples.withColumn(f"split_{h}", split.otherwise("test"))


def forecast_horizons(merged: DataFrame, out_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """One row per ticker with a full window and horizon: the forecast close, with the horizon's errors.

    A network for each horizon learns by what share the close changes, so that cheap and dear
    instruments count alike; errors are in units of the global scaling. Weights, the forecast and a
    CSV copy of it are written under ``out_dir``.
    """
    spark = merged.sparkSession
    complete, _, params, scaled = FC.inputs_from_merged(merged)
    lo, hi = {f: (a or 0.0, b or 0.0) for f, a, b in params}["close"]
    examples = horizon_examples(scaled, lo, hi)
    for h in HORIZONS:
        examples = with_holdout(examples, h)
    examples = FC.deal(examples).checkpoint()
    lenses = {str(h): NN.Lens(f"change_{h}", f"split_{h}") for h in HORIZONS}
    weights = NN.train_side_by_side(examples, lenses, epochs)
    newest = complete.groupBy("ticker").agg(F.max_by(F.struct(F.col("date").alias("last_date"), F.col("close").alias("last_close")), "date").alias("last")).select("ticker", "last.*")
    newest = FT.last_window(scaled).join(newest, "ticker").checkpoint()
    forecasts, errors = [], []
    for h in map(int, weights):
        forecasts.append(NN.predict(newest, weights[str(h)], out="change").select(
            "ticker", F.lit(h).alias("horizon"), "last_date", "last_close", (F.col("last_close") * (1 + F.col("change"))).alias("predicted_close")))
        tests = NN.predict(examples.where(F.col(f"split_{h}") == "test"), weights[str(h)])
        error, naive = F.col("close") * (1 + F.col("prediction")) - F.col(f"close_{h}"), F.col("close") - F.col(f"close_{h}")
        errors.append(tests.agg(F.lit(h).alias("horizon"), *[(rms(e) / (hi - lo or 1.0)).alias(name) for e, name in ((error, "test_rmse"), (naive, "last_close_rmse"))]))
    if not weights:
        schema = "ticker string, horizon int, last_date date, last_close double, predicted_close double, test_rmse double, last_close_rmse double"
        return C.write_table(spark.createDataFrame([], schema), workspace.join(out_dir, "forecast"))
    stored = [NN.weights_frame(spark, w).withColumn("horizon", F.lit(int(h))) for h, w in weights.items()]
    C.write_table(reduce(DataFrame.union, stored), workspace.join(out_dir, "weights"))
    out = C.write_table(reduce(DataFrame.union, forecasts).join(reduce(DataFrame.union, errors), "horizon").select(
        "ticker", "horizon", "last_date", "last_close", "predicted_close", "test_rmse", "last_close_rmse"), workspace.join(out_dir, "forecast"))
    csv_sink(out, workspace.join(out_dir, "forecast_csv"))
    return out


def multi_step_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each ticker's close on the next five trading days."""
    out_dir = out_dir or workspace.table_dir(spark, "multi_step_forecast_job", tables_dir)
    return forecast_horizons(C.merged_table(spark, tables_dir), out_dir)
