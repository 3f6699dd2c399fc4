"""Technical indicators per ticker, in date order.

Frames count rows, never calendar days, and every window is partitioned by the
series key so tickers never mix. A ticker's clean series has at most one row per
trading day, so a partition-by-ticker window or group is bounded by the calendar
(about 250 rows a year) however large the table grows.

Rolling values are NULL until their frame holds ``n`` present values. The
exponential averages are recursive, which SQL windows cannot express, so they
run once per ticker in a grouped Arrow pass; everything else is a native window
expression that shares the same partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

INDICATOR_COLUMNS = [
    "sma_14", "ema_14", "rsi_14", "macd", "macd_signal", "macd_diff",
    "bb_upper", "bb_lower", "momentum_10", "obv",
]


def series_window(by=("ticker",), order=("date",)):
    return Window.partitionBy(*by).orderBy(*order)


def _frame(w, n: int):
    return w.rowsBetween(-(n - 1), Window.currentRow)


def sma(close: Column, n: int = 14, w=None) -> Column:
    """Mean of the last ``n`` closes; NULL unless all ``n`` are present."""
    f = _frame(w or series_window(), n)
    return F.when(F.count(close).over(f) == n, F.avg(close).over(f))


def rsi(close: Column, n: int = 14, w=None) -> Column:
    """``100*G/(G+L)`` with G, L the simple ``n``-row means of gains and losses;
    a change involving a NULL close is 0; NULL on the first ``n-1`` rows and when
    both means are 0."""
    w = w or series_window()
    change = F.coalesce(close - F.lag(close).over(w), F.lit(0.0))
    f = _frame(w, n)
    gain = F.avg(F.greatest(change, F.lit(0.0))).over(f)
    loss = F.avg(F.greatest(-change, F.lit(0.0))).over(f)
    full = F.count(F.lit(1)).over(f) == n
    return F.when(full, F.try_divide(F.lit(100.0) * gain, gain + loss))


def bollinger(close: Column, n: int = 20, width: float = 2.0, w=None) -> tuple[Column, Column]:
    """Mean plus and minus ``width`` sample deviations over ``n`` rows."""
    f = _frame(w or series_window(), n)
    full = F.count(close).over(f) == n
    m = F.avg(close).over(f)
    sd = F.stddev_samp(close).over(f)
    return F.when(full, m + F.lit(width) * sd), F.when(full, m - F.lit(width) * sd)


def momentum(close: Column, n: int = 10, w=None) -> Column:
    """Close minus the close ``n`` rows earlier."""
    return close - F.lag(close, n).over(w or series_window())


def obv(close: Column, volume: Column, w=None) -> Column:
    """On-balance volume: 0 on the first row, then +volume on a rise, -volume on a
    fall, unchanged on a tie or a NULL close; NULL volume counts as 0."""
    w = w or series_window()
    prev = F.lag(close).over(w)
    step = (
        F.when(close > prev, F.coalesce(volume, F.lit(0)))
        .when(close < prev, -F.coalesce(volume, F.lit(0)))
        .otherwise(F.lit(0))
    )
    return F.sum(step.cast("long")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def ema_values(x: np.ndarray, span: float) -> np.ndarray:
    """Exponential average seeded with the first present value.

    A NULL repeats the previous value; a present value after ``g`` NULLs gives
    ``(d*prev + a*x)/(d + a)`` with ``d = (1-a)**(g+1)``. Rows before the first
    present value stay NaN (NULL).
    """
    return pd.Series(x, dtype="float64").ewm(span=span, adjust=False).mean().to_numpy()


EMA_SCHEMA_FIELDS = [
    T.StructField("ema_14", T.DoubleType()),
    T.StructField("macd", T.DoubleType()),
    T.StructField("macd_signal", T.DoubleType()),
    T.StructField("macd_diff", T.DoubleType()),
]


def _ema_group(order: str, close: str, span: int, fast: int, slow: int, signal: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = pdf[close].astype("float64").to_numpy()
        pdf["ema_14"] = ema_values(x, span)
        line = ema_values(x, fast) - ema_values(x, slow)
        sig = ema_values(line, signal)
        pdf["macd"] = line
        pdf["macd_signal"] = sig
        pdf["macd_diff"] = line - sig
        return pdf

    return run


def with_exponential_averages(
    df: DataFrame, by=("ticker",), order="date", close="close",
    span: int = 14, fast: int = 12, slow: int = 26, signal: int = 9,
) -> DataFrame:
    """Append ema_14, macd, macd_signal and macd_diff, one grouped Arrow pass per
    series. Groups are one ticker's daily series, bounded by the calendar."""
    schema = T.StructType(list(df.schema.fields) + EMA_SCHEMA_FIELDS)
    fn = _ema_group(order, close, span, fast, slow, signal)
    out = df.groupBy(*by).applyInPandas(fn, schema)
    # pandas hands back NaN for "no value yet"; the table never carries NaN.
    return out.withColumns({f.name: F.nanvl(F.col(f.name), F.lit(None).cast("double")) for f in EMA_SCHEMA_FIELDS})


def with_indicators(df: DataFrame, by=("ticker",), order="date") -> DataFrame:
    """All ten indicators on every row. The native windows run first and the
    grouped Arrow pass after them, so both share one shuffle by the series key
    (the grouped pass's output partitioning is opaque to the planner)."""
    w = series_window(by, (order,))
    close = F.col("close")
    upper, lower = bollinger(close, 20, 2.0, w)
    windowed = df.withColumns({
        "sma_14": sma(close, 14, w),
        "rsi_14": rsi(close, 14, w),
        "bb_upper": upper,
        "bb_lower": lower,
        "momentum_10": momentum(close, 10, w),
        "obv": obv(close, F.col("volume"), w),
    })
    return with_exponential_averages(windowed, by=by, order=order)
