"""What to fetch next: the date ranges in which an instrument's bars are missing.

The landed bars themselves tell on which dates an exchange traded, so no holiday
calendar is needed. Each instrument is expected on its exchange's trading dates from
its listing on; that is about as many rows as there are bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermood.functions.dates import zone_date
from tickermood.functions.stats import nan_to_null


def trading_dates(bars: DataFrame) -> DataFrame:
    """``(exchange, dates)``: the dates on which some instrument of it has a row, as an
    array in order, one entry a day however many instruments there are."""
    return bars.groupBy("exchange").agg(F.array_sort(F.collect_set("date")).alias("dates"))


def missing_ranges(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(ticker, start_date, end_date, missing_dates)`` for each run of trading dates that
    an instrument misses.

    A date is missed without a row, or if the latest fetch of it has no close. Dates are those of
    the exchange's own zone. ``end_date`` is the day after the last missed date, as fetches leave their
    end out, and ``missing_dates`` counts the trading dates in the range. Bars of unknown tickers are ignored.
    """
    listed = instruments.select("ticker", "exchange", "exchange_tz", "listed_on")
    bars = raw.join(listed, "ticker").select("ticker", "exchange", zone_date(F.col("bar_time"), F.col("exchange_tz")).alias("date"), "fetched_at", "bar_time", "close")
    bars = bars.groupBy("exchange", "ticker", "date").agg(F.max_by(F.struct(nan_to_null(F.col("close")).alias("close")), F.struct("fetched_at", "bar_time")).alias("row")).checkpoint()
    expected = listed.join(trading_dates(bars), "exchange").select("ticker", "listed_on", F.posexplode("dates").alias("place", "date")).where("date >= listed_on")
    present = bars.where("row.close is not null").select("ticker", "date")
    missed = expected.join(present, ["ticker", "date"], "left_anti")
    # Neighbouring trading dates keep the same distance to their rank among the missed ones.
    run = F.col("place") - F.row_number().over(Window.partitionBy("ticker").orderBy("place"))
    return missed.withColumn("run", run).groupBy("ticker", "run").agg(
        F.min("date").alias("start_date"), F.date_add(F.max("date"), 1).alias("end_date"), F.count("*").alias("missing_dates")).drop("run")
