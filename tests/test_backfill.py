"""Missing ranges of made-up bars, worked out by hand."""

import datetime as dt

from tickermood.operators.backfill import missing_ranges


def at(day, hour=18):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_ranges(spark):
    zone, listed = "Asia/Kolkata", dt.date(2024, 1, 1)
    instruments = spark.createDataFrame(
        [("A", "X", zone, listed), ("B", "X", zone, listed), ("never", "X", zone, dt.date(2024, 1, 4)), ("future", "X", zone, dt.date(2025, 1, 1)), ("quiet", "Y", zone, listed)],
        "ticker string, exchange string, exchange_tz string, listed_on date")
    # 19:00 UTC is the next day in Kolkata: the exchange trades on 2, 3, 4, 8 and 9 January.
    bars = [("A", at(d, 19), 1.0, at(10)) for d in (1, 2, 3, 7, 8)]
    bars += [("B", at(1, 19), 5.0, at(10)), ("B", at(2, 19), 5.0, at(10)), ("B", at(2, 19), None, at(11)),  # the later fetch has no close
             ("B", at(3, 19), float("nan"), at(10)), ("B", at(7, 19), None, at(10)), ("B", at(7, 19), 5.0, at(11)), ("gone", at(20), 1.0, at(21))]
    found = missing_ranges(spark.createDataFrame(bars, "ticker string, bar_time timestamp, close double, fetched_at timestamp"), instruments)
    day = lambda n: dt.date(2024, 1, n)
    assert sorted(tuple(r) for r in found.collect()) == [("B", day(3), day(5), 2), ("B", day(9), day(10), 1), ("never", day(4), day(10), 3)]
