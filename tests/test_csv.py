import datetime as dt
import tempfile

from tickermood.schemas import CLEAN_BARS, RAW_POSTS
from tickermood.sources.csv_io import csv_scan, csv_sink


def test_round_trip_of_awkward_text(spark):
    # Made-up rows with every awkward character class the posts can hold.
    rows = [
        (1, "A", None, "", 1, 2, dt.datetime(2020, 1, 1, 3, 4, 5), "u", 'x "q" ,\r\n line\\'),
        (2, " sp ", "a b \U0001F600  x", "\r", None, 0, None, None, "\n\n"),
        (3, "x", '""', '"', 3, 3, dt.datetime(1999, 12, 31, 23, 59, 59, 123456), ",", "trail\\"),
        (4, "देवनागरी", "ﬁ ligature", "   ", -1, 0, dt.datetime(1970, 1, 1), "", "a ||| b"),
    ]
    df = spark.createDataFrame(rows, RAW_POSTS)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/posts"
    csv_sink(df, path)
    back = csv_scan(spark, path, RAW_POSTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_every_field_but_null_is_quoted(spark):
    df = spark.createDataFrame([(1, None, "", 'a "b"')], "id long, x string, y string, z string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/quoted"
    csv_sink(df, path)
    assert [r["value"] for r in spark.read.text(path).collect()] == ['"id","x","y","z"', '"1",,"","a ""b"""']


def test_sink_overwrites_and_keeps_doubles_exact(spark):
    rows = [("^IDX", dt.date(2024, 1, 2), 0.1, 1e-300, 123456789.123456789, None, 5, 0.0, 2.0),
            ("A.B", dt.date(2024, 1, 3), 1 / 3, 2.5, 3.0, 7.0, None, 0.25, 0.0)]
    df = spark.createDataFrame(rows, CLEAN_BARS)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new/bars"
    csv_sink(df, path)
    csv_sink(df.limit(1), path)
    csv_sink(df, path)
    back = csv_scan(spark, path, CLEAN_BARS, multi_line=False)
    assert sorted(back.collect()) == sorted(df.collect())


def test_null_tokens_read_as_null(spark):
    # Made-up rows: a writer that spells missing text as NA.
    df = spark.createDataFrame([(1, "NA", "x"), (2, "ok", "n/a"), (3, None, "NAB")], "id long, a string, b string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/na"
    csv_sink(df, path)
    back = {r["id"]: (r["a"], r["b"]) for r in csv_scan(spark, path, df.schema, null_tokens=["NA", "n/a"]).collect()}
    assert back == {1: (None, "x"), 2: ("ok", None), 3: (None, "NAB")}
