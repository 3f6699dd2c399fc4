"""Surges of mentions, against a plain count, whatever order posts arrive in."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tickermood.schemas import FORUM_POSTS
from tickermood.streaming.mentions import mention_surge_stream

DAY = 86_400


def test_late_and_corrected_posts_give_the_same_surges(spark):
    # Made-up posts about made-up instruments: (id, day, text, fetch).
    days = [0, 5, 29, 30, 30, 30, 30, 31, 60, 60, 60, 100, 100, 100]
    posts = [(i, day, "ACME up" if i % 2 else "buy acme!", 1) for i, day in enumerate(days)]
    posts += [(50, 100, "acme", 1), (50, 100, "Nothing named", 2), (51, 100, "nothing", 1), (51, 100, "Bolt and acme", 2), (52, 100, None, 1)]
    instruments = spark.createDataFrame([("AC", ["Acme", "ACME"]), ("BO", ["bolt"]), ("NO", [])], "ticker string, aliases array<string>")
    latest = {i: (day, text or "") for i, day, text, _ in sorted(posts, key=lambda p: p[3])}
    want = {}
    for ticker, word in (("AC", "acme"), ("BO", "bolt")):
        on = [day for day, text in latest.values() if word in text.lower()]
        for day in set(on):
            prior = sum(day - 30 <= d < day for d in on)
            want[ticker, day] = (on.count(day), prior, on.count(day) >= 3 and on.count(day) > 3 * prior / 30)
    assert {surge for *_, surge in want.values()} == {True, False}
    for order in (posts, posts[::-1]):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for part in (order[::2], order[1::2], order[:4]):  # a restart between them; the last part comes again
            rows = spark.createDataFrame(part, "post_id long, day long, title string, fetch long").withColumn("created_utc", F.col("day") * DAY + 7)
            rows = rows.withColumn("fetched_at", F.timestamp_seconds("fetch"))
            rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FORUM_POSTS]).coalesce(1).write.mode("append").parquet(f"{root}/source")
            found = mention_surge_stream(spark, f"{root}/source", instruments, f"{root}/job")
        got = {(r["ticker"], (r["date"] - dt.date(1970, 1, 1)).days): tuple(r)[2:] for r in found.collect()}
        assert got == want
