"""Returns after posts, against plain Python over the same rows."""

import math
import re

import pandas as pd
import pytest
from plain_cleaning import py_normalize, py_tokens
from pyspark.sql import functions as F

from tickermood.functions.text import english_stopwords
from tickermood.operators.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from tickermood.plans import signals
from tickermood.sources.tables import read_table


def label(text, stop):
    tokens = [t for t in py_tokens(py_normalize(text)) if t not in stop]
    up, down = (sum(t in words for t in tokens) for words in (POSITIVE_WORDS, NEGATIVE_WORDS))
    return "Positive" if tokens and (up > down or not up + down) else "Negative"


def latest(rows, *key):
    return {tuple(r[k] for k in key): r for r in sorted(rows, key=lambda r: r["fetched_at"])}.values()


def plain_returns(posts, comments, instruments, bars):
    closes, heard, stop = {}, {}, set(english_stopwords())
    for bar in sorted(latest(bars, "ticker", "bar_time"), key=lambda b: b["at"]):
        if bar["close"] is not None and 0 < bar["close"] < math.inf:
            closes.setdefault(bar["ticker"], []).append((bar["at"] + 86400, bar["close"]))
    for c in sorted(latest(comments, "comment_id"), key=lambda c: (c["position"], c["comment_id"])):
        if c["parent_id"] is None:
            heard.setdefault(c["post_id"], []).append(c)
    out = {}
    for post in latest(posts, "post_id"):
        words = {w.lower() for w in re.findall(r"[^\W_]+", f"{post['title'] or ''} {post['body'] or ''}")}
        for i in instruments:
            series = closes.get(i["ticker"], [])
            later = [k for k, (known, _) in enumerate(series) if known >= post["created_utc"]]
            if not words & {(a or "").lower() for a in i["aliases"]} or not later or not later[0]:
                continue
            known, entry = series[later[0]]
            said = [c["body"] or "" for c in heard.get(post["post_id"], []) if c["created_utc"] <= known][:100]
            returns = [series[later[0] + n][1] / entry - 1 if later[0] + n < len(series) else None for n in (1, 5)]
            out[post["post_id"], i["ticker"]] = (known, entry, label(" ||| ".join(said), stop), *returns)
    return out


def test_returns_equal_plain_python(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in ("forum_posts", "forum_comments", "instruments", "price_bars")}
    bars = tables["price_bars"].withColumn("at", F.unix_micros("bar_time") / 1e6)
    want = plain_returns(*([r.asDict() for r in t.collect()] for t in (tables["forum_posts"], tables["forum_comments"], tables["instruments"], bars)))
    found = signals.sentiment_signal_returns(spark, odd).withColumn("entry_time", F.unix_micros("entry_time") / 1e6).collect()
    got = {(r["post_id"], r["ticker"]): tuple(r)[2:] for r in found}
    assert got.keys() == want.keys() and len(found) == len(got) > 0
    for key, (known, entry, sentiment, *returns) in want.items():
        assert got[key][:3] == (known, entry, sentiment)
        assert [r is None for r in got[key][3:]] == [r is None for r in returns]
        assert [r for r in got[key][3:] if r is not None] == pytest.approx([r for r in returns if r is not None])


def test_comments_after_the_entry_change_nothing(spark):
    # Made-up posts about a made-up instrument; its closes are known at days 1 to 3.
    bars = pd.DataFrame({"ticker": "ZZ", "day": [0, 1, 2], "close": [10.0, 20.0, 30.0]})
    bars = spark.createDataFrame(bars).select("ticker", F.timestamp_seconds(F.col("day") * 86400).alias("bar_time"), "close", F.current_timestamp().alias("fetched_at"))
    posts = [(1, "Zed", None, 86400), (2, None, "zed!", 86401), (3, "zed", "", 3 * 86400), (4, "zed", "", 3 * 86400 + 1), (5, "zeds", "", 90000)]
    posts = spark.createDataFrame(posts, "post_id long, title string, body string, created_utc long")
    instruments = spark.createDataFrame([("ZZ", ["ZED", "", None])], "ticker string, aliases array<string>")
    comments = [(1, 2, None, 0, "strong rally", 2 * 86400), (2, 2, None, 1, "crash fraud scam", 2 * 86400 + 1), (3, 3, 1, 0, "rally", 5)]
    comments = spark.createDataFrame(comments, "comment_id long, post_id long, parent_id long, position long, body string, created_utc long")
    got = signals.signal_returns(posts, comments, instruments, bars).orderBy("post_id").drop("entry_time").collect()
    assert [tuple(r) for r in got] == [(2, "ZZ", 20.0, "Positive", 0.5, None), (3, "ZZ", 30.0, "Negative", None, None)]
