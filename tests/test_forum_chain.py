"""The forum chain end to end against a plain-Python brute force on the odd tables:
post selection, comment roll-up, cleaning, labels, daily summary and mentions."""

import datetime as dt

import pandas as pd
import regex
from plain_cleaning import py_normalize, py_tokens

from tickermood.functions import text as X
from tickermood.operators import sentiment as S
from tickermood.plans import common as C
from tickermood.plans import forum


def _latest(df, key):
    return df.sort_values("fetched_at").groupby(key, as_index=False).tail(1)


def _clean(s, stop):
    return " ".join(t for t in py_tokens(py_normalize(s)) if t not in stop)


def _label(text):
    toks = text.split(" ")
    pos = sum(t in S.POSITIVE_WORDS for t in toks)
    neg = sum(t in S.NEGATIVE_WORDS for t in toks)
    if text.strip() == "":
        return pos, neg, "Negative"
    if pos > neg:
        return pos, neg, "Positive"
    if neg > pos or pos > 0:
        return pos, neg, "Negative"
    return pos, neg, "Positive"


def brute_force(folder, stop):
    posts = _latest(pd.read_parquet(f"{folder}/forum_posts.parquet"), "post_id")
    comments = _latest(pd.read_parquet(f"{folder}/forum_comments.parquet"), "comment_id")
    forums = {c.lower(): c for c in pd.read_parquet(f"{folder}/forums.parquet")["community"]}
    inst = pd.read_parquet(f"{folder}/instruments.parquet")
    alias_of = {}
    for t, aliases in zip(inst["ticker"], inst["aliases"]):
        for a in aliases:
            if a:
                alias_of.setdefault(a.lower(), set()).add(t)
    start = int((dt.datetime(2010, 12, 3) - dt.datetime(1970, 1, 1)).total_seconds())
    keep = []
    for r in posts.itertuples():
        canon = forums.get(r.community.lower())
        if canon is None or r.created_utc < start:
            continue
        words = set()
        for t in (r.title, r.body):
            if isinstance(t, str):
                words |= {w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", t)}
        tickers = set().union(*[alias_of[w] for w in words if w in alias_of]) if words else set()
        if tickers:
            keep.append((r.post_id, canon, r.created_utc, tickers))
    sel = pd.DataFrame(keep, columns=["post_id", "community", "created_utc", "tickers"])
    sel = sel.sort_values(["created_utc", "post_id"], ascending=False).groupby("community").head(3000)
    top = comments[comments["parent_id"].isna()].sort_values(["post_id", "position", "comment_id"])
    rolled = {
        pid: " ||| ".join(b if isinstance(b, str) else "" for b in g["body"].head(100))
        for pid, g in top.groupby("post_id")
    }
    rows = []
    for r in sel.itertuples():
        pos, neg, lab = _label(_clean(rolled.get(r.post_id, ""), stop))
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(r.created_utc))).date()
        rows.append((r.post_id, day, r.community, pos, neg, lab, r.tickers))
    return pd.DataFrame(rows, columns=["post_id", "date", "community", "pos_hits", "neg_hits", "sentiment", "tickers"])


def test_forum_chain_matches_brute_force(spark, odd):
    want = brute_force(odd, set(X.english_stopwords()))
    got = forum.lexicon_sentiment_labels(spark, odd).toPandas()
    cols = ["post_id", "date", "community", "pos_hits", "neg_hits", "sentiment"]
    a = sorted(map(tuple, got[cols].itertuples(index=False)))
    b = sorted(map(tuple, want[cols].itertuples(index=False)))
    assert a == b

    summary = {(r["date"], r["community"]): r for r in S.daily_summary(forum.lexicon_sentiment_labels(spark, odd)).collect()}
    for (day, com), g in want.groupby(["date", "community"]):
        r = summary[(day, com)]
        npos = int((g["sentiment"] == "Positive").sum())
        nneg = int((g["sentiment"] == "Negative").sum())
        assert (r["count_positive"], r["count_negative"], r["count_total"]) == (npos, nneg, npos + nneg)
        assert r["positive_ratio"] == npos / max(npos + nneg, 1)
    assert len(summary) == want.groupby(["date", "community"]).ngroups

    mentions = {(r["ticker"], r["date"]): (r["mentions"], r["count_positive"], r["count_negative"])
                for r in forum.ticker_mention_sentiment(spark, odd).collect()}
    expect = {}
    for r in want.itertuples():
        for t in r.tickers:
            m, p, n = expect.get((t, r.date), (0, 0, 0))
            expect[(t, r.date)] = (m + 1, p + (r.sentiment == "Positive"), n + (r.sentiment == "Negative"))
    assert mentions == expect
