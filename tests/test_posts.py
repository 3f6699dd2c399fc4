import pandas as pd
import regex

from tickermood.operators import posts as P
from tickermood.plans import common as C
from tickermood.plans import forum


def _latest(df, key):
    return df.sort_values("fetched_at").groupby(key, as_index=False).tail(1)


def test_comment_rollup_matches_brute_force(spark, odd):
    comments = _latest(pd.read_parquet(f"{odd}/forum_comments.parquet"), "comment_id")
    top = comments[comments["parent_id"].isna()].sort_values(["post_id", "position", "comment_id"])
    want = {}
    for pid, g in top.groupby("post_id"):
        bodies = [b if isinstance(b, str) else "" for b in g["body"].head(100)]
        want[pid] = (" ||| ".join(bodies), len(bodies), len(g))
    got = {r["post_id"]: (r["comments"], r["n_joined"], r["n_top_level"]) for r in C.rollup(spark, odd).collect()}
    assert got == want


def test_comment_cap(spark, odd):
    comments = C.current_comments(spark, odd)
    capped = {r["post_id"]: r["n_joined"] for r in P.comment_rollup(comments, cap=3).collect()}
    assert max(capped.values()) <= 3


def test_post_search_matches_brute_force(spark, odd):
    posts = _latest(pd.read_parquet(f"{odd}/forum_posts.parquet"), "post_id")
    forums = {c.lower() for c in pd.read_parquet(f"{odd}/forums.parquet")["community"]}
    aliases = {a.lower() for lst in pd.read_parquet(f"{odd}/instruments.parquet")["aliases"] for a in lst if a}
    want = set()
    for r in posts.itertuples():
        if r.community.lower() not in forums:
            continue
        words = set()
        for t in (r.title, r.body):
            if isinstance(t, str):
                words |= {w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", t)}
        if words & aliases:
            want.add(r.post_id)
    got = {r["post_id"] for r in forum.post_search(spark, odd).collect()}
    assert got == want


def test_newest_posts_per_community(spark, odd):
    posts = _latest(pd.read_parquet(f"{odd}/forum_posts.parquet"), "post_id").sort_values(["created_utc", "post_id"], ascending=False)
    posts["rank"] = posts.groupby("community").cumcount() + 1
    columns = ["community", "post_id", "created_utc", "rank"]
    want = set(posts.loc[posts["rank"] <= C.POSTS_PER_COMMUNITY, columns].itertuples(index=False, name=None))
    assert {tuple(r) for r in forum.newest_posts(spark, odd).collect()} == want
    current = C.current_posts(spark, odd, columns[:3])
    for limit in (1, 7):
        want = set(posts.loc[posts["rank"] <= limit, columns].itertuples(index=False, name=None))
        assert {tuple(r) for r in P.newest_per_group(current, "community", limit).select(columns).collect()} == want


def test_newest_rows_with_ties_and_nulls(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 5), ("a", 4, 900_000), ("b", 5, None), ("b", 6, 7), ("b", 7, None), (None, 8, 1), (None, 9, 2)]
    df = spark.createDataFrame(rows, "community string, post_id long, created_utc long")
    got = {(r["community"], r["post_id"], r["rank"]) for r in P.newest_per_group(df, "community", 2).collect()}
    assert got == {("a", 4, 1), ("a", 3, 2), ("b", 6, 1), ("b", 7, 2), (None, 9, 1), (None, 8, 2)}
    assert P.newest_per_group(df.limit(0), "community", 2).count() == 0


def test_post_records_timestamps_ignore_session_zone(spark, odd):
    r = forum.post_records(spark, odd).orderBy("post_id").first()
    posts = pd.read_parquet(f"{odd}/forum_posts.parquet")
    sec = int(posts.loc[posts.post_id == r["post_id"], "created_utc"].iloc[0])
    assert r["timestamp"] == pd.Timestamp(sec, unit="s").to_pydatetime()


def test_raw_posts_rules(spark, odd):
    raw = C.raw_posts(spark, odd).toPandas()
    assert raw["post_id"].is_unique
    forums = set(pd.read_parquet(f"{odd}/forums.parquet")["community"])
    assert set(raw["community"]) <= forums
    assert raw["comments"].notna().all()
