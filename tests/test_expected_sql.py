"""Each query against DuckDB SQL stating its expected result, on the odd tables and at sf0.01."""

import math

import duckdb
import pandas as pd
import pytest

from tickermood.plans import forum, market

CASES = [
    (market.land_price_bars, market.LAND_PRICE_BARS_SQL),
    (market.dedup_keep_first, market.DEDUP_KEEP_FIRST_SQL),
    (market.normalize_date, market.NORMALIZE_DATE_SQL),
    (market.backfill_ranges, market.BACKFILL_RANGES_SQL),
    (market.momentum, market.MOMENTUM_SQL),
    (market.obv, market.OBV_SQL),
    (market.forward_fill, market.FORWARD_FILL_SQL),
    (market.price_history, market.PRICE_HISTORY_SQL),
    (market.bar_quality_report, market.BAR_QUALITY_REPORT_SQL),
    (forum.lookback_filter, forum.LOOKBACK_FILTER_SQL),
    (forum.newest_posts, forum.NEWEST_POSTS_SQL),
    (forum.dedup_forum_comments, forum.DEDUP_FORUM_COMMENTS_SQL),
    (forum.comment_rollup, forum.COMMENT_ROLLUP_SQL),
]
TABLES = ["forums", "instruments", "price_bars", "forum_posts", "forum_comments"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, data_root, which, fn, sql):
    import os

    folder = os.path.join(data_root, which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    df = fn(spark, folder)
    spark_rows = df.collect()
    # Collected timestamps are naive local times of this process; compare in UTC.
    import datetime as dt

    fields = [f.dataType.typeName() for f in df.schema.fields]
    fixed = []
    for r in spark_rows:
        vals = []
        for v, t in zip(r, fields):
            if t == "timestamp" and v is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        fixed.append(vals)
    got = _rows(fixed)
    assert len(got) == len(want)
    assert got == want
