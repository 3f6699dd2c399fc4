"""Physical-plan checks: pushdown, partial top-k, broadcast joins, no slow paths."""

import pytest

from tickermood.plans import common as C
from tickermood.plans import forecasting, forum, market


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


SLOW = ["NestedLoopJoin", "CartesianProduct", "BatchEvalPython"]


@pytest.mark.parametrize("fn", [
    market.indicator_job, market.asof_join, market.close_sma_sentiment, market.price_history,
    forum.land_forum_posts, forum.ticker_mention_sentiment, forum.comment_rollup,
    forecasting.sequence_windows, forecasting.train_val_test_split, forecasting.forecast_next,
], ids=lambda f: f.__name__)
def test_no_slow_operators(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not [k for k in SLOW if k in plan], plan


def test_price_history_pushes_range_to_scan(spark, sf001):
    plan = _plan(market.price_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(bar_time), GreaterThanOrEqual(bar_time" in plan


def test_comments_are_limited_before_the_shuffle(spark, sf001):
    plan = _plan(C.rollup(spark, sf001, with_counts=False))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(market.obv(spark, sf001))
    assert "ReadSchema: struct<ticker:string,bar_time:timestamp,close:double,volume:bigint,fetched_at:timestamp>" in plan


def test_split_offsets_are_broadcast(spark, sf001):
    plan = _plan(forecasting.train_val_test_split(spark, sf001))
    assert "SortMergeJoin" not in plan
