"""Physical-plan checks: native expressions, partial aggregation, bounded top-k."""

from __future__ import annotations

import pytest
from epistream.plans import feed_queries as FQ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_top_k_does_not_sort_everything(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(FQ.top_countries(spark, sf0001))


def test_per_window_top_k_limits_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in _plan(FQ.top_countries_per_window(spark, sf0001))
