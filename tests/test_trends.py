"""Trends, gaps, growth and reconciliation against their reference SQL."""

from __future__ import annotations

import pytest

from epistream.plans import feed_queries as Q
from epistream.plans import trend_sql as SQL
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", [
    "trailing_week_trend", "cumulative_count_breaks", "ordered_weekly_growth", "daily_counts_feed_reconciliation"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    assert assert_same_rows(getattr(Q, name)(spark, tables), getattr(SQL, f"{name.upper()}_SQL"), tables) > 0


def test_continent_lookup_parses_no_count(spark, sf001):
    plan = Q.continent_lookup(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "_tokens" in plan and "bigint" not in plan and "timestamp" not in plan
