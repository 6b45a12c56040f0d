"""Feed queries against their reference SQL on the shared test tables."""

from __future__ import annotations

import pytest

from epistream.plans import feed_queries as Q
from epistream.plans import feed_sql as SQL
from tests.oracle import assert_same_rows

CASES = [
    ("parse_feed", SQL.PARSE_FEED_SQL),
    ("rated_feed", SQL.RATED_FEED_SQL),
    ("feed_quarantine", SQL.FEED_QUARANTINE_SQL),
    ("continent_lookup", SQL.CONTINENT_LOOKUP_SQL),
    ("country_metrics", SQL.COUNTRY_METRICS_SQL),
    ("global_metrics", SQL.GLOBAL_METRICS_SQL),
    ("continent_weekly", SQL.CONTINENT_WEEKLY_SQL),
    ("continent_weekly_dedup", SQL.CONTINENT_WEEKLY_DEDUP_SQL),
    ("area_continent_weekly", SQL.AREA_CONTINENT_WEEKLY_SQL),
    ("late_message_profile", SQL.LATE_MESSAGE_PROFILE_SQL),
    ("country_weekly", SQL.COUNTRY_WEEKLY_SQL),
    ("country_monthly", SQL.COUNTRY_MONTHLY_SQL),
    ("top_countries", SQL.TOP_COUNTRIES_SQL),
    ("top_countries_per_window", SQL.TOP_COUNTRIES_PER_WINDOW_SQL),
    ("latest_by_country", SQL.LATEST_BY_COUNTRY_SQL),
    ("latest_global", SQL.LATEST_GLOBAL_SQL),
    ("positive_cases", SQL.POSITIVE_CASES_SQL),
    ("top_new_cases", SQL.TOP_NEW_CASES_SQL),
    ("top_new_cases_per_date", SQL.TOP_NEW_CASES_PER_DATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    tables = f"{data_root}/{scale}"
    df = getattr(Q, name)(spark, tables)
    assert_same_rows(df, sql, tables)
