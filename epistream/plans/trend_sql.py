"""Reference SQL (DuckDB dialect) for the trend, gap, growth and reconciliation queries."""

from __future__ import annotations

from epistream.plans.feed_sql import PARSE_FEED_SQL

_OBSERVED = f"""WITH feed AS ({PARSE_FEED_SQL}),
observed AS (
  SELECT * FROM feed WHERE country_code IS NOT NULL AND extracted_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_code, extracted_timestamp ORDER BY msg_id DESC) = 1)"""

TRAILING_WEEK_TREND_SQL = f"""{_OBSERVED},
sums AS (
  SELECT o.country_code, o.extracted_timestamp, any_value(o.country_name) AS country_name,
    sum(p.country_new_confirmed) FILTER (p.extracted_timestamp > o.extracted_timestamp - INTERVAL 7 DAY) AS cases_7d,
    sum(p.country_new_deaths) FILTER (p.extracted_timestamp > o.extracted_timestamp - INTERVAL 7 DAY) AS deaths_7d,
    sum(p.country_new_confirmed) FILTER (p.extracted_timestamp <= o.extracted_timestamp - INTERVAL 7 DAY)
      AS prior_cases_7d
  FROM observed o JOIN observed p ON o.country_code = p.country_code
    AND p.extracted_timestamp <= o.extracted_timestamp
    AND p.extracted_timestamp > o.extracted_timestamp - INTERVAL 14 DAY
  GROUP BY 1, 2)
SELECT country_code, extracted_timestamp, country_name, cases_7d::BIGINT AS cases_7d, deaths_7d::BIGINT AS deaths_7d,
  prior_cases_7d::BIGINT AS prior_cases_7d,
  (cases_7d - prior_cases_7d)::DOUBLE / nullif(prior_cases_7d, 0) * 100 AS change_pct
FROM sums"""

CUMULATIVE_COUNT_BREAKS_SQL = f"""{_OBSERVED},
gaps AS (
  SELECT country_code, extracted_timestamp,
    lag(extracted_timestamp) OVER area AS previous_timestamp,
    country_total_confirmed - lag(country_total_confirmed) OVER area - country_new_confirmed AS confirmed_gap,
    country_total_deaths - lag(country_total_deaths) OVER area - country_new_deaths AS deaths_gap,
    country_total_recovered - lag(country_total_recovered) OVER area - country_new_recovered AS recovered_gap
  FROM observed WINDOW area AS (PARTITION BY country_code ORDER BY extracted_timestamp))
SELECT * FROM gaps
WHERE previous_timestamp IS NOT NULL AND (
  coalesce(confirmed_gap, 0) <> 0 OR coalesce(deaths_gap, 0) <> 0 OR coalesce(recovered_gap, 0) <> 0)"""

ORDERED_WEEKLY_GROWTH_SQL = f"""WITH feed AS ({PARSE_FEED_SQL}),
weeks AS (
  SELECT *, time_bucket(INTERVAL 7 DAY, extracted_timestamp, TIMESTAMP '1970-01-01') AS window_start
  FROM feed WHERE extracted_timestamp IS NOT NULL),
ends AS (
  SELECT country_code, country_name, window_start,
    first(country_new_confirmed ORDER BY extracted_timestamp, msg_id DESC)
      FILTER (country_new_confirmed IS NOT NULL) AS first_new_cases,
    first(country_new_confirmed ORDER BY extracted_timestamp DESC, msg_id DESC)
      FILTER (country_new_confirmed IS NOT NULL) AS last_new_cases
  FROM weeks GROUP BY ALL)
SELECT country_code, country_name, window_start, window_start + INTERVAL 7 DAY AS window_end,
  first_new_cases, last_new_cases,
  (last_new_cases - first_new_cases)::DOUBLE / nullif(first_new_cases, 0) * 100 AS ordered_growth_rate
FROM ends"""

DAILY_COUNTS_FEED_RECONCILIATION_SQL = f"""WITH feed AS ({PARSE_FEED_SQL}),
t AS (
  SELECT country_code, report_time::DATE AS report_date, new_confirmed, new_deaths, new_recovered
  FROM feed_daily_counts WHERE report_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_code, report_time::DATE ORDER BY loaded_at DESC, count_id DESC) = 1),
f AS (
  SELECT country_code, extracted_timestamp::DATE AS report_date,
    country_new_confirmed, country_new_deaths, country_new_recovered
  FROM feed WHERE country_code IS NOT NULL AND extracted_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_code, extracted_timestamp::DATE ORDER BY msg_id DESC) = 1)
SELECT country_code, report_date, t.new_confirmed AS table_new_confirmed, t.new_deaths AS table_new_deaths,
  t.new_recovered AS table_new_recovered, f.country_new_confirmed AS feed_new_confirmed,
  f.country_new_deaths AS feed_new_deaths, f.country_new_recovered AS feed_new_recovered,
  CASE WHEN f.report_date IS NULL THEN 'only_table' WHEN t.report_date IS NULL THEN 'only_feed'
    WHEN (t.new_confirmed, t.new_deaths, t.new_recovered) IS NOT DISTINCT FROM
      (f.country_new_confirmed, f.country_new_deaths, f.country_new_recovered) THEN 'agree'
    ELSE 'differ' END AS status
FROM t FULL JOIN f USING (country_code, report_date)"""
