"""Reference SQL (DuckDB dialect) for the feed queries.

Each constant states, independently of the Spark code, what one query in
``feed_queries`` returns, over views named like the input tables. The test
suite runs both and compares the rows.
"""

from __future__ import annotations

from epistream import schemas as S

# Decode as UTF-8 (invalid bytes become U+FFFD) and split at every comma.
_TOKENS = """
decoded AS (
  SELECT msg_id,
    CASE WHEN value IS NULL THEN NULL
         WHEN try(decode(value)) IS NOT NULL THEN decode(value)
         ELSE replace(decode(value, 'replace'), '?', chr(65533)) END AS txt
  FROM feed_log),
tok AS (SELECT msg_id, txt, string_split(txt, ',') AS t FROM decoded)"""


def _count(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract(trim({x}, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END)"
    )


def _time(x: str) -> str:
    offset = (
        f"(CASE WHEN regexp_matches({x}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
        f"(CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER)) "
        f"ELSE 0 END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(TRY_CAST({x} AS DATE) AS TIMESTAMP) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}"
        f"(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST(regexp_replace(regexp_replace({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', ''), "
        f"'(\\.[0-9]{{6}})[0-9]+', '\\1') AS TIMESTAMP) "
        f"- to_minutes({offset}) END)"
    )


def _field(i: int, name: str, kind: str) -> str:
    x = f"t[{i + 1}]"
    if kind == S.COUNT:
        return f"{_count(x)} AS {name}"
    if kind == S.TIME:
        return f"{_time(x)} AS {name}"
    return f"{x} AS {name}"


_PARSED = (
    "parsed AS (SELECT msg_id, "
    + ", ".join(_field(i, n, k) for i, (n, k) in enumerate(S.FEED_FIELDS))
    + " FROM tok)"
)


def _rate(num: str) -> str:
    return (
        f"(CASE WHEN country_total_confirmed > 0 THEN CAST({num} AS DOUBLE) / "
        f"CAST(country_total_confirmed AS DOUBLE) * 100.0 "
        f"WHEN country_total_confirmed <= 0 THEN 0.0 END)"
    )


_RATED = (
    "rated AS (SELECT *, "
    f"{_rate('country_total_deaths')} AS death_rate, "
    f"{_rate('country_total_recovered')} AS recovery_rate FROM parsed)"
)

_CONTINENTS = (
    "continents(code, continent) AS (VALUES "
    + ", ".join(f"('{c}', '{k}')" for k, codes in S.CONTINENT_CODES.items() for c in codes)
    + ")"
)

_PREFIX = f"WITH {_TOKENS},\n{_PARSED},\n{_RATED},\n{_CONTINENTS}"

PARSE_FEED_SQL = f"{_PREFIX}\nSELECT * FROM parsed"

RATED_FEED_SQL = f"{_PREFIX}\nSELECT * FROM rated"

FEED_QUARANTINE_SQL = f"""{_PREFIX},
judged AS (
  SELECT tok.msg_id, tok.txt,
    CASE WHEN f.value IS NULL THEN 'null_value'
         WHEN try(decode(f.value)) IS NULL THEN 'not_utf8'
         WHEN len(tok.t) <> 16 THEN 'field_count'
         WHEN {" OR ".join(f"p.{n} IS NULL" for n, k in S.FEED_FIELDS if k == S.COUNT)} THEN 'bad_count'
         WHEN p.extracted_timestamp IS NULL THEN 'bad_time'
         WHEN trim(p.country_code, ' ') = '' THEN 'no_code' END AS reason
  FROM tok JOIN feed_log f USING (msg_id) JOIN parsed p USING (msg_id))
SELECT msg_id, reason,
  CASE WHEN reason IN ('null_value', 'not_utf8') THEN NULL ELSE txt END AS value_text
FROM judged WHERE reason IS NOT NULL"""

CONTINENT_LOOKUP_SQL = f"""{_PREFIX}
SELECT d.country_code, coalesce(c.continent, 'Other') AS continent
FROM (SELECT DISTINCT country_code FROM parsed) d
LEFT JOIN continents c ON d.country_code = c.code"""

COUNTRY_METRICS_SQL = f"""{_PREFIX}
SELECT DISTINCT country_code, country_name, country_new_deaths, country_new_recovered,
  country_new_confirmed, extracted_timestamp, recovery_rate, death_rate
FROM rated"""

GLOBAL_METRICS_SQL = f"""{_PREFIX}
SELECT DISTINCT global_new_confirmed, global_new_deaths, global_new_recovered,
  global_total_confirmed, global_total_deaths, global_total_recovered, extracted_timestamp
FROM parsed"""


def _continent_weekly(source: str, code: str = "r.country_code") -> str:
    return f"""
SELECT coalesce(c.continent, 'Other') AS continent,
  CAST(SUM(r.country_new_confirmed) AS BIGINT) AS continent_new_cases,
  CAST(SUM(r.country_new_deaths) AS BIGINT) AS continent_new_deaths,
  CAST(SUM(r.country_new_recovered) AS BIGINT) AS continent_new_recovered,
  AVG(r.death_rate) AS avg_death_rate,
  AVG(r.recovery_rate) AS avg_recovery_rate,
  time_bucket(INTERVAL '7 days', r.extracted_timestamp, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '7 days', r.extracted_timestamp, TIMESTAMP '1970-01-01')
    + INTERVAL '7 days' AS window_end
FROM {source} r LEFT JOIN continents c ON {code} = c.code
WHERE r.extracted_timestamp IS NOT NULL
GROUP BY 1, 7, 8"""


CONTINENT_WEEKLY_SQL = f"{_PREFIX}{_continent_weekly('rated')}"

AREA_CONTINENT_WEEKLY_SQL = _PREFIX + _continent_weekly(
    "rated", "upper(regexp_extract(trim(r.country_code, ' '), '^([A-Za-z]{2})(-.*)?$', 1))")

CONTINENT_WEEKLY_DEDUP_SQL = f"""{_PREFIX},
latest AS (
  SELECT * FROM rated
  QUALIFY row_number() OVER (PARTITION BY country_code, extracted_timestamp
                             ORDER BY msg_id DESC) = 1)
{_continent_weekly('latest')}"""

COUNTRY_WEEKLY_SQL = f"""{_PREFIX}
SELECT country_code, country_name,
  AVG(death_rate) AS weekly_death_rate,
  CAST(SUM(country_new_confirmed) AS BIGINT) AS weekly_new_cases,
  CAST(SUM(country_new_deaths) AS BIGINT) AS weekly_new_deaths,
  time_bucket(INTERVAL '7 days', extracted_timestamp, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '7 days', extracted_timestamp, TIMESTAMP '1970-01-01')
    + INTERVAL '7 days' AS window_end,
  (CAST(MAX(country_new_confirmed) AS DOUBLE) - CAST(MIN(country_new_confirmed) AS DOUBLE))
    / NULLIF(CAST(MIN(country_new_confirmed) AS DOUBLE), 0) * 100.0 AS weekly_growth_rate
FROM rated WHERE extracted_timestamp IS NOT NULL
GROUP BY country_code, country_name, 6, 7"""

_MONTHLY = """
monthly AS (
  SELECT country_name, country_code,
    AVG(death_rate) AS average_death_rate,
    AVG(country_new_confirmed) AS monthly_avg_cases,
    AVG(country_new_deaths) AS monthly_avg_deaths,
    CAST(SUM(country_new_confirmed) AS BIGINT) AS total_cases,
    CAST(SUM(country_new_deaths) AS BIGINT) AS total_deaths,
    time_bucket(INTERVAL '30 days', extracted_timestamp, TIMESTAMP '1970-01-01') AS window_start,
    time_bucket(INTERVAL '30 days', extracted_timestamp, TIMESTAMP '1970-01-01')
      + INTERVAL '30 days' AS window_end
  FROM rated WHERE extracted_timestamp IS NOT NULL
  GROUP BY country_code, country_name, 8, 9)"""

COUNTRY_MONTHLY_SQL = f"{_PREFIX},{_MONTHLY}\nSELECT * FROM monthly"

TOP_COUNTRIES_SQL = f"""{_PREFIX},{_MONTHLY}
SELECT * FROM monthly
ORDER BY total_cases DESC NULLS LAST, window_start, country_code NULLS LAST,
  country_name NULLS LAST
LIMIT 10"""

TOP_COUNTRIES_PER_WINDOW_SQL = f"""{_PREFIX},{_MONTHLY}
SELECT window_start, CAST(rank AS INTEGER) AS rank, country_name, country_code,
  average_death_rate, monthly_avg_cases, monthly_avg_deaths, total_cases, total_deaths,
  window_end
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total_cases DESC NULLS LAST,
        country_code NULLS LAST, country_name NULLS LAST) AS rank FROM monthly)
WHERE rank <= 10"""

LATEST_BY_COUNTRY_SQL = f"""{_PREFIX}
SELECT country_code, country_name, country_new_confirmed, country_new_deaths,
  country_new_recovered, country_total_confirmed, country_total_deaths,
  country_total_recovered, country_slug, extracted_timestamp, msg_id
FROM parsed
WHERE country_code IS NOT NULL AND extracted_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code
                           ORDER BY extracted_timestamp DESC, msg_id DESC) = 1"""

LATEST_GLOBAL_SQL = f"""{_PREFIX}
SELECT global_new_confirmed, global_new_deaths, global_new_recovered, extracted_timestamp
FROM (SELECT DISTINCT global_new_confirmed, global_new_deaths, global_new_recovered,
        global_total_confirmed, global_total_deaths, global_total_recovered,
        extracted_timestamp FROM parsed)
WHERE extracted_timestamp IS NOT NULL
ORDER BY extracted_timestamp DESC, global_new_confirmed DESC NULLS LAST,
  global_new_deaths DESC NULLS LAST, global_new_recovered DESC NULLS LAST
LIMIT 1"""

_POSITIVE = """
positive AS (
  SELECT DISTINCT country_code, country_name, country_new_deaths, country_new_recovered,
    country_new_confirmed, extracted_timestamp, recovery_rate, death_rate
  FROM rated WHERE country_new_confirmed > 0)"""

POSITIVE_CASES_SQL = f"{_PREFIX},{_POSITIVE}\nSELECT * FROM positive"

TOP_NEW_CASES_SQL = f"""{_PREFIX},{_POSITIVE}
SELECT CAST(row_number() OVER (ORDER BY country_new_confirmed DESC,
         extracted_timestamp NULLS LAST, country_code NULLS LAST,
         country_name NULLS LAST) AS INTEGER) AS rank,
  country_name, country_new_confirmed
FROM positive
ORDER BY rank LIMIT 3"""

TOP_NEW_CASES_PER_DATE_SQL = f"""{_PREFIX},{_POSITIVE}
SELECT extracted_timestamp, CAST(rank AS INTEGER) AS rank, country_code, country_name,
  country_new_confirmed
FROM (SELECT *, row_number() OVER (PARTITION BY extracted_timestamp
        ORDER BY country_new_confirmed DESC, country_code NULLS LAST,
        country_name NULLS LAST) AS rank
      FROM positive WHERE extracted_timestamp IS NOT NULL)
WHERE rank <= 3"""

LAND_FEED_BY_DATE_SQL = f"""{_PREFIX}
SELECT *, CAST(extracted_timestamp AS DATE) AS event_date FROM rated"""

LATE_MESSAGE_PROFILE_SQL = f"""{_PREFIX},
timed AS (SELECT msg_id, extracted_timestamp AS ts FROM parsed WHERE extracted_timestamp IS NOT NULL),
seen AS (SELECT *, max(ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sb
         FROM timed),
lagged AS (SELECT *, (epoch_us(sb) - epoch_us(ts)) / 86400000000.0 AS lag FROM seen)
SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') + INTERVAL '7 days' AS window_end,
  count(*) AS messages,
  count(*) FILTER (WHERE lag > 7) AS late_7d,
  count(*) FILTER (WHERE lag > 30) AS late_30d,
  max(greatest(coalesce(lag, 0.0), 0.0)) AS max_lag_days
FROM lagged GROUP BY 1, 2"""


def _rows_by_day(name: str, keys: str, days: int) -> str:
    """Per delivery day, the result rows whose first message came that day, and those that had one before."""
    return f"""
{name}_keys AS (
  SELECT DISTINCT {keys}, time_bucket(INTERVAL '{days} days', ts, TIMESTAMP '1970-01-01') AS window_start, day
  FROM delivered WHERE ts IS NOT NULL),
{name} AS (
  SELECT day, count(*) FILTER (WHERE day = first_day) AS added, count(*) FILTER (WHERE day > first_day) AS updated
  FROM (SELECT day, min(day) OVER (PARTITION BY {keys}, window_start) AS first_day FROM {name}_keys) GROUP BY day)"""


DAILY_REFRESH_SQL = f"""{_PREFIX},
delivered AS (
  SELECT p.country_code, p.country_name, coalesce(c.continent, 'Other') AS continent,
    p.extracted_timestamp AS ts, CAST(f.publish_time AS DATE) AS day
  FROM parsed p JOIN feed_log f USING (msg_id) LEFT JOIN continents c ON p.country_code = c.code),
{_rows_by_day('cw', 'country_code, country_name', 7)},
{_rows_by_day('kw', 'continent', 7)},
{_rows_by_day('cm', 'country_code, country_name', 30)}
SELECT d.day AS delivery_date, count(*) AS messages_loaded,
  count(*) FILTER (WHERE time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') + INTERVAL '7 days' <= d.day) AS late_messages,
  coalesce(any_value(cw.added), 0) AS country_weeks_added, coalesce(any_value(cw.updated), 0) AS country_weeks_updated,
  coalesce(any_value(kw.added), 0) AS continent_weeks_added, coalesce(any_value(kw.updated), 0) AS continent_weeks_updated,
  coalesce(any_value(cm.added), 0) AS country_months_added, coalesce(any_value(cm.updated), 0) AS country_months_updated
FROM delivered d LEFT JOIN cw USING (day) LEFT JOIN kw USING (day) LEFT JOIN cm USING (day) GROUP BY d.day"""
