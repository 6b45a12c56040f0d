"""Reference SQL (DuckDB dialect) for the daily-count and snapshot queries."""

from __future__ import annotations

from epistream import schemas as S
from epistream.plans.feed_sql import _time
from epistream.sources.snapshots import COUNTRY_FIELDS, GLOBAL_FIELDS

_RESOLVED = """
resolved AS (
  SELECT * FROM daily_counts WHERE report_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_code, report_time
                             ORDER BY loaded_at DESC, count_id DESC) = 1)"""

_TOTALS = f"""
totals AS (
  SELECT r.count_id, r.country_code, r.country_name, r.report_time,
    r.new_confirmed, r.new_deaths, r.new_recovered,
    CAST(coalesce(b.total_confirmed, 0) + SUM(coalesce(r.new_confirmed, 0)) OVER w AS BIGINT)
      AS total_confirmed,
    CAST(coalesce(b.total_deaths, 0) + SUM(coalesce(r.new_deaths, 0)) OVER w AS BIGINT)
      AS total_deaths,
    CAST(coalesce(b.total_recovered, 0) + SUM(coalesce(r.new_recovered, 0)) OVER w AS BIGINT)
      AS total_recovered
  FROM resolved r LEFT JOIN opening_balances b ON r.country_code = b.country_code
  WINDOW w AS (PARTITION BY r.country_code ORDER BY r.report_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

RUNNING_TOTALS_SQL = f"WITH {_RESOLVED},{_TOTALS}\nSELECT * FROM totals"

GLOBAL_ROLLUP_SQL = f"""WITH {_RESOLVED},{_TOTALS}
SELECT report_time,
  CAST(SUM(new_confirmed) AS BIGINT) AS new_confirmed,
  CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
  CAST(SUM(new_recovered) AS BIGINT) AS new_recovered,
  CAST(SUM(total_confirmed) AS BIGINT) AS total_confirmed,
  CAST(SUM(total_deaths) AS BIGINT) AS total_deaths,
  CAST(SUM(total_recovered) AS BIGINT) AS total_recovered,
  CAST(count(*) AS BIGINT) AS n_areas
FROM totals GROUP BY report_time"""

COUNTRY_SLUG_SQL = """
SELECT DISTINCT country_name, replace(lower(country_name), ' ', '-') AS slug
FROM daily_counts"""


def _int(doc: str, path: str) -> str:
    return (
        f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END)"
    )


def _flat_column(name: str, kind: str) -> str:
    if name in GLOBAL_FIELDS:
        return f"{_int('j', '$.Global.' + GLOBAL_FIELDS[name])} AS {name}"
    if kind == S.COUNT:
        return f"{_int('el', '$.' + COUNTRY_FIELDS[name])} AS {name}"
    if kind == S.TEXT:
        return f"json_extract_string(el, '$.{COUNTRY_FIELDS[name]}') AS {name}"
    date_text = "json_extract_string(el, '$.Date')"
    return f"{_time(date_text)} AS {name}"


_FLAT = f"""
docs AS (SELECT doc_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS j
         FROM snapshot_docs),
objs AS (SELECT * FROM docs
         WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.Countries') = 'ARRAY'),
positions AS (SELECT doc_id, fetched_at, j,
                unnest(range(CAST(json_array_length(j, '$.Countries') AS BIGINT))) AS pos
              FROM objs),
elements AS (SELECT doc_id, fetched_at, j, pos,
               json_extract(j, '$.Countries[' || pos || ']') AS el FROM positions),
flat AS (
  SELECT doc_id, CAST(pos AS INTEGER) AS entry_pos, fetched_at,
    {", ".join(_flat_column(n, k) for n, k in S.FEED_FIELDS)}
  FROM elements WHERE el IS NOT NULL AND json_type(el) <> 'NULL')"""

FLATTEN_SNAPSHOT_SQL = f"WITH {_FLAT}\nSELECT * FROM flat"


def _token(name: str, kind: str) -> str:
    if kind == S.COUNT:
        return f"coalesce(CAST({name} AS VARCHAR), '')"
    if kind == S.TIME:
        return f"coalesce(strftime({name}, '%Y-%m-%dT%H:%M:%SZ'), '')"
    return f"coalesce({name}, '')"


SNAPSHOT_FEED_JOB_SQL = f"""WITH {_FLAT}
SELECT doc_id, entry_pos,
  {" || ',' || ".join(_token(n, k) for n, k in S.FEED_FIELDS)} AS value
FROM flat"""
