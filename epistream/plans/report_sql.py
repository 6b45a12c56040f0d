"""Reference SQL (DuckDB dialect) for landing the result topics.

Each constant states what one query of ``report_queries`` returns, over a
view named ``result_log``. The test suite compares both.
"""

from __future__ import annotations

from epistream import schemas as S
from epistream.functions.codec import TOPIC_KEYS


def _readable(topic: str) -> str:
    return (
        f"SELECT msg_id, batch_id, value FROM result_log WHERE topic = '{topic}' "
        "AND json_valid(value) AND json_type(value) = 'OBJECT'"
    )


def _field(key: str, sql_type: str) -> str:
    path = f"'$.{key}'"
    col = key.lower()
    if sql_type == "timestamp":
        return f"try_strptime(json_extract_string(value, {path}), '%Y-%m-%d %H:%M:%S') AS {col}"
    if sql_type.startswith("decimal"):
        return f"TRY_CAST(json_extract_string(value, {path}) AS {sql_type.upper()}) AS {col}"
    duck = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR"}[sql_type]
    return f"TRY_CAST(json_extract(value, {path}) AS {duck}) AS {col}" if duck != "VARCHAR" \
        else f"json_extract_string(value, {path}) AS {col}"


def _decoded(topic: str, table: str) -> str:
    schema = S.RESULT_TABLES[table][0]
    keys = {k.lower(): k for k in TOPIC_KEYS[topic]}
    fields = ", ".join(_field(keys[f.name], f.dataType.simpleString()) for f in schema.fields)
    return f"SELECT msg_id, batch_id, {fields} FROM ({_readable(topic)})"


def _columns(table: str) -> str:
    return ", ".join(S.RESULT_TABLES[table][0].fieldNames())


LAND_GLOBAL_TABLE_SQL = (
    f"SELECT DISTINCT {_columns('global_results')} "
    f"FROM ({_decoded(S.TOPIC_GLOBAL, 'global_results')})"
)

LAND_COUNTRY_TABLE_SQL = (
    f"SELECT DISTINCT {_columns('country_results')} "
    f"FROM ({_decoded(S.TOPIC_COUNTRY, 'country_results')})"
)

LAND_WEEKLY_TABLE_SQL = f"""
SELECT {_columns('weekly_metrics')} FROM ({_decoded(S.TOPIC_WEEKLY, 'weekly_metrics')})
QUALIFY row_number() OVER (PARTITION BY country_code, country_name, window_start
                           ORDER BY msg_id DESC) = 1"""

LAND_CONTINENT_TABLE_SQL = f"""
SELECT {_columns('continent_metrics')} FROM ({_decoded(S.TOPIC_CONTINENT, 'continent_metrics')})
QUALIFY row_number() OVER (PARTITION BY continent, window_start ORDER BY msg_id DESC) = 1"""

LAND_TOP_COUNTRIES_TABLE_SQL = f"""
WITH d AS ({_decoded(S.TOPIC_TOP, 'top_countries_metrics')})
SELECT DISTINCT {_columns('top_countries_metrics')} FROM d
WHERE batch_id = (SELECT max(batch_id) FROM d)"""

RESULT_TABLE_AUDIT_SQL = f"""
SELECT 'Global Metrics' AS table_name, CAST(count(*) AS BIGINT) AS record_count
  FROM ({LAND_GLOBAL_TABLE_SQL})
UNION ALL SELECT 'Country Metrics', CAST(count(*) AS BIGINT) FROM ({LAND_COUNTRY_TABLE_SQL})
UNION ALL SELECT 'Top Countries Metrics', CAST(count(*) AS BIGINT)
  FROM ({LAND_TOP_COUNTRIES_TABLE_SQL})
UNION ALL SELECT 'Weekly Metrics', CAST(count(*) AS BIGINT) FROM ({LAND_WEEKLY_TABLE_SQL})
UNION ALL SELECT 'Continent Metrics', CAST(count(*) AS BIGINT) FROM ({LAND_CONTINENT_TABLE_SQL})"""

PUBLISHED_WEEK_REVISIONS_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER week AS n, lag(weekly_new_cases) OVER week AS before
  FROM ({_decoded(S.TOPIC_WEEKLY, 'weekly_metrics')})
  WINDOW week AS (PARTITION BY country_code, country_name, window_start ORDER BY msg_id)),
r AS (SELECT *, n > 1 AND weekly_new_cases IS DISTINCT FROM before AS revised FROM d)
SELECT country_code, country_name, window_start, first(weekly_new_cases ORDER BY msg_id) AS first_new_cases,
  last(weekly_new_cases ORDER BY msg_id) AS last_new_cases,
  count(*) FILTER (revised) AS n_revisions, last(batch_id ORDER BY msg_id) FILTER (revised) AS last_revised_batch
FROM r GROUP BY country_code, country_name, window_start"""
