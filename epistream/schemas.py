"""Schemas of the feed, the raw tables and the five result tables."""

from __future__ import annotations

from pyspark.sql import types as T

COUNT = "count"
TEXT = "text"
TIME = "time"

# The 16 fields of a feed message, in the order they appear in the
# comma-separated text, with the kind each token is parsed as.
FEED_FIELDS: list[tuple[str, str]] = [
    ("global_new_confirmed", COUNT),
    ("global_new_deaths", COUNT),
    ("global_new_recovered", COUNT),
    ("global_total_confirmed", COUNT),
    ("global_total_deaths", COUNT),
    ("global_total_recovered", COUNT),
    ("country_code", TEXT),
    ("country_name", TEXT),
    ("country_new_deaths", COUNT),
    ("country_new_recovered", COUNT),
    ("country_new_confirmed", COUNT),
    ("country_total_deaths", COUNT),
    ("country_total_confirmed", COUNT),
    ("country_total_recovered", COUNT),
    ("country_slug", TEXT),
    ("extracted_timestamp", TIME),
]

FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
GLOBAL_COUNT_COLUMNS = FEED_COLUMNS[:6]
COUNTRY_COUNT_COLUMNS = [n for n, k in FEED_FIELDS[6:] if k == COUNT]

_KIND_TYPE = {COUNT: T.LongType(), TEXT: T.StringType(), TIME: T.TimestampType()}

FEED_SCHEMA = T.StructType([T.StructField(n, _KIND_TYPE[k], True) for n, k in FEED_FIELDS])

# Raw message log: one row per delivered message.
FEED_LOG_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Messages published on the five result topics.
RESULT_LOG_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("count_id", T.LongType(), True),
    T.StructField("country_code", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("report_time", T.TimestampType(), True),
    T.StructField("new_confirmed", T.LongType(), True),
    T.StructField("new_deaths", T.LongType(), True),
    T.StructField("new_recovered", T.LongType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

OPENING_BALANCES_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType(), True),
    T.StructField("total_confirmed", T.LongType(), True),
    T.StructField("total_deaths", T.LongType(), True),
    T.StructField("total_recovered", T.LongType(), True),
    T.StructField("as_of", T.TimestampType(), True),
])

SNAPSHOT_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

# Result topics, one per metric stream.
TOPIC_COUNTRY = "case_country_metrics"
TOPIC_GLOBAL = "case_global_metrics"
TOPIC_WEEKLY = "case_weekly_metrics"
TOPIC_CONTINENT = "case_continent_metrics"
TOPIC_TOP = "case_top_countries"
RESULT_TOPICS = [TOPIC_COUNTRY, TOPIC_GLOBAL, TOPIC_WEEKLY, TOPIC_CONTINENT, TOPIC_TOP]


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


RATE_DECIMAL = T.DecimalType(10, 6)

# The five result tables, with their stored column order and types.
GLOBAL_RESULTS = _schema([
    ("global_new_confirmed", T.LongType()),
    ("global_new_deaths", T.LongType()),
    ("global_new_recovered", T.LongType()),
    ("global_total_confirmed", T.LongType()),
    ("global_total_deaths", T.LongType()),
    ("global_total_recovered", T.LongType()),
    ("extracted_timestamp", T.TimestampType()),
])

COUNTRY_RESULTS = _schema([
    ("country_code", T.StringType()),
    ("country_name", T.StringType()),
    ("country_new_deaths", T.LongType()),
    ("country_new_confirmed", T.LongType()),
    ("country_new_recovered", T.LongType()),
    ("death_rate", RATE_DECIMAL),
    ("recovery_rate", RATE_DECIMAL),
    ("extracted_timestamp", T.TimestampType()),
])

# The older layout of the country table: cumulative deaths and recoveries in
# the third and fifth columns instead of the daily ones.
COUNTRY_RESULTS_WITH_TOTALS = _schema([
    ("country_code", T.StringType()),
    ("country_name", T.StringType()),
    ("country_total_deaths", T.LongType()),
    ("country_new_confirmed", T.LongType()),
    ("country_total_recovered", T.LongType()),
    ("death_rate", RATE_DECIMAL),
    ("recovery_rate", RATE_DECIMAL),
    ("extracted_timestamp", T.TimestampType()),
])

TOP_COUNTRIES_RESULTS = _schema([
    ("country_name", T.StringType()),
    ("country_code", T.StringType()),
    ("average_death_rate", T.DoubleType()),
    ("monthly_avg_cases", T.DoubleType()),
    ("monthly_avg_deaths", T.DoubleType()),
    ("total_cases", T.LongType()),
    ("total_deaths", T.LongType()),
    ("window_start", T.TimestampType()),
    ("window_end", T.TimestampType()),
])

WEEKLY_RESULTS = _schema([
    ("country_code", T.StringType()),
    ("country_name", T.StringType()),
    ("weekly_death_rate", T.DoubleType()),
    ("weekly_new_cases", T.LongType()),
    ("weekly_new_deaths", T.LongType()),
    ("window_start", T.TimestampType()),
    ("window_end", T.TimestampType()),
    ("weekly_growth_rate", T.DoubleType()),
])

CONTINENT_RESULTS = _schema([
    ("continent", T.StringType()),
    ("continent_new_cases", T.LongType()),
    ("continent_new_deaths", T.LongType()),
    ("continent_new_recovered", T.LongType()),
    ("avg_death_rate", T.DoubleType()),
    ("avg_recovery_rate", T.DoubleType()),
    ("window_start", T.TimestampType()),
    ("window_end", T.TimestampType()),
])

# Catalog table name -> (schema, topic it is landed from, audit label).
RESULT_TABLES: dict[str, tuple[T.StructType, str, str]] = {
    "global_results": (GLOBAL_RESULTS, TOPIC_GLOBAL, "Global Metrics"),
    "country_results": (COUNTRY_RESULTS, TOPIC_COUNTRY, "Country Metrics"),
    "top_countries_metrics": (TOP_COUNTRIES_RESULTS, TOPIC_TOP, "Top Countries Metrics"),
    "weekly_metrics": (WEEKLY_RESULTS, TOPIC_WEEKLY, "Weekly Metrics"),
    "continent_metrics": (CONTINENT_RESULTS, TOPIC_CONTINENT, "Continent Metrics"),
}

# Continent dictionary: the fixed list of two-letter country codes per
# continent. A code not listed here maps to OTHER_CONTINENT.
CONTINENT_CODES: dict[str, list[str]] = {
    "Africa": (
        "AO BF BI BJ BW CD CF CI CM CV DJ DZ EG EH ER ET GA GH GM GN GQ GW KE KM LR LS "
        "LY MA MG ML MR MU MW MZ NA NE NG RW SC SD SL SN SO SS ST TD TG TN TZ UG ZA ZM ZW"
    ).split(),
    "Asia": (
        "AE AF BD BH BN CN ID IL IN IQ IR JO JP KG KH KR KW KZ LA LB LK MM MV MY NP OM "
        "PH PK QA SA SG SY TH TJ TM TR TW UZ VN YE"
    ).split(),
    "Europe": (
        "AD AL AT BA BE BG BY CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU "
        "LV MC MD ME MT NL NO PL PT RO RS RU SE SI SK SM UA VA"
    ).split(),
    "North America": (
        "AG BB BS BZ CA CR CU DM DO GD GT HN HT JM KN LC MX NI PA SV TT US VC"
    ).split(),
    "Oceania": "AU FJ NZ PG".split(),
    "South America": "AR BO BR CL CO EC GY PE PY SR UY VE".split(),
}
OTHER_CONTINENT = "Other"
