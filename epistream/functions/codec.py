"""JSON layouts of the five result topics, with encoders and decoders.

A result row travels as one compact JSON object. Keys keep the mixed case the
topics have always carried; table columns are the lower-case key names. Times
are 'yyyy-MM-dd HH:mm:ss' text in UTC, and ``to_json`` leaves NULL fields out,
so a NULL growth rate has no key at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistream import schemas as S
from epistream.functions.parsing import utc_text_timestamp
from epistream.functions.text import result_time

# JSON keys of each topic, in emitted order. The column of a key is its
# lower-case form.
TOPIC_KEYS: dict[str, list[str]] = {
    S.TOPIC_GLOBAL: [
        "Global_new_confirmed", "Global_new_deaths", "Global_new_recovered",
        "Global_total_confirmed", "Global_total_deaths", "Global_total_recovered",
        "Extracted_timestamp",
    ],
    S.TOPIC_COUNTRY: [
        "Country_code", "Country_name", "Country_new_deaths", "Country_new_recovered",
        "Country_new_confirmed", "Extracted_timestamp", "Recovery_Rate", "Death_Rate",
    ],
    S.TOPIC_TOP: [
        "Country_code", "Country_name", "window_start", "window_end", "Total_Cases",
        "Total_Deaths", "Average_Death_Rate", "Monthly_Avg_Cases", "Monthly_Avg_Deaths",
    ],
    S.TOPIC_WEEKLY: [
        "Country_code", "Country_name", "window_start", "window_end", "Weekly_New_Cases",
        "Weekly_New_Deaths", "Weekly_Death_Rate", "Weekly_Growth_Rate",
    ],
    S.TOPIC_CONTINENT: [
        "Continent", "window_start", "window_end", "Continent_New_Cases",
        "Continent_New_Deaths", "Continent_New_Recovered", "Avg_Death_Rate",
        "Avg_Recovery_Rate",
    ],
}

TOPIC_TABLE: dict[str, str] = {topic: table for table, (_, topic, _) in S.RESULT_TABLES.items()}

_TIME_KEYS = {"extracted_timestamp", "window_start", "window_end"}


def encode_columns(topic: str) -> list[Column]:
    """Columns, named by JSON key, that ``to_json(struct(...))`` turns into a message.

    The input must hold the lower-case columns of the topic's keys.
    """
    cols = []
    for key in TOPIC_KEYS[topic]:
        name = key.lower()
        expr = result_time(F.col(name)) if name in _TIME_KEYS else F.col(name)
        cols.append(expr.alias(key))
    return cols


def encode_message(topic: str) -> Column:
    """The JSON message of one result row."""
    return F.to_json(F.struct(*encode_columns(topic)))


def encode_result(df: DataFrame, topic: str) -> DataFrame:
    """A result DataFrame as its topic's messages (one ``value`` column)."""
    return df.select(encode_message(topic).alias("value"))


def with_message(df: DataFrame, topic: str) -> DataFrame:
    """A result DataFrame with its topic's messages beside its own columns."""
    return df.withColumn("value", encode_message(topic))


def sole_json_object(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON object, else NULL.

    A JSON reader stops after the first value and would pass over text behind
    it. So the text is read as the first item of an array whose second item is
    the text's own hash: anything behind the object takes that place.
    """
    mark = F.xxhash64(text)
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # An item that parses is an object if and only if it begins with a brace.
    begins = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")

    def first(parsed: Column) -> Column:
        whole = F.try_variant_get(parsed, "$[1]", "bigint") == mark
        return F.when(whole & begins, F.try_variant_get(parsed, "$[0]", "variant"))

    # As an array's element, the parsed text is used twice but parsed once.
    return F.get(F.transform(F.array(items), first), 0)


def decode_field(parsed: Column, key: str, data_type: T.DataType) -> Column:
    """One key of a parsed message as a value of the given type; NULL if it is missing or doesn't fit."""
    path = f"$.{key}"
    if isinstance(data_type, T.TimestampType):
        return utc_text_timestamp(F.try_variant_get(parsed, path, "string"))
    if isinstance(data_type, T.DecimalType):
        # Round the exact decimal text half away from zero; too many integer
        # digits for the target type give NULL.
        exact = F.try_variant_get(parsed, path, "decimal(38,18)")
        exact = F.coalesce(exact, F.try_variant_get(parsed, path, "double").try_cast("decimal(38,18)"))
        return exact.try_cast(data_type)
    return F.try_variant_get(parsed, path, data_type.simpleString())


def decode_columns(parsed: Column, topic: str, table_schema: T.StructType) -> list[Column]:
    """Table columns read from a parsed message; a missing key gives NULL."""
    by_column = {key.lower(): key for key in TOPIC_KEYS[topic]}
    return [
        decode_field(parsed, by_column[field.name], field.dataType).alias(field.name)
        for field in table_schema.fields
    ]
