"""Top-k reports and latest-row picks.

Global top-k uses ``orderBy().limit(k)``, which Spark runs as
TakeOrderedAndProject: each partition keeps its own k best rows and only
those are merged, so nothing is fully sorted. Per-group top-k uses
``row_number`` over a window filtered to ``<= k``; Spark inserts a
WindowGroupLimit before the shuffle, so each group sends at most k rows per
map task however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _top_countries_order() -> list[Column]:
    return [
        F.col("total_cases").desc_nulls_last(),
        F.col("window_start").asc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    ]


def top_countries(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (country, 30-day window) pairs with most cases over all history.

    A country may appear twice and a window not at all. Ties: earlier window,
    then code, then name.
    """
    return monthly.orderBy(*_top_countries_order()).limit(k)


def top_countries_per_window(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most cases within each 30-day window, ranked."""
    w = Window.partitionBy("window_start").orderBy(
        F.col("total_cases").desc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    )
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "window_start", "rank", "country_name", "country_code", "average_death_rate",
        "monthly_avg_cases", "monthly_avg_deaths", "total_cases", "total_deaths", "window_end",
    )


def positive_cases(country_observations: DataFrame) -> DataFrame:
    """Observations with new cases above zero (NULL and non-positive dropped)."""
    return country_observations.where(F.col("country_new_confirmed") > 0)


def new_cases_order_key() -> Column:
    """Sort key, ascending, of "most new cases first": larger count, earlier
    time, then code, then name, NULLs last in each. Counts here are positive,
    so negating them cannot overflow."""
    def nulls_last(c: Column) -> list[Column]:
        return [c.isNull(), c]

    return F.struct(
        -F.col("country_new_confirmed"),
        *nulls_last(F.col("extracted_timestamp")),
        *nulls_last(F.col("country_code")),
        *nulls_last(F.col("country_name")),
    )


def top_new_cases(positive: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` observations with most new cases over all dates, ranked 1..k.

    No date filter and no dedup of countries. Ties: earlier time (NULL last),
    then code, then name. The k best rows are taken without a full sort, then
    numbered by sorting that bounded list.
    """
    top = positive.orderBy(
        F.col("country_new_confirmed").desc_nulls_last(),
        F.col("extracted_timestamp").asc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    ).limit(k)
    entry = F.struct(
        new_cases_order_key().alias("key"),
        F.col("country_name").alias("country_name"),
        F.col("country_new_confirmed").alias("country_new_confirmed"),
    )
    packed = top.agg(F.sort_array(F.collect_list(entry)).alias("_top"))
    return packed.select(F.posexplode("_top").alias("_pos", "_e")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.country_name").alias("country_name"),
        F.col("_e.country_new_confirmed").alias("country_new_confirmed"),
    )


def top_new_cases_per_date(positive: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` observations with most new cases on each reporting time."""
    w = Window.partitionBy("extracted_timestamp").orderBy(
        F.col("country_new_confirmed").desc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    )
    ranked = (
        positive.where(F.col("extracted_timestamp").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    return ranked.select(
        "extracted_timestamp", "rank", "country_code", "country_name", "country_new_confirmed"
    )


def latest_global(global_observations: DataFrame) -> DataFrame:
    """The newest world row; ties by larger new confirmed, deaths, recoveries."""
    return (
        global_observations.where(F.col("extracted_timestamp").isNotNull())
        .orderBy(
            F.col("extracted_timestamp").desc(),
            F.col("global_new_confirmed").desc_nulls_last(),
            F.col("global_new_deaths").desc_nulls_last(),
            F.col("global_new_recovered").desc_nulls_last(),
        )
        .limit(1)
        .select("global_new_confirmed", "global_new_deaths", "global_new_recovered",
                "extracted_timestamp")
    )
