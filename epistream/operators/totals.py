"""Running totals, world rollups and summary documents from daily counts.

Daily counts are reloaded and revised, so every job first resolves them to
one row per (area, day): the last load wins. Running totals are a framed
window sum per area ordered by day; after resolution an area holds at most
one row per day, so each window partition is bounded by the time span, not
by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistream.functions.text import slug, snapshot_time
from epistream.operators.aggregates import latest_per_key

KINDS = [("confirmed", "Confirmed"), ("deaths", "Deaths"), ("recovered", "Recovered")]
TOTALS_COLUMNS = [
    "count_id", "country_code", "country_name", "report_time", "new_confirmed", "new_deaths",
    "new_recovered", "total_confirmed", "total_deaths", "total_recovered",
]


def resolve_daily_counts(daily: DataFrame) -> DataFrame:
    """One row per (country_code, report_time): latest load, then largest count_id.

    Rows without a report time are dropped.
    """
    timed = daily.where(F.col("report_time").isNotNull()).select(
        "count_id", "country_code", "country_name", "report_time",
        "new_confirmed", "new_deaths", "new_recovered", "loaded_at",
    )
    return latest_per_key(timed, ["country_code", "report_time"], ["loaded_at", "count_id"])


def running_totals(daily: DataFrame, balances: DataFrame) -> DataFrame:
    """Cumulative counts per area and day from opening balances and daily counts.

    total = opening balance (0 when absent or NULL) + sum of the area's new
    counts (NULL as 0) up to and including the day. Codes match exactly.
    The balances are joined with an equi-join that Spark broadcasts only when
    their measured size is below the broadcast threshold.
    """
    resolved = resolve_daily_counts(daily)
    opening = balances.select(
        F.col("country_code").alias("_bal_code"),
        *[F.col(f"total_{k}").alias(f"_bal_{k}") for k, _ in KINDS],
    )
    joined = resolved.join(opening, resolved["country_code"] == opening["_bal_code"], "left")
    upto_day = (
        Window.partitionBy("country_code").orderBy("report_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (F.coalesce(F.col(f"_bal_{k}"), F.lit(0))
         + F.sum(F.coalesce(F.col(f"new_{k}"), F.lit(0))).over(upto_day)).alias(f"total_{k}")
        for k, _ in KINDS
    ]
    return joined.select(
        "count_id", "country_code", "country_name", "report_time",
        "new_confirmed", "new_deaths", "new_recovered", *totals,
    )


def global_rollup(totals: DataFrame) -> DataFrame:
    """World counts per day: sums over the areas with a row that day."""
    return totals.groupBy("report_time").agg(
        *[F.try_sum(f"new_{k}").alias(f"new_{k}") for k, _ in KINDS],
        *[F.try_sum(f"total_{k}").alias(f"total_{k}") for k, _ in KINDS],
        F.count(F.lit(1)).alias("n_areas"),
    ).select(
        "report_time", "new_confirmed", "new_deaths", "new_recovered",
        "total_confirmed", "total_deaths", "total_recovered", "n_areas",
    )


def feed_rows(totals: DataFrame) -> DataFrame:
    """Running totals shaped like the parsed feed, each with the world counts of its day.

    The world counts are one row per day, joined by the day.
    """
    world = global_rollup(totals).select(
        F.col("report_time").alias("extracted_timestamp"),
        *[F.col(f"{span}_{k}").alias(f"global_{span}_{k}") for span in ("new", "total") for k, _ in KINDS])
    areas = totals.select(
        "country_code", "country_name", "report_time", F.col("report_time").alias("extracted_timestamp"),
        slug(F.col("country_name")).alias("country_slug"),
        *[F.col(f"{span}_{k}").alias(f"country_{span}_{k}") for span in ("new", "total") for k, _ in KINDS])
    return areas.join(world, "extracted_timestamp")


def country_slugs(daily: DataFrame) -> DataFrame:
    """Each distinct area name with its URL slug."""
    names = daily.select("country_name").distinct()
    return names.select("country_name", slug(F.col("country_name")).alias("slug"))


def _element() -> Column:
    # One Countries element of a summary document.
    return F.struct(
        F.col("country_name").alias("Country"),
        F.col("country_code").alias("CountryCode"),
        slug(F.col("country_name")).alias("Slug"),
        F.col("new_confirmed").alias("NewConfirmed"),
        F.col("total_confirmed").alias("TotalConfirmed"),
        F.col("new_deaths").alias("NewDeaths"),
        F.col("total_deaths").alias("TotalDeaths"),
        F.col("new_recovered").alias("NewRecovered"),
        F.col("total_recovered").alias("TotalRecovered"),
        snapshot_time(F.col("report_time")).alias("Date"),
    )


_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _documents(totals: DataFrame, keys: list[str], date: Column) -> DataFrame:
    """Fold area rows into one {Global, Countries} document per key."""
    ordered = F.struct(
        F.col("country_code").alias("k1"), F.col("country_name").alias("k2"),
        _element().alias("e"),
    )
    grouped = totals.groupBy(*keys) if keys else totals.groupBy()
    folded = grouped.agg(
        *[F.try_sum(f"new_{k}").alias(f"new_{k}") for k, _ in KINDS],
        *[F.try_sum(f"total_{k}").alias(f"total_{k}") for k, _ in KINDS],
        F.max("report_time").alias("_latest"),
        F.sort_array(F.collect_list(ordered)).alias("_elements"),
    )
    world = F.struct(
        *[c for k, name in KINDS for c in (
            F.col(f"new_{k}").alias(f"New{name}"), F.col(f"total_{k}").alias(f"Total{name}"))],
        snapshot_time(date).alias("Date"),
    )
    document = F.to_json(
        F.struct(world.alias("Global"), F.transform("_elements", lambda x: x["e"]).alias("Countries")),
        _JSON_OPTIONS,
    )
    return folded.select(*keys, F.col("_latest"), document.alias("document"))


def daily_snapshots(totals: DataFrame) -> DataFrame:
    """One summary document per report day, holding that day's area rows.

    Countries are sorted by code, then name; Global sums the elements. The
    document of a day is bounded by the number of areas reporting that day.
    """
    docs = _documents(totals, ["report_time"], F.col("report_time"))
    return docs.select("report_time", "document")


def current_summary(totals: DataFrame) -> DataFrame:
    """The current summary: each area's latest row, summed into one document.

    No row when there are no totals. The document holds one element per area.
    """
    latest = latest_per_key(totals.select(*TOTALS_COLUMNS), ["country_code"], ["report_time"])
    docs = _documents(latest, [], F.col("_latest"))
    return docs.where(F.col("_latest").isNotNull()).select(
        F.col("_latest").alias("as_of"), "document"
    )
