"""The daily digest: latest world counts, top countries and an HTML body.

Both digests are built without joins: the world rows and the top-country rows
are unioned into one frame and folded by a single aggregation (global for the
latest digest, per date for the per-date digest). Each group holds one world
row and at most three country rows, so the collected lists are bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistream.functions.text import grouped_count, html_escape, result_time
from epistream.operators.ranking import new_cases_order_key

TOP_K = 3


def report_html(report_date: Column, new_cases: Column, new_deaths: Column,
                new_recoveries: Column, top_countries: Column) -> Column:
    """HTML body of a digest.

    Counts carry comma thousands separators (NULL prints 'n/a'); each top
    country is one '<name>: +<count> new cases' line with the name escaped.
    """
    ranking = F.array_join(F.transform(
        top_countries,
        lambda e: F.concat(html_escape(F.coalesce(e["country_name"], F.lit(""))), F.lit(": +"),
                           grouped_count(e["new_cases"]), F.lit(" new cases")),
    ), "<br>\n")
    figures = F.concat(*(
        F.concat(F.lit(f"<tr><th align=\"left\">{label}</th><td align=\"right\">"), grouped_count(count),
                 F.lit("</td></tr>\n"))
        for label, count in (("confirmed", new_cases), ("died", new_deaths), ("recovered", new_recoveries))))
    return F.concat(
        F.lit("<table>\n<caption>World, newly reported as of "),
        F.coalesce(result_time(report_date), F.lit("n/a")), F.lit("</caption>\n"), figures,
        F.lit("</table>\n<p>Steepest rises on record<br>\n"), ranking, F.lit("</p>"),
    )


def _entry() -> Column:
    # A top-country entry led by its sort key, so sorting entries ranks them.
    return F.struct(
        new_cases_order_key().alias("key"),
        F.col("country_name").alias("country_name"),
        F.col("country_new_confirmed").alias("new_cases"),
    )


def _world_rows(global_results: DataFrame, entry_type) -> DataFrame:
    return global_results.where(F.col("extracted_timestamp").isNotNull()).select(
        F.col("extracted_timestamp").alias("report_date"),
        F.struct(
            F.col("global_new_confirmed").alias("new_cases"),
            F.col("global_new_deaths").alias("new_deaths"),
            F.col("global_new_recovered").alias("new_recoveries"),
        ).alias("world"),
        F.lit(None).cast(entry_type).alias("entry"),
    )


_WORLD_TYPE = "struct<new_cases:bigint,new_deaths:bigint,new_recoveries:bigint>"


def _fold(rows: DataFrame, keys: list[str]) -> DataFrame:
    # max over the world struct: larger new cases, then deaths, then
    # recoveries win; NULL sorts lowest, so NULLs lose ties.
    grouped = rows.groupBy(*keys) if keys else rows.groupBy()
    folded = grouped.agg(
        F.max("report_date").alias("report_date"),
        F.max("world").alias("world"),
        F.sort_array(F.collect_list("entry")).alias("entries"),
    )
    top = F.transform(
        F.col("entries"),
        lambda e: F.struct(e["country_name"].alias("country_name"), e["new_cases"].alias("new_cases")),
    )
    out = folded.where(F.col("world").isNotNull()).select(
        "report_date",
        F.col("world.new_cases").alias("new_cases"),
        F.col("world.new_deaths").alias("new_deaths"),
        F.col("world.new_recoveries").alias("new_recoveries"),
        top.alias("top_countries"),
    )
    return out.withColumn(
        "html",
        report_html(F.col("report_date"), F.col("new_cases"), F.col("new_deaths"),
                    F.col("new_recoveries"), F.col("top_countries")),
    )


def daily_digest(global_results: DataFrame, country_results: DataFrame, k: int = TOP_K) -> DataFrame:
    """One digest row for the latest world time; none without a timed world row.

    Top countries are the ``k`` positive observations with most new cases over
    all dates (ties: earlier time, code, name), so a country may repeat.
    """
    order = [
        F.col("country_new_confirmed").desc(),
        F.col("extracted_timestamp").asc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    ]
    top = country_results.where(F.col("country_new_confirmed") > 0).orderBy(*order).limit(k)
    entries = top.select(
        F.lit(None).cast("timestamp").alias("report_date"),
        F.lit(None).cast(_WORLD_TYPE).alias("world"),
        _entry().alias("entry"),
    )
    world = (
        _world_rows(global_results, entries.schema["entry"].dataType)
        .orderBy(
            F.col("report_date").desc(),
            F.col("world.new_cases").desc_nulls_last(),
            F.col("world.new_deaths").desc_nulls_last(),
            F.col("world.new_recoveries").desc_nulls_last(),
        )
        .limit(1)
    )
    return _fold(world.unionByName(entries), [])


def digest_per_date(global_results: DataFrame, country_results: DataFrame, k: int = TOP_K) -> DataFrame:
    """One digest per distinct world time, with that time's top ``k`` countries."""
    w = Window.partitionBy("extracted_timestamp").orderBy(
        F.col("country_new_confirmed").desc(),
        F.col("country_code").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    )
    top = (
        country_results.where(
            (F.col("country_new_confirmed") > 0) & F.col("extracted_timestamp").isNotNull()
        )
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select(
            F.col("extracted_timestamp").alias("report_date"),
            F.lit(None).cast(_WORLD_TYPE).alias("world"),
            _entry().alias("entry"),
        )
    )
    world = _world_rows(global_results, top.schema["entry"].dataType)
    # Group by a copy of the date; the fold also takes max(report_date).
    rows = world.unionByName(top).withColumn("_date", F.col("report_date"))
    return _fold(rows, ["_date"]).select(
        "report_date", "new_cases", "new_deaths", "new_recoveries", "top_countries", "html"
    )
