"""Row enrichment: rates, continents and slugs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.rates import death_rate, recovery_rate
from epistream.functions.text import slug


def with_rates(parsed: DataFrame) -> DataFrame:
    """Add ``death_rate`` and ``recovery_rate`` (percent of total confirmed)."""
    confirmed = F.col("country_total_confirmed")
    return parsed.select(
        "*",
        death_rate(F.col("country_total_deaths"), confirmed).alias("death_rate"),
        recovery_rate(F.col("country_total_recovered"), confirmed).alias("recovery_rate"),
    )


def _checked(codes: Mapping[str, Sequence[str]] | None) -> Mapping[str, Sequence[str]]:
    codes = S.CONTINENT_CODES if codes is None else codes
    seen: set[str] = set()
    for members in codes.values():
        for code in members:
            if code in seen:
                raise ValueError(f"country code {code!r} is listed under two continents")
            seen.add(code)
    return codes


def continent_of(code: Column, codes: Mapping[str, Sequence[str]] | None = None) -> Column:
    """Continent of an exact country code, or 'Other' (NULL included).

    Each continent's codes form a literal set (Spark evaluates a long IN
    list as a hash-set lookup), so the lookup is a projection evaluated in
    generated code: no join, no shuffle, and it works on streams.
    """
    out = None
    for continent, members in _checked(codes).items():
        test = code.isin(*members)
        out = F.when(test, F.lit(continent)) if out is None else out.when(test, F.lit(continent))
    return out.otherwise(F.lit(S.OTHER_CONTINENT))


# An area code: a two-letter country prefix, alone or followed by '-' and
# the area's own digits (ISO 3166-2 style).
AREA_CODE = r"^([A-Za-z]{2})(-.*)?\z"


def area_country(code: Column) -> Column:
    """The upper-case two-letter country of an area code, or '' if it has none.

    Spaces around the code are ignored: ' br-00001234' belongs to BR.
    """
    return F.upper(F.regexp_extract(F.trim(code), AREA_CODE, 1))


def area_continent_of(code: Column, codes: Mapping[str, Sequence[str]] | None = None) -> Column:
    """Continent of the country an area code belongs to, or 'Other'."""
    return continent_of(area_country(code), codes)


def with_continent(df: DataFrame, code: str = "country_code",
                   codes: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Add a ``continent`` column looked up from ``code``."""
    return df.withColumn("continent", continent_of(F.col(code), codes))


def with_continent_table(df: DataFrame, dimension: DataFrame, code: str = "country_code") -> DataFrame:
    """Continent lookup through a caller-supplied dimension table.

    ``dimension`` holds (country_code, continent) with unique codes. It is
    joined with a left equi-join; Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    dim = dimension.select(
        F.col("country_code").alias("_dim_code"), F.col("continent").alias("_dim_continent")
    )
    joined = df.join(dim, F.col(code) == F.col("_dim_code"), "left")
    return joined.withColumn(
        "continent", F.coalesce(F.col("_dim_continent"), F.lit(S.OTHER_CONTINENT))
    ).drop("_dim_code", "_dim_continent")


def continent_lookup(parsed: DataFrame) -> DataFrame:
    """One row per distinct country code (NULL included) with its continent."""
    return with_continent(parsed.select("country_code").distinct())


def with_slug(df: DataFrame, name: str = "country_name", out: str = "slug") -> DataFrame:
    """Add the URL slug of an area name."""
    return df.withColumn(out, slug(F.col(name)))
