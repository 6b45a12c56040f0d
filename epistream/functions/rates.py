"""Death and recovery rates as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage_of(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` with the feed's rules for edge cases.

    * denominator NULL             -> NULL
    * denominator <= 0             -> 0.0, even when the numerator is NULL
    * denominator > 0, numerator NULL -> NULL
    Rates are not capped. The division comes before the multiplication so the
    result matches the rate as originally defined to the last bit.
    """
    return (
        F.when(denominator > 0, numerator / denominator * F.lit(100.0))
        .when(denominator <= 0, F.lit(0.0))
    )


def death_rate(total_deaths: Column, total_confirmed: Column) -> Column:
    """Cumulative deaths as a percentage of cumulative confirmed cases."""
    return percentage_of(total_deaths, total_confirmed)


def recovery_rate(total_recovered: Column, total_confirmed: Column) -> Column:
    """Cumulative recoveries as a percentage of cumulative confirmed cases."""
    return percentage_of(total_recovered, total_confirmed)


def spread_growth(max_value: Column, min_value: Column) -> Column:
    """Growth as the spread of a window: ``(max - min) / min * 100``.

    NULL when the minimum is 0 or absent. Computed in double precision so an
    extreme pair of counts cannot overflow.
    """
    lo = min_value.cast("double")
    return F.try_divide(max_value.cast("double") - lo, lo) * F.lit(100.0)
