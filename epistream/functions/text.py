"""String helpers: slugs, time formats, digit grouping and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def slug(name: Column) -> Column:
    """URL slug of an area name: lower case, each space turned into '-'.

    Accents, apostrophes, brackets, commas and other white space stay as
    they are, so the slug of a slug is itself. Letters are lowered one by one:
    a capital sigma becomes the same letter at the end of a word as within.
    """
    return F.replace(F.lower(F.replace(name, F.lit("Σ"), F.lit("σ"))), F.lit(" "), F.lit("-"))


def result_time(ts: Column) -> Column:
    """A timestamp as the 'yyyy-MM-dd HH:mm:ss' text used in result messages."""
    return F.date_format(ts, RESULT_TIME_FORMAT)


def snapshot_time(ts: Column) -> Column:
    """A timestamp as the ISO text with a literal 'Z' used in snapshots."""
    return F.date_format(ts, SNAPSHOT_TIME_FORMAT)


def grouped_count(n: Column, missing: str = "n/a") -> Column:
    """A count with comma thousands separators; NULL prints as ``missing``."""
    return F.coalesce(F.format_number(n, 0), F.lit(missing))


def html_escape(text: Column) -> Column:
    """Escape the five HTML special characters (ampersand first)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
