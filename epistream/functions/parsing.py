"""Lenient text-to-value parsing as native column expressions.

Feed messages are free text written by an external tool, so nothing here may
raise: a token that does not parse becomes NULL and the row is kept. All
expressions are built-in Spark functions, so they stay inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count token: optional spaces, optional sign, digits, optional fractional
# part (dropped, so "1.9" reads as 1), optional spaces. Group 1 is the
# integer part.
COUNT_TOKEN = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"

# Patterns end in \z (end of input) rather than $, which in Java would also
# accept a trailing line break.
# ISO-8601 date or date-time: 'T' or a space between date and time, optional
# seconds fraction, optional 'Z' or +hh:mm offset.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

DIGITS = "0123456789"
# The shape of the common time token once every digit is masked as '#'.
CANONICAL_TIME_SHAPE = "####-##-##T##:##:##Z"


def _digit_mask(token: Column) -> Column:
    return F.translate(token, DIGITS, "#" * len(DIGITS))


def decode_utf8(value: Column) -> Column:
    """Bytes (or text) to a valid UTF-8 string; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8, NULL for a NULL value."""
    return F.is_valid_utf8(value.cast("string"))


def lenient_count(token: Column) -> Column:
    """A count token as BIGINT, or NULL when it is not a number.

    Spaces around the token are ignored, a fractional part is truncated and
    values beyond 64 bits give NULL.
    """
    # Fast path: a token of digits only casts directly (an empty token casts
    # to NULL). Anything else goes through one regular expression; a token
    # that does not match yields the empty string, which casts to NULL.
    digits_only = F.translate(token, DIGITS, "") == ""
    return F.when(digits_only, token.try_cast("bigint")).otherwise(
        F.regexp_extract(token, COUNT_TOKEN, 1).try_cast("bigint")
    )


def iso_timestamp(token: Column) -> Column:
    """An ISO-8601 date or date-time token as a UTC instant, else NULL.

    A token without an offset is read as UTC; a date alone is midnight UTC.
    The zone is made explicit before casting so the result does not depend on
    the session time zone.
    """
    # Fast path: the canonical 'yyyy-MM-ddTHH:mm:ssZ' shape, checked exactly
    # by masking digits, casts directly. Other tokens are validated by one
    # regular expression, then given an explicit zone: midnight for a date
    # alone, 'Z' when no offset is written.
    canonical = _digit_mask(token) == CANONICAL_TIME_SHAPE
    offset_sign = F.substring(token, -6, 1)
    has_zone = token.endswith("Z") | (
        offset_sign.isin("+", "-") & (F.substring(token, -3, 1) == ":") & (F.length(token) > 16)
    )
    # 'HH:mm' without seconds: Spark's cast needs the seconds, so add them.
    minutes_only = (F.length(token) == 16) | F.substring(token, 17, 1).isin("Z", "+", "-")
    with_seconds = F.when(
        minutes_only,
        # After 'HH:mm' only an optional zone (at most 6 characters) follows.
        F.concat(F.substring(token, 1, 16), F.lit(":00"), F.substring(token, 17, 16)),
    ).otherwise(token)
    with_zone = (
        F.when(F.length(token) == 10, F.concat(token, F.lit("T00:00:00Z")))
        .when(has_zone, with_seconds)
        .otherwise(F.concat(with_seconds, F.lit("Z")))
    )
    # Timestamps hold microseconds; finer digits are cut.
    to_microseconds = F.regexp_replace(with_zone, r"(\.[0-9]{6})[0-9]+", "$1")
    general = F.when(token.rlike(ISO_DATE_TIME), to_microseconds.try_cast("timestamp"))
    return F.when(canonical, token.try_cast("timestamp")).otherwise(general)


def utc_text_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text written with ``pattern`` as a UTC instant (NULL if unreadable)."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
