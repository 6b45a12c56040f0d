"""Parsing and validation of raw feed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.parsing import decode_utf8, is_utf8, iso_timestamp, lenient_count


def tokens(text: Column) -> Column:
    """A message's text split at every comma, trailing empty tokens included."""
    return F.split(text, ",", -1)


def _field(tokens: Column, position: int, kind: str) -> Column:
    token = F.get(tokens, position)
    if kind == S.COUNT:
        return lenient_count(token)
    if kind == S.TIME:
        return iso_timestamp(token)
    return token


def feed_fields(found: Column) -> list[Column]:
    """The 16 typed fields of a message's tokens."""
    return [_field(found, i, kind).alias(name) for i, (name, kind) in enumerate(S.FEED_FIELDS)]


def parse_feed(raw: DataFrame, value: str = "value", keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Decode and split every raw message into the 16 typed feed fields.

    One output row per input row; nothing is rejected. ``value`` may be bytes
    or text (invalid UTF-8 becomes U+FFFD). Columns named in ``keep`` (the log
    position by default) are carried through. Works on batch and streaming
    input alike: it is a narrow projection and a one-row generator.
    """
    carried = [c for c in keep if c in raw.columns]
    # Split once, then pick the fields from the tokens. The tokens come out of
    # a one-row generator: a filter on a parsed field cannot be pushed beneath
    # it and run the split again. The fields are plain columns above it, so
    # only those that a query uses are parsed. Filters on carried log columns
    # still reach the scan.
    split = raw.select(*carried, F.explode(F.array(tokens(decode_utf8(F.col(value))))).alias("_tokens"))
    return split.select(*carried, *feed_fields(F.col("_tokens")))


def _reason(value: Column, n_tokens: Column, parsed: dict[str, Column]) -> Column:
    """The first failing check of a raw message, or NULL when it is clean.

    Checks, in order: null_value, not_utf8, field_count (not exactly 16
    tokens), bad_count (a count token that parses to NULL), bad_time (the
    time token parses to NULL), no_code (code empty after trimming spaces).
    The checks read the parsed fields: once there are exactly 16 tokens a
    NULL count or time can only come from a token that does not parse.
    """
    bad_count = F.lit(False)
    for name, kind in S.FEED_FIELDS:
        if kind == S.COUNT:
            bad_count = bad_count | parsed[name].isNull()
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_utf8(value), F.lit("not_utf8"))
        .when(n_tokens != len(S.FEED_FIELDS), F.lit("field_count"))
        .when(bad_count, F.lit("bad_count"))
        .when(parsed["extracted_timestamp"].isNull(), F.lit("bad_time"))
        .when(F.trim(parsed["country_code"]) == "", F.lit("no_code"))
    )


def with_quarantine_reason(raw: DataFrame, value: str = "value") -> DataFrame:
    """The raw log with a ``reason`` column (NULL for clean messages).

    The message is split and parsed exactly as ``parse_feed`` does, then the
    checks run over the parsed fields. The parsed fields come out of a
    one-row generator (``inline``): a later filter on ``reason`` cannot be
    pushed beneath it, so the split and the parse run once per message
    instead of being inlined into the filter once per referenced field.
    """
    split = raw.select("*", tokens(decode_utf8(F.col(value))).alias("_tokens"))
    fields = F.struct(
        F.size("_tokens").alias("_n_tokens"),
        *[_field(F.col("_tokens"), i, kind).alias(f"_p_{name}")
          for i, (name, kind) in enumerate(S.FEED_FIELDS)],
    )
    parsed_rows = split.select(*raw.columns, F.inline(F.array(fields)))
    parsed = {name: F.col(f"_p_{name}") for name in S.FEED_COLUMNS}
    return parsed_rows.select(
        *raw.columns, _reason(F.col(value), F.col("_n_tokens"), parsed).alias("reason")
    )


def quarantined(raw: DataFrame, value: str = "value") -> DataFrame:
    """Messages that fail a check: msg_id, reason and the decoded text.

    The text is NULL for null and non-UTF-8 messages.
    """
    judged = with_quarantine_reason(raw, value)
    text = F.when(~F.col("reason").isin("null_value", "not_utf8"), decode_utf8(F.col(value)))
    return judged.where(F.col("reason").isNotNull()).select(
        "msg_id", "reason", text.alias("value_text")
    )


def clean_messages(raw: DataFrame, value: str = "value") -> DataFrame:
    """Messages that pass every check, unchanged."""
    return with_quarantine_reason(raw, value).where(F.col("reason").isNull()).drop("reason")
