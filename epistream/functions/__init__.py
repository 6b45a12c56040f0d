"""Column expressions shared by the operators."""

from epistream.functions.parsing import decode_utf8, is_utf8, iso_timestamp, lenient_count
from epistream.functions.rates import death_rate, percentage_of, recovery_rate, spread_growth
from epistream.functions.text import grouped_count, html_escape, result_time, slug, snapshot_time

__all__ = [
    "decode_utf8", "is_utf8", "iso_timestamp", "lenient_count",
    "death_rate", "percentage_of", "recovery_rate", "spread_growth",
    "grouped_count", "html_escape", "result_time", "slug", "snapshot_time",
]
