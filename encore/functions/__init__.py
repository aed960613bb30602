"""Column expressions shared by the jobs: text rules, date rules and exact aggregates.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it runs inside
whole-stage code generation; nothing calls back into Python per row.
"""

from encore.functions.aggregates import round_half_away, sum_or_null
from encore.functions.dates import (
    date_key,
    date_key_text,
    month_start,
    ntz_literal,
    parse_release_date,
    release_kind,
    track_age,
)
from encore.functions.text import (
    exploded_genres,
    genre_items,
    is_blank_spaces,
    is_blank_unicode,
    null_safe_changed,
    trimmed_length,
)

__all__ = [
    "date_key",
    "date_key_text",
    "exploded_genres",
    "genre_items",
    "is_blank_spaces",
    "is_blank_unicode",
    "month_start",
    "ntz_literal",
    "null_safe_changed",
    "parse_release_date",
    "release_kind",
    "round_half_away",
    "sum_or_null",
    "track_age",
    "trimmed_length",
]
