"""Text rules: widths, blank tests, genre lists and null-safe change detection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_length(c) -> Column:
    """Length in code points with trailing U+0020 spaces not counted (VARCHAR(n) semantics)."""
    return F.length(F.rtrim(_col(c)))


def is_blank_spaces(c) -> Column:
    """True for text made only of U+0020 spaces, the empty string included; null stays null."""
    return F.trim(_col(c)) == F.lit("")


# The code points of the Unicode White_Space property: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                       r"\x{202F}\x{205F}\x{3000}")


def is_blank_unicode(c) -> Column:
    """True for text made only of Unicode white space (tabs and line breaks included)."""
    return F.regexp_like(_col(c), F.lit(rf"\A[{UNICODE_WHITE_SPACE}]*\z"))


def genre_items(c) -> Column:
    """Array of the items of a comma-separated genre list.

    Items are split on every comma, stripped of leading and trailing U+0020 spaces (tabs stay)
    and empty items are dropped. A null, empty or all-space list gives an empty array. Case and
    accents are kept.
    """
    col = _col(c)
    parts = F.transform(F.split(col, ",", -1), lambda x: F.trim(x))
    items = F.filter(parts, lambda x: x != F.lit(""))
    return F.when(col.isNull() | is_blank_spaces(col), F.array().cast("array<string>")) \
        .otherwise(items)


def exploded_genres(df, list_col: str = "genres", out: str = "genre"):
    """One row per (row, genre item); rows without items drop out. Filters before exploding."""
    col = F.col(list_col)
    return (df.filter(col.isNotNull() & ~is_blank_spaces(col))
              .withColumn(out, F.explode(genre_items(col))))


def null_safe_changed(cols: list[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between two aliased sides, null equal to null."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a | b, diffs)
