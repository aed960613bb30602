"""Exact aggregates with the null and rounding rules of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_away(total: str, count: str) -> Column:
    """Exact mean total/count of two integer columns, rounded half away from zero.

    Integer arithmetic only, so no floating-point or decimal step can move a value across the
    .5 boundary. Null when ``count`` is 0 (no non-null value in the group). Returns a bigint.
    """
    magnitude = F.expr(f"(2 * abs(`{total}`) + `{count}`) div (2 * `{count}`)")
    return F.when(F.col(count) > 0, (F.signum(total).cast("long") * magnitude))


def sum_or_null(c: str) -> Column:
    """Sum of the non-null values as bigint; null when all values are null."""
    return F.sum(F.col(c).cast("long"))
