"""Constraint checks. Each returns a DataFrame of violations; an empty one means the data holds.

Loaders run the checks on the new state before publishing and raise ``ConstraintViolation``
when any check finds rows, so a failed load publishes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from encore.functions.text import trimmed_length


class ConstraintViolation(RuntimeError):
    """A table breaks a key, reference or width rule."""


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that are null (any part) or held by two or more rows, with their row count."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter((F.col("n_rows") > 1) | null_key)


def foreign_key_violations(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                           parent_cols: Sequence[str]) -> DataFrame:
    """Distinct non-null child references that no parent row holds, with their row count."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    refs = child.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    par = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)])
    return refs.join(par, list(cols), "left_anti")


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Rows where a text column is longer than its width, trailing spaces not counted."""
    too_wide = reduce(lambda a, b: a | b,
                      [trimmed_length(c) > F.lit(w) for c, w in widths.items()])
    return df.filter(too_wide)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns that ``df`` omits, with their defaults. A given column stays, nulls too."""
    return df.withColumns({c: value for c, value in defaults.items() if c not in df.columns})


def not_null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in a required column."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise when the violations frame has any row; reads at most one row."""
    sample = violations.limit(1).collect()
    if sample:
        raise ConstraintViolation(f"{message}: e.g. {sample[0].asDict()}")


def require_all_empty(checks: Sequence[tuple[DataFrame, str]]) -> None:
    """``require_empty`` for several checks, run as concurrent jobs."""
    from encore.parallel import run_all

    run_all({i: (lambda v=v, m=m: require_empty(v, m)) for i, (v, m) in enumerate(checks)})
