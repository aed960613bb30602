"""Type-2 slowly changing dimension merge in one pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from encore.functions.dates import ntz_literal
from encore.functions.text import null_safe_changed
from encore.operators.constraints import with_defaults
from encore.operators.keyed import update_where
from encore.operators.surrogate import next_id, ordered_ids

OPEN_END = dt.datetime(2030, 1, 1)


def scd2_merge(dim: DataFrame, source: DataFrame, key: str, tracked: Sequence[str],
               run_ts: dt.datetime, sk_col: str = "surrogate_id",
               open_end: dt.datetime = OPEN_END, above: int = 0) -> DataFrame:
    """Close the current version of changed members and open versions for changed and new ones.

    ``dim`` holds ``sk_col``, ``key``, the tracked columns, ``valid_from``, ``valid_to`` and
    ``is_current``; ``source`` holds one row per key. A member whose tracked columns differ
    from its current version (null equal to null) gets that version closed at ``run_ts`` and a
    new one opened at ``run_ts``; a new member gets a version; unchanged members and members
    missing from the source keep theirs. New versions get surrogate keys above all earlier ones
    (and above ``above``, the highest key of versions no longer stored), in key order.

    ``source`` may have ``valid_from``, ``valid_to`` and ``is_current`` for its new versions.
    Where it omits them they are ``run_ts``, open and true. Open ends are set to ``open_end``.
    Closing and opening share the one ``run_ts``, so versions never overlap or leave a gap.
    """
    cols = dim.columns
    history = dim.filter(~F.col("is_current"))
    current = dim.filter(F.col("is_current")).alias("c")
    given = [c for c in ("valid_from", "valid_to", "is_current") if c in source.columns]
    src = source.select(key, *tracked, *given).alias("s")

    joined = current.join(src, F.col(f"c.{key}") == F.col(f"s.{key}"), "full_outer")
    has_cur = F.col(f"c.{key}").isNotNull()
    has_src = F.col(f"s.{key}").isNotNull()
    changed = has_cur & has_src & null_safe_changed(list(tracked), "c", "s")

    ts = ntz_literal(run_ts)
    carried = joined.filter(has_cur).select(
        *[F.col(f"c.{c}").alias(c) for c in cols if c not in ("valid_to", "is_current")],
        F.when(changed, ts).otherwise(F.col("c.valid_to")).alias("valid_to"),
        F.when(changed, F.lit(False)).otherwise(F.col("c.is_current")).alias("is_current"),
    ).select(*cols)

    opened = joined.filter(has_src & (changed | ~has_cur)).select(
        F.col(f"s.{key}").alias(key), *[F.col(f"s.{c}").alias(c) for c in [*tracked, *given]])
    start = max(next_id(dim, sk_col), above)
    opened = with_defaults(
        ordered_ids(opened, [F.col(key).asc()], sk_col, start=start, id_type="int"),
        {"valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)}).select(*cols)

    merged = history.unionByName(carried).unionByName(opened)
    return update_where(merged, "valid_to", ntz_literal(open_end), F.col("valid_to").isNull())
