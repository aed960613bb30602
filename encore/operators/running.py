"""Running totals of long groups, computed in parts.

A window holds a whole group in one task. Here a group is split by a ``part`` column that follows
its order: totals run within each part and over the totals of the earlier parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

#: How a total is taken, and how the totals of the earlier parts and rows are joined.
TOTALS = {"sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
          "bit_xor": (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))),
          "max": (F.max, F.greatest)}


def with_earlier_totals(rows: DataFrame, key: Sequence[str], part: str, order: Sequence[Column],
                        totals: Mapping[str, str]) -> DataFrame:
    """Add ``<column>_before``: its sum, exclusive or, or maximum over all earlier rows of the group.

    ``totals`` maps columns to ``sum``, ``bit_xor`` or ``max``. Before the first row a maximum is
    null and the others are 0. ``part`` must not be null and must rise with ``order``.
    """
    until = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(*key, part).orderBy(*order).rowsBetween(*until)
    over = Window.partitionBy(*key).orderBy(part).rowsBetween(*until)
    take = {c: TOTALS[kind] for c, kind in totals.items()}
    parts = rows.groupBy(*key, part).agg(*[total(c).alias(c) for c, (total, _) in take.items()])
    parts = parts.select(*key, part, *[total(c).over(over).alias(f"{c}_parts") for c, (total, _) in take.items()])
    return (rows.select("*", *[total(c).over(within).alias(f"{c}_before") for c, (total, _) in take.items()])
            .join(parts, [*key, part])
            .withColumns({f"{c}_before": both(F.col(f"{c}_before"), F.col(f"{c}_parts"))
                          for c, (_, both) in take.items()})
            .drop(*[f"{c}_parts" for c in take]))
