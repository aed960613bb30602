"""Keyed writes over immutable tables: each returns the new table state as a DataFrame.

Parquet has no MERGE or UPDATE, so a keyed write is a pure function
``(target, source) -> new target`` built from joins and unions; the caller publishes the result
as a new table version (see ``encore.sources.store``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def one_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                    values: Sequence[str]) -> DataFrame:
    """Keep, for each key, the values of the row that is smallest by ``order``.

    ``order`` is compared left to right as a struct; put an ``isNull`` flag before any
    column whose nulls must sort last. This is a hash aggregate with map-side partial
    aggregation, so a hot key is reduced inside each task before the shuffle.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    value_fields = [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    best = F.min(F.struct(*order_fields, *value_fields)).alias("_best")
    agg = df.groupBy(*key).agg(best)
    return agg.select(*key, *[F.col(f"_best._v{i}").alias(v) for i, v in enumerate(values)])


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the candidate rows whose key is not in the target; existing rows win.

    Candidates must already hold one row per key (see ``one_row_per_key``). A null key never
    matches, as in SQL, so such a candidate is always added.
    """
    cols = target.columns
    new_rows = candidates.select(*cols).join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new_rows)


def new_rows(target: DataFrame, candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Only the rows that ``insert_if_absent`` would add."""
    return candidates.select(*target.columns).join(target.select(*key), list(key), "left_anti")


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Type-1 upsert: source rows replace target rows of the same key, all columns, nulls too.

    Target rows whose key the source lacks are kept. The source must hold one row per key.
    """
    cols = target.columns
    kept = target.join(source.select(*key), list(key), "left_anti")
    return kept.select(*cols).unionByName(source.select(*cols))


def update_where(df: DataFrame, column: str, value: Column, predicate: Column) -> DataFrame:
    """Set ``column`` to ``value`` on rows matching ``predicate``; other rows unchanged."""
    return df.withColumn(column, F.when(predicate, value).otherwise(F.col(column)))


def anti_join_all(candidates: DataFrame, target: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Candidates with no target row equal in every column of ``cols``; null equals nothing."""
    return candidates.join(target.select(*cols), list(cols), "left_anti")
