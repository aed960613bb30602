"""Surrogate keys: dense integers above every earlier key, computed without a single task.

An unpartitioned ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps and depends on the partitioning of the input. Where
ids are dense or must not depend on it, rows are
split the rows into buckets, number rows inside each bucket with a partitioned window, and add
the running row count of the earlier buckets. The bucket table has one row per bucket, a size
fixed by the caller, so it is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F


def _bucket_count(spark: SparkSession, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def next_id(target: DataFrame, id_col: str) -> int:
    """Highest existing id, or 0 for an empty table (one scalar to the driver)."""
    row = target.agg(F.max(id_col).alias("m")).first()
    return int(row["m"] or 0)


def _number(df: DataFrame, bucket: Column, order: Sequence[Column], id_col: str, start: int,
            id_type: str) -> DataFrame:
    keyed = df.withColumn("_bucket", bucket)
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return _offset(numbered, id_col, start, id_type)


def _offset(numbered: DataFrame, id_col: str, start: int, id_type: str) -> DataFrame:
    """Turn the numbers ``_rn`` within each ``_bucket`` into numbers over all buckets, in their order."""
    sizes = numbered.groupBy("_bucket").agg(F.max("_rn").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
                    .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_rn"))
                                .cast(id_type))
                    .drop("_bucket", "_rn", "_offset"))


def appended_ids(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Number rows above ``start`` with gaps, without a shuffle, for tables that only gain rows.

    The ids depend on the partitioning, so the rows are to be written once and read from there.
    """
    return df.withColumn(id_col, F.lit(start + 1).cast("long") + F.monotonically_increasing_id())


def hashed_ids(df: DataFrame, key: Sequence[str], id_col: str, start: int = 0,
               id_type: str = "long", buckets: int | None = None) -> DataFrame:
    """Number rows start+1 .. start+n in an order fixed by their content, not by partitioning.

    ``key`` must be unique across ``df``. The bucket is a hash of the key and rows are ordered
    by the key inside their bucket, so a recomputed task gives every row the same id.
    """
    n = _bucket_count(df.sparkSession, buckets)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(n))
    return _number(df, bucket, [F.col(k).asc_nulls_last() for k in key], id_col, start, id_type)


def ordered_ids(df: DataFrame, order: Sequence[Column], id_col: str, start: int = 0,
                id_type: str = "int", buckets: int | None = None) -> DataFrame:
    """Number rows start+1 .. start+n in the total order ``order`` (sort expressions).

    Rows are range-partitioned on the order and sorted, so each partition holds a contiguous run of it,
    then checkpointed so that the place of every row in it is fixed before it is numbered.
    """
    n = _bucket_count(df.sparkSession, buckets)
    from encore.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    # 2 ** 33 ids per partition, in its order: they hold the partition and the position in it
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_at", F.monotonically_increasing_id())
                .checkpoint(eager=True)
                .withColumns({"_bucket": F.shiftright("_at", 33), "_rn": F.col("_at").bitwiseAND(2 ** 33 - 1) + 1}))
    return _offset(ranged, id_col, start, id_type).drop("_at")
