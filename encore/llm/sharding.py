"""Shards below a byte limit by extendible hashing.

A directory indexed by hash-prefix bits names the shards. All documents start in one bucket; only
a bucket above the limit splits, on the next bit of the hash. Quiet parts of the hash space
therefore keep short prefixes, and adding documents splits single shards and moves no others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import materialise

SHARD_BYTES = 4 << 20
#: Bits that one look at the data may add, beyond those that evenly filled shards need.
SPARE_BITS = 4
#: The first bits come from the id, the others from the row, so rows of one id can part too.
ID_BITS, ALL_BITS = 40, 63


def _prefix(hash_col: str, depth) -> F.Column:
    return F.expr(f"shiftright({hash_col}, {ALL_BITS} - {depth})")


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per document: id, ``shard`` (its prefix as text of 0 and 1), ``depth``, ``n_bytes`` and
    ``shard_bytes``, the bytes of all texts in the shard.

    Every shard fits the limit, except that a text longer than the limit has a shard for itself.
    Null texts have no bytes. Documents of one id stay together unless they exceed the limit.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.monotonically_increasing_id().alias("row"))
    low = (1 << (ALL_BITS - ID_BITS)) - 1
    rows = materialise(rows.select("id", "n_bytes", F.expr(
        f"(shiftrightunsigned(xxhash64(id), 1) & ~{low}L) | (xxhash64(row, id) & {low}L)").alias("hash")), "sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(ALL_BITS, max(0, math.ceil(math.log2(max(1, total / shard_bytes)))) + SPARE_BITS)
    done, start, left = None, 0, rows
    while True:
        cells = materialise(left.groupBy(_prefix("hash", depth).alias("cell"))
                            .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")), "cells")
        levels = cells.select("*", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("depth")) \
            .withColumn("prefix", F.expr(f"shiftright(cell, {depth} - depth)"))
        buckets = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        fits = buckets.where((F.col("shard_bytes") <= shard_bytes) | (F.col("n") == 1) | (F.col("depth") == ALL_BITS))
        # the first prefix that fits is where splitting stops
        leaves = materialise(levels.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"]).groupBy("cell")
                             .agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf")), "leaves")
        part = left.withColumn("cell", _prefix("hash", depth)).join(leaves, "cell").select(
            "id", F.expr("if(leaf.depth = 0, '', lpad(bin(leaf.prefix), leaf.depth, '0'))").alias("shard"),
            F.col("leaf.depth").alias("depth"), "n_bytes", F.col("leaf.shard_bytes").alias("shard_bytes"))
        done = part if done is None else done.union(part)
        full = materialise(cells.join(leaves, "cell", "left_anti").select("cell"), "full")
        if full.isEmpty():
            return done.withColumnRenamed("id", id_col)
        left = materialise(left.withColumn("cell", _prefix("hash", depth)).join(full, "cell", "left_semi")
                           .drop("cell"), "left")
        start, depth = depth + 1, min(ALL_BITS, depth + 8)
