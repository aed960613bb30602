"""Intermediate tables and Arrow passes that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from encore.session import scratch_path


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    This cuts lineage, survives lost executors, and lets adaptive execution see the table's real
    size: it broadcasts it only if small and else splits skewed keys. The folder belongs to the
    cluster's checkpoint clean-up, because returned plans still read from it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(docs: DataFrame, id_col: str, text_col: str, carry: bool = False) -> DataFrame:
    """``id`` and ``text`` of each document; to carry them along, its other columns as ``row``."""
    rest = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")] if carry else []
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *rest)


def original_rows(found: DataFrame, docs: DataFrame, text: str, text_col: str = "text") -> DataFrame:
    """Carried rows with the columns of ``docs``; column ``text`` gives their texts."""
    return found.select(*[F.col(text).alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def _slices(batch: pa.RecordBatch, most_bytes: int | None) -> Iterator[pa.RecordBatch]:
    rows = max(1, batch.num_rows * most_bytes // max(batch.nbytes, 1)) if most_bytes else max(batch.num_rows, 1)
    for at in range(0, max(batch.num_rows, 1), rows):
        yield batch.slice(at, rows)


def per_batch(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch | None],
              schema: str, carry: tuple[str, ...] = (), most_bytes: int | None = None) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``.

    Columns named in ``carry`` are added to the result unchanged; ``fn`` then returns a row for
    each row. Names that ``df`` doesn't have are skipped. Batches of more than ``most_bytes`` are
    handed over in slices of about that size.
    """
    carry = tuple(c for c in carry if c in df.columns)
    fields = T.StructType(T.StructType.fromDDL(schema).fields + [df.schema[c] for c in carry])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in _slices(batch, most_bytes)):
            out = fn(batch) if batch.num_rows else None
            for c in carry if out is not None else ():
                out = out.append_column(c, batch.column(c))
            if isinstance(out, pa.Table):
                yield from out.to_batches(max_chunksize=1 << 20)
            elif out is not None:
                yield out
    return df.mapInArrow(run, fields)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of an undirected graph given as (a, b): the component's least node.

    Alternates two star operations, each of which hangs nodes on the least neighbour they know;
    the links stop changing after a logarithmic number of rounds. Nodes never meet in one task:
    minima are aggregated before the shuffle and joined back.
    """
    links = materialise(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialise(both.groupBy("a").agg(F.min("b").alias("m"))
                            .select("a", F.least("a", "m").alias("m")), "least")
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = materialise(large, "links")
        least = materialise(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        links = materialise(
            large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b"), F.col("b")).distinct()))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
