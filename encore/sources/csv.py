"""Typed, positional CSV ingestion of the feed files into staging tables.

A feed file is read with a declared schema (never inferred), by position, skipping its header
and ignoring the header names. Quoted fields may hold commas, doubled quotes, line breaks and
edge spaces; an unquoted empty field is null and a quoted empty field ``""`` is the empty string.

A line with the wrong number of fields or a value that does not parse as its type fails its
whole file. The reader stages every file to Parquet first, which forces every column of every
line to be parsed (a query that reads only some columns would let bad values in the others
pass), then drops the files that had a malformed line. Only the per-file verdicts, one row per
file, reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from encore.schemas import TableSpec

CORRUPT = "_malformed"
# A null marker that no text field holds, so that only an unquoted empty field reads as null.
NULL_MARKER = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class StagedFeed:
    """Rows of the files that parsed cleanly, and the files that failed."""

    rows: DataFrame
    failed: tuple[tuple[int | None, int], ...]  # (load_batch, malformed lines)


def file_schema(spec: TableSpec) -> T.StructType:
    """The columns a feed file holds: the spec without load_batch, plus the malformed marker."""
    fields = [T.StructField(c, t, True) for c, t in spec.columns if c != "load_batch"]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])


def stage_csv(spark: SparkSession, files: Mapping[int | None, str], spec: TableSpec,
              staging_path: str, multiline: bool = True) -> StagedFeed:
    """Read one CSV file (or folder of parts) per load_batch into a staging table.

    ``files`` maps a load_batch (None for a feed without batches) to its path. ``multiline``
    allows quoted line breaks; such files are read by one task each, so a caller whose files
    never quote a line break can turn it off and let large files split across tasks.
    """
    schema = file_schema(spec)
    path_batch = {}
    frames = []
    for batch, path in files.items():
        df = (spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
              .schema(schema).csv(path)
              .withColumn("load_batch", F.lit(batch).cast("int")))
        frames.append(df)
        path_batch[path] = batch
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    raw.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    verdicts = (staged.groupBy("load_batch")
                .agg(F.count(F.col(CORRUPT)).alias("bad")).filter(F.col("bad") > 0).collect())
    failed = tuple((r["load_batch"], int(r["bad"])) for r in verdicts)
    rows = staged
    bad_batches = [b for b, _ in failed if b is not None]
    if bad_batches:
        rows = rows.filter(~F.col("load_batch").isin(bad_batches))
    if any(b is None for b, _ in failed):
        rows = rows.filter(F.col("load_batch").isNotNull())
    names = [c for c, _ in spec.columns]
    return StagedFeed(rows.select(*names), failed)
