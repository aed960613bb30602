"""Relational databases as sources: whole-table parallel reads and schema import.

The warehouse job may read its source tables from another database instead of a table store.
Connection settings and credentials always come from the caller (never from code or files in
this package). Reads are split across tasks either on a numeric column's range or on a list of
disjoint predicates, so each executor holds one connection and reads one slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class RemoteDatabase:
    """How to reach a database: JDBC URL, optional driver class and caller-given credentials."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = dict(self.options)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        # zone-free timestamps keep their wall-clock value
        props.setdefault("preferTimestampNTZ", "true")
        return props


def column_bounds(spark: SparkSession, db: RemoteDatabase, table: str,
                  column: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of a numeric column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(db.url, query, properties=db.properties()).first()
    return row["lo"], row["hi"]


def read_remote_table(spark: SparkSession, db: RemoteDatabase, table: str,
                      partition_column: str | None = None, num_partitions: int = 8,
                      predicates: Sequence[str] | None = None,
                      fetch_size: int = 10_000) -> DataFrame:
    """Read a whole remote table, in parallel slices where possible.

    With ``predicates`` each slice is one WHERE clause (they must be disjoint and cover every
    row); with ``partition_column`` the column's range is split into ``num_partitions`` strides
    (rows outside the bounds, and nulls, land in the first and last slices, so none is lost);
    with neither, one task reads the table.
    """
    props = {**db.properties(), "fetchsize": str(fetch_size)}
    if predicates:
        return spark.read.jdbc(db.url, table, predicates=list(predicates), properties=props)
    if partition_column:
        lo, hi = column_bounds(spark, db, table, partition_column)
        if lo is not None and hi is not None and hi > lo:
            return spark.read.jdbc(db.url, table, column=partition_column, lowerBound=int(lo),
                                   upperBound=int(hi) + 1, numPartitions=num_partitions,
                                   properties=props)
    return spark.read.jdbc(db.url, table, properties=props)


def catalog_name(db: RemoteDatabase) -> str:
    """A name of its own for each database and login: Spark never reloads a catalog once used."""
    login = "\n".join(f"{k}={v}" for k, v in sorted({**db.properties(), "url": db.url}.items()))
    return f"remote_{hashlib.sha256(login.encode()).hexdigest()[:12]}"


def register_catalog(spark: SparkSession, db: RemoteDatabase, name: str | None = None) -> str:
    """Attach the database as a Spark catalog so its tables resolve as ``name.schema.table``."""
    name = name or catalog_name(db)
    prefix = f"spark.sql.catalog.{name}"
    spark.conf.set(prefix, JDBC_CATALOG)
    spark.conf.set(f"{prefix}.url", db.url)
    for key, value in db.properties().items():
        spark.conf.set(f"{prefix}.{key}", value)
    return name


def expose_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                  previous: Iterable[str] = ()) -> list[str]:
    """Make each frame readable by its own name; drop names of an earlier import now gone."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for stale in set(previous) - set(tables):
        spark.catalog.dropTempView(stale)
    return sorted(tables)


def import_remote_schema(spark: SparkSession, db: RemoteDatabase, schema: str,
                         previous: Iterable[str] = (), catalog: str | None = None) -> list[str]:
    """Expose every table of a remote schema by name, replacing an earlier import.

    ``previous`` holds the names an earlier import exposed; those whose remote table is gone
    are dropped. Returns the names exposed now.
    """
    catalog = register_catalog(spark, db, catalog)
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {catalog}.{schema}").collect()]
    return expose_tables(spark, {n: spark.table(f"{catalog}.{schema}.{n}") for n in names},
                         previous)


def describe_tables(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """One row per exposed table and column: name, 1-based position and Spark type."""
    rows = []
    for name in names:
        for i, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString()))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("ordinal", T.IntegerType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema).orderBy("table_name", F.col("ordinal"))
