"""The four raw feeds as typed DataFrames, one row per line of a feed file.

A feed file is one feed and one ``load_batch``; the locations feed is a single file. Readers cast
every column to the staging type of ``encore.schemas`` and never infer a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.schemas import CATALOG_FEED, LOCATIONS_FEED, SESSIONS_FEED, USERS_FEED, TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the spec's types (ANSI casts fail loudly)."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


@dataclass(frozen=True)
class Feeds:
    """The four feeds of one delivery: catalogue, users, sessions and locations."""

    catalog: DataFrame
    users: DataFrame
    sessions: DataFrame
    locations: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Read ``<folder>/<feed>.parquet`` for the four feeds."""
        folder = folder.rstrip("/")

        def read(spec: TableSpec) -> DataFrame:
            return conform(spark.read.parquet(f"{folder}/{spec.name}.parquet"), spec)

        return cls(read(CATALOG_FEED), read(USERS_FEED), read(SESSIONS_FEED),
                   read(LOCATIONS_FEED))

    @classmethod
    def from_csv(cls, spark: SparkSession, files: dict[str, dict], staging_root: str,
                 multiline: bool = True) -> tuple["Feeds", dict[str, tuple]]:
        """Stage CSV feed files and return the feeds with, per feed, the files that failed.

        ``files`` maps a feed name (``track_catalog``, ``listener_feed``, ``session_feed``,
        ``country_feed``) to ``{load_batch: path}`` (``{None: path}`` for the locations file).
        A file with a malformed line contributes no rows; it is listed in the second result.
        """
        from encore.sources.csv import stage_csv

        frames, failures = {}, {}
        for spec in (CATALOG_FEED, USERS_FEED, SESSIONS_FEED, LOCATIONS_FEED):
            staged = stage_csv(spark, files[spec.name], spec,
                               f"{staging_root.rstrip('/')}/{spec.name}", multiline)
            frames[spec.name] = conform(staged.rows, spec)
            failures[spec.name] = staged.failed
        return cls(frames[CATALOG_FEED.name], frames[USERS_FEED.name],
                   frames[SESSIONS_FEED.name], frames[LOCATIONS_FEED.name]), failures

    def upto(self, batch: int) -> "Feeds":
        """Files of batches 1..batch (the locations file always belongs)."""
        keep = F.col("load_batch") <= F.lit(batch)
        return Feeds(self.catalog.filter(keep), self.users.filter(keep),
                     self.sessions.filter(keep), self.locations)

    def only(self, batch: int) -> "Feeds":
        """Files of one batch, plus the locations file."""
        keep = F.col("load_batch") == F.lit(batch)
        return Feeds(self.catalog.filter(keep), self.users.filter(keep),
                     self.sessions.filter(keep), self.locations)

    def by_name(self) -> dict[str, DataFrame]:
        return {CATALOG_FEED.name: self.catalog, USERS_FEED.name: self.users,
                SESSIONS_FEED.name: self.sessions, LOCATIONS_FEED.name: self.locations}
