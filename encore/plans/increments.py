"""What a warehouse load has to look at when most of its input was loaded before.

The session table only gains rows, in a data folder of its own per load of the first job. The
warehouse remembers the folders it has seen. A later load then takes the new sessions, and of the
earlier ones only those whose facts can still change:

* sessions of users with a new version, which get facts with its key;
* sessions without a track, time or duration, which equal no stored fact and are added each time;
* sessions of the tracks, days, places and devices that gain a session, whose engagement changes.

Devices, days and places of earlier sessions are in their dimensions already.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from encore.functions.dates import date_key
from encore.schemas import LISTENING_SESSIONS, TRACK_ALBUMS, TableSpec
from encore.session import empty_frame
from encore.sources.store import TableStore

#: Committed with a warehouse load: the folders it has read, and its highest user key.
LOADED = "loaded"
FOLLOWED = (LISTENING_SESSIONS, TRACK_ALBUMS)
GRAIN = ["track_id", "date_key", "location_id", "device"]


def on_days_of(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows whose day is a day of the others, chosen before any shuffle; there are few different days."""
    return rows.join(F.broadcast(others.select("date_key").distinct()), "date_key", "left_semi").select(*rows.columns)


@dataclass(frozen=True)
class Increment:
    """New and earlier sessions, new links of tracks to albums, and the last load's highest user key."""

    sessions: DataFrame
    earlier: DataFrame
    track_albums: DataFrame
    user_sk: int

    def sessions_to_compare(self, dim_user: DataFrame) -> DataFrame:
        """The sessions that may need a new listen fact.

        Users without an older version came with the new sessions. Most loads renew no user; they
        read the earlier sessions without a shuffle.
        """
        known = dim_user.filter(F.col("surrogate_id") <= self.user_sk).select("user_id")
        renewed = (dim_user.filter(F.col("is_current") & (F.col("surrogate_id") > self.user_sk))
                   .select("user_id", F.lit(True).alias("renewed")).join(known, "user_id", "left_semi"))
        incomplete = "track_id IS NULL OR listen_duration IS NULL OR start_session_time IS NULL"
        if renewed.isEmpty():
            return self.sessions.unionByName(self.earlier.filter(incomplete))
        again = self.earlier.join(renewed, "user_id", "left").filter(f"renewed OR {incomplete}")
        return self.sessions.unionByName(again.drop("renewed"))

    def sessions_to_total(self) -> DataFrame:
        """All sessions, new and earlier, of each track, day, place and device with a new one."""
        new, earlier = (s.withColumn("date_key", date_key("start_session_time")) for s in (self.sessions, self.earlier))
        touched = new.select(*GRAIN).distinct()
        return new.unionByName(on_days_of(earlier, new).join(touched, GRAIN, "left_semi")
                               .select(*new.columns)).drop("date_key")


def _read(store: TableStore, spec: TableSpec, folders: Sequence[str]) -> DataFrame:
    return store.read_paths(folders, spec) if folders else empty_frame(store.spark, spec.schema)


def followed_folders(normalised: TableStore) -> dict[str, list[str]]:
    """The data folders of the tables whose additions are followed."""
    published = normalised.tables()
    return {spec.name: list(published.get(spec.name, [])) for spec in FOLLOWED}


def increment(normalised: TableStore, folders: dict[str, list[str]], loaded: dict | None) -> Increment | None:
    """What ``folders`` hold beyond the last load; None if a folder of that load was replaced since."""
    if loaded is None or any(not set(loaded["folders"][name]) <= set(now) for name, now in folders.items()):
        return None
    fresh = {name: [f for f in now if f not in set(loaded["folders"][name])] for name, now in folders.items()}
    return Increment(_read(normalised, LISTENING_SESSIONS, fresh[LISTENING_SESSIONS.name]),
                     _read(normalised, LISTENING_SESSIONS, loaded["folders"][LISTENING_SESSIONS.name]),
                     _read(normalised, TRACK_ALBUMS, fresh[TRACK_ALBUMS.name]), loaded["user_sk"])
