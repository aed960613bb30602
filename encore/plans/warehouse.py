"""Second job: build the warehouse dimensions, bridge and facts from the normalised tables.

Every load is a pure function of the normalised tables and the previous warehouse state:

* type-1 dimensions (artist, album, track, location) are upserted;
* the genre dimension, the bridge and the date dimension only gain unseen keys;
* the device dimension numbers unseen device names after the highest id, in name order;
* the user dimension keeps type-2 history (``encore.operators.scd2``);
* the listen fact appends candidates that no stored fact equals in its six compared columns;
* the engagement fact is recomputed from all sessions and upserted on its four key columns.

``load_from_store`` gives the same tables from the sessions that are new since the last load and
the few earlier ones whose facts can still change (``encore.plans.increments``).

Sessions are the large input. They are scanned for the facts with only the columns each step
needs; the engagement fact aggregates sessions to its grain before any join, so the joins see
one row per track, day, location and device instead of one per session.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.functions.aggregates import round_half_away
from encore.functions.dates import date_key, track_age
from encore.operators.constraints import (
    foreign_key_violations, not_null_violations, primary_key_violations, require_all_empty, width_violations,
)
from encore.parallel import run_all
from encore.operators.keyed import anti_join_all, new_rows, upsert
from encore.operators.scd2 import OPEN_END, scd2_merge
from encore.operators.surrogate import appended_ids, next_id, ordered_ids
from encore.plans.change_feed import load_changes
from encore.plans.increments import LOADED, Increment, followed_folders, increment, on_days_of
from encore.plans.normalise import read_normalised
from encore.schemas import (
    BRIDGE_ARTIST_GENRE, DIM_ALBUM, DIM_ARTIST, DIM_DATE, DIM_DEVICE, DIM_GENRE, DIM_LOCATION,
    DIM_TRACK, DIM_USER, FACT_LISTENS, FACT_LISTENS_BY_SESSION, FACT_TRACK_ENGAGEMENT, WAREHOUSE,
)
from encore.session import empty_frame
from encore.sources.store import Lazy, TableStore

DEFAULT_RUN_TS = dt.datetime(2024, 7, 1)
FACT_COMPARED = ("track_id", "user_sk", "date_key", "device_id", "location_id", "listen_duration")
USER_TRACKED = ("username", "gender", "birthdate", "location_id")
# Committed with every warehouse load: the highest listen id of each fact table.
HIGH_WATER = "high_water_listen_ids"


@dataclass
class WarehouseLoad:
    """A computed warehouse state: the full tables and, for append-only ones, the added rows."""

    tables: dict[str, DataFrame]
    appended: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def empty_warehouse(spark: SparkSession, by_session: bool = False) -> dict[str, DataFrame]:
    specs = WAREHOUSE + ((FACT_LISTENS_BY_SESSION,) if by_session else ())
    return {s.name: empty_frame(spark, s.schema) for s in specs}


# -- dimensions -------------------------------------------------------------------------------

def album_artists(track_albums: DataFrame, track_artists: DataFrame,
                  with_count: bool = False) -> DataFrame:
    """Per album with a track that has an artist: the smallest artist_id (and artist count)."""
    aggs = [F.min("artist_id").alias("artist_id")]
    if with_count:
        aggs.append(F.count_distinct("artist_id").cast("int").alias("n_artists"))
    return track_albums.join(track_artists, "track_id").groupBy("album_id").agg(*aggs)


def track_album_choice(track_albums: DataFrame, with_count: bool = False) -> DataFrame:
    """Per track on at least one album: the smallest album_id (and album count)."""
    aggs = [F.min("album_id").alias("album_id")]
    if with_count:
        aggs.append(F.count_distinct("album_id").cast("int").alias("n_albums"))
    return track_albums.groupBy("track_id").agg(*aggs)


def dim_album_source(norm: dict[str, DataFrame]) -> DataFrame:
    chosen = album_artists(norm["track_albums"], norm["track_artists"])
    return norm["albums"].join(chosen, "album_id").select(*DIM_ALBUM.names)


def dim_track_source(norm: dict[str, DataFrame]) -> DataFrame:
    chosen = track_album_choice(norm["track_albums"])
    return norm["tracks"].join(chosen, "track_id").select(*DIM_TRACK.names)


def device_additions(sessions: DataFrame, dim_device: DataFrame) -> DataFrame:
    """Unseen device names (exact, null included), numbered after the highest id in name order."""
    names = sessions.select(F.col("device").alias("device_type")).distinct()
    unseen = names.join(dim_device.select("device_type").alias("d"),
                        names["device_type"].eqNullSafe(F.col("d.device_type")), "left_anti")
    start = next_id(dim_device, "device_id")
    numbered = ordered_ids(unseen, [F.col("device_type").asc_nulls_last()], "device_id",
                           start=start, id_type="int")
    return numbered.select(*DIM_DEVICE.names)


def date_additions(sessions: DataFrame, dim_date: DataFrame) -> DataFrame:
    days = (sessions.filter(F.col("start_session_time").isNotNull())
            .select(date_key("start_session_time").alias("date_key")).distinct())
    rows = days.select(
        "date_key",
        F.floor(F.col("date_key") / 10000).cast("int").alias("year"),
        (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("month"),
        (F.col("date_key") % 100).cast("int").alias("day"))
    return new_rows(dim_date, rows, DIM_DATE.key)


def build_dimensions(norm: dict[str, DataFrame], prior: dict[str, DataFrame],
                     run_ts: dt.datetime, open_end: dt.datetime = OPEN_END,
                     stage=None, high_water: dict[str, int] | None = None,
                     sessions: DataFrame | None = None) -> WarehouseLoad:
    """Every dimension and the bridge; each is handed to ``stage`` once computed.

    ``sessions`` are those whose devices and days may be new: all, unless given.
    """
    stage = stage or Lazy()
    sessions = norm["listening_sessions"] if sessions is None else sessions
    genres = norm["genres"].select(F.col("genre_name").alias("genre_id"), "genre_name")
    # the device numbers and the user versions each run a small job of their own: run together
    eager = run_all({
        DIM_DEVICE.name: lambda: device_additions(sessions, prior[DIM_DEVICE.name]),
        DIM_USER.name: lambda: scd2_merge(prior[DIM_USER.name], norm["users"], "user_id",
                                          USER_TRACKED, run_ts, open_end=open_end,
                                          above=(high_water or {}).get(DIM_USER.name, 0)),
    }, workers=2)
    added = {
        DIM_GENRE.name: new_rows(prior[DIM_GENRE.name], genres, DIM_GENRE.key),
        BRIDGE_ARTIST_GENRE.name: new_rows(prior[BRIDGE_ARTIST_GENRE.name],
                                           norm["artist_genres"], BRIDGE_ARTIST_GENRE.key),
        DIM_DEVICE.name: eager[DIM_DEVICE.name],
        DIM_DATE.name: date_additions(sessions, prior[DIM_DATE.name]),
    }
    replaced = {
        DIM_ARTIST.name: upsert(prior[DIM_ARTIST.name], norm["artists"], DIM_ARTIST.key),
        DIM_ALBUM.name: upsert(prior[DIM_ALBUM.name], dim_album_source(norm), DIM_ALBUM.key),
        DIM_TRACK.name: upsert(prior[DIM_TRACK.name], dim_track_source(norm), DIM_TRACK.key),
        DIM_LOCATION.name: upsert(prior[DIM_LOCATION.name], norm["locations"],
                                  DIM_LOCATION.key),
        DIM_USER.name: eager[DIM_USER.name],
    }
    staged = run_all({"replace": lambda: stage.replace_many(replaced),
                      "append": lambda: stage.append_many(added)}, workers=2)
    tables, added = staged["replace"], staged["append"]
    for name, rows in added.items():
        tables[name] = prior[name].unionByName(rows)
    return WarehouseLoad(tables, added)


# -- facts ------------------------------------------------------------------------------------

def listen_candidates(sessions: DataFrame, dim_user: DataFrame, dim_device: DataFrame,
                      dim_location: DataFrame) -> DataFrame:
    """One row per session with a current user version, a known device and a known location.

    Null user, device or location matches nothing, so such sessions drop out.
    """
    users = dim_user.filter(F.col("is_current")).select(
        "user_id", F.col("surrogate_id").alias("user_sk"))
    devices = dim_device.select(F.col("device_type").alias("device"), "device_id")
    locations = dim_location.select("location_id")
    return (sessions.select("session_id", "user_id", "track_id", "listen_duration",
                            "start_session_time", "device", "location_id")
            .join(users, "user_id")
            .join(devices, "device")
            .join(locations, "location_id")
            .select("session_id", "user_sk", "track_id",
                    date_key("start_session_time").alias("date_key"), "device_id",
                    "location_id", "listen_duration"))


def fact_listens_additions(candidates: DataFrame, facts: DataFrame, start: int | None = None,
                           days: DataFrame | None = None) -> DataFrame:
    """Candidates no stored fact equals in the six compared columns, with new listen ids.

    Equality is plain SQL equality, so a candidate with a null track or duration is added
    again on every run; twins inside one load are all added. ``start`` is the highest stored
    listen id when the caller knows it; otherwise the fact table is scanned for it. ``days`` has
    the ``date_key`` of every candidate, when known: no fact of another day is compared.
    """
    start = next_id(facts, "listen_id") if start is None else start
    fresh = anti_join_all(candidates, facts if days is None else on_days_of(facts, days), FACT_COMPARED)
    return appended_ids(fresh, "listen_id", start).select(*FACT_LISTENS.names)


def fact_listens_by_session_additions(candidates: DataFrame, facts: DataFrame,
                                      start: int | None = None) -> DataFrame:
    """Candidates whose session_id is not stored yet, with new listen ids."""
    fresh = candidates.join(facts.select("session_id"), "session_id", "left_anti")
    start = next_id(facts, "listen_id") if start is None else start
    return appended_ids(fresh, "listen_id", start).select(*FACT_LISTENS_BY_SESSION.names)


def track_releases(norm: dict[str, DataFrame]) -> DataFrame:
    """Per track on an album, the release date of its smallest album_id."""
    release = norm["albums"].select("album_id", "release_date")
    return track_album_choice(norm["track_albums"]).join(release, "album_id", "left").select("track_id", "release_date")


def with_current_age(engagement: DataFrame, norm: dict[str, DataFrame], links: DataFrame, age_year: int = 2024) -> DataFrame:
    """Stored engagement with the track's age set anew where ``links`` give the track another album."""
    ages = (track_releases(norm).join(links.select("track_id"), "track_id", "left_semi")
            .select("track_id", F.struct(track_age("release_date", age_year).alias("age")).alias("now")))
    age = F.when(F.col("now").isNull(), F.col("track_age_in_2024")).otherwise(F.col("now.age"))
    return (engagement.join(ages, "track_id", "left").withColumn("track_age_in_2024", age)
            .select(*engagement.columns))


def engagement_rows(sessions: DataFrame, norm: dict[str, DataFrame],
                    dim_device: DataFrame, age_year: int = 2024) -> DataFrame:
    """Engagement per track, day, location and device, recomputed from all sessions.

    Sessions are first aggregated by device *name*. They are dealt out once, by track and day,
    which serves the distinct listeners and the totals alike and splits a hot track by its days.
    Only then are the aggregates joined to the track's album (smallest album_id) and to the device
    dimension; both joins are one-to-one, so they keep the grain. The first is a hash join, which
    holds one part of the albums instead of sorting the aggregates.
    """
    grain = (sessions
             .filter(F.col("track_id").isNotNull() & F.col("device").isNotNull()
                     & F.col("location_id").isNotNull() & F.col("start_session_time").isNotNull())
             .select("track_id", date_key("start_session_time").alias("date_key"),
                     "location_id", "device", "user_id", "listen_duration")
             .repartition("track_id", "date_key")
             .groupBy("track_id", "date_key", "location_id", "device")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.sum(F.col("listen_duration").cast("long")).alias("_sum"),
                  F.count("listen_duration").alias("_cnt"),
                  F.count_distinct("user_id").alias("_users")))
    devices = dim_device.select(F.col("device_type").alias("device"), "device_id")
    return (grain.join(track_releases(norm).hint("shuffle_hash"), "track_id")
                 .join(devices, "device")
                 .select("track_id", "date_key",
                         F.col("_rows").cast("int").alias("total_listens"),
                         round_half_away("_sum", "_cnt").cast("int").alias("avg_listen_duration"),
                         F.col("_sum").alias("total_listen_duration"),
                         F.col("_users").cast("int").alias("unique_users"),
                         track_age("release_date", age_year).alias("track_age_in_2024"),
                         "location_id", "device_id"))


def build_warehouse(norm: dict[str, DataFrame], prior: dict[str, DataFrame],
                    run_ts: dt.datetime = DEFAULT_RUN_TS, open_end: dt.datetime = OPEN_END,
                    by_session: bool = False, stage=None,
                    high_water: dict[str, int] | None = None,
                    new: Increment | None = None) -> WarehouseLoad:
    """The whole warehouse state after one load of ``norm`` on top of ``prior``.

    ``stage`` (see ``encore.sources.store.Staging``) receives every table as soon as it is
    computed; the facts are then built from the staged dimensions, not from their lineage.
    ``high_water`` maps a fact table to its highest stored listen id, when known, so the fact
    table need not be scanned for it. ``new`` is what ``norm`` holds beyond the load that left
    ``prior``; without it every session is compared and totalled again.
    """
    high_water = high_water or {}
    stage = stage or Lazy()
    sessions = norm["listening_sessions"]
    load = build_dimensions(norm, prior, run_ts, open_end, stage, high_water, new.sessions if new else sessions)
    compared = new.sessions_to_compare(load[DIM_USER.name]) if new else sessions
    candidates = listen_candidates(compared, load[DIM_USER.name], load[DIM_DEVICE.name],
                                   load[DIM_LOCATION.name])
    appended = {FACT_LISTENS.name: fact_listens_additions(
        candidates, prior[FACT_LISTENS.name], high_water.get(FACT_LISTENS.name),
        compared.select(date_key("start_session_time").alias("date_key")) if new else None)}
    targets = {FACT_LISTENS.name: prior[FACT_LISTENS.name]}
    if by_session:
        target = prior.get(FACT_LISTENS_BY_SESSION.name)
        if target is None:
            target = empty_frame(sessions.sparkSession, FACT_LISTENS_BY_SESSION.schema)
        targets[FACT_LISTENS_BY_SESSION.name] = target
        appended[FACT_LISTENS_BY_SESSION.name] = fact_listens_by_session_additions(
            candidates, target, high_water.get(FACT_LISTENS_BY_SESSION.name))
    stored = prior[FACT_TRACK_ENGAGEMENT.name]
    if new:
        stored = with_current_age(stored, norm, new.track_albums)
    engagement = upsert(stored,
                        engagement_rows(new.sessions_to_total() if new else sessions, norm, load[DIM_DEVICE.name])
                        .select(*FACT_TRACK_ENGAGEMENT.names), FACT_TRACK_ENGAGEMENT.key)
    staged = run_all({"append": lambda: stage.append_many(appended),
                      "replace": lambda: stage.replace_many(
                          {FACT_TRACK_ENGAGEMENT.name: engagement})}, workers=2)
    for name, rows in staged["append"].items():
        load.appended[name] = rows
        load.tables[name] = targets[name].unionByName(rows)
    load.tables.update(staged["replace"])
    return load


def check_source_widths(norm: dict[str, DataFrame]) -> None:
    """Fail a load whose genres or usernames are wider than the warehouse columns (50)."""
    genres = norm["genres"].select(F.col("genre_name").alias("genre_id"))
    require_all_empty([
        (width_violations(genres, {"genre_id": 50}), "dim_genre: genre id wider than 50"),
        (width_violations(norm["users"], {"username": 50}), "dim_user: username wider than 50"),
    ])


def user_dimension_checks(dim_user: DataFrame) -> list[tuple[DataFrame, str]]:
    """Required columns, widths and keys of the user dimension."""
    current = dim_user.filter(F.col("is_current"))
    return [(not_null_violations(dim_user, ["valid_from", "is_current"]), "dim_user: null in a required column"),
            (width_violations(current, {"username": 50}), "dim_user: username wider than 50"),
            (primary_key_violations(current, ["user_id"]), "dim_user: two current versions"),
            (primary_key_violations(dim_user, DIM_USER.key), "dim_user: null or repeated key")]


def run_user_dimension(users: DataFrame, store: TableStore, run_ts: dt.datetime) -> DataFrame:
    """Load only the user dimension; publishes nothing if a check fails."""
    staging = store.staging()
    above = (store.meta().get(HIGH_WATER) or {}).get(DIM_USER.name, 0)
    dim = staging.replace(DIM_USER.name, scd2_merge(store.read_or_empty(DIM_USER), users, "user_id", USER_TRACKED,
                                                    run_ts, above=above))
    require_all_empty(user_dimension_checks(dim))
    staging.commit()
    return dim


def check_warehouse(load: WarehouseLoad) -> None:
    """Keys, widths and fact references of a computed state; raises before publishing."""
    t = load.tables
    checks = [
        (width_violations(load.appended[DIM_GENRE.name], {"genre_id": 50}),
         "dim_genre: genre id wider than 50"),
        *user_dimension_checks(t[DIM_USER.name]),
        (primary_key_violations(t[FACT_TRACK_ENGAGEMENT.name], FACT_TRACK_ENGAGEMENT.key),
         "fact_track_engagement: null or repeated key"),
        (primary_key_violations(load.appended[DIM_DATE.name], DIM_DATE.key),
         "dim_date: null or repeated key"),
    ]
    for spec in (DIM_ARTIST, DIM_ALBUM, DIM_TRACK, DIM_LOCATION, DIM_DEVICE):
        checks.append((primary_key_violations(t[spec.name], spec.key),
                       f"{spec.name}: null or repeated key"))
    refs = [
        (FACT_LISTENS, "user_sk", DIM_USER, "surrogate_id"),
        (FACT_LISTENS, "track_id", DIM_TRACK, "track_id"),
        (FACT_LISTENS, "date_key", DIM_DATE, "date_key"),
        (FACT_LISTENS, "device_id", DIM_DEVICE, "device_id"),
        (FACT_LISTENS, "location_id", DIM_LOCATION, "location_id"),
        (FACT_TRACK_ENGAGEMENT, "track_id", DIM_TRACK, "track_id"),
        (FACT_TRACK_ENGAGEMENT, "date_key", DIM_DATE, "date_key"),
        (FACT_TRACK_ENGAGEMENT, "device_id", DIM_DEVICE, "device_id"),
        (FACT_TRACK_ENGAGEMENT, "location_id", DIM_LOCATION, "location_id"),
        (BRIDGE_ARTIST_GENRE, "artist_id", DIM_ARTIST, "artist_id"),
        (BRIDGE_ARTIST_GENRE, "genre_id", DIM_GENRE, "genre_id"),
    ]
    for child, col, parent, pcol in refs:
        rows = load.appended.get(child.name, t[child.name])
        checks.append((foreign_key_violations(rows, [col], t[parent.name], [pcol]),
                       f"{child.name}.{col} without a {parent.name} row"))
    require_all_empty(checks)


def read_warehouse(store: TableStore, by_session: bool = False) -> dict[str, DataFrame]:
    specs = WAREHOUSE + ((FACT_LISTENS_BY_SESSION,) if by_session else ())
    return {s.name: store.read_or_empty(s) for s in specs}


def run_warehouse(norm: dict[str, DataFrame], store: TableStore,
                  run_ts: dt.datetime | None = None, check: bool = True,
                  by_session: bool = False, new: Increment | None = None,
                  folders: dict[str, list[str]] | None = None, number: int | None = None) -> WarehouseLoad:
    """The second job: compute and stage the new state, check it, then publish it at once.

    ``run_ts`` stamps new and closed user versions; it is the current time (UTC) unless given.
    Tables that only gain rows get one appended folder; the others are rewritten whole. The
    checks read the staged folders; a run that fails a check or stops early publishes nothing.
    ``new`` and ``folders`` come from ``load_from_store``. A load with a ``number`` also publishes
    its changed rows under that number (see ``encore.plans.change_feed``).
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    staging = store.staging()
    prior = read_warehouse(store, by_session)
    stored = store.meta().get(HIGH_WATER)
    load = build_warehouse(norm, prior, run_ts, by_session=by_session, stage=staging,
                           high_water=stored, new=new)
    if check:
        check_warehouse(load)
    if number is not None:
        staging.append_many(load_changes(store, prior, load.tables, load.appended, number))
    # the new highest listen ids, from this run's added rows only
    marks = {}
    for name in (FACT_LISTENS.name, FACT_LISTENS_BY_SESSION.name):
        if name in load.appended:
            top = load.appended[name].agg(F.max("listen_id")).first()[0]
            before = (stored or {}).get(name)
            if before is None:
                before = next_id(prior[name], "listen_id") if name in prior else 0
            marks[name] = max(int(top or 0), int(before))
    meta = {HIGH_WATER: {**(stored or {}), **marks}}
    if folders is not None:
        meta[LOADED] = {"folders": folders, "user_sk": int(next_id(load[DIM_USER.name], "surrogate_id"))}
    staging.commit(meta=meta)
    return load


def load_from_store(normalised: TableStore, warehouse: TableStore, run_ts: dt.datetime | None = None,
                    by_session: bool = False, number: int | None = None) -> WarehouseLoad:
    """The second job over a store of normalised tables, from what it gained since the last load.

    The first load, and one after stored sessions were replaced (as by an erasure), read everything.
    """
    folders = followed_folders(normalised)
    norm = read_normalised(normalised)
    new = increment(normalised, folders, warehouse.meta().get(LOADED))
    if by_session and warehouse.read(FACT_LISTENS_BY_SESSION.name) is None:
        new = None
    return run_warehouse(norm, warehouse, run_ts, by_session=by_session, new=new, folders=folders,
                         number=number)
