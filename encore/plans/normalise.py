"""First job: load the four raw feeds into the ten normalised tables.

Loading batches one after another by insert-if-absent is the same as keeping, for every key,
the row of its earliest accepted file, because a later row of a key never changes a stored one.
The job therefore loads any number of new batches in one pass: one grouped aggregation per
table picks the first arrival of each key, and one anti join against the stored table keeps
only keys that are not there yet. Feeding it one batch at a time on top of the previous state
gives the same tables as feeding it everything at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.functions.dates import parse_release_date
from encore.functions.text import exploded_genres
from encore.operators.constraints import (
    foreign_key_violations, primary_key_violations, require_all_empty,
)
from encore.operators.keyed import new_rows, one_row_per_key
from encore.plans.validation import (
    ARRIVALS, ARRIVALS_SCHEMA, Rejections, find_rejections, parent_arrivals,
)
from encore.schemas import (
    ALBUMS, ARTIST_GENRES, ARTISTS, FEEDS, GENRES, LISTENING_SESSIONS, LOCATIONS, NORMALISED,
    TRACK_ALBUMS, TRACK_ARTISTS, TRACKS, USERS,
)
from encore.session import empty_frame
from encore.sources.feeds import Feeds
from encore.sources.store import TableStore

REJECTION_LOG = "rejection_log"
#: Ids of erased users, whose rows are not loaded again.
ERASED = "erased_users"
#: Hold the rows of each feed's files while they load.
STAGING_TABLES = {f"staging_{feed}": feed for feed in FEEDS}


def _batch() -> F.Column:
    return F.col("load_batch")


def first_arrivals(accepted: Feeds) -> dict[str, DataFrame]:
    """One candidate row per key of each normalised table, from the accepted feed files.

    Ties inside the earliest file (only possible for artists and albums, which repeat on the
    rows of their tracks) go to the smallest text in code-point order, nulls last.
    """
    cat = accepted.catalog
    tracks = one_row_per_key(cat, ["track_id"], [_batch()],
                             ["song_title", "popularity", "duration_ms"])
    artists = one_row_per_key(
        cat, ["artist_id"], [_batch(), F.col("artist_name").isNull(), F.col("artist_name")],
        ["artist_name"])
    albums_src = cat.withColumn("release_date", parse_release_date("release_date_y"))
    albums = one_row_per_key(
        albums_src, ["album_id"],
        [_batch(), F.col("album_title").isNull(), F.col("album_title"),
         F.col("release_date").isNull(), F.col("release_date")],
        ["album_title", "release_date"])
    items = exploded_genres(cat.select("artist_id", "genres"), "genres", "genre_id")
    artist_genres = items.select("artist_id", "genre_id").distinct()
    genres = items.select(F.col("genre_id").alias("genre_name")).distinct()
    track_artists = cat.select("track_id", "artist_id").distinct()
    track_albums = cat.select("track_id", "album_id").distinct()
    locations = accepted.locations.select("location_id", "country")
    users = one_row_per_key(
        accepted.users.withColumnRenamed("location", "location_id"), ["user_id"], [_batch()],
        ["username", "gender", "birthdate", "location_id"])
    sessions = one_row_per_key(
        accepted.sessions, ["session_id"], [_batch()],
        ["user_id", "track_id", "listen_duration", "start_session_time", "device",
         "location_id"]).withColumn("session_id", F.col("session_id").cast("string"))
    return {
        TRACKS.name: tracks, ARTISTS.name: artists, ALBUMS.name: albums, GENRES.name: genres,
        LOCATIONS.name: locations, USERS.name: users, TRACK_ARTISTS.name: track_artists,
        TRACK_ALBUMS.name: track_albums, ARTIST_GENRES.name: artist_genres,
        LISTENING_SESSIONS.name: sessions,
    }


def normalised_additions(accepted: Feeds, prior: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows that insert-if-absent adds to each table: candidates whose key is not stored."""
    cands = first_arrivals(accepted)
    for name in (USERS.name, LISTENING_SESSIONS.name) if ERASED in prior else ():
        cands[name] = cands[name].join(prior[ERASED], "user_id", "left_anti")
    out = {}
    for spec in NORMALISED:
        target = prior[spec.name]
        out[spec.name] = new_rows(target, cands[spec.name].select(*spec.names), spec.key)
    return out


@dataclass
class NormalisedState:
    """The ten normalised tables as DataFrames (lazily derived or read from a store)."""

    tables: dict[str, DataFrame]
    rejections: Rejections

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {s.name: empty_frame(spark, s.schema) for s in NORMALISED}


def normalise(feeds: Feeds, prior: dict[str, DataFrame] | None = None) -> NormalisedState:
    """The normalised tables after loading ``feeds`` on top of ``prior`` (empty by default)."""
    spark = feeds.sessions.sparkSession
    prior = prior or empty_tables(spark)
    rejections = find_rejections(feeds, prior)
    added = normalised_additions(rejections.accept(feeds), prior)
    tables = {s.name: prior[s.name].unionByName(added[s.name]) for s in NORMALISED}
    return NormalisedState(tables, rejections)


def check_additions(added: dict[str, DataFrame], state: dict[str, DataFrame]) -> None:
    """Keys and references of the incoming rows; raises before anything is published."""
    checks = [(primary_key_violations(added[spec.name], spec.key),
               f"{spec.name}: null or repeated key")
              for spec in (TRACKS, ARTISTS, ALBUMS, USERS, LOCATIONS)]
    checks.append((foreign_key_violations(added[USERS.name], ["location_id"],
                                          state[LOCATIONS.name], ["location_id"]),
                   "users.location_id without a location"))
    for col, parent in (("user_id", USERS), ("track_id", TRACKS), ("location_id", LOCATIONS)):
        checks.append((foreign_key_violations(added[LISTENING_SESSIONS.name], [col],
                                              state[parent.name], parent.key),
                       f"listening_sessions.{col} without a parent"))
    require_all_empty(checks)


def prior_state(store: TableStore) -> dict[str, DataFrame]:
    """The stored normalised tables, and when their users and tracks arrived if that is known."""
    prior = read_normalised(store)
    if (erased := store.read(ERASED)) is not None:
        prior[ERASED] = erased
    arrivals = store.read(ARRIVALS)
    if arrivals is not None:
        prior[ARRIVALS] = arrivals
    elif store.version() == 0:
        prior[ARRIVALS] = empty_frame(store.spark, ARRIVALS_SCHEMA)
    return prior


def new_arrivals(accepted: Feeds, prior: dict[str, DataFrame]) -> DataFrame:
    """Arrivals that are earlier than the recorded ones, or of parents without a record."""
    known = (prior[ARRIVALS].groupBy("kind", "parent").agg(F.min("load_batch").alias("_known"))
             if ARRIVALS in prior else
             prior[USERS.name].select(F.lit("users").alias("kind"), F.col("user_id").alias("parent"),
                                      F.lit(0).alias("_known"))
             .unionByName(prior[TRACKS.name].select(F.lit("tracks").alias("kind"),
                                                    F.col("track_id").alias("parent"), F.lit(0).alias("_known"))))
    found = parent_arrivals(accepted).join(known, ["kind", "parent"], "full" if ARRIVALS not in prior else "left")
    if ARRIVALS not in prior:  # the first run that keeps the record takes over what is stored
        return found.select("kind", "parent", F.coalesce("_known", "load_batch").alias("load_batch"))
    return found.filter("_known IS NULL OR load_batch < _known").select("kind", "parent", "load_batch")


def emptied_staging(store: TableStore, feeds: Feeds) -> dict[str, DataFrame]:
    """The staging tables without rows: those that hold some, and those that don't exist yet."""
    emptied = {}
    for name, feed in STAGING_TABLES.items():
        held = store.read(name)
        if held is None or not held.isEmpty():
            emptied[name] = (feeds.by_name()[feed] if held is None else held).limit(0)
    return emptied


def run_normalise(feeds: Feeds, store: TableStore, check: bool = True,
                  malformed: dict[str, tuple] | None = None) -> Rejections:
    """The first job: validate every file, load accepted files, publish all tables at once.

    ``malformed`` lists files that could not be parsed, as ``Feeds.from_csv`` returns them; they
    are recorded with the rejected files.

    Missing tables start empty with their schemas. New rows are staged as one appended folder
    per table and checked there; the rejected-file list is written beside the tables and the
    staging tables are left empty. Nothing is visible to readers until the single commit.
    """
    spark = feeds.sessions.sparkSession
    staging = store.staging()
    prior = prior_state(store)
    rejections = find_rejections(feeds, prior).with_malformed(malformed or {})
    accepted = rejections.accept(feeds)
    added = staging.append_many(normalised_additions(accepted, prior))
    if check:
        state = {s.name: prior[s.name].unionByName(added[s.name]) for s in NORMALISED}
        check_additions(added, state)
    staging.replace_many({"rejected_files": rejections.to_df(spark), **emptied_staging(store, feeds)})
    staging.append(ARRIVALS, new_arrivals(accepted, prior))
    # every run's rejections, kept: the run is the store version this commit creates
    staging.append(REJECTION_LOG, rejections.to_df(spark)
                   .withColumn("run", F.lit(staging.expected + 1)))
    staging.commit()
    return rejections


def read_normalised(store: TableStore) -> dict[str, DataFrame]:
    return {s.name: store.read_or_empty(s) for s in NORMALISED}
