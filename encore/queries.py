"""Entry points: one function per query, each taking a session and the folder of the feeds.

The folder holds the four raw feeds as Parquet (``track_catalog``, ``listener_feed``,
``session_feed``, ``country_feed``). Queries over "the tables after the first job" derive those
tables from the feeds with the same code the job runs; the job queries themselves
(``normalise_feeds``, ``load_warehouse``, ``batch_replay`` ...) write a table store in the
session's checkpoint folder and report on it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.plans import listening, monitors, reports
from encore.plans.normalise import normalise
from encore.plans.recommendations import recommend_tracks as _recommend_tracks
from encore.plans.recordings import recordings as _recordings
from encore.plans.validation import (
    check_feed_keys as _check_feed_keys,
    check_foreign_keys as _check_foreign_keys,
    check_widths as _check_widths,
    feed_profile as _feed_profile,
    find_rejections,
)
from encore.plans.warehouse import (
    DEFAULT_RUN_TS, album_artists, build_warehouse, check_source_widths, empty_warehouse,
    track_album_choice,
)
from encore.session import empty_frame
from encore.sources.feeds import Feeds


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds.from_parquet(spark, folder)


def _norm(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return normalise(_feeds(spark, folder)).tables


def _wh(spark: SparkSession, folder: str, by_session: bool = False) -> dict[str, DataFrame]:
    norm = _norm(spark, folder)
    check_source_widths(norm)
    return build_warehouse(norm, empty_warehouse(spark, by_session), DEFAULT_RUN_TS,
                           by_session=by_session).tables


# -- validation and feed quality ----------------------------------------------------------------

def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return find_rejections(_feeds(spark, folder)).to_df(spark)


def check_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _check_feed_keys(_feeds(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _check_foreign_keys(_feeds(spark, folder))


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    return _check_widths(_feeds(spark, folder))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_profile(_feeds(spark, folder))


# -- normalised tables --------------------------------------------------------------------------

def _table(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        feeds = _feeds(spark, folder)
        if name != "listening_sessions":  # these files are accepted or not without the others
            none = {"sessions": empty_frame(spark, feeds.sessions.schema)}
            if name != "users":
                none["users"] = empty_frame(spark, feeds.users.schema)
            if name in ("users", "locations"):
                none["catalog"] = empty_frame(spark, feeds.catalog.schema)
            feeds = replace(feeds, **none)
        return normalise(feeds)[name]
    run.__name__ = f"oltp_{name}"
    run.__doc__ = f"The normalised table {name} after the first job over the feeds."
    return run


oltp_tracks = _table("tracks")
oltp_artists = _table("artists")
oltp_albums = _table("albums")
oltp_genres = _table("genres")
oltp_locations = _table("locations")
oltp_users = _table("users")
oltp_track_artists = _table("track_artists")
oltp_track_albums = _table("track_albums")
oltp_artist_genres = _table("artist_genres")
oltp_sessions = _table("listening_sessions")


# -- warehouse tables ---------------------------------------------------------------------------

def _wh_table(name: str, by_session: bool = False):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return _wh(spark, folder, by_session)[name]
    run.__name__ = name
    run.__doc__ = f"The warehouse table {name} after one load into empty targets."
    return run


dim_artist = _wh_table("dim_artist")
dim_genre = _wh_table("dim_genre")
bridge_artist_genre = _wh_table("bridge_artist_genre")
dim_album = _wh_table("dim_album")
dim_track = _wh_table("dim_track")
dim_location = _wh_table("dim_location")
dim_device = _wh_table("dim_device")
dim_date = _wh_table("dim_date")
dim_user = _wh_table("dim_user")
fact_listens = _wh_table("fact_listens")
fact_track_engagement = _wh_table("fact_track_engagement")


# -- reports --------------------------------------------------------------------------------------

def daily_listens_oltp(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_listens_oltp(_norm(spark, folder)["listening_sessions"])


def daily_listens_olap(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.daily_listens_olap(wh["fact_track_engagement"], wh["dim_date"])


def device_usage_oltp(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_usage_oltp(_norm(spark, folder)["listening_sessions"])


def device_usage_olap(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.device_usage_olap(wh["fact_listens"], wh["dim_device"])


def genre_duration_oltp(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return reports.genre_duration_oltp(n["listening_sessions"], n["tracks"], n["track_artists"],
                                       n["artist_genres"])


def genre_duration_olap(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return reports.genre_duration_olap(w["fact_listens"], w["dim_track"], w["dim_album"],
                                       w["dim_artist"], w["bridge_artist_genre"],
                                       w["dim_genre"])


def engaged_track_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.engaged_track_count(_wh(spark, folder)["fact_track_engagement"])


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    w = build_warehouse(n, empty_warehouse(spark), DEFAULT_RUN_TS).tables
    s = n["listening_sessions"]
    return reports.model_agreement(
        reports.daily_listens_oltp(s),
        reports.daily_listens_olap(w["fact_track_engagement"], w["dim_date"]),
        reports.device_usage_oltp(s),
        reports.device_usage_olap(w["fact_listens"], w["dim_device"]),
        reports.genre_duration_oltp(s, n["tracks"], n["track_artists"], n["artist_genres"]),
        reports.genre_duration_olap(w["fact_listens"], w["dim_track"], w["dim_album"],
                                    w["dim_artist"], w["bridge_artist_genre"], w["dim_genre"]))


def listening_by_country(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return reports.listening_by_country(n["listening_sessions"], n["locations"])


def device_usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_usage_by_day(_norm(spark, folder)["listening_sessions"])


def genre_duration_by_day(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return reports.genre_duration_by_day(n["listening_sessions"], n["tracks"],
                                         n["track_artists"], n["artist_genres"])


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_summary(_norm(spark, folder)["listening_sessions"])


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_active_users(_norm(spark, folder)["listening_sessions"])


def top_tracks_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_tracks_per_day(_norm(spark, folder)["listening_sessions"])


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listener_retention(_norm(spark, folder)["listening_sessions"])


def user_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_listening_profile(_norm(spark, folder)["listening_sessions"])


def track_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return reports.track_listening_profile(n["listening_sessions"], n["tracks"])


def approx_unique_users_per_track_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_unique_users_per_track_day(_norm(spark, folder)["listening_sessions"])


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_active_users(_norm(spark, folder)["listening_sessions"])


def approx_engaged_track_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_engaged_track_count(_wh(spark, folder)["fact_track_engagement"])


# -- conflicts the dimensions resolve ---------------------------------------------------------

def album_artist_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return (album_artists(n["track_albums"], n["track_artists"], with_count=True)
            .filter(F.col("n_artists") >= 2)
            .select("album_id", "n_artists", F.col("artist_id").alias("chosen_artist_id")))


def track_album_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return (track_album_choice(n["track_albums"], with_count=True)
            .filter(F.col("n_albums") >= 2)
            .select("track_id", "n_albums", F.col("album_id").alias("chosen_album_id")))


# -- feed monitors and history ------------------------------------------------------------------

def late_sessions_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return monitors.late_sessions_by_batch(_feeds(spark, folder).sessions)


def resent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return monitors.resent_sessions(_feeds(spark, folder).sessions)


def parse_release_date(spark: SparkSession, folder: str) -> DataFrame:
    return monitors.release_dates(_feeds(spark, folder).catalog)


def track_genres(spark: SparkSession, folder: str) -> DataFrame:
    return monitors.track_genres(_feeds(spark, folder).catalog)


def track_latest(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return monitors.track_latest(find_rejections(feeds).accept(feeds).catalog)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return monitors.user_history(find_rejections(feeds).accept(feeds).users)


def user_changes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    batches = feeds.users.select("load_batch")
    history = monitors.user_history(find_rejections(feeds).accept(feeds).users)
    return monitors.user_changes_by_batch(history, batches)


def sessions_user_version(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    rejections = find_rejections(feeds)
    accepted = rejections.accept(feeds)
    history = monitors.user_history(accepted.users)
    return monitors.sessions_user_version(accepted.sessions, history)


# -- audiences and sittings ---------------------------------------------------------------------

def listening_sittings(spark: SparkSession, folder: str) -> DataFrame:
    return listening.listening_sittings(_norm(spark, folder)["listening_sessions"])


def concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    return listening.concurrent_plays(_norm(spark, folder)["listening_sessions"])


def recordings(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return _recordings(n["tracks"], n["track_artists"], n["listening_sessions"])


def usage_cube(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return reports.usage_cube(w["fact_listens"], w["dim_user"], w["dim_location"], w["dim_device"])


def track_popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return listening.track_popularity_drift(n["tracks"], n["listening_sessions"])


def related_artists(spark: SparkSession, folder: str) -> DataFrame:
    n = _norm(spark, folder)
    return listening.related_artists(n["listening_sessions"], n["track_artists"])


def recommend_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new tracks per listener, from the plays before the last month, which is left to test them."""
    return _recommend_tracks(_norm(spark, folder)["listening_sessions"], dt.datetime(2024, 6, 1))
