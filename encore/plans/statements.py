"""Monthly play statements for artists. An issued statement never changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from encore.functions.aggregates import sum_or_null
from encore.plans.normalise import read_normalised
from encore.schemas import LISTENING_SESSIONS
from encore.sources.store import TableStore

STATEMENTS = "artist_statements"
#: Ids of the sessions that a statement holds.
STATED = "stated_sessions"
#: Committed with each statement: the session folders read so far, and the files that have a statement.
ISSUED = "issued"


def statement(sessions: DataFrame, track_artists: DataFrame, month: dt.date) -> DataFrame:
    """Plays per artist and month; those of months before ``month`` are adjustments.

    A play counts once for each artist of its track. Plays are totalled per track first, so a hit
    is a single row when its artists are joined.
    """
    per_track = (sessions.where("track_id IS NOT NULL AND start_session_time IS NOT NULL")
                 .groupBy("track_id", F.trunc("start_session_time", "month").alias("play_month"))
                 .agg(F.count("*").alias("plays"), sum_or_null("listen_duration").alias("duration")))
    artists = track_artists.where("artist_id IS NOT NULL").distinct()
    return (per_track.join(artists, "track_id").groupBy("artist_id", "play_month")
            .agg(F.sum("plays").alias("plays"), F.sum("duration").alias("total_duration"))
            .withColumn("adjustment", F.col("play_month") < F.lit(month)))


def issue_statement(normalised: TableStore, store: TableStore, file: int, month: dt.date) -> None:
    """Write the statement of a session file that was just loaded; one already issued stays as it is.

    It holds the stored sessions that no statement has yet. Only data folders written since the
    last one are read, and sessions that were written again, as after an erasure, are left out.
    """
    version = store.version()
    issued = store.meta().get(ISSUED) or {"folders": [], "files": []}
    if file in issued["files"]:
        return
    folders = normalised.tables().get(LISTENING_SESSIONS.name, [])
    fresh = [f for f in folders if f not in issued["folders"]]
    if not fresh:
        return
    sessions = normalised.read_paths(fresh, LISTENING_SESSIONS)
    if (stated := store.read(STATED)) is not None:
        sessions = sessions.join(stated, "session_id", "left_anti")
    rows = statement(sessions, read_normalised(normalised)["track_artists"], month)
    store.publish(append={STATEMENTS: rows.select(F.lit(file).alias("load_batch"), "artist_id", "play_month", "plays",
                                                  "total_duration", "adjustment"),
                          STATED: sessions.select("session_id")},
                  expected_version=version,
                  meta={ISSUED: {"folders": folders, "files": [*issued["files"], file]}})
