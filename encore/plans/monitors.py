"""Feed monitors and replayed histories.

* lateness and redelivery of session rows per feed file;
* the release-date reading and the genre explosion of the catalogue;
* the type-1 catalogue (latest accepted version of every track);
* the type-2 user history replayed over the monthly user files, and the point-in-time join of
  sessions to the user version in force when their file was loaded.

The replays need no loop over batches: a user's version opened at batch b equals the user's row
of batch b, so comparing each accepted row with the user's previous row (a window over the few
rows of one user) classifies every row at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from encore.functions.dates import ntz_literal, parse_release_date, release_kind
from encore.functions.text import exploded_genres
from encore.operators.scd2 import OPEN_END
from encore.operators.surrogate import ordered_ids

TRACKED = ("username", "gender", "birthdate", "location_id")


def batch_run_ts(batch: F.Column, year: int = 2024) -> F.Column:
    """First instant of month b+1 of ``year``: when monthly load b runs."""
    return F.add_months(F.lit(dt.date(year, 1, 1)), batch).cast("timestamp_ntz")


def late_sessions_by_batch(sessions: DataFrame) -> DataFrame:
    """Rows per feed file and event month; late when the month precedes the file's month."""
    month = F.month("start_session_time")
    return (sessions.groupBy("load_batch", month.alias("event_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("late", F.coalesce(F.col("event_month") < F.col("load_batch"),
                                           F.lit(False))))


def resent_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions delivered on two or more rows, with the files and distinct versions involved."""
    version = F.struct("user_id", "start_session_time", "device", "track_id",
                       "listen_duration", "location_id")
    return (sessions.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("load_batch").cast("int").alias("n_files"),
                 F.min("load_batch").alias("first_batch"),
                 F.max("load_batch").alias("last_batch"),
                 F.count_distinct(version).cast("int").alias("n_versions"))
            .filter(F.col("n_rows") >= 2))


def release_dates(catalog: DataFrame) -> DataFrame:
    """Each distinct release text with the date read from it and the kind of reading."""
    texts = catalog.select("release_date_y").distinct()
    return texts.select("release_date_y",
                        parse_release_date("release_date_y").alias("release_date"),
                        release_kind("release_date_y").alias("kind"))


def track_genres(catalog: DataFrame) -> DataFrame:
    """One row per distinct (track_id, genre item) over every catalogue row."""
    return (exploded_genres(catalog.select("track_id", "genres"), "genres", "genre")
            .select("track_id", "genre").distinct())


def track_latest(accepted_catalog: DataFrame) -> DataFrame:
    """Type-1 catalogue: every track as its latest accepted file gives it, nulls included."""
    values = ["song_title", "popularity", "duration_ms", "album_id", "artist_id", "artist_name",
              "genres"]
    latest = accepted_catalog.groupBy("track_id").agg(
        F.max(F.struct("load_batch", *values)).alias("_last"))
    return latest.select("track_id", *[F.col(f"_last.{v}").alias(v) for v in values],
                         F.col("_last.load_batch").alias("load_batch"))


def user_history(accepted_users: DataFrame, open_end: dt.datetime = OPEN_END) -> DataFrame:
    """Type-2 versions of every user over the accepted user files, applied in batch order.

    A row opens a version when it is the user's first or differs from the user's previous row
    (null equal to null); the version stays current until the user's next opened version.
    Surrogate ids follow (valid_from, user_id), so a later batch never renumbers an earlier one.
    """
    rows = accepted_users.select("user_id", "username", "gender", "birthdate",
                                 F.col("location").alias("location_id"), "load_batch")
    by_user = Window.partitionBy("user_id").orderBy("load_batch")
    prev = F.lag(F.struct(*TRACKED)).over(by_user)
    this = F.struct(*TRACKED)
    opened = (rows.withColumn("_prev", prev)
              .withColumn("_first", F.row_number().over(by_user) == 1)
              .filter(F.col("_first") | ~F.col("_prev").eqNullSafe(this)))
    versions = (opened
                .withColumn("valid_from", batch_run_ts(F.col("load_batch")))
                .withColumn("_next", F.lead("load_batch").over(by_user))
                .withColumn("valid_to", F.when(F.col("_next").isNull(),
                                               ntz_literal(open_end))
                            .otherwise(batch_run_ts(F.col("_next"))))
                .withColumn("is_current", F.col("_next").isNull())
                .select("user_id", *TRACKED, "valid_from", "valid_to", "is_current"))
    numbered = ordered_ids(versions, [F.col("valid_from").asc(), F.col("user_id").asc()],
                           "surrogate_id", start=0, id_type="int")
    return numbered.select("surrogate_id", "user_id", *TRACKED, "valid_from", "valid_to",
                           "is_current")


def user_changes_by_batch(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Per monthly load: users first seen, users changed, and users known after the load."""
    first_seen = Window.partitionBy("user_id").orderBy("valid_from")
    tagged = history.withColumn("_n", F.row_number().over(first_seen))
    per_ts = tagged.groupBy("valid_from").agg(
        F.count(F.when(F.col("_n") == 1, F.lit(1))).alias("new_users"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("changed_users"))
    loads = batches.select("load_batch").distinct().withColumn(
        "_ts", batch_run_ts(F.col("load_batch")))
    joined = loads.join(per_ts, loads["_ts"] == per_ts["valid_from"], "left")
    running = Window.orderBy("load_batch").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "load_batch",
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        F.coalesce("changed_users", F.lit(0)).cast("long").alias("changed_users"),
        F.sum(F.coalesce("new_users", F.lit(0))).over(running).cast("long")
        .alias("current_users"))


def sessions_user_version(accepted_sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Each session with the user version in force when its first accepted file was loaded."""
    first = (accepted_sessions.groupBy("session_id")
             .agg(F.min(F.struct("load_batch", "user_id", "location_id")).alias("_s"))
             .select(F.col("session_id").cast("string").alias("session_id"),
                     F.col("_s.user_id").alias("user_id"),
                     F.col("_s.location_id").alias("location_id"),
                     batch_run_ts(F.col("_s.load_batch")).alias("_ts")))
    versions = history.select("user_id", F.col("valid_from").alias("version_valid_from"),
                              "valid_to", F.col("location_id").alias("home_location_id"))
    joined = first.join(versions, "user_id").filter(
        (F.col("version_valid_from") <= F.col("_ts")) & (F.col("_ts") < F.col("valid_to")))
    away = (F.col("location_id").isNotNull() & F.col("home_location_id").isNotNull()
            & (F.col("location_id") != F.col("home_location_id")))
    return joined.select("session_id", "user_id", "version_valid_from", "home_location_id",
                         away.alias("away"))
