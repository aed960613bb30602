"""Structured Streaming over session files that arrive one feed file at a time.

Files land in a folder in load_batch order; the stream reads one feed file per micro-batch. A
large feed file may arrive in several parts, the same number for each (``parts``), so that neither
its writer nor its reader is a single task. Each micro-batch is
handled by ``foreachBatch``, which writes its results to a ``TableStore`` and commits them
together with the micro-batch's epoch id. A restarted query replays the epochs its checkpoint
had not marked done; an epoch whose results were already committed is skipped, so every file is
applied exactly once even when the stop falls between the table commit and the checkpoint.

Redelivered sessions count once. The sessions already applied are kept as a table keyed by
session_id; a micro-batch keeps, per session, its smallest copy (lowest load_batch, then
user_id, track_id, device and start time, nulls last) and adds only sessions not seen before.
Reports then change incrementally: counts add the new sessions' counts, and distinct listeners
add only (track, day, user) triples that were not present yet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.plans.normalise import normalised_additions, prior_state
from encore.plans.validation import find_rejections
from encore.schemas import (
    CATALOG_FEED, LISTENING_SESSIONS, LOCATIONS_FEED, SESSIONS_FEED, USERS_FEED,
)
from encore.session import empty_frame
from encore.sources.feeds import Feeds
from encore.sources.store import StoreConflict, TableStore

SEEN = "seen_sessions"
# Session files the stream rejected, one row per file and reason, kept across micro-batches.
REJECTED_SESSION_FILES = "rejected_session_files"
EPOCH = "epoch"
FILE_SCHEMA = SESSIONS_FEED.schema
SEEN_COLUMNS = ("session_id", "user_id", "track_id", "device", "start_session_time",
                "listen_duration", "location_id", "load_batch")


def session_stream(spark: SparkSession, landing: str, parts: int = 1) -> DataFrame:
    """Session files of a landing folder as a stream, one file of ``parts`` parts per micro-batch.

    The parts of a file have to appear together, as when their folder is renamed into place.
    """
    return (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", parts)
            .parquet(landing))


def first_copies(batch: DataFrame) -> DataFrame:
    """One row per session_id: the smallest copy by batch, then the tie-break columns."""
    order = [F.col("load_batch")]
    for c in ("user_id", "track_id", "device", "start_session_time", "listen_duration",
              "location_id"):
        order += [F.col(c).isNull(), F.col(c)]
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c).alias(c) for c in SEEN_COLUMNS if c != "session_id"]))
    return (batch.groupBy("session_id").agg(best.alias("_b"))
            .select("session_id", *[F.col(f"_b.{c}").alias(c) for c in SEEN_COLUMNS
                                    if c != "session_id"]))


def _read(store: TableStore, name: str, schema: str, spark: SparkSession) -> DataFrame:
    df = store.read(name)
    return df if df is not None else empty_frame(spark, schema)


def _add_counts(old: DataFrame, inc: DataFrame, keys: Sequence[str], cols: Sequence[str]):
    """Merge increments into running counts; a null key is a group of its own."""
    cond = None
    for k in keys:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"i.{k}"))
        cond = c if cond is None else cond & c
    joined = (old.withColumn("_in_old", F.lit(True)).alias("o")
              .join(inc.alias("i"), cond, "full_outer"))
    in_old = F.col("o._in_old").isNotNull()
    return joined.select(
        *[F.when(in_old, F.col(f"o.{k}")).otherwise(F.col(f"i.{k}")).alias(k) for k in keys],
        *[(F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"i.{c}"), F.lit(0)))
          .cast("long").alias(c) for c in cols])


# -- incremental reports: (store, new sessions, sessions seen before) -> new report table --------

def daily_listens_update(spark, store, new, seen):
    inc = (new.groupBy("track_id", F.to_date("start_session_time").alias("listen_date"))
           .agg(F.count(F.lit(1)).alias("listen_count")))
    old = _read(store, "daily_listens", "track_id string, listen_date date, listen_count bigint",
                spark)
    return _add_counts(old, inc, ["track_id", "listen_date"], ["listen_count"])


def device_usage_update(spark, store, new, seen):
    inc = new.groupBy("device").agg(F.count(F.lit(1)).alias("usage_count"))
    old = _read(store, "device_usage", "device string, usage_count bigint", spark)
    return _add_counts(old, inc, ["device"], ["usage_count"])


def track_day_listeners_update(spark, store, new, seen):
    day = F.to_date("start_session_time").alias("listen_date")
    tracked = new.filter(F.col("track_id").isNotNull())
    plays = tracked.groupBy("track_id", day).agg(F.count(F.lit(1)).alias("plays"))
    triples = (tracked.filter(F.col("user_id").isNotNull())
               .select("track_id", day, "user_id").distinct())
    known = (seen.filter(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
             .select("track_id", day, "user_id"))
    same_day = F.col("a.listen_date").eqNullSafe(F.col("b.listen_date"))  # null is a day of its own
    same_track = F.col("a.track_id") == F.col("b.track_id")
    fresh = (triples.alias("a")
             .join(known.alias("b"), same_track & same_day & (F.col("a.user_id") == F.col("b.user_id")), "left_anti")
             .groupBy("track_id", "listen_date").agg(F.count(F.lit(1)).alias("unique_users")))
    inc = (plays.alias("a").join(fresh.alias("b"), same_track & same_day, "left")
           .select("a.track_id", "a.listen_date", "plays", "unique_users"))
    old = _read(store, "track_day_listeners",
                "track_id string, listen_date date, plays bigint, unique_users bigint", spark)
    return _add_counts(old, inc, ["track_id", "listen_date"], ["plays", "unique_users"])


REPORT_UPDATES: dict[str, Callable] = {
    "daily_listens": daily_listens_update,
    "device_usage": device_usage_update,
    "track_day_listeners": track_day_listeners_update,
}


def publish_on_latest(store: TableStore, prepare: Callable[[], dict], attempts: int = 5) -> None:
    """Publish what ``prepare`` derives from the store; derive it again if the store moved on."""
    for left in reversed(range(attempts)):
        version = store.version()
        try:
            store.publish(**prepare(), expected_version=version)
            return
        except StoreConflict:
            if not left:
                raise


def dedup_report_handler(store: TableStore, reports: Sequence[str]):
    """``foreachBatch`` handler keeping distinct sessions and the named reports up to date."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if store.meta().get(EPOCH, -1) >= epoch_id:
            return  # already applied before a restart

        def prepare() -> dict:
            seen = _read(store, SEEN, ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                               for f in FILE_SCHEMA.fields
                                               if f.name in SEEN_COLUMNS), spark)
            seen = seen.select(*SEEN_COLUMNS)
            # written first, so that the reports read the new sessions instead of finding them again
            staged = store.stage(SEEN, first_copies(batch).join(seen.select("session_id"), "session_id", "left_anti"))
            new = store.read_paths([staged])
            return {"replace": {name: REPORT_UPDATES[name](spark, store, new, seen) for name in reports},
                    "append": {SEEN: staged}, "meta": {EPOCH: epoch_id}}

        publish_on_latest(store, prepare)

    return handle


def run_dedup_reports(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                      reports: Sequence[str], parts: int = 1) -> None:
    """Apply every file waiting in ``landing`` to the reports, then return."""
    query: StreamingQuery = (session_stream(spark, landing, parts).writeStream
                             .foreachBatch(dedup_report_handler(store, reports))
                             .option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True)
                             .start())
    query.awaitTermination()


# -- streaming load of the normalised session table ----------------------------------------------

def session_ingest_handler(store: TableStore):
    """``foreachBatch`` handler: validate one session file and insert its new sessions.

    The catalogue and users of the file's batch are already in ``store``; the file is checked
    against them (keys, widths, parents) and rejected whole on any failure, which is recorded.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if store.meta().get(EPOCH, -1) >= epoch_id:
            return
        feeds = Feeds(catalog=empty_frame(spark, CATALOG_FEED.schema),
                      users=empty_frame(spark, USERS_FEED.schema),
                      sessions=batch,
                      locations=empty_frame(spark, LOCATIONS_FEED.schema))

        def prepare() -> dict:
            prior = prior_state(store)
            rejections = find_rejections(feeds, prior)
            added = normalised_additions(rejections.accept(feeds), prior)[LISTENING_SESSIONS.name]
            return {"append": {LISTENING_SESSIONS.name: added,
                               REJECTED_SESSION_FILES: rejections.to_df(spark)},
                    "meta": {EPOCH: epoch_id}}

        publish_on_latest(store, prepare)

    return handle


def start_session_ingest(spark: SparkSession, landing: str, store: TableStore,
                         checkpoint: str, every: str = "1 second", parts: int = 1) -> StreamingQuery:
    """Start the session load as a long-running query that picks up files as they land."""
    return (session_stream(spark, landing, parts).writeStream
            .foreachBatch(session_ingest_handler(store))
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every)
            .start())


def run_session_ingest(spark: SparkSession, landing: str, store: TableStore,
                       checkpoint: str, parts: int = 1) -> None:
    """Load every session file waiting in ``landing`` into the store's session table."""
    query = (session_stream(spark, landing, parts).writeStream
             .foreachBatch(session_ingest_handler(store))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# -- event-time windows ---------------------------------------------------------------------------

def hourly_plays(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Plays per device and event-time hour; windows close when the watermark passes them.

    Watermarks run on instants, so the zone-free start time is read in the session time zone
    and the window bounds are turned back into zone-free times. Rows older than the watermark
    are dropped, and a session redelivered while its hour is still open counts once (the
    deduplication state is bounded by the same watermark).
    """
    return (stream.withColumn("_event", F.col("start_session_time").cast("timestamp"))
            .withWatermark("_event", delay)
            .dropDuplicatesWithinWatermark(["session_id"])
            .groupBy(F.window("_event", "1 hour").alias("w"), "device")
            .agg(F.count(F.lit(1)).alias("plays"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "device", "plays"))
