"""Loading CSV feed files as they arrive, and repairing the rejected ones."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.functions.dates import release_kind
from encore.functions.text import trimmed_length
from encore.plans.normalise import (
    STAGING_TABLES, check_additions, new_arrivals, normalised_additions, prior_state, run_normalise,
)
from encore.plans.validation import ARRIVALS
from encore.schemas import CATALOG_FEED, FEEDS, LOCATIONS_FEED, NORMALISED, SESSIONS_FEED, USERS_FEED
from encore.session import scratch_path
from encore.sources.feeds import Feeds
from encore.sources.store import TableStore

#: The table whose new keys count as the added rows of a feed.
MAIN_TABLE = {CATALOG_FEED.name: "tracks", USERS_FEED.name: "users", SESSIONS_FEED.name: "listening_sessions",
              LOCATIONS_FEED.name: "locations"}
#: References of a feed's columns to normalised tables.
REFERENCES = {USERS_FEED.name: {"location": ("locations", "location_id")},
              SESSIONS_FEED.name: {"user_id": ("users", "user_id"), "track_id": ("tracks", "track_id"),
                                   "location_id": ("locations", "location_id")}}


def load_csv_files(spark: SparkSession, files: dict[str, dict], store: TableStore,
                   multiline: bool = True) -> DataFrame:
    """Stage CSV feed files, load the good ones, and tell what became of each.

    ``files`` maps a feed to ``{load_batch: path}``. Rows wait in the store's staging tables until
    the load publishes the normalised tables and empties them. A file with a malformed record is
    recorded among the rejected files and never stops the others. One row per file: ``feed``,
    ``load_batch``, ``outcome`` (``loaded``, ``rejected`` or ``malformed``) and ``n_rows``, which
    is null for a malformed file.
    """
    held = store.new_folder("staging")
    feeds, malformed = Feeds.from_csv(spark, files, held, multiline)
    store.commit({name: f"{held}/{feed}" for name, feed in STAGING_TABLES.items()})
    counts = {(feed, r["load_batch"]): r["count"] for name, feed in STAGING_TABLES.items()
              for r in store.read(name).groupBy("load_batch").count().collect()}
    rejections = run_normalise(feeds, store, malformed=malformed)
    rows = []
    for feed, batches in files.items():
        broken = {batch for batch, _ in malformed[feed]}
        for batch in batches:
            outcome = "malformed" if batch in broken else "rejected" if batch in rejections.batches(feed) else "loaded"
            rows.append((feed, batch, outcome, None if batch in broken else counts.get((feed, batch), 0)))
    return spark.createDataFrame(rows, "feed string, load_batch int, outcome string, n_rows bigint")


def with_reasons(rows: DataFrame, feed: str, stored: dict[str, DataFrame]) -> DataFrame:
    """Rows of one file with ``reasons``: every rule that the row itself breaks."""
    spec = FEEDS[feed]
    key = spec.key[0]
    repeated = rows.groupBy(key).count().where("count > 1").select(key, F.lit("repeated_key").alias("_repeated"))
    rows = rows.join(repeated, key, "left")
    wide = reduce(lambda a, b: a | b, [trimmed_length(c) > width for c, width in spec.widths.items()])
    reasons = [F.when(F.col(key).isNull(), F.lit("null_key")), F.col("_repeated"), F.when(wide, F.lit("too_wide"))]
    if feed == CATALOG_FEED.name:
        reasons.append(F.when(release_kind("release_date_y") == "error", F.lit("bad_date")))
    for c, (table, parent) in REFERENCES.get(feed, {}).items():
        # different values first, so a hot user or track is one row of this join
        missing = (rows.select(c).where(F.col(c).isNotNull()).distinct()
                   .join(stored[table].select(F.col(parent).alias(c)), c, "left_anti")
                   .select(c, F.lit(f"missing_{c}").alias(f"_{c}")))
        rows = rows.join(missing, c, "left")
        reasons.append(F.col(f"_{c}"))
    return rows.select(*spec.names, F.array_compact(F.array(*reasons)).alias("reasons"))


def repair_rejected_files(feeds: Feeds, store: TableStore) -> DataFrame:
    """Load the good rows of every rejected file; the others go to ``quarantine_<feed>`` with reasons.

    Equal rows of a file count once. A key on differing rows quarantines all of them. References
    are looked up in the tables as they are when the file's turn comes: locations first, then by
    batch the catalogue, users and sessions. Each file is published on its own, so a stopped run can
    be started again. One row per file: ``feed``, ``load_batch``, ``n_rows``, ``n_quarantined`` and
    ``n_added``, the keys that are new to the feed's main table.
    """
    spark = store.spark
    places = {LOCATIONS_FEED.name: 0, CATALOG_FEED.name: 1, USERS_FEED.name: 2, SESSIONS_FEED.name: 3}
    rejected = store.read("rejected_files").where("reason != 'malformed'").select("feed", "load_batch").distinct().collect()
    none = Feeds(*[df.limit(0) for df in (feeds.catalog, feeds.users, feeds.sessions, feeds.locations)])
    fields = {CATALOG_FEED.name: "catalog", USERS_FEED.name: "users", SESSIONS_FEED.name: "sessions",
              LOCATIONS_FEED.name: "locations"}
    report = []
    for feed, batch in sorted(map(tuple, rejected), key=lambda f: (f[1] is not None, f[1] or 0, places[f[0]])):
        prior = prior_state(store)
        rows = feeds.by_name()[feed]
        rows = rows.where(F.col("load_batch") == batch) if batch is not None else rows
        path = scratch_path(spark, "repair")
        with_reasons(rows.distinct(), feed, prior).write.parquet(path)
        judged = spark.read.parquet(path)
        good = replace(none, **{fields[feed]: judged.where("size(reasons) = 0").select(*FEEDS[feed].names)})
        staging = store.staging()
        added = staging.append_many(normalised_additions(good, prior))
        check_additions(added, {s.name: prior[s.name].unionByName(added[s.name]) for s in NORMALISED})
        bad = staging.append(f"quarantine_{feed}", judged.where("size(reasons) > 0")
                             .withColumn("run", F.lit(staging.expected + 1)))
        staging.append(ARRIVALS, new_arrivals(good, prior))
        report.append((feed, batch, judged.count(), bad.count(), added[MAIN_TABLE[feed]].count()))
        staging.commit()
    return spark.createDataFrame(report, "feed string, load_batch int, n_rows bigint, n_quarantined bigint, n_added bigint")
