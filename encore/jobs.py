"""The two jobs end to end, and the operational runs built on them.

Each function takes a session and the folder of the raw feeds, runs the jobs into table stores
under the session's checkpoint folder, and returns a small report of what the stores hold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from encore.functions.dates import month_start
from encore.plans import files, reports, statements, users
from encore.plans.change_feed import change_counts
from encore.plans.normalise import read_normalised, run_normalise
from encore.plans.warehouse import DEFAULT_RUN_TS, load_from_store, read_warehouse
from encore.schemas import NORMALISED, WAREHOUSE
from encore.session import scratch_path
from encore.sources.feeds import Feeds
from encore.sources.store import TableStore

NORMALISED_NAMES = [s.name for s in NORMALISED]
WAREHOUSE_NAMES = [s.name for s in WAREHOUSE]
SECOND_RUN_TS = dt.datetime(2024, 7, 2)


def _counts(store: TableStore, names: list[str]) -> dict[str, int]:
    """Row counts of published tables, computed in one Spark job."""
    return {r["table_name"]: int(r["row_count"]) for r in store.row_counts(names).collect()}


def _count_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def normalise_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first job over every feed file; row count of each normalised table."""
    store = TableStore(spark, scratch_path(spark, "normalised"))
    run_normalise(Feeds.from_parquet(spark, folder), store)
    return store.row_counts(NORMALISED_NAMES)


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first job, then one warehouse load from its store; row count of each table."""
    norm_store = TableStore(spark, scratch_path(spark, "normalised"))
    run_normalise(Feeds.from_parquet(spark, folder), norm_store)
    wh_store = TableStore(spark, scratch_path(spark, "warehouse"))
    load_from_store(norm_store, wh_store, DEFAULT_RUN_TS)
    return wh_store.row_counts(WAREHOUSE_NAMES)


def _replay(feeds: Feeds, norm_store: TableStore, wh_store: TableStore | None = None) -> Iterator[int]:
    """Load one monthly batch after another through the first job, or both; yields each once loaded."""
    batches = sorted(r["load_batch"] for r in
                     feeds.catalog.select("load_batch")
                     .union(feeds.users.select("load_batch"))
                     .union(feeds.sessions.select("load_batch")).distinct().collect())
    for b in batches:
        run_normalise(feeds.only(b), norm_store)
        if wh_store is not None:
            load_from_store(norm_store, wh_store, month_start(b), number=b)
        yield b


def batch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the monthly loads: batch b through both jobs on the state load b-1 left.

    Load b reads the files of batch b (and the locations file), and the warehouse run of load b
    runs at the first instant of month b+1. Surrogate keys stay stable because every run numbers
    only its new rows, above the highest stored key. Each load's rejected files are appended to
    the normalised store's ``rejection_log``.
    """
    norm_store = TableStore(spark, scratch_path(spark, "replay-normalised"))
    wh_store = TableStore(spark, scratch_path(spark, "replay-warehouse"))
    rows = []
    for b in _replay(Feeds.from_parquet(spark, folder), norm_store, wh_store):
        counts = {**_counts(norm_store, NORMALISED_NAMES), **_counts(wh_store, WAREHOUSE_NAMES)}
        rows.extend((b, name, counts[name]) for name in NORMALISED_NAMES + WAREHOUSE_NAMES)
    return _count_frame(spark, rows, "load_batch int, table_name string, row_count bigint")


def warehouse_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the monthly loads and count the rows that each inserts into and updates in each table."""
    wh_store = TableStore(spark, scratch_path(spark, "changes-warehouse"))
    loads = list(_replay(Feeds.from_parquet(spark, folder),
                         TableStore(spark, scratch_path(spark, "changes-normalised")), wh_store))
    return change_counts(wh_store, loads)


def artist_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the monthly loads and issue the artists' statement of each session file once it is loaded."""
    norm_store = TableStore(spark, scratch_path(spark, "statements-normalised"))
    out = TableStore(spark, scratch_path(spark, "statements"))
    for b in _replay(Feeds.from_parquet(spark, folder), norm_store):
        statements.issue_statement(norm_store, out, b, month_start(b - 1).date())
    return out.read(statements.STATEMENTS)


def _both_jobs(spark: SparkSession, feeds: Feeds, norm_store: TableStore,
               wh_store: TableStore, run_ts: dt.datetime) -> None:
    run_normalise(feeds, norm_store)
    load_from_store(norm_store, wh_store, run_ts)


def rerun_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Run both jobs twice on the same feeds; rows the second run adds to each table."""
    feeds = Feeds.from_parquet(spark, folder)
    norm_store = TableStore(spark, scratch_path(spark, "rerun-normalised"))
    wh_store = TableStore(spark, scratch_path(spark, "rerun-warehouse"))
    _both_jobs(spark, feeds, norm_store, wh_store, DEFAULT_RUN_TS)
    before = {**_counts(norm_store, NORMALISED_NAMES), **_counts(wh_store, WAREHOUSE_NAMES)}
    _both_jobs(spark, feeds, norm_store, wh_store, SECOND_RUN_TS)
    after = {**_counts(norm_store, NORMALISED_NAMES), **_counts(wh_store, WAREHOUSE_NAMES)}
    rows = [(n, after[n] - before[n]) for n in NORMALISED_NAMES + WAREHOUSE_NAMES]
    return _count_frame(spark, rows, "table_name string, rows_added bigint")


REPORTS = ("daily_listens_oltp", "daily_listens_olap", "device_usage_oltp", "device_usage_olap",
           "genre_duration_oltp", "genre_duration_olap", "engaged_track_count")

def report_order(name: str) -> list:
    """The stated row order of a report, as sort expressions.

    Ties are open; the daily reports break them by track, so that the rows of one day spread over
    several range partitions.
    """
    orders = {
        "daily_listens_oltp": [F.col("listen_date").asc_nulls_last(),
                               F.col("listen_count").desc(), F.col("track_id")],
        "daily_listens_olap": [F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(),
                               F.col("day").asc_nulls_last(), F.col("track_id"),
                               F.col("total_listens")],
        "device_usage_oltp": [F.col("usage_count").desc()],
        "device_usage_olap": [F.col("usage_count").desc()],
        "genre_duration_oltp": [F.col("total_duration").desc_nulls_first()],
        "genre_duration_olap": [F.col("total_duration").desc_nulls_first()],
        "engaged_track_count": [F.col("unique_tracks_count").asc()],
    }
    return orders[name]


def run_reports(norm: dict[str, DataFrame], wh: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven business reports over published normalised and warehouse tables."""
    s = norm["listening_sessions"]
    return {
        "daily_listens_oltp": reports.daily_listens_oltp(s),
        "daily_listens_olap": reports.daily_listens_olap(wh["fact_track_engagement"],
                                                         wh["dim_date"]),
        "device_usage_oltp": reports.device_usage_oltp(s),
        "device_usage_olap": reports.device_usage_olap(wh["fact_listens"], wh["dim_device"]),
        "genre_duration_oltp": reports.genre_duration_oltp(s, norm["tracks"],
                                                           norm["track_artists"],
                                                           norm["artist_genres"]),
        "genre_duration_olap": reports.genre_duration_olap(
            wh["fact_listens"], wh["dim_track"], wh["dim_album"], wh["dim_artist"],
            wh["bridge_artist_genre"], wh["dim_genre"]),
        "engaged_track_count": reports.engaged_track_count(wh["fact_track_engagement"]),
    }


def with_row_order(report: DataFrame, order) -> DataFrame:
    """The report with ``row_order`` 1..n following its stated order, numbered in parallel.

    Files carry no row order of their own (readers pack them by size), so the order is stored
    as a column; range partitioning on the sort keys numbers the rows without a single task.
    """
    from encore.operators.surrogate import ordered_ids

    return ordered_ids(report, order, "row_order", start=0, id_type="long")


def run_report_suite(norm: dict[str, DataFrame], wh: dict[str, DataFrame],
                     out: TableStore) -> TableStore:
    """Write each of the seven reports as its own table of ``out``, with its ``row_order``."""
    results = run_reports(norm, wh)
    out.publish(replace={name: with_row_order(df, report_order(name))
                         for name, df in results.items()})
    return out


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run both jobs, then write each of the seven reports as its own table, in row order.

    Each written report carries ``row_order``; sorting on it gives the report's stated order.
    """
    feeds = Feeds.from_parquet(spark, folder)
    norm_store = TableStore(spark, scratch_path(spark, "suite-normalised"))
    wh_store = TableStore(spark, scratch_path(spark, "suite-warehouse"))
    _both_jobs(spark, feeds, norm_store, wh_store, DEFAULT_RUN_TS)
    out = run_report_suite(read_normalised(norm_store), read_warehouse(wh_store),
                           TableStore(spark, scratch_path(spark, "suite-reports")))
    parts = [out.read(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("report_name"), "row_count") for name in REPORTS]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.select("report_name", F.col("row_count").cast(T.LongType()))


def repair_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first job, then load the good rows of the files that it rejected."""
    feeds = Feeds.from_parquet(spark, folder)
    store = TableStore(spark, scratch_path(spark, "repair-normalised"))
    run_normalise(feeds, store)
    return files.repair_rejected_files(feeds, store)


def correct_birthdates(spark: SparkSession, folder: str) -> DataFrame:
    """Run both jobs, clear placeholder birthdates, and return the user dimension with its history."""
    norm_store = TableStore(spark, scratch_path(spark, "correct-normalised"))
    wh_store = TableStore(spark, scratch_path(spark, "correct-warehouse"))
    _both_jobs(spark, Feeds.from_parquet(spark, folder), norm_store, wh_store, DEFAULT_RUN_TS)
    return users.correct_users(norm_store, wh_store, "birthdate", F.lit(None),
                               F.col("birthdate") == users.PLACEHOLDER_BIRTHDATE, SECOND_RUN_TS)
