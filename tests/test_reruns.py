"""What a second run, a later load or a competing writer changes."""

import time

from pyspark.sql import functions as F

from encore.plans.normalise import read_normalised, run_normalise
from encore.plans.reports import daily_listens_oltp
from encore.plans.warehouse import run_warehouse
from encore.sources.store import TableStore
from encore.streaming.sessions import publish_on_latest, track_day_listeners_update
from helpers import catalog_row, feeds, rows, session_row, ts, user_row


def test_a_file_rejected_once_stays_rejected(spark, scratch):
    delivery = feeds(spark, [catalog_row("T1", batch=1), catalog_row("T2", batch=3)],
                     [user_row("U1", batch=1), user_row("U2", batch=3)],
                     [session_row(1, user="U2", batch=2), session_row(2, user="U1", batch=1),
                      session_row(3, user="U2", track="T2", batch=3)])
    store = TableStore(spark, scratch)
    first = run_normalise(delivery, store)
    before = {n: rows(df) for n, df in read_normalised(store).items()}
    second = run_normalise(delivery, store)
    assert first.rows == second.rows == (("session_feed", 2, "missing_parent", 1),)
    assert before == {n: rows(df) for n, df in read_normalised(store).items()}
    assert [r[0] for r in before["listening_sessions"]] == ["2", "3"]


def test_malformed_files_are_recorded(spark, scratch):
    store = TableStore(spark, scratch)
    run_normalise(feeds(spark), store, malformed={"listener_feed": ((2, 5),)})
    assert rows(store.read("rejection_log").drop("run")) == [("listener_feed", 2, "malformed", 5)]


def test_loads_are_stamped_with_their_own_time(spark, scratch):
    norm, store = TableStore(spark, scratch + "-norm"), TableStore(spark, scratch)
    run_normalise(feeds(spark, [catalog_row("T1")], [user_row("U1")], [session_row(1)]), norm)
    tables = read_normalised(norm)
    run_warehouse(tables, store)
    time.sleep(0.01)
    run_warehouse(tables | {"users": tables["users"].withColumn("username", F.lit("renamed"))}, store)
    versions = store.read("dim_user").orderBy("valid_from").collect()
    assert len(versions) == 2 and versions[0].valid_from < versions[1].valid_from == versions[0].valid_to


def test_listeners_without_a_day_count(spark, scratch):
    new = spark.createDataFrame([("T1", None, "U1"), ("T1", None, "U2"), ("T1", ts(5), "U1")],
                                "track_id string, start_session_time timestamp_ntz, user_id string")
    got = track_day_listeners_update(spark, TableStore(spark, scratch), new, new.limit(0))
    assert sorted((r.listen_date is None, r.plays, r.unique_users) for r in got.collect()) == [(False, 1, 1), (True, 2, 2)]
    again = track_day_listeners_update(spark, TableStore(spark, scratch), new, new)
    assert {r.unique_users for r in again.collect()} == {0}


def test_a_commit_in_between_is_retried(spark, scratch):
    store, tries = TableStore(spark, scratch), []
    one = spark.createDataFrame([(1,)], "x int")

    def prepare():
        tries.append(store.version())
        if len(tries) == 1:
            TableStore(spark, scratch).publish(replace={"other": one})
        return {"append": {"a": one}}

    publish_on_latest(store, prepare)
    assert tries == [0, 1] and rows(store.read("a")) == [(1,)] and store.version() == 2


def test_one_busy_day_spreads_over_partitions(spark):
    sessions = spark.range(3000).select(F.concat(F.lit("T"), "id").alias("track_id"),
                                        F.lit(ts(5)).cast("timestamp_ntz").alias("start_session_time"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report = daily_listens_oltp(sessions)
        assert report.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
