import datetime as dt

import pytest
from pyspark.sql.utils import StreamingQueryException

from encore.schemas import SESSIONS_FEED
from encore.sources.store import TableStore
from encore.streaming.sessions import run_dedup_reports
from helpers import rows, session_row, ts


class StoppedStore(TableStore):
    """Fails after the tables of the second file are written and before they are committed."""

    def commit(self, *args, **kwargs):
        if self.version() == 1:
            raise RuntimeError("stopped")
        return super().commit(*args, **kwargs)


def _land(spark, landing, files):
    """One folder per file, written in batch order (the stream reads them oldest first)."""
    for i, file_rows in enumerate(files, start=1):
        df = spark.createDataFrame(file_rows, SESSIONS_FEED.schema).coalesce(1)
        df.write.parquet(f"{landing}/batch-{i:04d}")


def test_a_file_in_parts_is_one_micro_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for i in (1, 2, 3):
        spark.range(4 * i, 4 * i + 4, numPartitions=2).createOrReplaceTempView("ids")
        df = spark.createDataFrame([session_row(0, batch=i)], SESSIONS_FEED.schema).drop("session_id")
        spark.table("ids").selectExpr("cast(id as int) as session_id").join(df).select(
            *SESSIONS_FEED.names).write.parquet(f"{landing}/batch-{i:04d}")
    store = TableStore(spark, f"{scratch}/store")
    run_dedup_reports(spark, f"{landing}/*", store, f"{scratch}/ckpt", ["device_usage"], parts=2)
    assert store.version() == 3
    assert rows(store.read("device_usage")) == [("mobile", 12)]


def _files():
    # made-up session files: a copy redelivered in the next file with other values, a copy
    # repeated inside one file, a late row and a null track
    return [
        [session_row(1, batch=1, when=ts(2)), session_row(2, batch=1, when=ts(2)),
         session_row(2, batch=1, when=ts(2), user="U0", device="tv")],
        [session_row(1, batch=2, when=ts(9), track="T9"), session_row(3, batch=2, when=ts(2)),
         session_row(4, batch=2, when=ts(3), track=None)],
        [session_row(5, batch=3, when=ts(2), user="U2")],
    ]


@pytest.mark.parametrize("stop", [None, 1])
def test_redelivered_sessions_count_once(spark, scratch, stop):
    landing = f"{scratch}/landing"
    _land(spark, landing, _files())
    store = TableStore(spark, f"{scratch}/store")
    reports = ["daily_listens", "device_usage", "track_day_listeners"]
    if stop is not None:
        with pytest.raises(StreamingQueryException):
            run_dedup_reports(spark, f"{landing}/*", StoppedStore(spark, f"{scratch}/store"),
                              f"{scratch}/ckpt", reports)
    run_dedup_reports(spark, f"{landing}/*", store, f"{scratch}/ckpt", reports)
    day2, day3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert rows(store.read("daily_listens")) == [("T1", day2, 4), (None, day3, 1)]
    assert rows(store.read("device_usage")) == [("mobile", 4), ("tv", 1)]
    assert rows(store.read("track_day_listeners")) == [("T1", day2, 4, 3)]
