import pytest

from encore.sources.store import StoreConflict, TableStore
from helpers import rows


def test_publish_is_all_or_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1,)], "x int")
    assert store.version() == 0 and store.read("a") is None
    store.publish(replace={"a": a})
    broken = a.select((a.x / 0).alias("x"))  # fails while it is written
    with pytest.raises(Exception):
        store.publish(replace={"a": a.union(a), "b": broken})
    assert store.version() == 1 and set(store.tables()) == {"a"}
    assert rows(store.read("a")) == [(1,)]
    store.publish(append={"a": spark.createDataFrame([(2,)], "x int")})
    assert rows(store.read("a")) == [(1,), (2,)]


def test_stale_writer_cannot_commit(spark, scratch):
    store = TableStore(spark, scratch)
    staging = store.staging()
    store.publish(replace={"a": spark.createDataFrame([(1,)], "x int")})
    staging.replace("a", spark.createDataFrame([(9,)], "x int"))
    with pytest.raises(StoreConflict):
        staging.commit()
    assert rows(store.read("a")) == [(1,)]
