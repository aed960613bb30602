import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators import (
    ConstraintViolation, foreign_key_violations, hashed_ids, insert_if_absent, one_row_per_key,
    ordered_ids, primary_key_violations, require_empty, scd2_merge, upsert,
)
from encore.schemas import DIM_USER
from helpers import rows

RUN1 = dt.datetime(2024, 2, 1)
RUN2 = dt.datetime(2024, 3, 1)


def test_insert_if_absent_keeps_existing_rows(spark):
    target = spark.createDataFrame([("A1", "Old name")], "artist_id string, artist_name string")
    cands = spark.createDataFrame([("A1", "New name"), ("A2", "Other"), (None, "No key")],
                                  "artist_id string, artist_name string")
    out = insert_if_absent(target, cands, ["artist_id"])
    assert rows(out) == [("A1", "Old name"), ("A2", "Other"), (None, "No key")]
    assert rows(insert_if_absent(out.filter(F.col("artist_id").isNotNull()), out.filter(
        F.col("artist_id").isNotNull()), ["artist_id"])) == [("A1", "Old name"), ("A2", "Other")]


def test_one_row_per_key_breaks_ties_with_nulls_last(spark):
    df = spark.createDataFrame([("A", 2, "a"), ("A", 1, None), ("A", 1, "z"), ("A", 1, "b"),
                                ("B", 3, None)], "k string, batch int, name string")
    out = one_row_per_key(df, ["k"], [F.col("batch"), F.col("name").isNull(), F.col("name")],
                          ["name"])
    assert rows(out) == [("A", "b"), ("B", None)]


def test_upsert_overwrites_with_nulls_and_keeps_missing(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y")], "id int, country string")
    source = spark.createDataFrame([(2, None), (3, "z")], "id int, country string")
    assert rows(upsert(target, source, ["id"])) == [(1, "x"), (2, None), (3, "z")]


def test_hashed_ids_are_dense_unique_and_stable(spark):
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("k"))
    a = hashed_ids(df, ["k"], "sk", start=10, buckets=7)
    b = hashed_ids(df.repartition(3), ["k"], "sk", start=10, buckets=7)
    ids = sorted(r["sk"] for r in a.collect())
    assert ids == list(range(11, 511))
    assert rows(a, "k", "sk") == rows(b, "k", "sk")


def test_ordered_ids_follow_the_order_with_nulls_last(spark):
    names = ["tablet", None, "Mobile", "mobile ", "", "desktop", "mobile"]
    df = spark.createDataFrame([(n,) for n in names], "device_type string")
    out = ordered_ids(df, [F.col("device_type").asc_nulls_last()], "device_id", start=3,
                      buckets=3)
    got = [r["device_type"] for r in out.orderBy("device_id").collect()]
    assert got == ["", "Mobile", "desktop", "mobile", "mobile ", "tablet", None]
    assert sorted(r["device_id"] for r in out.collect()) == list(range(4, 11))


def _users(spark, data):
    return spark.createDataFrame(data, "user_id string, username string, gender string, "
                                       "birthdate date, location_id int")


def test_scd2_null_transition_new_and_removed_members(spark):
    empty = spark.createDataFrame([], DIM_USER.schema)
    first = scd2_merge(empty, _users(spark, [("U1", "a", None, None, 1),
                                             ("U2", "b", "M", None, 2),
                                             ("U3", "c", "F", None, 3)]),
                       "user_id", ["username", "gender", "birthdate", "location_id"], RUN1)
    second = scd2_merge(first, _users(spark, [("U1", "a", "F", None, 1),
                                              ("U2", "b", "M", None, 2),
                                              ("U4", "d", None, None, None)]),
                        "user_id", ["username", "gender", "birthdate", "location_id"], RUN2)
    got = rows(second, "user_id", "gender", "valid_from", "valid_to", "is_current")
    end = dt.datetime(2030, 1, 1)
    assert got == [("U1", "F", RUN2, end, True), ("U1", None, RUN1, RUN2, False),
                   ("U2", "M", RUN1, end, True), ("U3", "F", RUN1, end, True),
                   ("U4", None, RUN2, end, True)]
    ids = {(r["user_id"], r["valid_from"]): r["surrogate_id"] for r in second.collect()}
    assert ids[("U1", RUN1)] == 1 and ids[("U2", RUN1)] == 2 and ids[("U3", RUN1)] == 3
    assert {ids[("U1", RUN2)], ids[("U4", RUN2)]} == {4, 5}
    again = scd2_merge(second, _users(spark, [("U1", "a", "F", None, 1)]), "user_id",
                       ["username", "gender", "birthdate", "location_id"], dt.datetime(2024, 4, 1))
    assert rows(again) == rows(second)


def test_constraint_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    assert rows(primary_key_violations(df, ["k"])) == [(1, 2), (None, 1)]
    parent = spark.createDataFrame([(1,)], "k int")
    assert rows(foreign_key_violations(df, ["k"], parent, ["k"])) == [(2, 1)]
    with pytest.raises(ConstraintViolation):
        require_empty(primary_key_violations(df, ["k"]), "repeated key")
    require_empty(primary_key_violations(df.filter("k = 2"), ["k"]), "repeated key")
