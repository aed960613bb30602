"""Loads from what is new give the tables of full loads; made-up months with every kind of change."""

import datetime as dt
from encore.plans.normalise import run_normalise
from encore.plans.warehouse import load_from_store, read_warehouse
from encore.sources.store import TableStore
from helpers import catalog_row, feeds, rows, session_row, ts, user_row


def months(spark):
    yield feeds(spark, [catalog_row("T1", album="AL2", release="2019"), catalog_row("T2", album="AL2", release="2019")],
                [user_row("U1"), user_row("U2")],
                [session_row(1), session_row(2, user="U2", duration=None), session_row(3, track="T2", when=ts(6))])
    yield feeds(spark, [catalog_row("T1", album="AL1", release="2010", batch=2)],  # another album, of another year
                [user_row("U3", batch=2)],
                [session_row(4, user="U3", batch=2),  # a late play on a day that has some
                 session_row(5, batch=2), session_row(6, batch=2, when=ts(9), device="tablet"),
                 session_row(1, batch=2, duration=7)])  # sent again
    yield feeds(spark, [], [], [session_row(7, user="U2", track="T2", batch=3, when=ts(6), duration=None, device=None)])


def test_earlier_sessions_are_totalled_only_where_new_ones_fall(spark, scratch):
    from encore.plans.increments import followed_folders, increment

    normalised, warehouse = (TableStore(spark, f"{scratch}/{name}") for name in ("normalised", "warehouse"))
    for month in list(months(spark))[:2]:
        run_normalise(month, normalised)
        new = increment(normalised, followed_folders(normalised), warehouse.meta().get("loaded"))
        load_from_store(normalised, warehouse, dt.datetime(2024, 2, 1))
    assert rows(new.sessions, "session_id") == [("4",), ("5",), ("6",)]
    assert rows(new.sessions_to_total(), "session_id") == [("1",), ("2",), ("4",), ("5",), ("6",)]
    assert rows(new.sessions_to_compare(read_warehouse(warehouse)["dim_user"]), "session_id") == [
        ("2",), ("4",), ("5",), ("6",)]


def test_earlier_sessions_are_not_shuffled_when_no_user_is_renewed(spark):
    from encore.plans.increments import Increment
    from encore.schemas import LISTENING_SESSIONS, TRACK_ALBUMS

    def sessions(*made):
        return spark.createDataFrame(made, "session_id string, user_id string, track_id string").selectExpr(*[
            c if c in ("session_id", "user_id", "track_id") else f"cast({value} as {t.simpleString()}) as {c}"
            for (c, t), value in zip(LISTENING_SESSIONS.columns, [values.get(c, "null") for c in LISTENING_SESSIONS.names])])

    values = {"listen_duration": "1", "start_session_time": "'2024-01-05'", "location_id": "1"}
    new = Increment(sessions(("3", "U3", "T1")), sessions(("1", "U1", "T1"), ("2", "U2", None)),
                    spark.createDataFrame([], TRACK_ALBUMS.schema), user_sk=2)
    users = "user_id string, surrogate_id int, is_current boolean"
    same = new.sessions_to_compare(spark.createDataFrame([("U1", 1, True), ("U2", 2, True), ("U3", 3, True)], users))
    assert rows(same, "session_id") == [("2",), ("3",)]
    assert "Exchange" not in same._jdf.queryExecution().executedPlan().toString()
    renewed = new.sessions_to_compare(spark.createDataFrame([("U1", 1, False), ("U1", 3, True), ("U2", 2, True)], users))
    assert rows(renewed, "session_id") == [("1",), ("2",), ("3",)]
