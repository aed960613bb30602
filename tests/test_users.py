"""Corrections, erasures and repaired files over small made-up feeds."""

import datetime as dt

import pytest
from encore.plans.files import repair_rejected_files
from encore.plans.normalise import read_normalised, run_normalise
from encore.plans.warehouse import  run_warehouse
from encore.sources.store import TableStore
from helpers import catalog_row, feeds, rows, session_row, user_row

FIRST, SECOND, OPEN = dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 2), dt.datetime(2030, 1, 1)


@pytest.fixture()
def stores(spark, scratch):
    return TableStore(spark, f"{scratch}/normalised"), TableStore(spark, f"{scratch}/warehouse")


def load(data, normalised, warehouse, run_ts=FIRST):
    run_normalise(data, normalised)
    run_warehouse(read_normalised(normalised), warehouse, run_ts)


def test_repair_loads_good_rows_and_quarantines_the_others(spark, stores):
    store = stores[0]
    data = feeds(
        spark, [catalog_row("T1"), catalog_row("T2", batch=2), catalog_row("T2", batch=2), catalog_row("T3", batch=2),
                catalog_row("T3", batch=2, title="other"), catalog_row("T4", batch=2, title="x" * 101, release="2021-02-30")],
        [user_row("U1"), user_row("U2", 2, location=9), user_row("U3", 2), user_row("U1", 2)],
        [session_row(1), session_row(2, "U3", "T2", 2), session_row(3, "U2", "T3", 2, location=9), session_row(4, None, None, 2),
         session_row(1, batch=2)])
    run_normalise(data, store)
    files = [("track_catalog", 2, 4, 3, 1), ("listener_feed", 2, 3, 1, 1), ("session_feed", 2, 4, 1, 2)]
    assert [tuple(r) for r in repair_rejected_files(data, store).collect()] == files
    assert rows(store.read("quarantine_track_catalog"), "track_id", "reasons") == [
        ("T3", ["repeated_key"]), ("T3", ["repeated_key"]), ("T4", ["too_wide", "bad_date"])]
    assert rows(store.read("quarantine_session_feed"), "session_id", "reasons") == [
        (3, ["missing_user_id", "missing_track_id", "missing_location_id"])]
    assert rows(store.read("listening_sessions"), "session_id") == [("1",), ("2",), ("4",)]
    assert [r["n_added"] for r in repair_rejected_files(data, store).collect()] == [0, 0, 0]
