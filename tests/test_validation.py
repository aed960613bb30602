from encore.plans.normalise import normalise
from encore.plans.validation import find_rejections
from helpers import catalog_row, feeds, rows, session_row, ts, user_row


def test_file_rules_and_missing_parents(spark):
    f = feeds(
        spark,
        catalog=[catalog_row("T1"), catalog_row("T2", batch=2), catalog_row("T2", batch=2),
                 catalog_row("T3", batch=3, release="2021-02-30"),
                 catalog_row("T4", batch=4, title="x" * 101)],
        users=[user_row("U1"), user_row("U2", batch=2, location=99), user_row("U3", batch=3)],
        sessions=[session_row(1), session_row(2, user="U3", batch=2),
                  session_row(3, user="U1", track="T9", batch=3),
                  session_row(4, batch=4), session_row(4, batch=4, duration=5)],
    )
    got = set(find_rejections(f).rows)
    assert got == {
        ("track_catalog", 2, "repeated_key", 2),
        ("track_catalog", 3, "bad_date", 1),
        ("track_catalog", 4, "too_wide", 1),
        ("listener_feed", 2, "missing_parent", 1),
        # U3 arrives in batch 3, so a batch-2 session may not use it
        ("session_feed", 2, "missing_parent", 1),
        ("session_feed", 3, "missing_parent", 1),
        ("session_feed", 4, "repeated_key", 2),
    }


def test_first_write_wins_and_batches_commute(spark):
    f = feeds(
        spark,
        catalog=[catalog_row("T1", artist_name="First"), catalog_row("T1", batch=2,
                                                                     artist_name="Second",
                                                                     album="AL2")],
        users=[user_row("U1", name="a"), user_row("U1", batch=2, name="b")],
        sessions=[session_row(1, when=ts(3)), session_row(1, batch=2, when=ts(9)),
                  session_row(2, batch=2, device=None, duration=None)],
    )
    state = normalise(f).tables
    assert rows(state["artists"]) == [("AR1", "First")]
    assert rows(state["users"], "user_id", "username") == [("U1", "a")]
    assert rows(state["track_albums"]) == [("T1", "AL1"), ("T1", "AL2")]
    assert rows(state["listening_sessions"], "session_id", "start_session_time",
                "device") == [("1", ts(3), "mobile"), ("2", ts(5), None)]
    step = normalise(f.only(1)).tables
    step = normalise(f.only(2), step).tables
    for name, df in state.items():
        assert rows(step[name]) == rows(df), name


def test_each_run_logs_its_rejections(spark, scratch):
    from encore.plans.normalise import REJECTION_LOG, run_normalise
    from encore.sources.store import TableStore

    store = TableStore(spark, scratch)
    f = feeds(spark, catalog=[catalog_row("T1"), catalog_row("T2", batch=2),
                              catalog_row("T2", batch=2)],
              users=[user_row("U1")], sessions=[session_row(1)])
    run_normalise(f.only(1), store)
    run_normalise(f.only(2), store)
    log = rows(store.read(REJECTION_LOG), "run", "feed", "load_batch", "reason")
    assert log == [(2, "track_catalog", 2, "repeated_key")]
    assert rows(store.read("tracks"), "track_id") == [("T1",)]


def test_wide_usernames_fail_the_warehouse(spark):
    import pytest

    from encore.operators.constraints import ConstraintViolation
    from encore.plans.warehouse import check_source_widths

    f = feeds(spark, catalog=[catalog_row("T1")], users=[user_row("U1", name="n" * 51)],
              sessions=[session_row(1)])
    with pytest.raises(ConstraintViolation):
        check_source_widths(normalise(f).tables)
