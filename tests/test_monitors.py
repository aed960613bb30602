import datetime as dt

from encore.plans import monitors
from helpers import catalog_row, feeds, rows, session_row, ts, user_row

FEB, MAR, APR, MAY = (dt.datetime(2024, m, 1) for m in (2, 3, 4, 5))
END = dt.datetime(2030, 1, 1)


def _users(spark):
    # made-up monthly user files: U1 moves and moves back, U2 loses its gender, U3 is never
    # sent again, U4 arrives late
    return feeds(spark, users=[
        user_row("U1", 1, location=1), user_row("U2", 1, gender="M"), user_row("U3", 1),
        user_row("U1", 2, location=2), user_row("U2", 2, gender=None),
        user_row("U1", 3, location=1), user_row("U2", 3, gender=None), user_row("U4", 3),
    ]).users


def test_user_history_replays_changes(spark):
    hist = monitors.user_history(_users(spark))
    got = rows(hist, "user_id", "gender", "location_id", "valid_from", "valid_to", "is_current")
    assert got == [
        ("U1", "F", 1, FEB, MAR, False), ("U1", "F", 1, APR, END, True),
        ("U1", "F", 2, MAR, APR, False),
        ("U2", "M", 1, FEB, MAR, False), ("U2", None, 1, MAR, END, True),
        ("U3", "F", 1, FEB, END, True), ("U4", "F", 1, APR, END, True),
    ]
    ids = {(r["user_id"], r["valid_from"]): r["surrogate_id"] for r in hist.collect()}
    assert sorted(ids.values()) == list(range(1, 8))
    assert ids[("U1", FEB)] < ids[("U1", MAR)] < ids[("U1", APR)]
    changes = rows(monitors.user_changes_by_batch(hist, _users(spark)))
    assert changes == [(1, 3, 0, 3), (2, 0, 2, 3), (3, 1, 1, 4)]


def test_sessions_take_the_version_in_force_at_their_load(spark):
    f = feeds(spark, sessions=[session_row(10, user="U1", batch=1, location=2),
                               session_row(11, user="U1", batch=2, location=2),
                               session_row(11, user="U1", batch=3, location=2),
                               session_row(12, user="U9", batch=2),
                               session_row(13, user="U2", batch=3, location=None)])
    got = rows(monitors.sessions_user_version(f.sessions, monitors.user_history(_users(spark))))
    assert got == [("10", "U1", FEB, 1, True), ("11", "U1", MAR, 2, False),
                   ("13", "U2", MAR, 1, False)]


def test_track_latest_applies_later_files(spark):
    f = feeds(spark, catalog=[catalog_row("T1", title="Old", popularity=1),
                              catalog_row("T1", batch=3, title=None, popularity=7),
                              catalog_row("T2", batch=2)])
    got = rows(monitors.track_latest(f.catalog), "track_id", "song_title", "popularity",
               "load_batch")
    assert got == [("T1", None, 7, 3), ("T2", "Song", 50, 2)]


def test_lateness_and_redelivery(spark):
    f = feeds(spark, sessions=[session_row(1, batch=1, when=ts(5)),
                               session_row(1, batch=2, when=ts(5)),
                               session_row(2, batch=3, when=ts(6)),
                               session_row(2, batch=3, when=ts(6), duration=7)])
    assert rows(monitors.late_sessions_by_batch(f.sessions)) == [
        (1, 1, 1, False), (2, 1, 1, True), (3, 1, 2, True)]
    assert rows(monitors.resent_sessions(f.sessions)) == [(1, 2, 2, 1, 2, 1), (2, 2, 1, 3, 3, 2)]
