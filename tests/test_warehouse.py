import datetime as dt

from pyspark.sql import functions as F

from encore.plans import reports
from encore.plans.normalise import normalise
from encore.plans.warehouse import build_warehouse, empty_warehouse, engagement_rows
from encore.schemas import ALBUMS, LISTENING_SESSIONS, TRACK_ALBUMS
from helpers import catalog_row, feeds, rows, session_row, ts, user_row

RUN1 = dt.datetime(2024, 2, 1)
RUN2 = dt.datetime(2024, 3, 1)


def _load(spark, f, prior=None, run_ts=RUN1):
    norm = normalise(f).tables
    return norm, build_warehouse(norm, prior or empty_warehouse(spark), run_ts).tables


def test_new_device_gets_next_id_and_ids_never_change(spark):
    base = dict(catalog=[catalog_row("T1")], users=[user_row("U1")])
    _, w1 = _load(spark, feeds(spark, **base, sessions=[session_row(1, device="mobile"),
                                                        session_row(2, device="tablet")]))
    assert rows(w1["dim_device"]) == [(1, "mobile"), (2, "tablet")]
    _, w2 = _load(spark, feeds(spark, **base, sessions=[
        session_row(1, device="mobile"), session_row(2, device="tablet"),
        session_row(3, device="desktop"), session_row(4, device=None)]), prior=w1, run_ts=RUN2)
    assert rows(w2["dim_device"]) == [(1, "mobile"), (2, "tablet"), (3, "desktop"), (4, None)]
    # the null device has a dimension row but no fact
    assert rows(w2["fact_listens"].groupBy("device_id").count()) == [(1, 1), (2, 1), (3, 1)]


def test_twin_sessions_and_null_durations_on_rerun(spark):
    base = dict(catalog=[catalog_row("T1")], users=[user_row("U1")])
    first = feeds(spark, **base, sessions=[session_row(1), session_row(2),
                                           session_row(3, duration=None)])
    _, w1 = _load(spark, first)
    assert w1["fact_listens"].count() == 3
    later = feeds(spark, **base, sessions=[session_row(1), session_row(2),
                                           session_row(3, duration=None), session_row(4)])
    _, w2 = _load(spark, later, prior=w1, run_ts=RUN2)
    facts = w2["fact_listens"]
    # the twin of a stored fact is skipped; the null-duration fact comes back every run
    assert facts.count() == 4
    assert facts.filter(F.col("listen_duration").isNull()).count() == 2
    ids = [r["listen_id"] for r in facts.collect()]
    assert len(set(ids)) == 4 and min(ids) >= 1


def test_report_grain_and_genre_fan_out(spark):
    f = feeds(spark, catalog=[catalog_row("T1", genres="rock, pop")],
              users=[user_row("U1")],
              sessions=[session_row(1, device="mobile", duration=100),
                        session_row(2, device="tablet", duration=None)])
    norm, wh = _load(spark, f)
    s = norm["listening_sessions"]
    assert rows(reports.daily_listens_oltp(s)) == [("T1", dt.date(2024, 1, 5), 2)]
    olap = reports.daily_listens_olap(wh["fact_track_engagement"], wh["dim_date"])
    assert rows(olap) == [("T1", 2024, 1, 5, 1), ("T1", 2024, 1, 5, 1)]
    oltp_genre = reports.genre_duration_oltp(s, norm["tracks"], norm["track_artists"],
                                             norm["artist_genres"])
    assert rows(oltp_genre) == [("pop", 100), ("rock", 100)]
    olap_genre = reports.genre_duration_olap(wh["fact_listens"], wh["dim_track"],
                                             wh["dim_album"], wh["dim_artist"],
                                             wh["bridge_artist_genre"], wh["dim_genre"])
    assert rows(olap_genre) == rows(oltp_genre)


def test_engagement_rounding_age_and_null_location(spark):
    f = feeds(spark, catalog=[catalog_row("T1", release="2019")],
              users=[user_row("U1"), user_row("U2")],
              sessions=[session_row(1, duration=2), session_row(2, user="U2", duration=3),
                        session_row(3, location=None, duration=50),
                        session_row(4, when=ts(6), duration=-2),
                        session_row(5, when=ts(6), duration=-3)])
    _, wh = _load(spark, f)
    got = rows(wh["fact_track_engagement"], "date_key", "total_listens", "avg_listen_duration",
               "total_listen_duration", "unique_users", "track_age_in_2024")
    assert got == [(20240105, 2, 3, 5, 2, 5), (20240106, 2, -3, -5, 1, 5)]


def test_album_and_track_choose_smallest_link(spark):
    f = feeds(spark, catalog=[catalog_row("T1", album="AL1", artist="AR2"),
                              catalog_row("T2", album="AL1", artist="AR1"),
                              catalog_row("T1", album="AL0", artist="AR2", batch=2)],
              users=[user_row("U1")], sessions=[session_row(1)])
    _, wh = _load(spark, f)
    assert rows(wh["dim_album"], "album_id", "artist_id") == [("AL0", "AR2"), ("AL1", "AR1")]
    assert rows(wh["dim_track"], "track_id", "album_id") == [("T1", "AL0"), ("T2", "AL1")]


def test_engagement_deals_out_sessions_once(spark):
    norm = {s.name: spark.createDataFrame([[None] * len(s.names)], s.schema) for s in (ALBUMS, TRACK_ALBUMS)}
    sessions = spark.createDataFrame([("1", "U", "T", 1, dt.datetime(2024, 1, 1), "mobile", 1)], LISTENING_SESSIONS.schema)
    devices = spark.createDataFrame([("mobile", 1)], "device_type string, device_id int")
    plan = engagement_rows(sessions, norm, devices)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(track_id" in line and "date_key" in line]) == 1
