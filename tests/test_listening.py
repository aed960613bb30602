"""Sittings, audiences and popularity drift over small made-up plays."""

import datetime as dt
import random

from encore.plans import listening
from encore.plans.listening import concurrent_plays, listening_sittings, related_artists, track_popularity_drift
from encore.schemas import LISTENING_SESSIONS, TRACK_ARTISTS, TRACKS

NIGHT = dt.datetime(2024, 1, 31, 23, 0)


def sessions(spark, plays):
    """Sessions from (user, minutes after eleven at night, seconds, track)."""
    return spark.createDataFrame(
        [(str(i), user, track, seconds, None if minutes is None else NIGHT + dt.timedelta(minutes=minutes), "mobile", 1)
         for i, (user, minutes, seconds, track) in enumerate(plays)], LISTENING_SESSIONS.schema)


def at(minutes):
    return NIGHT + dt.timedelta(minutes=minutes)


def test_sittings_break_after_more_than_thirty_minutes(spark):
    plays = [("exact", 0, 60, "A"), ("exact", 31, 60, "A"),  # exactly 30 minutes of silence
             ("more", 0, 59, "A"), ("more", 31, None, "B"),
             ("long", 0, 60 * 60 * 30, "A"), ("long", 10, 60, None), ("long", 60 * 30, -5, "A"), ("long", 60 * 31, 0, "B"),
             ("twin", 5, 0, "A"), ("twin", 5, 120, "B"), (None, 0, 1, "A"), ("unknown time", None, 1, "A")]
    got = sorted(map(tuple, listening_sittings(sessions(spark, plays)).collect()))
    assert got == [("exact", at(0), at(32), 2, 1),
                   ("long", at(0), at(60 * 30), 3, 1), ("long", at(60 * 31), at(60 * 31), 1, 1),
                   ("more", at(0), at(0) + dt.timedelta(seconds=59), 1, 1), ("more", at(31), at(31), 1, 1),
                   ("twin", at(5), at(7), 2, 2)]


def test_most_plays_at_one_moment(spark):
    plays = [("after", 0, 60, "A"), ("after", 1, 60, "A"),  # one ends as the next starts
             ("twins", 5, 60, "A"), ("twins", 5, 60, "A"), ("twins", 90, 60, "A"), ("twins", 90, 60, "A"),
             ("night", 0, 60 * 60 * 50, "A"), ("night", 60 * 30, 60, "B"), ("night", 60 * 49, 60 * 90, None),
             ("night", 60 * 49 + 30, 1, "B"), ("none", 0, None, "A"), ("none", 0, 0, "A"), ("none", 0, -9, "A"),
             (None, 0, 60, "A"), (None, 0, 60, "A"), ("none", None, 60, "A")]
    assert sorted(map(tuple, concurrent_plays(sessions(spark, plays)).collect())) == [
        ("night", 3, at(60 * 49 + 30), 1, 1), ("twins", 2, at(5), 1, 1)]


def test_ranks_with_ties_and_missing_popularity(spark):
    tracks = spark.createDataFrame([("A", "a", 90, 1), ("B", "b", 90, 1), ("C", "c", 10, 1), ("D", "d", None, 1)],
                                   TRACKS.schema)
    plays = sessions(spark, [("u", n, 1, t) for n, t in enumerate("CCCBD")])
    assert sorted(map(tuple, track_popularity_drift(tracks, plays).collect())) == [
        ("A", 90, 0, 1, 3, -2, True), ("B", 90, 1, 1, 2, -1, False), ("C", 10, 3, 3, 1, 2, True),
        ("D", None, 1, None, None, None, None)]


def test_related_artists_of_listeners_with_many_artists(spark, monkeypatch):
    monkeypatch.setattr(listening, "BLOCK_ARTISTS", 3)
    r = random.Random(4)
    heard = {u: {r.randrange(20) for _ in range(r.randrange(1, 25))} for u in range(8)} | {99: set(range(20))}
    links = spark.createDataFrame([(f"T{a}", f"AR{a:02}") for a in range(20)] + [("T0", None)], TRACK_ARTISTS.schema)
    plays = sessions(spark, [(str(u), n, 1, f"T{a}") for u, artists in heard.items() for n, a in enumerate([*artists] * 2)])
    fans = {a: {u for u, artists in heard.items() if a in artists} for a in range(20)}
    expected = []
    for a in range(20):
        found = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in range(20) if b != a and fans[a] & fans[b])
        expected += [(f"AR{a:02}", n, f"AR{b:02}", len(fans[a] & fans[b]), -s) for n, (s, b) in enumerate(found[:10], 1)]
    assert sorted(map(tuple, related_artists(plays, links).collect())) == expected


def test_the_keenest_listeners_pairs_of_artists_are_not_listed(spark, monkeypatch):
    monkeypatch.setattr(listening, "BLOCK_ARTISTS", 3)
    heard = [(f"keen{i}", [*range(i, 300)]) for i in range(4)] + [("few", [1, 2]), ("more", [5, 6, 7, 8])]
    places, others = listening._numbered_artists(spark.createDataFrame(heard, "user_id string, artists array<int>"))
    assert sorted(r["user_id"] for r in others.collect()) == ["few", "more"]
    # every artist is near very many, but only the smallest audiences can be nearest
    met = listening._met_through_keenest(places, 2).groupBy("place").count()
    assert met.count() == 300 and met.agg({"count": "max"}).first()[0] <= 3 * 4
