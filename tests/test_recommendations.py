"""Recommended tracks against the plays of the month that follows."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np

from encore.plans.recommendations import best_unheard, recommend_tracks
from encore.queries import oltp_sessions, recommend_tracks as recommend
from encore.schemas import LISTENING_SESSIONS

UNTIL = dt.datetime(2024, 6, 1)


def test_new_tracks_at_least_half_as_good_as_the_most_played(spark, smallest):
    heard, later, plays = defaultdict(set), defaultdict(set), Counter()
    for r in oltp_sessions(spark, smallest).where("user_id IS NOT NULL AND track_id IS NOT NULL").collect():
        if r.start_session_time and r.start_session_time < UNTIL:
            heard[r.user_id].add(r.track_id)
            plays[r.track_id] += 1
        elif r.start_session_time:
            later[r.user_id].add(r.track_id)
    found = defaultdict(list)
    for r in sorted(recommend(spark, smallest).collect(), key=lambda r: r["rank"]):
        found[r.user_id].append((r["rank"], r.track_id, r.score))
    assert set(found) == set(heard)
    ours = popular = 0
    for user, own in heard.items():
        ranks, tracks, scores = zip(*found[user])
        assert ranks == tuple(range(1, min(10, len(plays) - len(own)) + 1)) and list(scores) == sorted(scores, reverse=True)
        assert len(set(tracks)) == len(tracks) and not own & set(tracks) and set(tracks) <= set(plays)
        wanted = (later[user] & set(plays)) - own
        ours += bool(wanted & set(tracks))
        popular += bool(wanted & set([t for t, _ in plays.most_common() if t not in own][:10]))
    assert ours >= popular / 2 > 0


def test_listeners_with_much_and_with_no_history(spark):
    start = dt.datetime(2024, 1, 1)
    plays = [("all", f"T{n:02}") for n in range(30)] + [("most", f"T{n:02}") for n in range(25)] + [("one", "T00"), (None, "T99")]
    rows = [(str(i), user, track, 1, start, "mobile", 1) for i, (user, track) in enumerate(plays)]
    rows.append(("x", "late", "T98", 1, UNTIL, "mobile", 1))
    sessions = spark.createDataFrame(rows, LISTENING_SESSIONS.schema)
    found = Counter(r.user_id for r in recommend_tracks(sessions, UNTIL).collect())
    assert found == {"most": 5, "one": 10}
    assert recommend_tracks(sessions.limit(0), UNTIL).count() == 0


def test_best_tracks_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    people, tracks = rng.normal(size=(300, 4)).astype("f"), (rng.normal(size=(500, 4)) * rng.pareto(2, (500, 1))).astype("f")
    people[0] = 0
    own = [rng.choice(500, size, replace=False).tolist() for size in [3, 495, 500] + rng.integers(1, 60, 297).tolist()]
    found = defaultdict(dict)
    for r in best_unheard(
            spark.createDataFrame([(i, v.tolist(), o) for i, (v, o) in enumerate(zip(people, own))],
                                  "listener int, features array<float>, own array<int>"),
            spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(tracks)], "track int, features array<float>"), 10).collect():
        found[r.listener][r.track] = r.score
    for i, played in enumerate(own):
        scores = np.delete(people[i] @ tracks.T, played)
        best = sorted(found[i].values(), reverse=True)[:10]
        assert not set(played) & set(found[i])
        assert np.allclose(best, np.sort(scores)[::-1][:10], atol=1e-5)
