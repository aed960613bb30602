"""Recordings and connected components against plain searches over made-up tracks."""

import random

from encore.operators.components import connected_components
from encore.plans.recordings import recordings
from encore.schemas import LISTENING_SESSIONS, TRACK_ARTISTS, TRACKS
from helpers import rows, ts


def smallest_members(nodes, linked):
    """Each node's smallest reachable node."""
    found = {}
    for start in sorted(nodes):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += [n for n in nodes if n not in found and linked(node, n)]
    return found


def test_components_of_chains_stars_and_rings(spark):
    r = random.Random(2)
    names = [f"{n:03}" for n in r.sample(range(1000), 200)]
    edges = set(zip(names[:60], names[1:60])) | {(names[60], n) for n in names[61:100]} | set(zip(names[100:110], names[101:110] + names[100:101]))
    edges |= {(r.choice(names[110:]), r.choice(names[110:])) for _ in range(60)}
    expected = smallest_members(names, lambda a, b: (a, b) in edges or (b, a) in edges)
    found = dict(rows(connected_components(spark.createDataFrame(sorted(edges), "a string, b string"))))
    assert found == {n: first for n, first in expected.items() if n != first}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_recordings_match_a_search_of_all_pairs(spark):
    r = random.Random(5)
    titles = ["Song", " song ", "SONG", "Söng", "SÖNG", "Song!", "so ng", "", "  ", None]
    tracks = [(f"T{n:03}", r.choice(titles), 50, r.choice([None, *range(0, 24000, 500), 999_000, 1_000_500])) for n in range(150)]
    artists = {t[0]: set(r.sample(["A", "B", "C", "D", None], r.choice([0, 1, 1, 2]))) for t in tracks}
    played = [r.choice(tracks)[0] for _ in range(200)] + [None]
    by_id = {t[0]: t for t in tracks}

    def match(a, b):
        (_, s, _, x), (_, t, _, y) = by_id[a], by_id[b]
        return (None not in (s, t, x, y) and s.strip(" ").lower() == t.strip(" ").lower() != ""
                and abs(x - y) <= 2000 and bool((artists[a] & artists[b]) - {None}))

    first = smallest_members(list(by_id), match)
    assert len(set(first.values())) < 140
    expected = [(t, first[t], sum(f == first[t] for f in first.values()), sum(first.get(p) == first[t] for p in played)) for t in by_id]
    got = recordings(spark.createDataFrame(tracks, TRACKS.schema),
                     spark.createDataFrame([(t, a) for t, found in artists.items() for a in found], TRACK_ARTISTS.schema),
                     spark.createDataFrame([(str(n), "U", t, 1, ts(5), "mobile", 1) for n, t in enumerate(played)],
                                           LISTENING_SESSIONS.schema))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
