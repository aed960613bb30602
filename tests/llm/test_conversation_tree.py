"""The tree of shared beginnings against a brute-force tree; all conversations are made up."""

import hashlib
import random

from encore.llm.conversation_tree import BLOCK_TURNS, conversation_tree


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    paths = {c: tuple(turns) for c, turns in conversations.items()}
    nodes = {p[:d] for p in paths.values() for d in range(len(p) + 1)}
    members = {n: [c for c, p in paths.items() if p[:len(n)] == n] for n in nodes}
    out = set()
    for node in nodes:
        below = [n for n in nodes if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 sum(m[:-1] == node for m in nodes if m), len(childless),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def tree(spark, rows, more=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    more = more and spark.createDataFrame([(c,) for c in more], "conv_id long")
    return [tuple(r) for r in conversation_tree(turns, more).collect()]


def test_equals_a_brute_force_tree(spark):
    r = random.Random(5)
    conversations = {}
    for c in range(-3, 40):
        begin = conversations.get(r.randrange(-3, c) if c > -3 else None, [])
        keep = r.randrange(len(begin) + 1)
        conversations[c] = begin[:keep] + [(r.choice(["user", "ü"]), r.choice("abé") * r.randrange(4))
                                           for _ in range(r.randrange(6))]
    conversations[40] = [("user", "long")] * (3 * BLOCK_TURNS)
    conversations[41] = [("user", "long")] * (2 * BLOCK_TURNS)
    conversations[42] = [("user", "long")] * (3 * BLOCK_TURNS) + [("user", "end")]
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    r.shuffle(rows)
    got = tree(spark, rows, conversations)
    assert len(got) == len(set(got)) and set(got) == brute(conversations)


def test_nulls_repeats_and_parts_of_long_conversations(spark, monkeypatch):
    monkeypatch.setattr("encore.llm.conversation_tree.PART", 3)
    rows = [(1, None, None, "first"), (1, 2, "user", None), (1, 2, "user", None), (None, 1, "user", "nobody's"),
            *[(c, n, "user", str(n % 7)) for c in (5, 6, 7, 8) for n in range(40 - c)]]
    expected = {1: [("", "first"), ("user", ""), ("user", "")],
                **{c: [("user", str(n % 7)) for n in range(40 - c)] for c in (5, 6, 7, 8)}}
    assert set(tree(spark, rows)) == brute(expected)


def test_no_conversations_and_only_empty_ones(spark):
    assert tree(spark, []) == []
    assert set(tree(spark, [], [3, 12])) == brute({3: [], 12: []})
