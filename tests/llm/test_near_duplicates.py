import random
from math import comb

import numpy as np
import pyarrow as pa

from encore.llm.near_duplicates import (
    ENTRIES, aligned_similarity, are_similar, common_words, kmer_bits, labelled_kmers, missing_links,
    near_duplicates, possible_pairs, sketch)
from encore.llm.tables import connected_components
from encore.llm.words import PLAIN_WORDS, document_words
from samples import text, words


def edited(ws, seed, edits):
    r = random.Random(seed)
    out = list(ws)
    for i in r.sample(range(len(out)), edits):
        out[i] = f"new{r.randrange(10 ** 6)}"
    return out


def classes(df):
    return {r.doc_id: r.class_id for r in df.collect()}


def jaccard(a, b, k=5):
    a, b = ({tuple(x[i:i + k]) for i in range(len(x) - k + 1)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_similarity_is_that_of_ordered_kmers():
    codes = np.random.default_rng(1).integers(0, 1 << 63, 400, dtype=np.uint64)
    changed = codes.copy()
    changed[[50, 200]] = [1, 2]
    assert aligned_similarity(labelled_kmers(codes), labelled_kmers(codes)) == 1
    assert abs(aligned_similarity(labelled_kmers(codes), labelled_kmers(changed)) - 386 / 406) < 1e-9
    turned = np.concatenate((codes[200:], codes[:200]))
    assert aligned_similarity(labelled_kmers(codes), labelled_kmers(turned)) < 0.4  # same words, other order


def test_planted_copies_are_found_and_others_left_alone(documents):
    rows, expected = [], {}
    for g in range(25):
        base = words(300, g)
        rows += [(100 * g + n, " ".join(edited(base, 1000 * g + n, n))) for n in range(4)]
        expected |= {100 * g + n: 100 * g for n in range(4)}
        other = edited(base, g, 60)  # shares a third of its runs of five words
        assert jaccard(base, other) < 0.6
        rows.append((100 * g + 50, " ".join(other)))
        expected[100 * g + 50] = 100 * g + 50
    assert classes(near_duplicates(documents(rows))) == expected


def test_short_texts_with_a_word_more_are_found(documents):
    rows, expected = [], {}
    for g in range(60):
        base = words(8 + g % 20, 900 + g)
        rows += [(10 * g, " ".join(base)), (10 * g + 1, " ".join(base + ["end"]))]
        expected |= {10 * g: 10 * g, 10 * g + 1: 10 * g}
    assert classes(near_duplicates(documents(rows))) == expected


def test_similar_texts_of_any_length_share_an_entry():
    """The chance that two texts share no entry, for the least k-mers in common that make them similar."""
    def missed(a, b, shared):
        out = 1.0
        for entries, sampled, longest in ENTRIES:
            if longest is None or b <= longest:
                same = comb(shared, sampled) / comb(a + b - shared, sampled) if a >= sampled else float(shared == b)
                out *= (1 - same) ** entries
        return out
    for a in range(1, 400):
        for b in range(a, a * 5 // 4 + 1):
            assert missed(a, b, -(-4 * (a + b) // 9)) <= 0.001
    rng = np.random.default_rng(8)
    apart = 0
    for _ in range(4000):
        kmers = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
        apart += not np.isin(sketch(kmers), sketch(kmers[:4])).any()
    assert apart <= 12


def test_links_pass_on_similarity(documents):
    steps = [words(400, 3)]
    for n in range(12):
        steps.append(edited(steps[-1], n, 3))
    got = classes(near_duplicates(documents([(n, " ".join(s)) for n, s in enumerate(steps)])))
    assert jaccard(steps[0], steps[-1]) < 0.6 and set(got.values()) == {0}


def test_odd_rows(documents):
    long = text(20_000, 1)
    rows = [(7, "One, two!"), (3, "one two"), (5, None), (4, None), (6, ""), (8, "..."), (9, long), (2, long + " end"),
            (9, long), (None, "one two"), (11, "one two three"), (12, "same " * 500), (13, "same " * 495)]
    got = sorted(((r.doc_id, r.class_id) for r in near_duplicates(documents(rows)).collect()), key=str)
    assert got == sorted([(7, 3), (3, 3), (5, 5), (4, 4), (6, 6), (8, 8), (9, 2), (2, 2), (9, 2), (None, 3), (11, 11),
                          (12, 12), (13, 12)], key=str)
    assert near_duplicates(documents(rows).limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 150)] + [(5, 5)]
    random.Random(0).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(61)} | {n: 100 for n in range(100, 150)}


def test_similar_texts_meet_though_neither_resembles_a_pivot(documents):
    """Each group has pairs that are similar, made from a base that few of them resemble enough."""
    rows, expected = [], {}
    for g in range(40):
        base = words(240, 500 + g)
        for n in range(6):
            variant = edited(base, 100 * g + n, 9)
            for m in range(2):
                at = 1000 * g + 10 * n + m
                rows.append((at, " ".join(edited(variant, at, 2 * m))))
                expected[at] = at - m
    got = classes(near_duplicates(documents(rows)))
    assert all(got[at] == got[first] for at, first in expected.items())


def test_bitmaps_rule_out_no_similar_pair():
    r = random.Random(4)
    texts = []
    for size in (1, 3, 40, 60, 500, 9000):
        base = np.random.default_rng(size).integers(0, 1 << 63, size, dtype=np.uint64)
        for _ in range(8):
            changed = base[:max(1, size - r.randrange(size // 5 + 1))].copy()
            changed[r.sample(range(len(changed)), len(changed) // 60)] = r.randrange(1 << 60)
            texts.append(labelled_kmers(changed))
    texts.sort(key=len)
    sizes, groups = np.array([len(t) for t in texts]), np.arange(len(texts))
    bits = [kmer_bits(t) for t in texts]
    similar = {(i, j) for j in range(len(texts)) for i in range(j) if aligned_similarity(texts[i], texts[j]) >= 0.8}
    for blocks in (groups * 0, groups % 2):
        found = {(i, j) for i, others in possible_pairs(sizes, bits, groups, blocks) for j in others.tolist()}
        wanted = {(i, j) for i, j in similar if blocks[i] != blocks[j] or not blocks.any()}
        assert wanted and wanted <= found and len(found) < len(texts) ** 2 / 4


def test_classes_equal_those_of_all_comparisons(documents, monkeypatch):
    """Variants of one base, about as similar as the limit, in buckets of many blocks."""
    monkeypatch.setattr("encore.llm.near_duplicates.BLOCK_TEXTS", 20)
    base = words(150, 9)
    texts = [edited(base, n, 3 + n % 5) for n in range(150)]
    codes = list(document_words(pa.array([" ".join(t) for t in texts]), PLAIN_WORDS))
    kmers = [labelled_kmers(w) for w in codes]
    sketches = [set(sketch(k).tolist()) for k in kmers]
    expected = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if (expected[i] != expected[j] and sketches[i] & sketches[j]
                    and are_similar(codes[i], codes[j], kmers[i], kmers[j])):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert len(set(expected)) > 1
    got = classes(near_duplicates(documents([(n, " ".join(t)) for n, t in enumerate(texts)])))
    assert got == dict(enumerate(expected))


def test_a_bucket_gives_no_more_links_than_texts():
    """80 texts, all similar to each other, of 80 classes: 79 links join them, not 3,160."""
    base = words(200, 31)
    texts = pa.array([" ".join(edited(base, n, 1)) for n in range(80)])
    entries = [sketch(labelled_kmers(w)).view(np.int64).tolist() for w in document_words(texts, PLAIN_WORDS)]
    shared = {at: [n for n, e in enumerate(entries) if e[0] == at] for at in {e[0] for e in entries}}
    entry, members = max(shared.items(), key=lambda x: len(x[1]))
    for blocks in (1, 2):
        group = pa.table({"entry": [entry] * len(members), "block": [n % blocks for n in members], "key": members,
                          "component": members, "entries": [entries[n] for n in members],
                          "text": texts.take(pa.array(members))})
        links = missing_links(group)
        assert links.num_rows == len(members) - 1 > 20
        assert set(links["a"].to_pylist() + links["b"].to_pylist()) == set(members)


def longest_common(a, b):
    """Words in the same order, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for n, y in enumerate(b):
            row.append(last[n] + 1 if x == y else max(row[n], last[n + 1]))
    return row[-1]


def test_common_words_equal_those_of_a_full_table():
    r = random.Random(5)
    for _ in range(300):
        a, b = ([r.randrange(6) for _ in range(r.randrange(30))] for _ in range(2))
        assert common_words(a, b) == longest_common(a, b)


def changed_words(ws, seed, edits):
    """Words replaced, taken out or put in."""
    r, out = random.Random(seed), list(ws)
    for n in range(edits):
        at = r.randrange(len(out))
        out[at:at + r.choice((0, 1, 1))] = r.choice(([], [f"new{seed}x{n}"], [f"new{seed}x{n}"]))
    return out


def test_words_are_compared_between_shared_runs():
    base = words(300, 21)
    for n in range(60):
        other = changed_words(base, n, n)
        a, b = document_words(pa.array([" ".join(base), " ".join(other)]), PLAIN_WORDS)
        shared = longest_common(base, other)
        kmers = labelled_kmers(a), labelled_kmers(b)
        expected = (shared >= 0.9 * (len(base) + len(other) - shared)) or aligned_similarity(*kmers) >= 0.8
        assert are_similar(a, b, *kmers) == expected


def test_texts_with_a_word_in_twenty_replaced_are_found(documents):
    """Against all pairs of 1,000 documents: 200 of 20 to 600 words, each with two edited copies, and 400 others."""
    rows = []
    for g in range(200):
        base = words(20 + 29 * g % 580, 3000 + g)
        rows += [base, edited(base, g, len(base) // 20), edited(base, g + 500, len(base) // 40)]
        rows += [edited(base, g, len(base) // 4), words(len(base), 7000 + g)]
    codes = list(document_words(pa.array([" ".join(t) for t in rows]), PLAIN_WORDS))
    kmers = [labelled_kmers(w) for w in codes]
    pairs = [(i, j) for j in range(len(rows)) for i in range(j)
             if 0.7 * len(codes[j]) < len(codes[i]) < len(codes[j]) / 0.7 and are_similar(codes[i], codes[j], kmers[i], kmers[j])]
    got = classes(near_duplicates(documents([(n, " ".join(t)) for n, t in enumerate(rows)])))
    assert len(pairs) >= 400 and sum(got[i] == got[j] for i, j in pairs) >= 0.97 * len(pairs)
    assert all(got[n] == n for n in range(len(rows)) if n % 5 > 2)
