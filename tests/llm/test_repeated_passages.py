import hashlib
import re

import pytest

from encore.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages
from samples import text, words


def plain(docs, window=50):
    """What to keep, from all windows of all documents."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, ws in split:
        for k in range(len(ws) - window + 1):
            if i is not None:
                key = tuple(ws[k:k + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, ws in split:
        gone = set()
        for k in range(len(ws) - window + 1):
            if i is not None and first[tuple(ws[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = [x for k, x in enumerate(ws) if k not in gone]
        out.append((i, len(ws), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()), key=str)


def test_cover_has_all_differences():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_matches_all_windows_of_the_given_tables(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    assert found(remove_repeated_passages(docs)) == plain([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows(documents):
    shared = words(70, 1)
    rows = [(1, text(30, 2) + "\n " + " ".join(shared) + "\t" + text(9, 3)), (2, " ".join(shared)),
            (3, text(13, 4) + " " + "  ".join(shared[5:60]) + " Ende é"), (4, " ".join(shared[:49])), (5, None),
            (6, ""), (7, " \n "), (None, " ".join(shared)), (2, text(60, 5)), (2, " ".join(shared)),
            (9, "same " * 300), (8, "same " * 120), (10, text(3000, 6) + " " + " ".join(shared[-50:]))]
    got = found(remove_repeated_passages(documents(rows)))
    assert got == plain(rows)
    assert sum(r[2] for r in got) > 0


def test_kept_text_keeps_its_spacing(documents):
    shared = " ".join(words(50, 1))
    rows = remove_repeated_passages(documents([(1, shared), (2, f"a\n b {shared} c\n d")])).collect()
    assert {r.doc_id: r.kept_text for r in rows} == {1: shared, 2: "a\n b c\n d"}


def test_empty_table(documents, spark):
    assert remove_repeated_passages(documents([(1, "a")]).limit(0)).count() == 0


def test_short_windows_are_refused(documents):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents([(1, "a")]), window=20)
