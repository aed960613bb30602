"""Fill-in-the-middle texts against plain slicing of regular-expression lines."""

import hashlib
import random
import re

from encore.llm.fill_in_middle import LineList, fill_in_middle, restore_texts

LINE = re.compile(r"[^\n]*\n|[^\n]+")
R = random.Random(3)
TEXTS = [None, "", "\n", "one line", "a\nb", "a\n", "\n\n\n", "é ü\r\nx\x85y\n😀\n", "has <S> inside\n", "<P", "<\n<P\n<S\n>",
         "".join(R.choice("aé😀\n") for _ in range(5000)), "x\n" * 70000]


def expected(doc_id, text, percent, spm_percent):
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < spm_percent:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_whole_texts_and_restores_them(documents):
    rows = [(i, t) for i, t in enumerate(TEXTS * 6)]
    for percent, spm_percent in ((100, 50), (50, 20)):
        found = fill_in_middle(documents(rows), percent=percent, spm_percent=spm_percent)
        assert sorted(map(tuple, found.collect())) == [expected(*row, percent, spm_percent) for row in rows]
        restored = restore_texts(found).select("doc_id", "text").collect()
        assert sorted(map(tuple, restored)) == [(i, t or "") for i, t in rows]


def test_skip_list_reaches_every_rank():
    lines = [R.choice(["", "é", "long 😀 line"]) + "\n" for _ in range(700)] + ["end"]
    found = LineList("".join(lines).encode())
    assert found.lines == len(lines) and len(found.lanes) == 3
    for rank in range(len(lines) + 1):
        before = "".join(lines[:rank])
        assert found.reach(rank) == (len(before), len(before.encode()))


def test_null_ids_other_columns_and_no_rows(spark, documents):
    docs = documents([(None, "a\nb\n"), (None, "a\nb\n")]).withColumnRenamed("source", "output")
    first, second = fill_in_middle(docs).collect()
    assert first == second and first["doc_id"] is None and first["n"] == 2
    assert fill_in_middle(documents([(1, "x")]).limit(0)).count() == 0
