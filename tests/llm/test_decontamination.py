import re

from encore.llm.decontamination import find_contamination
from samples import text, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(value):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


def plain(docs, items, size=13):
    windows = {}
    for name, value in items:
        ws = split(value)
        if name is not None and ws:
            for k in range(max(1, len(ws) - size + 1)):
                windows.setdefault(tuple(ws[k:k + size]), set()).add(str(name))
    out = []
    for i, value in docs:
        ws, hit, names = split(value), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(ws) - n + 1):
                if found := windows.get(tuple(ws[k:k + n])):
                    hit.update(range(k, k + n))
                    names |= found
        out.append((i, len(ws), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(ws)))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()), key=str)


def test_matches_all_windows_of_the_given_tables(spark, smallest):
    docs, items = (spark.read.parquet(f"{smallest}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert found(find_contamination(docs, items)) == expected
    assert found(find_contamination(docs, items, automaton_words=800)) == expected  # several passes


def test_odd_rows(spark, documents):
    # few different words, so that items overlap with themselves and with each other
    items = [(1, text(40, 1, 3)), (2, text(14, 2, 3)), (10, text(13, 2, 3)), (3, "w0 w1 w1"), (4, "W1"), (5, None), (6, "--"),
             (None, "w2"), (3, "w0 w1 w1"), (7, text(5, 9, 3)), (8, "é日 w2")]
    rows = [(n, text(60, 100 + n, 3)) for n in range(40)] + [(50, None), (51, ""), (52, "."), (53, "a É日-W2. b"), (54, text(12, 2, 3)),
            (55, "x " + text(14, 2, 3)), (None, "w1"), (53, "w1"), (56, text(500, 1) + " w1")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (10 ** 6, 20):
        assert found(find_contamination(documents(rows), table, automaton_words=size)) == plain(rows, items)
    nothing = find_contamination(documents(rows), table.limit(0))
    assert found(nothing) == plain(rows, [])


def test_clean_text(spark, documents):
    items = spark.createDataFrame([("a", " ".join(words(13, 1)))], "item_id string, text string")
    whole = " ".join(words(60, 3))
    items = items.union(spark.createDataFrame([("b", whole), ("c", "one short item")], items.schema))
    rows = [(1, f"Start, {' '.join(words(13, 1))}! End."), (2, text(400, 2) + " one short item."),
            (3, f"{text(1000, 4)} {whole}. {text(1000, 5)}")]
    got = {r.doc_id: (r.contaminated, r.clean_text) for r in find_contamination(documents(rows), items).collect()}
    assert got == {1: (True, "Start, ! End."), 2: (False, rows[1][1]), 3: (False, f"{text(1000, 4)} . {text(1000, 5)}")}
