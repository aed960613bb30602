"""Benchmark passages in documents, found by a generalised suffix automaton of the test items.

The automaton accepts every run of words of every item. A document's words run through it once;
the state tells the longest run that ends at the current word and also occurs in an item. Where
that run reaches the window length, the window's words are hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import materialise, per_batch, text_rows
from encore.llm.words import PLAIN_WORDS, document_words

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20
#: Hit spans of so many words are cut from every text, however long the text is.
SPAN_WORDS = WINDOW_WORDS
#: Words of items in one automaton, about 100 MB; more items take several passes.
AUTOMATON_WORDS = 200_000


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that hold each window."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW_WORDS):
        self.window = window
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(np.concatenate([w for _, w in items]))
        texts = [np.searchsorted(self.vocabulary, w).tolist() for _, w in items]
        self.shortest = min(min(len(t), window) for t in texts)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self._find_windows(texts)

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.next.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of a step as a state whose longest run is one word longer than ``state``'s."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _find_windows(self, texts: list[list[int]]) -> None:
        """For each state its full window and the short items that end with it."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        self.full = [0] * len(self.length)  # the state of the last ``window`` words
        for s in order:
            if self.length[s] >= self.window:
                self.full[s] = s if self.length[self.link[s]] < self.window else self.full[self.link[s]]
        self.holders: dict[int, set[int]] = {}
        whole: dict[int, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            state = 0
            for n, word in enumerate(text, 1):
                state = self.next[state][word]
                if n >= self.window:
                    self.holders.setdefault(self.full[state], set()).add(item)
            if 0 < len(text) < self.window:
                whole.setdefault(state, []).append((len(text), item))
        self.short: dict[int, list[tuple[int, int]]] = {}
        for s in order:
            if found := whole.get(s, []) + self.short.get(self.link[s], []):
                self.short[s] = found

    def scan(self, words: np.ndarray, hit: np.ndarray) -> set[str]:
        """Mark the hit words of a document; return the names of the items that occur."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False])).astype(np.int8)))
        windows, items = set(), set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.shortest:
                continue
            state = matched = 0
            for i, word in enumerate(at[start:end].tolist(), start + 1):
                while word not in self.next[state]:  # the root knows every word
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state][word]
                matched += 1
                if matched >= self.window:
                    hit[i - self.window:i] = True
                    windows.add(self.full[state])
                for n, item in self.short.get(state, ()):
                    if matched >= n:
                        hit[i - n:i] = True
                        items.add(item)
        return {self.names[i] for i in items.union(*(self.holders[w] for w in windows))}


def _automata(items: DataFrame, id_col: str, text_col: str, window: int,
              most_words: int) -> Iterator[ItemAutomaton]:
    block, size = [], 0
    for row in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = next(document_words(pa.array([row[1]], pa.string()), PLAIN_WORDS))
        if row[0] is None or not len(words):
            continue
        if block and size + len(words) > most_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    if block:
        yield ItemAutomaton(block, window)


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW_WORDS,
                       one_in: int = ONE_IN, automaton_words: int = AUTOMATON_WORDS,
                       span_words: int = SPAN_WORDS, carry: bool = False) -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit``, ``items`` (ids, sorted as strings),
    ``contaminated`` and ``clean_text``.

    Words are runs of letters and digits, A-Z as a-z. A word is hit if it lies in a run of
    ``window`` words that an item holds, or in a whole item of fewer words. A document is
    contaminated if one word in ``one_in`` or more is hit; ``clean_text`` is then its text without
    the hit spans. From any other text it lacks the hit spans of ``span_words`` words or more.

    Items are read in blocks of at most ``automaton_words`` words, so what each task holds is
    bounded; each further block is one more pass over the documents. Null or empty texts have no
    words and are clean. Items with a null id or without words are ignored; repeated items count
    once. Repeated documents are judged one by one. With ``carry`` the documents' other columns are
    returned too, as ``row``.
    """
    rows = text_rows(docs, id_col, text_col, carry).withColumns(
        {"hit": F.lit(None).cast("binary"), "items": F.array().cast("array<string>")})
    schema = "id long, text string, hit binary, items array<string>"

    def marker(shared):
        def mark(batch: pa.RecordBatch) -> pa.Table:
            hits, found = [], []
            for words, before, names in zip(document_words(batch.column("text"), PLAIN_WORDS),
                                            batch.column("hit").to_pylist(),
                                            batch.column("items").to_pylist()):
                hit = np.frombuffer(before, bool).copy() if before else np.zeros(len(words), bool)
                now = shared.value.scan(words, hit) if len(words) else set()
                hits.append(hit.tobytes() if before or now else None)
                found.append(sorted(now.union(names)))
            return pa.table({"id": batch.column("id"), "text": batch.column("text"),
                             "hit": pa.array(hits, pa.binary()),
                             "items": pa.array(found, pa.list_(pa.string()))})
        return mark

    def judge(batch: pa.RecordBatch) -> pa.Table:
        texts, counts, clean = batch.column("text"), [], []
        for text, before, (words, starts, ends) in zip(
                texts.cast(pa.binary()).to_pylist(), batch.column("hit").to_pylist(),
                document_words(texts, PLAIN_WORDS, spans=True)):
            hit = np.frombuffer(before or b"", bool)
            n_hit = int(hit.sum())
            counts.append((len(words), n_hit, bad := n_hit > 0 and n_hit * one_in >= len(words)))
            if n_hit:
                edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))).reshape(-1, 2)
                at, parts = 0, []
                for first, last in edges[bad | (edges[:, 1] - edges[:, 0] >= span_words)].tolist():
                    parts.append(text[at:starts[first]])
                    at = ends[last - 1]
                text = b"".join([*parts, text[at:]])
            clean.append(text)
        n_words, n_hit, bad = zip(*counts)
        return pa.table({"id": batch.column("id"), "n_words": pa.array(n_words, pa.int64()),
                         "n_hit": pa.array(n_hit, pa.int64()), "items": batch.column("items"),
                         "contaminated": pa.array(bad), "clean_text": pa.array(clean, pa.binary()).cast(pa.string())})

    sc = docs.sparkSession.sparkContext
    for n, automaton in enumerate(_automata(items, item_id_col, item_text_col, window, automaton_words)):
        if n:
            rows = materialise(rows, "hits")
        rows = per_batch(rows, marker(sc.broadcast(automaton)), schema, ("row",))
    return per_batch(rows, judge, "id long, n_words long, n_hit long, items array<string>, "
                                  "contaminated boolean, clean_text string", ("row",)).withColumnRenamed("id", id_col)
