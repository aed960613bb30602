"""Removal of long passages that an earlier document already holds, by difference-cover anchors.

Hashing every window of 50 words would shuffle as many rows as there are words. Instead short
anchor windows are hashed at a few positions modulo a period only. These positions form a
difference cover: for any two positions in two documents there is a shift below the period that
puts both on cover positions. Two equal passages therefore always share an anchor at the same
place inside them. Only around anchors that several documents share are the full windows hashed
and compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import materialise, per_batch, text_rows
from encore.llm.words import RAW_WORDS, document_words, window_hashes

WINDOW_WORDS = 50
#: Perfect difference set: its differences give every residue modulo the period.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)


def anchors(words: np.ndarray, window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a text's anchors. A text shorter than a window has none."""
    if len(words) < window:
        return words[:0], np.empty(0, np.int64)
    hashes = window_hashes(words, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(hashes)) % PERIOD])
    return hashes[at], at


def windows_around(words: np.ndarray, shared: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """Starts of the windows that hold one of the shared anchors within the first period."""
    hashes, at = anchors(words, window)
    at = at[np.isin(hashes, shared)]
    n = len(words) - window + 1
    change = np.zeros(max(n, 0) + PERIOD + window, np.int32)
    np.add.at(change, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(change, at + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:max(n, 0)])


def covered_words(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of the starts."""
    change = np.zeros(n_words + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:-1] > 0


def _long_rows(ids: pa.Array, parts: list[np.ndarray]) -> pa.Table:
    """Rows of (id, hash) from one array of hashes for each id."""
    counts = [len(x) for x in parts]
    return pa.table({"id": ids.take(pa.array(np.repeat(np.arange(len(parts)), counts))),
                     "hash": pa.array(np.concatenate(parts).view(np.int64))})


def _lists(column: pa.Array) -> list[np.ndarray]:
    flat, ends = column.flatten(), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.split(flat.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64),
                    np.cumsum(ends)[:-1])


def _held_by_several(rows: DataFrame, label: str) -> DataFrame:
    """Hashes that documents with different ids hold, each with the least of these ids."""
    return materialise(rows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                       .where("first < last").select("hash", "first"), label)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, carry: bool = False) -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    Words are runs of anything but ASCII white space, unchanged. A word is removed if it lies in a
    run of ``window`` words that also occurs in a document with a smaller id, in the input as
    given. ``kept_text`` is the text without the removed words and the white space after each of
    them; the digest is that of the kept words joined by one space.

    Null texts have no words. Documents with a null id are kept whole and remove nothing from
    others. Rows with equal ids don't remove from each other. With ``carry`` the documents' other columns
    are returned too, as ``row``.
    """
    if window < PERIOD + 8:
        raise ValueError(f"a window has {PERIOD + 8} words at least, for anchors of nine")
    rows = text_rows(docs, id_col, text_col, carry)
    known = rows.select("id", "text").where("id IS NOT NULL AND text IS NOT NULL")

    def anchor_rows(batch):
        return _long_rows(batch.column("id"), [np.unique(anchors(w, window)[0]) for w in
                                               document_words(batch.column("text"), RAW_WORDS)])

    def window_rows(batch):
        out = []
        for w, shared in zip(document_words(batch.column("text"), RAW_WORDS), _lists(batch.column("hashes"))):
            starts = windows_around(w, shared, window)
            out.append(np.unique(window_hashes(w, window)[starts]) if len(starts) else w[:0])
        return _long_rows(batch.column("id"), out)

    marks = per_batch(known, anchor_rows, "id long, hash long")
    shared = _held_by_several(marks, "anchors")
    near = marks.join(shared, "hash").groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    windows = materialise(per_batch(known.join(near, "id"), window_rows, "id long, hash long"), "windows")
    earlier = _held_by_several(windows, "earlier")
    repeated = (windows.join(earlier, "hash").where("id > first")
                .groupBy("id").agg(F.collect_set("hash").alias("hashes")))

    def clean(batch):
        texts = batch.column("text")
        out = []
        for text, (words, starts, ends), found in zip(
                texts.cast(pa.large_binary()).to_pylist(),
                document_words(texts, RAW_WORDS, spans=True), _lists(batch.column("hashes"))):
            kept, gone = text, np.zeros(len(words), bool)
            if len(found):
                hit = np.flatnonzero(np.isin(window_hashes(words, window), found))
                gone = covered_words(len(words), hit, window)
                turns = np.flatnonzero(np.diff(np.concatenate(([False], ~gone, [False])).astype(np.int8)))
                cuts = np.append(starts, len(text))
                kept = b"".join(text[cuts[a]:cuts[b]] for a, b in turns.reshape(-1, 2).tolist())
            digest = hashlib.sha256(b" ".join((kept or b"").split())).hexdigest()
            out.append((len(words), int(gone.sum()), kept, digest))
        n_words, n_removed, kept, digests = zip(*out)
        return pa.table({"id": batch.column("id"), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string()),
                         "kept_sha256": pa.array(digests, pa.string())})

    return per_batch(rows.join(repeated, "id", "left"), clean,
                     "id long, n_words long, n_removed long, kept_text string, kept_sha256 string", ("row",)) \
        .withColumnRenamed("id", id_col)
