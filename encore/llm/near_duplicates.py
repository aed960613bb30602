"""Near-duplicate documents by order-preserving MinHash sketches and banded alignment.

Each document becomes a sequence of word k-mers; a repeated k-mer carries its occurrence number.
One sketch entry takes the few k-mers that are least under one random order and hashes them in
the order they have in the text, so it agrees only between texts that share these k-mers *and*
their order. Documents that agree on an entry are candidates. An alignment of their k-mers within a
diagonal band decides; where edits are spread over the text and break many k-mers, the words between
the aligned k-mers are aligned too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import connected_components, materialise, per_batch
from encore.llm.words import PLAIN_WORDS, document_words, mix, window_hashes

KMER_WORDS = 5
SIMILARITY = 0.8
#: Share of words in the same order that links texts too: one word in twenty replaced.
WORD_SIMILARITY = 0.9
#: Sketch entries, least k-mers in each, and k-mers of the longest text that has them. Short texts need
#: entries of fewer k-mers: one k-mer more or less changes theirs too often. Two texts that share 0.8 of
#: their k-mers have no entry in common with a chance of at most 0.1 %, at any length; with one word in
#: twenty replaced, as far apart as can be, that chance is at most 10 %.
ENTRIES = ((19, 5, None), (8, 3, None), (8, 2, 35))
#: Most texts, and bytes of text, in a block of a large sketch bucket. Two blocks go to a task together.
BLOCK_TEXTS = 512
BLOCK_BYTES = 8 << 20
#: Widest bitmap of a text's k-mers. Longer texts pass the bitmap test more often, never less.
MOST_BITS = 1 << 16


def labelled_kmers(words: np.ndarray, k: int = KMER_WORDS) -> np.ndarray:
    """Hashes of a text's k-mers with their occurrence numbers. A shorter text is one k-mer."""
    kmers = window_hashes(words, min(k, len(words))) if len(words) else words
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(kmers) else order
    if len(first) == len(kmers):
        return kmers
    occurrence = np.arange(len(kmers)) - np.repeat(first, np.diff(np.append(first, len(kmers))))
    out = kmers.copy()
    out[order] = np.where(occurrence > 0, mix(ranked + occurrence.astype(np.uint64)), ranked)
    return out


def sketch(kmers: np.ndarray) -> np.ndarray:
    """One hash for each random order: its least k-mers, in text order."""
    if not len(kmers):
        return kmers
    factors = np.random.default_rng(7).integers(0, 1 << 63, sum(n for n, _, _ in ENTRIES), dtype=np.uint64) \
        * np.uint64(2) + np.uint64(1)
    out, first = [], 0
    for entries, sampled, longest in ENTRIES:
        if longest is None or len(kmers) <= longest:
            out.append(_least_kmers(kmers, factors[first:first + entries], sampled, first))
        first += entries
    return np.concatenate(out)


def _least_kmers(kmers: np.ndarray, factors: np.ndarray, sampled: int, first: int) -> np.ndarray:
    """Sketch entries of one size, numbered from ``first``."""
    entries = len(factors)
    least = np.arange(len(kmers))[None, :].repeat(entries, 0)
    if len(kmers) > sampled:
        step = max(1, (1 << 20) // len(kmers))  # bounds the memory for long texts
        least = np.sort(np.concatenate([
            np.argpartition(kmers[None, :] * factors[i:i + step, None], sampled, axis=1)[:, :sampled]
            for i in range(0, entries, step)]), axis=1)
    out = np.arange(first + 1, first + entries + 1, dtype=np.uint64)
    for column in least.T:
        out = mix(out + kmers[column])
    return out


def aligned_kmers(a: np.ndarray, b: np.ndarray, at_least: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the shared k-mers in an order-preserving alignment of two texts' k-mers.

    At a similarity of ``at_least`` or more, a shared k-mer can't shift by more than the k-mers left
    unaligned, so the alignment looks at diagonals within that band only; below it, it may find too few.
    """
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - at_least) * (len(a) + len(b))
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if len(j) > 1 and (np.diff(j) < 0).any():
        tails: list[int] = []  # least last position of an increasing run of each length
        ends: list[int] = []  # where these runs end
        before = []
        for n, x in enumerate(j.tolist()):
            at = bisect_left(tails, x)
            tails[at:at + 1], ends[at:at + 1] = [x], [n]
            before.append(ends[at - 1] if at else -1)
        run, n = [], ends[-1]
        while n >= 0:
            run.append(n)
            n = before[n]
        i, j = i[run[::-1]], j[run[::-1]]
    return i, j


def aligned_similarity(a: np.ndarray, b: np.ndarray, at_least: float = SIMILARITY) -> float:
    """Share of k-mers that two texts have in the same order; may be too low below ``at_least``."""
    shared = len(aligned_kmers(a, b, at_least)[0])
    return shared / max(len(a) + len(b) - shared, 1)


def common_words(a: list[int], b: list[int]) -> int:
    """Most words of ``a`` that ``b`` has in the same order. A bit stands for each word of ``a``."""
    places: dict[int, int] = {}
    for n, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << n
    every = free = (1 << len(a)) - 1
    for word in b:
        hit = free & places.get(word, 0)
        if hit:
            free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def unaligned_words(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> int:
    """Words of both texts left over when aligned k-mers are extended to an alignment of words.

    The first words of aligned k-mers are aligned; only what lies between them is compared.
    """
    i, j = np.concatenate(([-1], i, [len(a)])), np.concatenate(([-1], j, [len(b)]))
    left = len(a) + len(b) - 2 * (len(i) - 2)
    for at in np.flatnonzero((np.diff(i) > 1) & (np.diff(j) > 1)).tolist():
        left -= 2 * common_words(a[i[at] + 1:i[at + 1]].tolist(), b[j[at] + 1:j[at + 1]].tolist())
    return left


def are_similar(words_a: np.ndarray, words_b: np.ndarray, kmers_a: np.ndarray, kmers_b: np.ndarray,
                at_least: float = SIMILARITY, words_at_least: float = WORD_SIMILARITY) -> bool:
    """Whether two texts share enough k-mers, or enough words, in the same order."""
    i, j = aligned_kmers(kmers_a, kmers_b, at_least)
    if len(i) and len(i) >= at_least * (len(kmers_a) + len(kmers_b) - len(i)):
        return True
    spare = int((len(words_a) + len(words_b)) * (1 - words_at_least) / (1 + words_at_least) + 1e-9)
    # a word left over breaks at most as many k-mers as a k-mer has words
    return (len(i) >= max(1, max(len(kmers_a), len(kmers_b)) - KMER_WORDS * spare)
            and unaligned_words(words_a, words_b, i, j) <= spare)


def _sketches(batch: pa.RecordBatch) -> pa.Table:
    rows = [sketch(labelled_kmers(words)).view(np.int64)
            for words in document_words(batch.column("text"), PLAIN_WORDS)]
    sizes = np.cumsum([0, *map(len, rows)])
    return pa.table({"id": batch.column("id"), "key": batch.column("key"),
                     "entries": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                                         pa.array(np.concatenate(rows)))})


def _similar(at_least: float, words_at_least: float):
    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep, last, left = [], None, None
        keys = batch.column("a").to_pylist()
        words_a = document_words(batch.column("text_a"), PLAIN_WORDS)
        words_b = document_words(batch.column("text_b"), PLAIN_WORDS)
        for key, a, b in zip(keys, words_a, words_b):
            if key != last:
                last, left = key, labelled_kmers(a)
            keep.append(are_similar(a, b, left, labelled_kmers(b), at_least, words_at_least))
        return batch.select(["a", "b"]).filter(pa.array(keep))
    return check


def kmer_bits(kmers: np.ndarray) -> np.ndarray:
    """A bitmap of hashed k-mers or words, its width a power of two that suits their number."""
    width = min(MOST_BITS, max(64, 1 << (16 * len(kmers) - 1).bit_length()))
    out = np.zeros(width, bool)
    out[(kmers >> np.uint64(32)) % np.uint64(width)] = True
    return np.packbits(out, bitorder="little").view(np.uint64)


def possible_pairs(sizes: np.ndarray, bits: list[np.ndarray], groups: np.ndarray, blocks: np.ndarray,
                   at_least: float = SIMILARITY) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of texts of different groups that may be similar, as (one, others).

    Texts come in ascending order of ``sizes``, their numbers of k-mers (or of words, if the bitmaps
    are of words). A bit that only one of two texts has stands for a k-mer that the other lacks, so
    the bitmaps bound the shared k-mers from above and no similar pair is ever left out. If there are
    two blocks, pairs lie across them.
    """
    across = len(np.unique(blocks)) > 1
    widths = np.array([len(b) for b in bits])
    for width in np.unique(widths):
        start, stop = np.searchsorted(widths, [width, width + 1])
        last = np.searchsorted(sizes, sizes[stop - 1] / at_least, "right")
        table = np.array([np.bitwise_or.reduce(b.reshape(-1, width)) for b in bits[start:last]])
        for one in range(start, stop):
            end = np.searchsorted(sizes, sizes[one] / at_least, "right")
            others = np.flatnonzero((groups[one + 1:end] != groups[one])
                                    & (not across or blocks[one + 1:end] != blocks[one])) + one + 1
            if len(others):
                own, their = table[one - start], table[others - start]
                shared = np.minimum(sizes[one] - np.bitwise_count(own & ~their).sum(1, dtype=np.int64),
                                    sizes[others] - np.bitwise_count(their & ~own).sum(1, dtype=np.int64))
                yield one, others[shared >= at_least * (sizes[one] + sizes[others] - shared)]


def missing_links(group: pa.Table, at_least: float = SIMILARITY, words_at_least: float = WORD_SIMILARITY) -> pa.Table:
    """Similar pairs (a, b) that join the components of one or two blocks of a bucket; never more than its texts.

    Each pair found makes two components one, and texts of one component are not compared. A pair that
    shares several buckets is compared in the first of them.
    """
    texts = list(document_words(group.column("text"), PLAIN_WORDS))
    order = np.argsort([len(words) for words in texts], kind="stable")  # also that of their numbers of k-mers
    texts = [texts[n] for n in order]
    kmers = [labelled_kmers(words) for words in texts]
    key, component, block = (group.column(c).to_numpy()[order] for c in ("key", "component", "block"))
    entry, sketches = group.column("entry")[0].as_py(), group.column("entries").to_pylist()
    entries = np.zeros((len(texts), max(map(len, sketches))), np.int64)
    for row, n in zip(entries, order):
        row[:len(sketches[n])] = sketches[n]
    tried, links = np.zeros((len(texts), len(texts)), bool), []
    for parts, limit in ((kmers, at_least), ([labelled_kmers(words, 1) for words in texts], words_at_least)):
        sizes = np.array([len(p) for p in parts])
        for one, others in possible_pairs(sizes, [kmer_bits(p) for p in parts], component, block, limit):
            first = (entries[others] == entries[one]).argmax(1)
            others = others[(entries[one, first] == entry) & ~tried[one, others]]
            tried[one, others] = True
            for other in others.tolist():
                if component[one] != component[other]:
                    a, b = (one, other) if key[one] < key[other] else (other, one)
                    if are_similar(texts[a], texts[b], kmers[a], kmers[b], at_least, words_at_least):
                        links.append((key[a], key[b]))
                        component[component == component[other]] = component[one]
    return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T.copy())))


def _links_left(entries: DataFrame, groups: DataFrame, texts: DataFrame, found: DataFrame, similarity: float,
                word_similarity: float) -> DataFrame:
    """Similar pairs (a, b) that join all components with similar texts in one sketch bucket.

    Buckets of up to three texts are done: the pivots met all others. A larger one is split into
    blocks, and each two blocks meet in a task of their own, so no task holds a whole bucket.
    """
    members = materialise(
        entries.join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select("entry", "key", F.coalesce("component", "key").alias("component")), "members")
    apart = (members.groupBy("entry")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
             .where("least != most AND n > 3").select("entry"))
    contested = materialise(members.join(apart, "entry")
                            .join(found.select("key", F.octet_length("text").alias("bytes")), "key"), "contested")
    blocks = contested.groupBy("entry").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).alias("blocks"))
    compared = materialise(found.join(contested.select("key").distinct(), "key", "left_semi")
                           .join(texts.select("key", "entries"), "key"), "compared")
    met = (contested.join(blocks, "entry").withColumn("block", F.pmod(F.xxhash64("entry", "key"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .join(compared, "key")
           .select("entry", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                   "block", "key", "component", "entries", "text"))

    def check(group: pa.Table) -> pa.Table:
        return missing_links(group, similarity, word_similarity)
    return materialise(met.groupBy("entry", "low", "high").applyInArrow(check, "a long, b long"), "links_left")


def _texts_of(pairs: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """(key, text) of the text keys in pairs."""
    wanted = materialise(
        pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        .join(texts.select("key", "id"), "key"), "wanted")
    # joined on id and key: the copies of one text then spread over the partitions. The merge join
    # shuffles the texts at any size; the keys grow with the documents and are never broadcast.
    found = (rows.join(wanted.hint("merge"), (rows.key == wanted.key) & rows.id.eqNullSafe(wanted.id))
             .select(rows.key, rows.id, "text").dropDuplicates(["key", "id"]).select("key", "text"))
    return materialise(found, "found")


def _linked(pairs: DataFrame, found: DataFrame, similarity: float, word_similarity: float) -> DataFrame:
    """The pairs of text keys whose texts are similar enough."""
    left = found.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    right = found.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return materialise(per_batch(pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b"),
                                 _similar(similarity, word_similarity), "a long, b long"), "linked")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, word_similarity: float = WORD_SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id``, the least id of its class, and ``text_hash``.

    A class holds the documents that are linked, directly or over others. Two texts are linked if at
    least ``similarity`` of their runs of five words, or ``word_similarity`` of their words, are the same
    in the same order; each share is of all runs or words of both, shared ones counted once. Words are runs of letters and digits, A-Z as a-z; a text of fewer than
    five words is compared as a whole. Exact copies are one node of the graph and never expanded
    into pairs. Within a sketch bucket every text is first compared with two pivots, which joins most
    of a group. Then all texts that are still in different classes are compared: by bitmaps of their
    k-mers and words, which rule out nearly all pairs and never a similar one, and the rest by alignment.
    Only pairs that join two classes leave a task, so their number grows with the texts, not with the pairs.

    Texts without words (null, empty, only signs) are a class of their own id each. Repeated rows
    are kept; a null id takes part and gets the class of its text. Other columns don't matter.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("key"))
    sketches = materialise(per_batch(rows, _sketches, "id long, key long, entries array<long>"),
                           "sketches")
    texts = materialise(sketches.where("size(entries) > 0").groupBy("key")
                        .agg(F.min("id").alias("id"), F.any_value("entries").alias("entries")), "texts")
    entries = texts.select("key", F.explode("entries").alias("entry"))
    pivots = materialise(
        entries.groupBy("entry").agg(F.min("key").alias("p"), F.max("key").alias("q"))
        .where("p != q"), "pivots")
    met = entries.join(pivots, "entry")
    pairs = materialise(
        met.select(F.explode(F.array("p", "q")).alias("a"), F.col("key").alias("b"))
        .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(), "pairs")

    found = _texts_of(pairs, texts, rows)
    groups = materialise(connected_components(_linked(pairs, found, similarity, word_similarity)), "groups")
    left = _links_left(met.select("entry", "key"), groups, texts, found, similarity, word_similarity)
    groups = connected_components(left.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    named = groups.join(texts.select(F.col("key").alias("node"), "id"), "node")
    least = named.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = (texts.select("key", "id")
               .join(groups.withColumnRenamed("node", "key"), "key", "left")
               .join(least, "component", "left")
               .select("key", F.coalesce("class_id", "id").alias("class_id")))
    classes = materialise(classes, "classes")
    return (sketches.select("id", "key").join(classes, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.col("key").alias("text_hash")))
