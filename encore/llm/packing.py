"""Packing tokenised documents into training sequences of equal length and balanced cost.

The cost of a piece is linear in its tokens plus the quadratic part of attention. Pieces go, from
long to short, to the sequence that has cost least so far and still has room for them. Only where
no sequence has room is a piece cut, so all sequences but a task's last tokens are exactly full.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Length at which the quadratic part of a piece's cost equals the linear part.
EVEN_TOKENS = 6144
#: Tokens that a task gathers before it packs them together.
GROUP_TOKENS = 1 << 20
#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ByteTokenizer:
    """Ids of the vocabulary in ``byte_bpe_50k``, as the ``tokenizers`` library gives them.

    The ranks file of the same vocabulary is read by ``tiktoken``, which is about five times as
    fast. A text that spells out the end-of-text token has that token's id there.
    """

    def __init__(self, folder: str):
        import tiktoken

        lines = Path(folder, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: str) -> np.ndarray:
        return np.asarray(self.encoding.encode_to_numpy(text, allowed_special={END_OF_TEXT}), "<u4")


@dataclass
class Piece:
    doc: int
    start: int
    length: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return (Piece(self.doc, self.start, length),
                Piece(self.doc, self.start + length, self.length - length))


@dataclass
class Packer:
    """Assigns pieces to sequences; what doesn't fill a sequence waits for the next call."""
    capacity: int = SEQUENCE_TOKENS
    waiting: list[Piece] = field(default_factory=list)

    def pack(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """Full sequences of the waiting and the new pieces."""
        rest = []
        for piece in self.waiting + pieces:
            while piece.length >= self.capacity:
                full, piece = piece.cut(self.capacity)
                yield [full]
            if piece.length:
                rest.append(piece)
        rest.sort(key=lambda p: -p.length)
        sequences: list[list[Piece]] = [[] for _ in range(sum(p.length for p in rest) // self.capacity)]
        room = np.full(len(sequences), self.capacity)
        cost = np.zeros(len(sequences))
        self.waiting = []
        for piece in rest:
            while piece.length:
                least = piece.length if (room >= piece.length).any() else 1
                open_cost = np.where(room >= least, cost, np.inf)
                if not len(sequences) or np.isinf(open_cost).all():
                    self.waiting.append(piece)
                    break
                at = int(open_cost.argmin())
                part, piece = piece.cut(min(piece.length, int(room[at])))
                sequences[at].append(part)
                room[at] -= part.length
                cost[at] += part.length * (1 + part.length / EVEN_TOKENS)
        yield from sequences

    def finish(self) -> Iterator[list[Piece]]:
        """The waiting tokens as shorter sequences, whose lengths are powers of two: no padding."""
        left = sum(p.length for p in self.waiting)
        pieces = self.waiting[::-1]
        self.waiting = []
        while left:
            size, sequence = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                piece = pieces.pop()
                part, piece = piece.cut(min(piece.length, size))
                sequence.append(part)
                size -= part.length
                if piece.length:
                    pieces.append(piece)
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                   with_tokens: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    Columns: id, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` and, if asked for, ``tokens``. Each
    document's ids end with id 1. ``capacity`` is a power of two. Sequences are exactly full, but
    for at most one short sequence per power of two and input partition.

    Each task packs what it reads, so nothing is shuffled; it holds about a million tokens. A null
    or empty text is its end id alone. Repeated rows are packed each by itself.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = (f"id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              f"offset long{', tokens array<int>' if with_tokens else ''}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = ByteTokenizer(folder), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 40
        held: dict[int, tuple] = {}  # documents with tokens that aren't packed yet
        pieces: list[Piece] = []
        count = gathered = 0

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out: list[tuple] = []
            for parts in sequences:
                offset = 0
                for p in parts:
                    doc_id, ids = held[p.doc]
                    part = ids[p.start:p.start + p.length]
                    out.append((doc_id, p.start, p.length, zlib.crc32(part), len(ids), sequence, offset,
                                part))
                    offset += p.length
                sequence += 1
            if out:
                *columns, parts = zip(*out)
                arrays = [pa.array(c, pa.int64()) for c in columns]
                if with_tokens:
                    ends = np.cumsum([0, *map(len, parts)])
                    arrays.append(pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int32))))
                names = [x.split()[0] for x in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                held[count] = (doc_id, ids)
                pieces.append(Piece(count, 0, len(ids)))
                count, gathered = count + 1, gathered + len(ids)
                if gathered >= GROUP_TOKENS:
                    yield from rows(packer.pack(pieces))
                    held = {p.doc: held[p.doc] for p in packer.waiting}
                    pieces, gathered = [], 0
        yield from rows(packer.pack(pieces))
        yield from rows(packer.finish())

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))
