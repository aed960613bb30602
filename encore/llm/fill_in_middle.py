"""Fill-in-the-middle training texts: a document's middle moved to its end.

A text is cut at two line ranks. An indexable skip list over its lines finds both cuts: each
express lane spans the lane below in steps, and each step carries its width in lines, code points
and bytes. Descending from the widest lane adds up widths until the rank is reached exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import per_batch

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Steps of one lane that a step of the next lane spans.
SPAN = 16


class LineList:
    """Skip list of a text's lines. A line ends after its line break."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(data == ord("\n")) + 1
        if len(data) and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[:len(ends)]
        first_bytes = (data & 0xC0) != 0x80  # one of each code point
        chars = np.add.reduceat(first_bytes, starts, dtype=np.int64) if len(ends) else starts
        lane = np.stack([np.ones_like(starts), chars, ends - starts], axis=1)
        self.lines = len(lane)
        self.lanes = [lane.tolist()]
        while len(lane) > SPAN:
            lane = np.add.reduceat(lane, np.arange(0, len(lane), SPAN), axis=0)
            self.lanes.append(lane.tolist())

    def reach(self, rank: int) -> tuple[int, int]:
        """Code points and bytes before the line of a rank."""
        at = lines = chars = size = 0
        for lane in reversed(self.lanes):
            at *= SPAN
            while at < len(lane) and lines + lane[at][0] <= rank:
                lines, chars, size = lines + lane[at][0], chars + lane[at][1], size + lane[at][2]
                at += 1
        return chars, size


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four random numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def transform(text: bytes, numbers: list[int], percent: int, spm_percent: int) -> tuple:
    """Number of lines, form, code points of the prefix and of the middle, and output."""
    lines = LineList(text)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= percent:
        return lines.lines, "plain", None, None, text
    (chars, start), (until, end) = map(lines.reach, sorted(n % (lines.lines + 1) for n in numbers[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if numbers[3] % 100 < spm_percent:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return lines.lines, form, chars, until - chars, b"".join(parts)


def original(output: bytes, form: str) -> bytes:
    """The text that an output was made from. Its parts hold no marks, so the marks are found again."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    first, second = rest[len(PREFIX):].split(SUFFIX if form == "psm" else PREFIX)
    prefix, suffix = (first, second) if form == "psm" else (second, first)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                   percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """One row per document: id, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the documents are cut at two random line ranks, which may be equal or lie at the
    ends. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for texts left as they are: those not drawn, empty ones and those that hold a mark.
    The draws depend on the seed and the id, so repeated rows give equal outputs. A null text
    counts as empty, a null id draws as an empty one. Other columns don't matter.
    """
    def cut(batch: pa.RecordBatch) -> pa.Table:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        rows = [transform(text or b"", draws(seed, doc_id), percent, spm_percent)
                for doc_id, text in zip(batch.column("id").to_pylist(), texts)]
        n, forms, prefix, middle, output = zip(*rows)
        return pa.table({"id": batch.column("id"), "n": pa.array(n, pa.int64()), "form": pa.array(forms),
                         "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                         "output": pa.array(output, pa.binary()).cast(pa.string())})

    return per_batch(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")),
                     cut, "id long, n long, form string, prefix_chars long, middle_chars long, output string"
                     ).withColumnRenamed("id", id_col)


def restore_texts(transformed: DataFrame) -> DataFrame:
    """Replace ``output`` by the ``text`` that it was made from; other columns stay."""
    names = [c for c in transformed.columns if c != "output"]

    def restore(batch: pa.RecordBatch) -> pa.Table:
        pairs = zip(batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist())
        return pa.table({"text": pa.array([original(o, f) for o, f in pairs], pa.binary()).cast(pa.string())})

    return per_batch(transformed, restore, "text string", tuple(names)).select(*names, "text")
