"""Words of Arrow string columns as 64-bit hashes, without building Python strings.

A word is a maximal run of bytes that a table marks as word bytes. Both tables here mark every
byte from 0x80, so words of UTF-8 text are whole characters. Hashes are polynomial sums of random
byte values modulo 2**64, computed for all words of a block of bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: Weighs a word by its place in a window.
STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words, and the value that each byte adds to a hash."""
    inside: np.ndarray
    value: np.ndarray


def _alphabet(inside: np.ndarray, fold_case: bool) -> Alphabet:
    value = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    return Alphabet(inside, value)


_BYTES = np.arange(256)
#: Runs of anything but ASCII white space, as written.
RAW_WORDS = _alphabet(~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)]), fold_case=False)
#: Runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.
PLAIN_WORDS = _alphabet((_BYTES >= 0x80) | np.isin(_BYTES, [*b"0123456789"])
                        | np.isin(_BYTES & 0xDF, np.arange(0x41, 0x5B)) & (_BYTES >= 0x41),
                        fold_case=True)

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions of a block."""
    global _powers
    if len(_powers[0]) < n:
        with np.errstate(over="ignore"):
            _powers = tuple(np.cumprod(np.array([1] + [b] * (n - 1), np.uint64))
                            for b in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(data: np.ndarray, breaks: np.ndarray, alphabet: Alphabet):
    """Hashes, starts and ends of a block's words; words also end at the given positions."""
    inside = alphabet.inside[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[breaks] = inside[breaks]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    before = breaks[breaks > 0] - 1
    closes[before] = inside[before]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.value[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends


def document_words(texts: pa.Array, alphabet: Alphabet, spans: bool = False) -> Iterator[tuple]:
    """For each text its words' hashes, or hashes, byte starts and byte ends. Null: no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    null = np.asarray(texts.is_null())
    parts: list[tuple] = []
    row, at, stop = 0, int(offsets[0]), int(offsets[-1])
    while row < len(texts):
        end = min(stop, at + BLOCK_BYTES)
        while end < stop and alphabet.inside[data[end]]:  # a word stays in one block
            run = alphabet.inside[data[end:end + 4096]]
            end += int(np.argmin(run)) if not run.all() else len(run)
            end = min(end, stop)
        last = int(np.searchsorted(offsets, end, "right"))  # offsets[last - 1] <= end
        inner = offsets[row:last]
        breaks = np.unique(inner[(inner >= at) & (inner < end)]) - at
        hashes, starts, ends = _block_hashes(data[at:end], breaks, alphabet)
        cuts = np.searchsorted(starts, np.clip(offsets[row:last + 1], at, end) - at)
        done = min(last, len(texts) + 1) - 1 - row  # documents that end in this block
        for k in range(done + 1):
            if row + k >= len(texts):
                break
            lo = cuts[k]
            hi = cuts[k + 1] if k + 1 < len(cuts) else len(starts)
            shift = at - int(offsets[row + k])
            parts.append((hashes[lo:hi], starts[lo:hi] + shift, ends[lo:hi] + shift)
                         if spans else (hashes[lo:hi],))
            if k < done:
                out = tuple(map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]
                if null[row + k]:
                    out = tuple(x[:0] for x in out)
                yield out if spans else out[0]
                parts = []
        row, at = row + done, end


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; none if there are fewer words."""
    if len(words) < size:
        return words[:0]
    n = len(words) - size + 1
    out, covered = np.zeros(n, np.uint64), 0
    power, width = words, 1  # hashes of runs of ``width`` words, doubled as needed
    scale = int(STEP)
    left = size
    while left:
        if left & 1:
            out = out * np.uint64(pow(scale, width, 1 << 64)) + power[covered:covered + n]
            covered += width
        left >>= 1
        if left:
            power = power[:-width] * np.uint64(pow(scale, width, 1 << 64)) + power[width:]
            width *= 2
    return mix(out)
