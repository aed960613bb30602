"""Token ids of texts and back, for a vocabulary that drops white space.

A rolling hash cuts texts into chunks at places that depend on the content alone, so equal passages
of different documents give equal chunks, and each is encoded once. A cut may run through a word;
the joined ends are then encoded again, from white space to white space. There a token always
ends, so the ids on both sides agree with those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import per_batch
from encore.llm.words import window_hashes

VOCABULARY = "word_bpe_49k.json"
#: A cut follows where the hash of this many bytes is a multiple of CHUNK_BYTES, their mean length.
WINDOW_BYTES = 32
CHUNK_BYTES = 1024
#: Memory for the chunks and for the words whose ids a process remembers; it then starts afresh.
CHUNK_MEMORY, WORD_MEMORY = 1 << 25, 1 << 26
#: Bytes of a batch that are encoded or decoded together.
SLICE_BYTES = 1 << 22
#: What Python and the ids add to the bytes of a remembered text, about.
ENTRY_BYTES = 200
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes that are hashed together.
BLOCK_BYTES = 1 << 20

#: Texts of white space, printable ASCII and Latin-1 letters. Their words can be told by a plain pattern.
PLAIN = re.compile("[ \\t\\n\\r!-~À-ÖØ-öø-ÿ]*")
PLAIN_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \\t\\n\\ra-zß-öø-ÿ0-9]+")
#: UTF-8 bytes of lower-case plain words, and those among them that end a character.
LAST_BYTES = bytes([*range(0x21, 0x41), *range(0x5B, 0x7F), *range(0x9F, 0xC0)])
INNER_BYTES = LAST_BYTES + b"\xc3"
#: Stand for the last byte of a word, which has tokens of its own.
END_BYTES = bytes(sorted(set(range(256)) - set(INNER_BYTES)))[:len(LAST_BYTES)]
AS_END = bytes.maketrans(LAST_BYTES, END_BYTES)


def chunks(text: bytes) -> Iterator[bytes]:
    """The text in content-defined chunks."""
    data, start = np.frombuffer(text, np.uint8), 0
    for at in range(0, len(data), BLOCK_BYTES):
        hashes = window_hashes(BYTE_VALUES[data[at:at + BLOCK_BYTES + WINDOW_BYTES - 1]], WINDOW_BYTES)
        for end in (np.flatnonzero(hashes % np.uint64(CHUNK_BYTES) == 0) + at + WINDOW_BYTES).tolist():
            yield text[start:end]
            start = end
    if start < len(text):
        yield text[start:]


class Memory(dict):
    """Results of a function by text. Forgets all of them when they exceed their share of memory."""

    def __init__(self, find: Callable, most_bytes: int):
        super().__init__()
        self.find, self.most_bytes, self.held = find, most_bytes, 0

    def __missing__(self, text: bytes | str):
        self.held += len(text) * 3 + ENTRY_BYTES
        found = self[text] = self.find(text)
        return found

    def trim(self) -> None:
        if self.held > self.most_bytes:
            self.clear()
            self.held = 0


def plain_ranks(path: str) -> dict[bytes, int]:
    """Ids of the vocabulary's tokens of plain words, by their bytes; a word's last byte is an end byte.

    Vocabulary files write bytes as characters: printable Latin-1 as itself, the others from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {**{chr(b): b for b in printable}, **{chr(0x100 + i): b for i, b in enumerate(others)}}
    ranks = {}
    for token, rank in json.loads(Path(path).read_text("utf-8"))["model"]["vocab"].items():
        inner = token.removesuffix("</w>")
        word = bytes(byte[c] for c in inner)
        if inner != token:
            if word[-1] not in LAST_BYTES:
                continue
            word = word[:-1] + word[-1:].translate(AS_END)
            if set(word[:-1]).issubset(INNER_BYTES):
                ranks[word] = rank
        elif set(word).issubset(INNER_BYTES):
            ranks[word] = rank
    return ranks


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids, reusing those of known chunks and words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = tiktoken.Encoding("plain_words", pat_str=".+", mergeable_ranks=plain_ranks(path), special_tokens={})
        self.chunks = Memory(self._chunk, CHUNK_MEMORY)
        self.words, self.plain_words = Memory(self._word, WORD_MEMORY), Memory(self._plain_word, WORD_MEMORY)

    def _word(self, word: bytes) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([word.decode()], add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def _plain_word(self, word: str) -> bytes:
        """Merges found by ``tiktoken``, several times as fast."""
        data = word.encode()
        return array("I", self.plain._encode_single_piece(data[:-1] + data[-1:].translate(AS_END))).tobytes()

    def _encode(self, text: bytes) -> bytes:
        """Ids of whole words."""
        plain = text.decode()
        if PLAIN.fullmatch(plain) and "<|" not in plain:
            return b"".join(map(self.plain_words.__getitem__, PLAIN_WORD.findall(plain.lower())))
        return b"".join(map(self.words.__getitem__, text.split()))

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """What stands before the first white space, ids up to the last one, and the rest."""
        inner = [b"", chunk] if chunk[:1].isspace() else chunk.split(None, 1)
        if len(inner) < 2 and not chunk[-1:].isspace():
            return chunk, None, b""
        head, inner = inner[0], inner[1] if len(inner) > 1 else b""
        tail = b"" if not inner or inner[-1:].isspace() else inner.rsplit(None, 1)[-1]
        return head, self._encode(inner[:len(inner) - len(tail)]), tail

    def encode(self, text: bytes) -> bytes:
        for memory in (self.chunks, self.words, self.plain_words):
            memory.trim()
        out, open_word = [], []
        for chunk in chunks(text):
            head, ids, tail = self.chunks[chunk]
            open_word.append(head)
            if ids is not None:
                out += self._encode(b"".join(open_word)), ids
                open_word = [tail]
        return b"".join([*out, self._encode(b"".join(open_word))])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per process, which keeps what it knows from task to task."""
    return TextEncoder(path)


def _vocabulary(tokenizer_dir: str | None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, exactly those of the ``tokenizers`` library.

    Special tokens are not added, but a text that spells one out has its id there. Null and empty
    texts have no ids. Repeated rows are encoded each; other columns don't matter. Nothing is
    shuffled: each process remembers the chunks and words it has met, within a bound of memory.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = _vocabulary(tokenizer_dir)

    def encode(batch: pa.RecordBatch) -> pa.Table:
        encoder = text_encoder(path)
        found = [encoder.encode(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
        return pa.table({"id": batch.column("id"), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)})

    return per_batch(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")),
                     encode, "id long, ids array<int>", most_bytes=SLICE_BYTES).withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def token_texts(path: str) -> pa.Array:
    """Each token's text and a space, by id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return pa.array([f"{tokenizer.id_to_token(i)} ".encode() for i in range(tokenizer.get_vocab_size())], pa.large_binary())


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add the ``decoded`` text of each row's ``ids``, special tokens included.

    This vocabulary marks word ends in its tokens; decoding keeps these marks and joins tokens by
    spaces, as the ``tokenizers`` library does. Null or no ids give an empty text; numbers that are
    no ids are left out.
    """
    path = _vocabulary(tokenizer_dir)

    def decode(batch: pa.RecordBatch) -> pa.Table:
        texts, column = token_texts(path), batch.column("ids")
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        known = (ids >= 0) & (ids < len(texts))
        ends = np.concatenate(([0], np.cumsum(known)))[np.concatenate(([0], np.cumsum(sizes)))]
        joined = texts.take(pa.array(ids[known]))
        at = np.frombuffer(joined.buffers()[1], np.int64)[ends].tolist() if len(joined) else [0] * len(ends)
        data = joined.buffers()[2] or b""
        decoded = [bytes(data[start:max(start, end - 1)]) for start, end in zip(at, at[1:])]
        return pa.table({"decoded": pa.array(decoded, pa.binary()).cast(pa.string())})

    return per_batch(encoded, decode, "decoded string", tuple(encoded.columns), SLICE_BYTES).select(*encoded.columns, "decoded")
