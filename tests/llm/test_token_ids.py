"""Token ids against those of the tokenizers library for whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from encore.llm import token_ids
from encore.llm.token_ids import chunks, decode_ids, encode_texts
from samples import text

R = random.Random(9)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_ids.VOCABULARY))


def assert_as_library(library, documents, texts):
    found = decode_ids(encode_texts(documents(list(enumerate(texts))))).orderBy("doc_id").collect()
    for row, given in zip(found, texts, strict=True):
        ids = library.encode(given or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_equals_the_library(library, documents):
    shared = text(900, 1)
    odd = "aÅΣσς<|endoftext|>'ś  \x0b\x0c\x1c\x85 \t\n1٣é😀ﬁİ\u0000"
    assert_as_library(library, documents, [
        None, "", " ", "\n\n", "It's  <|startoftext|> x", shared, "new " + shared, shared + "é" + shared, "a" * 5000,
        "é " * 3000, *["".join(R.choice(odd) for _ in range(R.randrange(60))) for _ in range(300)],
        "".join(R.choice(odd) for _ in range(4000)), "<|endoftext|>" * 300])


def test_equals_the_library_with_a_cut_after_every_few_bytes(library, monkeypatch):
    monkeypatch.setattr(token_ids, "WINDOW_BYTES", 2)
    monkeypatch.setattr(token_ids, "CHUNK_BYTES", 3)
    monkeypatch.setattr(token_ids, "CHUNK_MEMORY", 2000)
    monkeypatch.setattr(token_ids, "WORD_MEMORY", 2000)
    encoder = token_ids.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_ids.VOCABULARY))
    for n in range(200):
        given = "".join(R.choice(["the ", "word", "é", "'ll ", " ", "\n", "😀", "."]) for _ in range(n))
        ids = library.encode(given, add_special_tokens=False).ids
        assert encoder.encode(given.encode()) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_shared_passages_give_equal_chunks(monkeypatch):
    monkeypatch.setattr(token_ids, "BLOCK_BYTES", 5000)
    passage = text(4000, 2).encode()
    one, other = set(chunks(b"x" + passage)), list(chunks(b"something else " + passage))
    assert b"".join(other) == b"something else " + passage
    assert len(one.intersection(other)) >= len(other) - 2 > 5


def test_every_plain_token_is_reached_by_its_own_merges(library):
    """Then merging by the ranks of joined bytes gives what the library's list of merges gives."""
    encoder = token_ids.text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_ids.VOCABULARY))
    assert len(encoder.plain._mergeable_ranks) > 40000
    model = library.model
    for token, rank in library.get_vocab(with_added_tokens=False).items():
        if token.endswith("</w>"):
            found = [t.id for t in model.tokenize(token.removesuffix("</w>"))]
            assert found == [rank], token


def test_decoding_leaves_out_what_is_no_id(spark, library):
    rows = [([320, None, -1, 10 ** 6, 49407],), (None,), ([],), ([10 ** 6],), ([320],)]
    found = decode_ids(spark.createDataFrame(rows, "ids array<int>").coalesce(1)).collect()
    assert [r["decoded"] for r in found] == [library.decode([320, 49407], skip_special_tokens=False), "", "", "", library.decode([320])]
