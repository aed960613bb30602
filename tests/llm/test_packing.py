import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from encore.llm.packing import Packer, Piece, pack_documents
from samples import text


def check(rows, pieces, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted((tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert zlib.crc32(np.array(p.tokens, "<u4").tobytes()) == p.ids_crc32 and len(p.tokens) == p.length
    got = []
    for parts in by_doc.values():
        parts.sort(key=lambda p: p.start)
        ids = [i for p in parts for i in p.tokens]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
        got.append(ids)
    assert sorted(got) == expected
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        size = sum(p.length for p in parts)
        assert size <= capacity
        padding += 0 if size & (size - 1) == 0 else capacity - size
    assert padding == 0


def test_every_token_lies_in_one_piece(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    check([(r.doc_id, r.text) for r in docs.collect()], pack_documents(docs).collect(), 2048)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "a <|endoftext|> b"), (4, text(3000, 1)), (5, "é 日本 \n\n  x"), (6, "a")]
    check(rows, pack_documents(documents(rows), capacity=64).collect(), 64)
    repeated = pack_documents(documents([(1, "a b"), (1, "a b"), (None, "c")])).collect()
    assert sum(p.length for p in repeated) == 8
    assert pack_documents(documents(rows).limit(0)).count() == 0


def test_costs_are_balanced():
    rng = np.random.default_rng(1)
    pieces = [Piece(n, 0, int(x)) for n, x in enumerate(rng.integers(20, 900, 2000))]
    packer = Packer()
    sequences = list(packer.pack(pieces))
    cost = [sum(p.length * (1 + p.length / 6144) for p in s) for s in sequences]
    assert all(sum(p.length for p in s) == 2048 for s in sequences) and sum(p.length for p in packer.waiting) < 2048
    assert np.std(cost) / np.mean(cost) < 0.02
