import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from encore.llm import words as w

CASES = [(w.RAW_WORDS, rb"[^\x20\x09-\x0D]+", lambda b: b),
         (w.PLAIN_WORDS, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes.lower)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abAB é日.\n\x0b\x1c7", max_size=40)), min_size=1, max_size=12),
       st.sampled_from([5, 17, 1 << 20]), st.sampled_from([0, 1]))
def test_words_match_the_pattern(texts, block, case):
    alphabet, pattern, fold = CASES[case]
    if case:
        pattern = rb"[0-9A-Za-z\x80-\xFF]+"
    before, w.BLOCK_BYTES = w.BLOCK_BYTES, block
    try:
        found = list(w.document_words(pa.array(texts, pa.string()), alphabet, spans=True))
    finally:
        w.BLOCK_BYTES = before
    assert len(found) == len(texts)
    hash_of, word_of = {}, {}
    for text, (hashes, starts, ends) in zip(texts, found):
        data = (text or "").encode()
        assert [(m.start(), m.end()) for m in re.finditer(pattern, data)] == list(zip(starts, ends))
        for a, b, h in zip(starts, ends, hashes.tolist()):
            word = fold(data[a:b])
            assert hash_of.setdefault(word, h) == h and word_of.setdefault(h, word) == word


@pytest.mark.parametrize("size", [1, 2, 3, 5, 13, 20, 50])
def test_equal_windows_have_equal_hashes(size):
    values = np.random.default_rng(size).integers(0, 2, 400).astype(np.uint64)
    hashes = w.window_hashes(values, size)
    assert len(hashes) == 401 - size
    hash_of, window_of = {}, {}
    for i, h in enumerate(hashes.tolist()):
        window = tuple(values[i:i + size])
        assert hash_of.setdefault(window, h) == h and window_of.setdefault(h, window) == window
