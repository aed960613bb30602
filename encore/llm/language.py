"""Language of whole texts and of their parts, by word scores and Viterbi decoding.

Byte trigrams inside words give each word a score per language. Only languages that are written
in the word's script are candidates. The best labelling of the words, where each change of
language costs a penalty, splits a mixed text into spans; the language of most letters names it.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.tables import per_batch, text_rows
from encore.llm.words import PLAIN_WORDS, document_words

UNKNOWN = "und"
#: Counts of a language with more trigrams are scaled down to so many, so smoothing weighs alike for all.
MOST_TRIGRAMS = 1_000_000
#: Bytes that are turned into trigrams at once.
BLOCK_BYTES = 1 << 18
#: Cost of a change of language, in nats of word evidence.
SWITCH = 15.0
CODE_BITS = 18
#: Cost of a language that isn't written in a word's script.
FOREIGN = 50.0
#: First code points of script ranges, in order; None: no letters of one script.
SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
           (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"),
           (0x0A00, "Indic"), (0x0E00, "Thai"), (0x0E80, None), (0x10A0, "Georgian"),
           (0x1100, "Hangul"), (0x1200, None), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, None),
           (0x3040, "Kana"), (0x3100, None), (0x3400, "Han"), (0xA000, None), (0xAC00, "Hangul"),
           (0xD7B0, None), (0xF900, "Han"), (0xFB00, None), (0x20000, "Han"), (0x32000, None)]
_RANGES = [first for first, _ in SCRIPTS]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS if name})

_FOLD = np.where(np.arange(256) >= 0x80, np.arange(256), 0).astype(np.uint32)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(1, 27)


def script_of(word: str) -> str | None:
    """Script of the first letter."""
    letter = next((c for c in word if c.isalpha()), None)
    return SCRIPTS[bisect_right(_RANGES, ord(letter)) - 1][1] if letter else None


@lru_cache(1)
def _script_numbers() -> np.ndarray:
    """For each code point 0 if it's no letter, else 1 + its script's place in the names or, without one, 255."""
    out = np.zeros(0x110000, np.uint8)
    for point in filter(lambda c: chr(c).isalpha(), range(0x110000)):
        script = script_of(chr(point))
        out[point] = 1 + SCRIPT_NAMES.index(script) if script else 255
    return out


def word_scripts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Script number of the first letter of each word of UTF-8 text; 0 for a word without letters."""
    numbers = _script_numbers()
    found = np.where(data < 0x80, numbers[data], 0)
    wide = np.flatnonzero(data >= 0xC0)
    if len(wide):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
        a, (b, c, d) = padded[wide], (padded[wide + i] & 0x3F for i in (1, 2, 3))
        points = np.where(a < 0xE0, (a & 0x1F) << 6 | b, np.where(
            a < 0xF0, (a & 0x0F) << 12 | b << 6 | c, (a & 0x07) << 18 | b << 12 | c << 6 | d))
        found[wide] = numbers[np.minimum(points, 0x10FFFF)]
    letters = np.append(np.flatnonzero(found), len(data))
    first = letters[np.searchsorted(letters, starts)]
    return np.where(first < ends, np.append(found, 0)[first], 0)


def _codes(data: np.ndarray) -> np.ndarray:
    """Hashed trigram that ends at each byte, and one for the end of the text."""
    c = np.concatenate((np.zeros(2, np.uint32), _FOLD[data], np.zeros(1, np.uint32)))
    before = np.where(c[1:-1] == 0, 0, c[:-2])  # trigrams don't reach over the start of a word
    return ((before << np.uint32(16) | c[1:-1] << np.uint32(8) | c[2:]) * np.uint32(0x9E3779B1)
            >> np.uint32(32 - CODE_BITS))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray           # (codes, languages): log-odds against the mean of the languages
    scripts: dict[str, np.ndarray]  # cost of each language for words in a script

    @classmethod
    def fit(cls, languages: list[str], trigrams: np.ndarray, words: np.ndarray) -> "LanguageModel":
        """Learn from counts per language: of trigrams by code and of words by script."""
        counts = trigrams * np.minimum(1, MOST_TRIGRAMS / np.maximum(1, trigrams[1:].sum(axis=0))) + 0.05
        counts[0] = 1  # between words
        logs = np.log(counts / counts.sum(axis=0))
        logs -= logs.mean(axis=1, keepdims=True)
        logs[0] = 0
        written = words >= 0.01 * np.maximum(1, words.sum(axis=0))
        scripts = {s: np.where(w, 0.0, FOREIGN) for s, w in zip(SCRIPT_NAMES, written) if w.any()}
        return cls(languages, np.clip(logs, -4, 4).astype(np.float32), scripts)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-odds of each word for each language."""
        out = np.zeros((len(starts), len(self.languages)))
        costs = np.zeros((256, len(self.languages)))
        for script, cost in self.scripts.items():
            costs[1 + SCRIPT_NAMES.index(script)] = cost
        at = 0
        while at < len(starts):  # blocks bound the memory for long texts
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 18))))
            first, last = int(starts[at]), int(ends[to - 1])
            out[at:to] = np.add.reduceat(self.weights[_codes(data[first:last])], starts[at:to] - first)
            out[at:to] -= costs[word_scripts(data[first:last], starts[at:to] - first, ends[at:to] - first)]
            at = to
        return out

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word under the switching penalty."""
        best = int(scores.sum(axis=0).argmax())
        more = scores - scores[:, [best]]
        gain = np.cumsum(more, axis=0)
        low = np.minimum(0, np.minimum.accumulate(np.vstack((np.zeros(gain.shape[1]), gain[:-1])), axis=0))
        more[:, best] = -np.inf
        # no run of words gains what one switch costs, nor do all words together without the best language
        if (gain - low).max() <= SWITCH and more.max(axis=1).sum() <= SWITCH:
            return np.full(len(scores), best)
        total, back = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(range(len(total)), key=total.__getitem__)
            switched = total[top] - SWITCH
            back.append([top if switched > t else k for k, t in enumerate(total)])
            total = [max(t, switched) + s for t, s in zip(total, row)]
        state = max(range(len(total)), key=total.__getitem__)
        path = [state]
        for step in reversed(back):
            path.append(state := step[state])
        return np.array(path[::-1])


def text_counts(texts: list[bytes]) -> np.ndarray:
    """Trigrams by code, then words by script, of UTF-8 texts."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    gaps = np.flatnonzero(~PLAIN_WORDS.inside[data])
    out, at = np.zeros((1 << CODE_BITS) + len(SCRIPT_NAMES), np.int64), 0
    while at < len(data):  # blocks end between words
        to = int(gaps[min(np.searchsorted(gaps, at + BLOCK_BYTES), len(gaps) - 1)]) + 1
        block = data[at:to]
        edges = np.diff(PLAIN_WORDS.inside[block].astype(np.int8), prepend=0)
        scripts = word_scripts(block, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))
        out[:1 << CODE_BITS] += np.bincount(_codes(block), minlength=1 << CODE_BITS)
        out[1 << CODE_BITS:] += np.bincount(scripts, minlength=256)[1:len(SCRIPT_NAMES) + 1]
        at = to
    return out


def _language_counts(batch: pa.RecordBatch) -> pa.Table:
    langs, texts = batch.column("lang"), batch.column("text").cast(pa.binary())
    parts = []
    for lang in langs.unique():
        counts = text_counts(texts.filter(pc.equal(langs, lang)).to_pylist())
        codes = np.flatnonzero(counts)
        parts.append(pa.table({"lang": pa.repeat(lang, len(codes)), "code": codes, "n": counts[codes]}))
    return pa.concat_tables(parts)


def fit_language_model(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit on all labelled texts. Only their counts, of bounded number per language, leave the executors."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")) \
        .where("length(trim(lang)) > 0 AND length(text) > 0")
    found = (per_batch(rows, _language_counts, "lang string, code long, n long")
             .groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow())
    langs = found.column("lang").combine_chunks().dictionary_encode()
    languages = sorted(langs.dictionary.to_pylist())
    if not languages:
        return LanguageModel([], np.zeros((1 << CODE_BITS, 0), np.float32), {})
    counts = np.zeros(((1 << CODE_BITS) + len(SCRIPT_NAMES), len(languages)))
    place = np.array([languages.index(x) for x in langs.dictionary.to_pylist()], int)
    counts[found.column("code").to_numpy(), place[langs.indices.to_numpy()]] = found.column("n").to_numpy()
    return LanguageModel.fit(languages, counts[:1 << CODE_BITS], counts[1 << CODE_BITS:])


def identify_language(docs: DataFrame, learn_from: Column, id_col: str = "doc_id",
                      text_col: str = "text", lang_col: str = "lang", carry: bool = False) -> DataFrame:
    """Per document: id, ``lang_pred``, ``score`` and ``spans`` (language and words, in order).

    The model learns from the text and language of the rows where ``learn_from`` holds. ``score``
    is the share of the text's word bytes that are labelled with ``lang_pred``. A text that is
    null or has no letters is ``und`` with score 0, as is every text if nothing could be learned.
    Ties go to the language first by name. Repeated rows are kept. With
    ``carry`` the text and, as ``row``, the document's other columns are returned too.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        fit_language_model(docs.where(learn_from), lang_col, text_col))

    def predict(batch: pa.RecordBatch) -> pa.Table:
        known, langs, scores, spans = model.value, [], [], []
        texts = batch.column("text")
        raw = texts.cast(pa.binary())
        for i, (_, starts, ends) in enumerate(document_words(texts, PLAIN_WORDS, spans=True)):
            data = np.frombuffer(raw[i].as_py() or b"", np.uint8)
            if not known.languages or not len(starts) or not (
                    any(map(str.isalpha, texts[i].as_py()))):
                langs.append(UNKNOWN), scores.append(0.0), spans.append([])
                continue
            path = known.label(known.word_scores(data, starts, ends))
            letters = np.bincount(path, ends - starts, len(known.languages))
            top = int(letters.argmax())
            turns = np.append(np.flatnonzero(np.diff(path, prepend=-1)), len(path))
            langs.append(known.languages[top])
            scores.append(float(letters[top] / letters.sum()))
            spans.append([{"lang": known.languages[path[a]], "words": int(b - a)}
                          for a, b in zip(turns[:-1], turns[1:])])
        return pa.table({"id": batch.column("id"), "lang_pred": pa.array(langs, pa.string()),
                         "score": pa.array(scores, pa.float64()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("lang", pa.string()),
                                                                      ("words", pa.int64())])))})

    rows = text_rows(docs, id_col, text_col, carry)
    return per_batch(rows, predict, "id long, lang_pred string, score double, "
                                    "spans array<struct<lang: string, words: long>>",
                     ("text", "row") if carry else ()) \
        .withColumnRenamed("id", id_col)
