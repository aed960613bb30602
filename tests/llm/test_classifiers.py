from itertools import product

import numpy as np
from pyspark.sql import functions as F

from encore.llm.language import CODE_BITS, SCRIPT_NAMES, LanguageModel, identify_language, script_of, text_counts
from encore.llm.quality import Discriminant, score_quality
from encore.llm.queries import document_languages, document_quality


def test_language_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    held = got.where("held_out AND lang IS NOT NULL AND length(text) > 50").select("lang", "lang_pred").collect()
    assert len(held) > 150 and np.mean([r.lang == r.lang_pred for r in held]) > 0.97


def test_mixed_text_is_split_into_spans(documents):
    english, german = "the cat and the dog were in the house ", "der hund und die katze waren nicht im haus "
    rows = [(n, (english if n % 2 else german) * 3, "en" if n % 2 else "de") for n in range(40)]
    rows += [(100, english * 5 + german * 3, None), (101, "Привет мир", None), (102, None, None), (103, "12 !? …", None),
             (104, "", None), (105, "the dog", None), (105, "the dog", None), (None, german, None)]
    got = {r.doc_id: r for r in identify_language(documents(rows), F.col("lang").isNotNull()).collect()}
    assert [(s.lang, s.words) for s in got[100].spans] == [("en", 45), ("de", 27)] and got[100].lang_pred == "en"
    assert 0.5 < got[100].score < 0.7
    assert [got[n].lang_pred for n in (102, 103, 104)] == ["und"] * 3 and got[101].lang_pred in ("de", "en")
    assert got[105].lang_pred == "en" and got[None].lang_pred == "de"
    unlearned = identify_language(documents(rows), F.lit(False)).collect()
    assert {(r.lang_pred, r.score) for r in unlearned} == {("und", 0.0)} and len(unlearned) == len(rows)


def test_languages_of_long_or_often_repeated_texts_are_learned(documents):
    english, german, french = "the cat and the dog were in the house ", "der hund und die katze waren nicht im haus ", \
        "le chat et le chien ne sont pas dans la maison "
    rows = [(n, english * 700, "en") for n in range(3)] + [(n, german * 3, "de") for n in range(10, 30)]
    rows += [(n, french * 2, "fr") for n in range(100, 1500)]
    rows += [(1, english, None), (2, german, None), (3, french, None)]
    found = identify_language(documents(rows), F.col("lang").isNotNull()).where("doc_id < 4 AND score = 1")
    assert {(r.doc_id, r.lang_pred) for r in found.collect()} >= {(1, "en"), (2, "de"), (3, "fr")}
    books = documents([(n, english * 700, "en") for n in range(3)])
    assert {r.lang_pred for r in identify_language(books, F.lit(True)).collect()} == {"en"}


def test_counts_do_not_depend_on_blocks(monkeypatch):
    texts = [x.encode() for x in ("Été à la mer", "Привет, мир 12", "", "日本 x " * 50, "« × »")]
    whole = text_counts(texts)
    monkeypatch.setattr("encore.llm.language.BLOCK_BYTES", 7)
    split = text_counts(texts)
    assert (whole[1:] == split[1:]).all()
    words = dict(zip(SCRIPT_NAMES, whole[1 << CODE_BITS:].tolist()))
    assert {s: n for s, n in words.items() if n} == {"Latin": 54, "Cyrillic": 2, "Han": 50}


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(3)
    model = LanguageModel(["a", "b"], np.zeros((1, 2)), {})
    for _ in range(200):
        scores = rng.normal(0, 9, (8, 2))
        value = lambda path: scores[np.arange(8), path].sum() - 15 * np.abs(np.diff(path)).sum()
        best = max(value(np.array([n >> k & 1 for k in range(8)])) for n in range(256))
        assert abs(value(model.label(scores)) - best) < 1e-9


def test_best_path_of_three_languages():
    rng = np.random.default_rng(4)
    model = LanguageModel(["a", "b", "c"], np.zeros((1, 3)), {})
    paths = np.array(list(product(range(3), repeat=6)))
    halves = np.array([[7.0, -9, 0]] * 2 + [[0.0, 0, 0]] * 2 + [[-9, 7.0, 0]] * 2)
    for scores in [halves, *rng.normal(0, 6, (300, 6, 3))]:
        values = scores[np.arange(6), paths].sum(axis=1) - 15 * (np.diff(paths) != 0).sum(axis=1)
        path = model.label(scores)
        assert abs(scores[np.arange(6), path].sum() - 15 * (np.diff(path) != 0).sum() - values.max()) < 1e-9


def test_latin_words_are_of_languages_in_latin_letters():
    scripts = {"Latin": np.array([0.0, 50.0]), "Cyrillic": np.array([50.0, 0.0])}
    model = LanguageModel(["en", "ru"], np.zeros((1 << CODE_BITS, 2), np.float32), scripts)
    data = np.frombuffer("the été × 12 мир 1é".encode(), np.uint8)
    gaps = np.flatnonzero(data == ord(" "))
    scores = model.word_scores(data, np.append(0, gaps + 1), np.append(gaps, len(data)))
    assert scores.tolist() == [[0, -50], [0, -50], [0, 0], [0, 0], [-50, 0], [0, -50]]


def test_scripts():
    assert [script_of(w) for w in ("1é", "Ж", "日", "한", "123", "Ω")] == ["Latin", "Cyrillic", "Han", "Hangul", None, "Greek"]


def test_quality_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    got = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = got.where("held_out").select("quality", "score", "predicted").toPandas()
    bad, good = held[held.quality == 0].score, held[held.quality == 1].score
    assert len(bad) > 60
    assert np.mean([(good > b).mean() + (good == b).mean() / 2 for b in bad]) > 0.95
    assert (held.quality == held.predicted).mean() > 0.93


def test_density_is_that_of_a_normal_distribution():
    x = np.random.default_rng(1).normal(size=(300, 3)) @ np.array([[1, .5, 0], [0, 1, .3], [0, 0, 2]])
    y = (np.arange(300) % 2).astype(float)
    x[y == 0] += 3
    model = Discriminant.fit(x, y)
    z = (x - model.centre) / model.spread
    logs = []
    for mean, factor in zip(model.means, model.factors):
        covariance = np.linalg.inv(factor.T @ factor)
        gap = z - mean
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", gap, np.linalg.inv(covariance), gap)
                    - 0.5 * np.linalg.slogdet(covariance)[1])
    assert np.allclose(np.sinh(model.log_odds(x)), logs[1] - logs[0])


def test_quality_of_odd_rows(spark, documents):
    rows = [(n, ("fine words here. " if n % 3 else "BUY!! NOW!! ") * (5 + n % 4)) for n in range(60)]
    rows += [(70, None), (71, ""), (None, "a b"), (1, "again"), (72, "x" * 200_000)]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [(1, None), (2, 7), (None, 1), (500, 0)]
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    got = score_quality(documents(rows), table, F.lit(True)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[4] > 0.8 and by_id[3] < 0.2
    alone = score_quality(documents(rows), table.where("quality = 1"), F.lit(True))
    assert {r.score for r in alone.collect()} == {1.0}
    assert {r.score for r in score_quality(documents(rows), table.limit(0), F.lit(True)).collect()} == {0.5}
    assert score_quality(documents(rows).limit(0), table, F.lit(True)).count() == 0
