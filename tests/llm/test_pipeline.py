from pyspark.sql import functions as F

import corpus_pipeline
from samples import text, words


def test_stages_on_the_smallest_tables(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, smallest)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 0.5 * before < docs.count() < before


def test_what_each_stage_decides(spark, documents, tmp_path):
    item = " ".join(words(30, 1))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    shared, base = " ".join(words(60, 2)), text(300, 3)
    rows = [(1, base), (2, base + " end"), (3, text(200, 4) + " " + shared), (4, text(200, 5) + " " + shared), (5, "12 34"),
            (6, None), (7, text(50, 6) + " " + item), (8, text(2000, 7) + " " + item), (1, base), (9, text(80, 8)), (None, text(90, 9))]
    docs = documents(rows).withColumns({"my col": F.lit(1), "n-chars": F.lit("x"), "kept": F.col("doc_id")})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == columns and all(r["kept"] == r.doc_id and r["my col"] == 1 for r in docs.collect())
    got = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    kept = [(i, t) for i, t in rows if i in (3, 9, None)] + [(1, base), (8, text(2000, 7) + " "), (4, text(200, 5) + " ")]
    assert got == sorted(kept, key=str)
    assert all(r.n_chars == len(r.text) for r in docs.collect())
