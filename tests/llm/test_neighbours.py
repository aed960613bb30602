import numpy as np
from pyspark.sql import functions as F

from encore.llm import neighbours as nb


def plain(rows, query_ids, k=10):
    ids, v = np.array([i for i, _ in rows]), np.array([x for _, x in rows], float)
    out = {}
    for q in query_ids:
        far = np.sqrt(((v - v[ids == q][0]) ** 2).sum(axis=1))
        out[q] = [(int(ids[i]), far[i]) for i in np.lexsort((ids, far)) if ids[i] != q][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_factor_one_is_exact_with_ties_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(nb, "SHARD_VECTORS", 300)
    monkeypatch.setattr(nb, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(1)
    rows = [(n, rng.integers(0, 3, 4).astype(float).tolist()) for n in range(2000)]
    rows = [(n, v if any(v) else [1.0] * 4) for n, v in rows]
    got = found(nb.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                      F.col("vec_id") % 100 == 0, factor=1.0))
    expected = plain(rows, range(0, 2000, 100))
    assert got.keys() == expected.keys() and all(np.allclose(got[q], expected[q], rtol=1e-12) for q in got)


def test_recall_on_the_given_vectors(spark, data_root):
    table = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    got = found(nb.nearest_neighbours(table, F.col("vec_id") % 100 == 0))
    expected = plain([(r.vec_id, r.embedding) for r in table.collect()], got)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 10 for q in got]) > 0.95


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0, 0.0, 0.0]), (100, [1.0, 0.0]), (None, [1.0, 1.0]), (200, [0.0, 0.0]),
            (300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    ask = lambda t: found(nb.nearest_neighbours(t, F.col("vec_id") % 100 == 0))
    assert ask(table) == {0: [(100, 0.0), (1, 1.0)], 100: [(0, 0.0), (1, 1.0)]}
    assert ask(table.limit(0)) == {}
