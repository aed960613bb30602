"""Quality of documents by a regularised quadratic discriminant over text statistics.

Each class is a normal distribution of transformed statistics. Its covariance is shrunk towards
its diagonal, so it can always be inverted; the score compares the two log-densities, which need
the Mahalanobis distances and the determinants of cached Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.tables import materialise, per_batch
from encore.llm.words import RAW_WORDS, document_words, window_hashes

#: Labelled rows that the classifier is fitted on, about; all rows are scored.
SAMPLE_ROWS = 20_000
SHRINKAGE = 0.1
THRESHOLD = 0.3
_GROUPS = {"upper": bytes(range(65, 91)), "digits": b"0123456789", "marks": b"!?", "bars": b"|",
           "signs": b"#$%&*<>=@^_~\\{}[]", "stops": b".,;:", "lines": b"\n"}


def statistics(data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[float]:
    """Transformed statistics of one text: shares of kinds of bytes, lengths and repetition."""
    bytes_of = np.bincount(data, minlength=256)
    n, size = max(len(words), 1), max(len(data), 1)
    lengths = ends - starts
    triples = window_hashes(words, 3)
    lines = data.tobytes().split(b"\n")
    out = [np.log1p(len(words)), lengths.mean() if len(words) else 0.0,
           lengths.std() if len(words) else 0.0,
           len(np.unique(words)) / n ** 0.9, 1 - len(np.unique(triples)) / max(len(triples), 1),
           1 - len(set(lines)) / len(lines)]
    return out + [np.log(bytes_of[list(group)].sum() / size + 1e-3) for group in _GROUPS.values()]


@dataclass
class Discriminant:
    """Two normal distributions; ``scale`` and ``shift`` turn their log-odds into a probability."""
    centre: np.ndarray
    spread: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> "Discriminant":
        centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = (x - centre) / spread
        means, factors = [], []
        for label in (0, 1):
            own = z[y == label]
            covariance = np.cov(own.T, bias=True) if len(own) > 1 else np.eye(z.shape[1])
            target = np.diag(np.diag(covariance)) + 0.01 * np.eye(z.shape[1])
            means.append(own.mean(axis=0))
            factors.append(np.linalg.inv(np.linalg.cholesky(
                (1 - SHRINKAGE) * covariance + SHRINKAGE * target + 1e-3 * np.eye(z.shape[1]))))
        out = cls(centre, spread, means, factors)
        out._calibrate(out.log_odds(x), y)
        return out

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0, damped far from both classes."""
        z = (x - self.centre) / self.spread
        density = [np.log(np.diag(f)).sum() - 0.5 * (((z - m) @ f.T) ** 2).sum(axis=1)
                   for m, f in zip(self.means, self.factors)]
        return np.arcsinh(density[1] - density[0])

    def _calibrate(self, odds: np.ndarray, y: np.ndarray) -> None:
        """Logistic fit of the labels on the log-odds, by Newton steps."""
        x, w = np.column_stack((odds, np.ones(len(odds)))), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (y - p) - w)
            w = w + step / max(1.0, 2 * np.abs(step).max())  # short steps also settle on separable labels
        self.scale, self.shift = map(float, w)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.log_odds(x) + self.shift, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", threshold: float = THRESHOLD,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document: id, ``score`` (0 to 1, higher: better) and ``predicted`` (0 or 1).

    Learns from the labels of the ids for which ``learn_from`` (over ``id_col``) holds, from about
    ``sample_rows`` of them. Labels that are null or neither 0 nor 1 are ignored; documents
    without a label are only scored. Null and empty texts are scored as texts without words. If
    one class has no labelled document, every score is the share of the other class, 0 or 1, or
    0.5 without any labels. Repeated rows are kept.
    """
    def measure(batch: pa.RecordBatch) -> pa.Table:
        raw = batch.column("text").cast(pa.binary())
        rows = [statistics(np.frombuffer(raw[i].as_py() or b"", np.uint8), *found) for i, found in
                enumerate(document_words(batch.column("text"), RAW_WORDS, spans=True))]
        return pa.table({"id": batch.column("id"), "x": pa.array(rows, pa.list_(pa.float64()))})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = materialise(per_batch(rows, measure, "id long, x array<double>"), "statistics")
    known = labels.where(learn_from).select(F.col(id_col).cast("long").alias("id"),
                                            F.col(label_col).alias("y")).where("y IN (0, 1)")
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = measured.join(drawn, "id").select("x", "y").toPandas()
    y = sample["y"].to_numpy(float)
    if len(set(y)) < 2:
        model, constant = None, float(y.mean()) if len(y) else 0.5
    else:
        model, constant = Discriminant.fit(np.vstack(sample["x"]), y), None

    def score(batch: pa.RecordBatch) -> pa.Table:
        if model is None:
            p = np.full(batch.num_rows, constant)
        else:
            p = model.probability(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1))
        return pa.table({"id": batch.column("id"), "score": pa.array(p),
                         "predicted": pa.array((p >= threshold).astype(np.int32))})

    return per_batch(measured, score, "id long, score double, predicted int").withColumnRenamed("id", id_col)
