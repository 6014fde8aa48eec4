"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class has a mean and a covariance of the transformed statistics. Covariances are
shrunk towards their diagonal and inverted once, as Cholesky factors. A text's score is
the logistic function of the difference of the classes' log densities, which come from
its Mahalanobis distances, plus the log odds of the classes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import with_fields
from tessera.session import ship_python_code

SHRINKAGE = 0.1
STATISTICS = ("length", "word length", "distinct words", "commonest word", "capitals", "digits", "marks",
              "stops", "bars", "lines", "short words")

# ASCII characters by kind; bytes from 128 up belong to letters outside ASCII.
_KINDS = {"capitals": range(65, 91), "digits": range(48, 58), "stops": b".,;:",
          "marks": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:|"], "bars": b"|", "lines": b"\n"}


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text; an empty text has those of no words."""
    words = text.split()
    kinds = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n, size = len(words) + 1, len(text) + 1
    common = Counter(words).most_common(1)[0][1] if words else 0
    share = {k: float(kinds[list(v)].sum()) for k, v in _KINDS.items()}
    logs = lambda x, of: float(np.log((x + 0.5) / (of + 1)))
    return [float(np.log(size)), float(np.log(size / n)), logs(len(set(words)), n), logs(common, n),
            logs(share["capitals"], size), logs(share["digits"], size), logs(share["marks"], size),
            logs(share["stops"], size), logs(share["bars"], size), logs(share["lines"], size),
            logs(sum(len(w) <= 3 for w in words), n)]


def with_statistics(documents: DataFrame, name: str = "statistics") -> DataFrame:
    """``documents`` without ``text`` but with its statistics as an array column; null counts as empty."""
    kept = [c for c in documents.columns if c not in ("text", name)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(t or "") for t in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.list_(pa.float64()))],
                                             names=[*kept, name])

    ship_python_code()
    return documents.select(*kept, "text").mapInArrow(
        measure, with_fields(documents.select(*kept).schema, f"{name} array<double>"))


class Discriminant:
    """Class priors, means and Cholesky factors of inverse covariances."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE):
        """``moments``: rows, sums and sums of products of the statistics, for classes 0 and 1."""
        self.parts = {}
        for label, (n, sums, products) in moments.items():
            mean = sums / n
            spread = products / n - np.outer(mean, mean)
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-3 * np.eye(len(mean))
            factor = np.linalg.inv(np.linalg.cholesky(spread))
            self.parts[label] = mean, factor, float(np.log(np.diag(factor)).sum() + np.log(n))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row; a class never seen has probability 0 (0.5 if both are)."""
        if len(self.parts) < 2:
            return np.full(len(x), float(next(iter(self.parts), 0.5)))
        density = [offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(1)
                   for mean, factor, offset in (self.parts[0], self.parts[1])]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def train(measured: DataFrame, name: str = "statistics") -> Discriminant:
    """Fit on all rows that have a ``quality`` of 0 or 1; only sums reach the driver."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    at = lambda i: F.col(name)[i]
    rows = measured.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.sum(at(i)) for i in range(d)]).alias("s"),
        F.array(*[F.sum(at(i) * at(j)) for i, j in pairs]).alias("p")).collect()
    moments = {}
    for r in rows:
        products = np.zeros((d, d))
        for (i, j), v in zip(pairs, r["p"], strict=True):
            products[i, j] = products[j, i] = v
        moments[int(r["quality"])] = float(r["n"]), np.array(r["s"]), products
    return Discriminant(moments)


def score(measured: DataFrame, model: Discriminant, name: str = "statistics") -> DataFrame:
    """``measured`` with ``score``, the probability (0 to 1) of good quality, in place of its statistics."""
    kept = [c for c in measured.columns if c not in (name, "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(len(kept)).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(x), pa.float64())],
                                             names=[*kept, "score"])

    ship_python_code()
    return measured.select(*kept, name).mapInArrow(judge, with_fields(measured.select(*kept).schema, "score double"))
