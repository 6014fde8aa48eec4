"""Whiten vectors: project them on their main components, each scaled to variance one.

Equal vectors are grouped first, and their number of copies is their weight in the fit.
Vectors lie on a grid of integers, so that equal ones are found exactly and sums do not
depend on their order. The covariance adds up one weighted matrix product of centred
vectors for each task. Every distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import free_name, join_counted, row_key
from tessera.session import ship_python_code
from tessera.sinks.tables import stored

COMPONENTS = 8
BATCH_VECTORS = 1000
LARGEST = 2.0 ** 43
ADDED = ("n", "deviation", "whitened", "explained", "identity_error")


def on_grid(vectors: DataFrame, column: str, scale: int, offset: int) -> DataFrame:
    """``vectors`` with each entry c of ``column`` as the integer floor(scale * c) + offset.

    Rows whose vector is null, or holds null, NaN, infinity or an entry of 2^43 or more, are dropped.
    """
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    grid = F.transform(column, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("bigint"))
    return vectors.where(usable).withColumn(column, grid)


def _values(batch: pa.RecordBatch, i: int) -> np.ndarray:
    return batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, BATCH_VECTORS):
            yield whole.slice(at, BATCH_VECTORS)


def _sums(vectors: DataFrame, column: str) -> np.ndarray:
    """The weighted sum of each dimension; exact if the entries are integers."""
    rows = vectors.select("weight", F.posexplode(column)).groupBy("pos").agg(F.sum(F.col("col") * F.col("weight"))).collect()
    return np.array([total for _, total in sorted(map(tuple, rows))])


def _covariance(vectors: DataFrame, column: str, n: int) -> np.ndarray:
    """The weighted covariance, with divisor ``n``; vectors are centred before they are multiplied."""
    sums = _sums(vectors, column)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in _slices(batches):
            centred = (_values(batch, 1) * n - sums) / n
            total += (centred * batch.column(0).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["i", "part"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": part["i"][:1], "part": [np.sum(np.stack(part["part"]), axis=0)]})

    rows = vectors.select("weight", column).mapInArrow(multiply, "i int, part array<double>") \
        .groupBy("i").applyInPandas(add, "i int, part array<double>").collect()
    out = np.zeros((len(sums), len(sums)))
    for i, part in rows:
        out[i] = part
    return out / n


def whiten(vectors: DataFrame, column: str, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """``vectors`` with the first ``components`` whitened components of the integer vectors in ``column``.

    Adds n (the number of vectors fitted), deviation (the squared distance of n times the
    vector from the sum of all, exact; null if it exceeds 64 bits), whitened and explained (arrays with an entry for each
    component, by falling share of the variance) and identity_error (how far the whitened
    covariance is from the identity at most). With ``count_copies`` every row counts in the
    fit, else every distinct vector once. Components without any variance have null in
    ``whitened``. Null vectors are dropped, and so are those of another length than most
    have; rows that repeat stay. Columns of the added names are replaced.
    """
    ship_python_code()
    key, copies = free_name(vectors, "vector_key"), free_name(vectors, "copies")
    rows = vectors.where(F.col(column).isNotNull()).drop(*[c for c in vectors.columns if c.lower() in ADDED and c != column]) \
        .withColumn(key, row_key(F.col(column)))
    distinct = stored(rows.groupBy(F.col(column).alias("x")).agg(F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("bigint")), "vectors")
    length = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"), F.sum("copies").alias("copies")) \
        .orderBy(F.desc("copies"), F.desc("length")).first()
    length, n, total = length or (0, 0, 0)
    distinct = distinct.where(F.size("x") == length)
    sums = _sums(distinct, "x")
    variance = _covariance(distinct, "x", n) if length else np.zeros((0, 0))
    values, axes = np.linalg.eigh(variance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > length * np.finfo(float).eps * max(values, default=0)
    scale = np.where(varied, np.sqrt(np.where(varied, values, 1)), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            off = _values(batch, 3) * n - sums
            rough = np.sum(off.astype(float) ** 2, axis=1)
            out = (off / n) @ axes / scale
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), batch.column(2),
                pa.array(np.sum(off * off, axis=1), pa.int64(), mask=rough > 9.2e18),
                pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * len(scale), pa.int32()), pa.array(out.ravel(), from_pandas=True))],
                names=["key", "copies", "weight", "deviation", "whitened"])

    whitened = stored(distinct.select(row_key(F.col("x")).alias("key"), "copies", "weight", "x").mapInArrow(
        project, "key struct<a:bigint,b:bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>"), "whitened")
    error = None
    if varied.any():
        of_varied = whitened.withColumn("whitened", F.slice("whitened", 1, int(varied.sum())))
        error = float(np.abs(_covariance(of_varied, "whitened", n) - np.eye(varied.sum())).max())
    shares = (np.where(varied, values, 0) / (np.trace(variance) or 1)).tolist()
    lookup = whitened.select(F.col("key").alias(key), F.col("copies").alias(copies), "deviation", "whitened")
    return join_counted(rows, lookup, key, copies, total).drop(key, copies) \
        .withColumns({"n": F.lit(n).cast("bigint"), "explained": F.lit(shares).cast("array<double>"),
                      "identity_error": F.lit(error).cast("double")})
