"""Whiten embeddings with exact statistics gathered from bit-sliced vectors.

Entries become integers. In every task the values of a dimension are shifted to start at
zero and cut into bit planes, each packed across the rows into 64-bit words. The number of
rows in which two planes are both set is the population count of their AND, and weighted by
the planes' powers of two these counts add up to the exact sum of products of two dimensions.
The covariance is centred in integers too; only the eigenvectors are floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import cut_lineage

# Fixed-point form of an entry c: floor(STEPS * c) + OFFSET, so that integers are positive.
STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
# Entries of this size or more count as infinite.
LARGEST = 2.0**30
# Vectors sliced together; bounds a worker's memory.
ROWS = 1 << 15
# Directions whose share of the variance is smaller than rounding can tell are left out.
LEAST_SHARE = 1e-12

_SUM = pa.decimal128(38, 0)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of an integer matrix, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    y = x - low
    bits = max(int(y.max()).bit_length(), 1)
    planes = np.zeros((dims, bits, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((y >> b & 1).astype(bool), axis=0).T
        planes[:, b, :packed.shape[1]] = packed
    words = planes.reshape(dims * bits, -1).view(np.uint64)
    both = np.zeros((dims * bits, dims * bits), np.int64)
    for p in range(dims * bits):
        both[p, p:] = both[p:, p] = np.bitwise_count(words[p] & words[p:]).sum(axis=1, dtype=np.int64)
    weights = np.array([1 << b for b in range(bits)], object)
    sliced = both.astype(object).reshape(dims, bits, dims, bits) @ weights  # dims, bits, dims
    products = np.einsum("ibj,b->ij", sliced, weights)
    low, sums = low.astype(object), y.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _matrix(vectors: pa.Array, dims: int, steps: int, offset: int) -> np.ndarray:
    """Fixed-point rows of a list column."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * steps).astype(np.int64).reshape(-1, dims) + offset


def _scatter(dims: int, steps: int, offset: int):
    """Sums of a task: row count at (-1, -1), sums at (-1, i), sums of products at (i, j)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                x = _matrix(batch["vector"].slice(begin, ROWS), dims, steps, offset)
                n, sums = n + len(x), sums + x.sum(axis=0).astype(object)
                products = products + cross_products(x)
        if n:
            i, j = np.triu_indices(dims)
            rows = np.concatenate([[-1], np.full(dims, -1), i]).astype(np.int32)
            columns = np.concatenate([[-1], np.arange(dims), j]).astype(np.int32)
            totals = pa.array([n, *sums.tolist(), *products[i, j].tolist()], _SUM)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(columns), totals], names=["i", "j", "total"])
    return run


@dataclass(frozen=True)
class Whitening:
    """Exact sums of the fitted vectors and the leading unit eigenvectors of their covariance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    steps: int
    offset: int


def usable_vectors(table: DataFrame, vector: Column, id_column: Column) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is complete and finite.

    Vectors must have one length: the most frequent one counts, the greater of equally
    frequent ones, and rows with another are left out, as are empty vectors.
    """
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    rows = table.select(id_column.alias("id"), vector.alias("vector")).filter(whole & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("vector") == F.lit(lengths["size"] if lengths else 0))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS, steps: int = STEPS, offset: int = OFFSET) -> Whitening | None:
    """Statistics and directions of ``rows`` (see :func:`usable_vectors`); None without any row.

    The driver receives one number for every two dimensions, however many rows there are.
    """
    first = rows.first()
    if first is None:
        return None
    dims = len(first["vector"])
    parts = rows.select("vector").mapInArrow(_scatter(dims, steps, offset), "i int, j int, total decimal(38,0)")
    totals = {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    n, sums = totals[-1, -1], np.array([totals[-1, i] for i in range(dims)], object)
    covariance = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > LEAST_SHARE * trace]
    return Whitening(n, sums, directions[:, order], variances[order], variances[order] / (trace or 1.0), steps, offset)


def _project(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, n = len(model.sums), model.n
        centre = (model.sums // n).astype(np.int64)
        rest = (model.sums - n * centre.astype(object)).astype(np.int64)
        scale = model.directions / np.sqrt(model.variances) / n
        for batch in batches:
            # n times the distance from the mean, exact.
            away = n * (_matrix(batch["vector"], dims, model.steps, model.offset) - centre) - rest
            most = int(np.abs(away).max(initial=0))
            exact = away if dims * most * most < 2**63 else away.astype(object)
            squares = pa.array((exact * exact).sum(axis=1).tolist(), _SUM)
            white = pa.array(list(away.astype(np.float64) @ scale), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["id"], squares, white], names=["id", "deviation", "whitened"])
    return run


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` (exact squared length of n times the centred vector) and ``whitened``.

    ``whitened`` has one entry for each direction of the model, of unit variance over the
    fitted rows.
    """
    return rows.mapInArrow(_project(model), f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of whitened rows and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)


def whitened_components(table: DataFrame, vector: Column, id_column: Column, components: int = COMPONENTS,
                        steps: int = STEPS, offset: int = OFFSET) -> DataFrame:
    """One row per usable vector and component: its whitened value and how good the fit is.

    Columns: ``id``, ``component`` (from 1, by falling variance), ``n`` fitted vectors,
    ``deviation``, ``whitened``, ``explained`` (share of the variance) and ``identity_error``.

    Vectors that are null or hold a null or non-finite entry are left out. Repeated rows
    count and appear once each. Directions without variance are no components, so equal
    vectors alone, like an empty table, give no rows. Other columns are ignored.
    """
    rows = usable_vectors(table, vector, id_column)
    model = fit_whitening(rows, components, steps, offset)
    kind = rows.schema["id"].dataType.simpleString()
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame(
            [], f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    white = cut_lineage(whiten(rows, model))
    error = identity_error(white, len(model.variances))
    shares = F.array(*(F.lit(float(s)) for s in model.shares))
    return white.select("id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
