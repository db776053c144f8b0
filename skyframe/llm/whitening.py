"""Whitening of embeddings: projection on leading components, each scaled to variance one.

Entries become whole numbers, so sums over any number of rows are exact and don't
depend on their order. The covariance is taken over the different vectors, each once:
every task adds up the products of its centred rows, and Spark adds up the tasks' matrices. Only
a matrix of the vectors' dimension reaches Spark's driver, whatever the number of rows;
its components are sent back to all tasks for the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.llm.eigen import leading_eigenpairs
from skyframe.session import saved

SCALE, SHIFT = 64, 1_000_000
MOST = float(1 << 24)  # larger entries count as this, so that whole entries fit in 32 bits


def whole_entries(vector: Column) -> Column:
    """``floor(64 c) + 1000000`` of every entry c."""
    return F.transform(vector, lambda c: (F.floor(F.greatest(F.least(c.cast("double"), F.lit(MOST)), F.lit(-MOST)) * SCALE) + SHIFT).cast("int"))


def matrix_of(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def column_sums(vectors: DataFrame, dimension: int) -> list[int]:
    """The exact sum of every dimension of ``x``."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimension, np.int64)
        for batch in batches:
            total += matrix_of(batch.column(0), dimension).sum(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(dimension), pa.int32()), pa.array(total)], names=["place", "total"])

    sums = vectors.select("x").mapInArrow(added, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [total for _, total in sorted(sums)]


def product_sums(vectors: DataFrame, dimension: int, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of y y' over all rows, where ``change`` turns rows x into rows y of ``width`` entries."""
    upper = np.triu_indices(width)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = change(matrix_of(batch.column(0), dimension))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(upper[0] * width + upper[1]), pa.array(total[upper])], names=["cell", "total"])

    sums = vectors.select("x").mapInArrow(added, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(width * width)
    total[[cell for cell, _ in sums]] = [value for _, value in sums]
    total = total.reshape(width, width)
    return total + np.triu(total, 1).T


def deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Exact sum of (count x - sums)^2 of every row; None where it exceeds 64 bits."""
    reach = max((max(abs(count * int(low) - s), abs(count * int(high) - s)) for low, high, s in zip(x.min(0), x.max(0), sums)), default=0)
    exact = np.int64 if reach * reach * len(sums) < 1 << 63 else object
    apart = x.astype(exact) * count - np.array(sums, exact)
    return [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(1)]


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """One row per remaining row of ``embeddings`` and component: id, ``component`` (from 1, by falling variance),
    ``n`` (different vectors), ``deviation`` (n^2 times the squared distance from their mean, in whole entries),
    ``whitened``, ``explained`` (the component's share of the variance), ``identity_error``.

    Left out are null vectors, vectors with a null or non-finite entry, and those of another
    length than most different vectors have. Repeated rows all come back. There are at most
    ``components`` components, fewer if the vectors vary in fewer directions, and no rows if they don't vary at all.
    ``deviation`` is null where it exceeds 64 bits. ``identity_error`` is the largest entry by which the covariance
    of the whitened vectors differs from the identity.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = embeddings.where(usable & (F.size(vector) > 0)).select(F.col(id_col).alias("id"), whole_entries(vector).alias("x"))
    different = saved(rows.select("x").distinct(), "different-vectors")
    lengths = different.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), *T.StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields])
    nothing = embeddings.sparkSession.createDataFrame([], schema)
    if lengths is None:
        return nothing
    dimension, count = lengths
    different = different.where(F.size("x") == dimension)
    sums = column_sums(different, dimension)
    centre = np.array([round(s / count) for s in sums], float)
    off = np.array([(s - count * int(c)) / count for s, c in zip(sums, centre)])  # the mean is centre + off
    covariance = product_sums(different, dimension, lambda x: x - centre, dimension) / count - np.outer(off, off)
    values, vectors = leading_eigenpairs(covariance, min(components, dimension))
    trace = covariance.trace()
    used = int((values > 64 * dimension * np.finfo(float).eps * max(trace, 1e-300)).sum())
    if not used:
        return nothing
    values = values[:used]
    projection = vectors[:, :used] / np.sqrt(values)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - centre - off) @ projection

    identity = product_sums(different, dimension, whitened, used) / count
    error = float(np.abs(identity - np.eye(used)).max())
    explained = values / trace

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch.column(1), dimension)
            rows, size = np.repeat(np.arange(len(x)), used), len(x) * used
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))), pa.array(np.full(size, count, np.int64)),
                 pa.array(deviations(x, count, sums), pa.int64()).take(pa.array(rows)), pa.array(whitened(x).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error))], names=schema.names)

    return rows.where(F.size("x") == dimension).mapInArrow(projected, schema)
