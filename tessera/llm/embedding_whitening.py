"""Whitening of embedding vectors from exact integer cross-products.

Entries become whole numbers. In each task the numbers of a dimension are shifted
to start at 0 and cut into bit planes, each packed across rows into 64-bit words.
The number of rows in which bit a of one dimension and bit b of another are both
set is the popcount of two planes' AND; weighted by 2^(a+b), these counts add up to
the exact sum of products. Sums from all tasks are added and centred as integers, so
neither the order of rows nor a large common offset costs precision; only then do
eigenvectors of the covariance turn vectors into uncorrelated components of
variance 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import spans

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Whole numbers stay within this distance of 0.
LARGEST = 1 << 40
#: Rows whose planes are compared at once, and words of a plane in one step.
BLOCK_ROWS, STEP_WORDS = 1 << 15, 64
_EXACT = pa.decimal128(38, 0)


def integers(column: pa.Array, width: int) -> np.ndarray:
    """floor(1024 * entry) + 100000 as one row per vector of ``width`` entries;
    the entries that a shorter vector lacks count as 0."""
    lengths = column.value_lengths().to_numpy()
    entries = np.zeros((len(column), width))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    entries[np.repeat(np.arange(len(column)), lengths), spans.ragged(np.zeros(len(column), dtype=np.int64), lengths)] = flat
    return np.clip(np.floor(SCALE * entries) + OFFSET, -LARGEST, LARGEST).astype(np.int64)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns of whole numbers >= 0, as Python
    numbers: popcounts of two bit planes' AND, weighted by the planes' places."""
    count, width = rows.shape
    bits = max(1, int(rows.max()).bit_length())
    planes = np.stack([np.packbits((rows.T >> b & 1).astype(np.uint8), axis=1) for b in range(bits)], axis=1)
    planes = np.pad(planes, ((0, 0), (0, 0), (0, -planes.shape[2] % 8))).view(np.uint64)
    both = np.zeros((width, bits, width, bits), dtype=np.int64)
    for at in range(0, planes.shape[2], STEP_WORDS):
        words = np.ascontiguousarray(planes[:, :, at : at + STEP_WORDS])
        for i in range(width):
            for a in range(bits):
                both[i, a, i:] += np.bitwise_count(words[i, a] & words[i:]).sum(axis=2, dtype=np.int64)
    place = np.array([1 << b for b in range(bits)], dtype=object)
    half = np.tensordot(np.tensordot(both.astype(object), place, axes=(3, 0)), place, axes=(1, 0))
    upper = np.triu(half)
    return upper + np.triu(half, 1).T


def scatter(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For a task's vectors, the exact sum of products of every two dimensions.
    Dimension 0 is 1 in every vector, so its products are the sums and the count."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = integers(batch.column(0).slice(at, BLOCK_ROWS), width)
                low = rows.min(axis=0)
                rows -= low
                low, sums, count = low.astype(object), rows.sum(axis=0).astype(object), len(rows)
                total[0, 0] += count
                total[0, 1:] += sums + count * low
                total[1:, 1:] += cross_products(rows) + np.outer(low, sums) + np.outer(sums, low) + count * np.outer(low, low)
        i, j = np.triu_indices(width + 1)
        if total[0, 0]:
            yield pa.record_batch({"i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)), "total": pa.array(total[i, j].tolist(), type=_EXACT)})

    return work


@dataclass
class Whitening:
    """What is needed to whiten a vector: the number of vectors and their sums per
    dimension, and per component its direction, variance and share of all variance."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """True for a vector that holds finite numbers only."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return vector.isNotNull() & F.forall(vector, number)


def fit(vectors: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all usable vectors; None if there are none. The driver receives one
    number for every two dimensions, however many vectors there are."""
    column = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).alias("v"))
    width = column.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return None
    sums = column.mapInArrow(scatter(width), "i int, j int, total decimal(38, 0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    moments = np.zeros((width + 1, width + 1), dtype=object)
    for i, j, total in sums.collect():
        moments[i, j] = moments[j, i] = int(total)
    count, first = moments[0, 0], moments[0, 1:]
    centred = count * moments[1:, 1:] - np.outer(first, first)
    covariance = (centred / (count * count)).astype(np.float64)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = int(np.trace(centred)) / (count * count)
    values = np.where(values > width * np.finfo(float).eps * trace, values, 0.0)
    return Whitening(count, first.tolist(), directions, values, values / trace if trace else values)


def whitener(model: Whitening) -> Callable[[Column | str], Column]:
    """A column function: a usable vector to ``whitened`` (one number per component,
    null where the component has no variance), and ``square`` and ``cross``, from which
    ``deviation`` is computed."""
    width = len(model.sums)
    middle = [s // model.count for s in model.sums]
    rest = [s - model.count * m for s, m in zip(model.sums, middle, strict=True)]
    mean = np.array([r / model.count for r in rest])
    has = model.variances > 0
    scaled = model.directions / np.sqrt(np.where(has, model.variances, 1.0))

    def exact(values: np.ndarray) -> pa.Array:
        return pa.array(values.tolist(), type=_EXACT) if values.dtype == object else pa.array(values).cast(_EXACT)

    @F.arrow_udf(T.StructType([T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("square", T.DecimalType(38, 0)), T.StructField("cross", T.DecimalType(38, 0))]))
    def whiten(vector: pa.Array) -> pa.Array:
        rows = integers(vector, width) - np.array(middle, dtype=np.int64)
        parts = (rows - mean) @ scaled
        large = len(rows) and int(np.abs(rows).max()) * max(int(np.abs(rows).max()), model.count) * width >= 1 << 62
        numbers = rows.astype(object) if large else rows
        edges = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts.shape[1])
        flat = pa.array(parts.ravel(), mask=np.tile(~has, len(rows)))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(edges, flat), exact((numbers * numbers).sum(axis=1)), exact(numbers @ np.array(rest, dtype=numbers.dtype))],
            names=["whitened", "square", "cross"],
        )

    return whiten


def deviation(model: Whitening, square: Column, cross: Column) -> Column:
    """Sum over dimensions of (count * x - sum)^2, exact."""
    whole = lambda n: F.lit(str(n)).cast("decimal(38, 0)")
    constant = sum((s % model.count) ** 2 for s in model.sums)
    return whole(model.count) * (whole(model.count) * square - 2 * cross) + whole(constant)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The table with its vectors replaced by ``whitened``, one number for each of
    the ``components`` directions of largest variance, uncorrelated and of variance
    1 over the table; ``n``, the number of vectors; ``deviation``, the squared
    distance from the mean in exact units of 1/n; ``explained``, each component's
    share of all variance; and ``identity_error``, the largest difference between the
    covariance of what is returned and the identity. Columns of these names are replaced.

    Vectors that are null or hold a null or non-finite number are left out. Vectors
    shorter than the longest count as filled up with 0. Components without variance are
    null. Repeated rows count each; a table without usable vectors gives no rows.
    """
    made = ("whitened", "n", "deviation", "explained", "identity_error")
    others = [c for c in vectors.columns if c != vector_col and c.lower() not in made]
    model = fit(vectors, vector_col, components)
    if model is None:
        empty = vectors.where(F.lit(False)).select(*others)
        kinds = ("array<double>", "bigint", "decimal(38, 0)", "array<double>", "double")
        return empty.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in zip(made, kinds, strict=True)))
    own = spans.free_name("own", others)
    usable_rows = vectors.where(usable(F.col(vector_col)))
    parts = usable_rows.select(*others, whitener(model)(vector_col).alias(own))
    found = int((model.variances > 0).sum())
    error = None
    if found:
        part = lambda k: F.col(own)["whitened"][k]
        expected = [F.abs(F.covar_pop(part(i), part(j)) - F.lit(float(i == j))) for i in range(found) for j in range(i, found)]
        error = parts.select(own).agg(F.greatest(*expected, F.lit(0.0))).first()[0]
    return parts.select(
        *others,
        F.col(own)["whitened"].alias("whitened"),
        F.lit(model.count).cast("bigint").alias("n"),
        deviation(model, F.col(own)["square"], F.col(own)["cross"]).alias("deviation"),
        F.array(*map(F.lit, model.explained.tolist())).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
