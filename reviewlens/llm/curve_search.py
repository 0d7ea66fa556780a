"""Nearest vectors, approximately, along several space-filling curves.

Every curve projects the vectors on other directions, shifts them and orders them
along a Hilbert curve, which keeps near points near.  The order is cut into ranges of
equal size, and a query is compared with its own range and the ones beside it.  What
one curve tears apart, another keeps together; the finds of all curves are merged and
ranked by their exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.vectors import first_of_equal, matrix, search, top, usable
from reviewlens.plans.workspace import materialize
from reviewlens.sources.tables import read_table

CURVES = 10
RANGES = 16
# A range holds at least so many times the vectors that a query asks for.
RANGE_OF_NEAREST = 20
# Directions that a curve runs through, and bits of a coordinate on it.
DIMENSIONS, BITS = 8, 3
# Directions, scales and ranges are fitted on about so many vectors.
SAMPLE = 8000
NEAREST = 10


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of points with whole coordinates below ``2 ** bits``.

    Coordinates are turned into the transposed index by undoing the curve's rotations from the
    highest bit down and Gray-coding the result; its bits are then interleaved.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[i] ^= swap
            x[0] ^= np.where(high, low, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = (place << 1) | ((row >> bit) & 1)
    return place


@dataclass
class Curve:
    directions: np.ndarray
    cuts: np.ndarray  # between the cells, per direction
    ends: np.ndarray  # the curve places between the ranges

    def place(self, vectors: np.ndarray) -> np.ndarray:
        along = vectors @ self.directions
        cells = np.stack([np.searchsorted(c, a) for c, a in zip(self.cuts, along.T, strict=True)], axis=1)
        return hilbert(cells, BITS)


def fit_curves(sample: np.ndarray, curves: int, ranges: int, seed: int = 4) -> list[Curve]:
    """Random directions, cells of equal share with a random shift, and ranges of equal share."""
    random, fitted = np.random.default_rng(seed), []
    for _ in range(curves):
        dimensions = min(DIMENSIONS, sample.shape[1])
        directions = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0][:, :dimensions]
        shares = (np.arange(1, 1 << BITS) - random.random((dimensions, 1)) / 2) / ((1 << BITS) - 0.5)
        cuts = np.stack([np.quantile(a, s) for a, s in zip((sample @ directions).T, shares, strict=True)])
        curve = Curve(directions, cuts, np.zeros(0))
        curve.ends = np.quantile(curve.place(sample), np.arange(1, ranges) / ranges)
        fitted.append(curve)
    return fitted


def nearness(queries: np.ndarray, vectors: np.ndarray):
    """Negative distances: fast ones to choose by, exact ones for the chosen."""
    square = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * queries @ vectors.T
    return -square, lambda row, column: -np.sqrt(((queries[row] - vectors[column]) ** 2).sum(axis=1))


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = NEAREST, curves: int = CURVES, ranges: int = RANGES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row that ``asks``, the ``k`` nearest others found.

    ``vectors`` is ``(vec_id, vector)`` with vectors of one length; ``score`` is the Euclidean distance.  Ties go to
    the smaller id.  Vectors that are null or zero or hold null or infinite components take no part.  With more
    ``curves`` or fewer ``ranges`` more of the true neighbours are found, for more comparisons.
    """
    spark = vectors.sparkSession
    some = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = vectors.filter(F.col("vec_id").isNotNull() & some).select("vec_id", "vector", asks.alias("asks"))
    candidates = materialize(first_of_equal(rows, k), "curve-search")
    count = candidates.count()
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = candidates.select("vector").sample(min(1.0, SAMPLE / count), seed=6).collect() or [candidates.select("vector").first()]
    ranges = max(1, min(ranges, count // (RANGE_OF_NEAREST * k)))
    fitted = fit_curves(np.array([r[0] for r in sample], float), curves, ranges)

    @F.arrow_udf("array<bigint>")
    def ranges_of(batch: pa.Array) -> pa.Array:
        x = matrix(batch) if len(batch) else np.zeros((0, len(sample[0][0])))
        found = np.stack([np.searchsorted(c.ends, c.place(x)) + i * (ranges + 2) + 1 for i, c in enumerate(fitted)], axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(fitted), pa.int32()), pa.array(found.ravel(), pa.int64()))

    index = materialize(candidates.select("*", ranges_of("vector").alias("groups")), "curve-search")
    dealt = index.select("vec_id", "vector", F.explode("groups").alias("group"))
    beside = F.flatten(F.transform("groups", lambda g: F.array(g - 1, g, g + 1)))
    asked = rows.filter("asks").select("vec_id", "vector", ranges_of("vector").alias("groups"))
    found = search(dealt, asked.select("vec_id", "vector", F.explode(beside).alias("group")), k, nearness)
    return top(found, k).withColumn("score", -F.col("score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth embedding, its ten nearest others."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
