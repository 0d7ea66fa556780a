"""The vectors with the highest inner products, found exactly through pivots.

One more component makes all vectors equally long, and the highest inner product
becomes the smallest distance.  Every vector is kept under its nearest pivot and its
distance from it, so the vectors of a pivot form annuli.  A query first searches the
annulus it lies in.  The distance of its k-th best then bounds, by the triangle
inequality, which other annuli can hold anything better; only those are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.vectors import first_of_equal, matrix, search, top, usable
from reviewlens.plans.workspace import materialize
from reviewlens.sources.tables import read_table

PIVOTS = 16
ANNULI = 4
# Pivots and the widths of annuli are chosen on about so many vectors.
SAMPLE = 4000
NEAREST = 5
# Components are compared as whole multiples of 1 / SCALE, so inner products are exact.
SCALE = 256


def products(queries: np.ndarray, vectors: np.ndarray):
    values = queries @ vectors.T
    return values.copy(), lambda row, column: values[row, column]


def highest_products(vectors: DataFrame, asks: Column, k: int = NEAREST, pivots: int = PIVOTS, annuli: int = ANNULI) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row that ``asks``, the ``k`` others with the highest inner product.

    ``vectors`` is ``(vec_id, vector)`` with whole numbers as components and one length.  Ties go to the smaller
    id; fewer than ``k`` candidates are all returned.  Vectors that are null or hold null or infinite components
    take no part.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(
        "vec_id", "vector", asks.alias("asks"), F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x).alias("square")), "exact-search")
    count, longest = rows.agg(F.count("*"), F.max("square")).first()
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def extended(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1)))[:, None]])

    def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (x**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * x @ centres.T))

    sample = np.unique(extended(np.array([r[0] for r in rows.select("vector").sample(min(1.0, SAMPLE / count), seed=2).collect()]
                                         or [rows.select("vector").first()[0]], float)), axis=0)
    centres = sample[np.random.default_rng(2).permutation(len(sample))[:pivots]]
    apart = distances(sample, centres)
    cuts = np.array([np.quantile(d, np.arange(1, annuli) / annuli) for d in
                     (apart[apart.argmin(axis=1) == p, p] if (apart.argmin(axis=1) == p).any() else np.zeros(1) for p in range(len(centres)))])

    @F.arrow_udf("struct<group:bigint,distance:double>")
    def place(batch: pa.Array) -> pa.Array:
        away = distances(extended(matrix(batch)), centres) if len(batch) else np.zeros((0, 1))
        pivot = away.argmin(axis=1)
        distance = away[np.arange(len(away)), pivot]
        group = pivot * annuli + (distance[:, None] > cuts[pivot]).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(group, pa.int64()), pa.array(distance)], ["group", "distance"])

    index = materialize(first_of_equal(rows, k).select("vec_id", "vector", place("vector").alias("at"))
                        .select("vec_id", "vector", "at.*"), "exact-search")
    asked = materialize(rows.filter("asks").select("vec_id", "vector", "square", place("vector").alias("at"))
                        .select("vec_id", "vector", "square", "at.group"), "exact-search")
    home = materialize(search(index, asked.select("group", "vec_id", "vector"), k, products), "exact-search")
    # The bounds of at most pivots x annuli rings.
    rings = index.groupBy("group").agg(F.min("distance"), F.max("distance")).collect()
    group, inner, outer = (np.array(x) for x in zip(*rings, strict=True))

    @F.arrow_udf("array<bigint>")
    def within_reach(batch: pa.Array, square: pa.Array, own: pa.Array, bound: pa.Array) -> pa.Array:
        x = matrix(batch) if len(batch) else np.zeros((0, centres.shape[1] - 1))
        away = distances(np.hstack([x, np.zeros((len(x), 1))]), centres)[:, group // annuli]
        reach = np.sqrt(np.maximum(0, longest + square.to_numpy() - 2 * bound.to_numpy(zero_copy_only=False)))
        least = np.maximum(away - outer, inner - away)
        near = (least <= reach[:, None] * (1 + 1e-9) + 1e-4) & (group != own.to_numpy()[:, None])
        return pa.array([group[n].tolist() for n in near], pa.list_(pa.int64()))

    bound = top(home, k).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    further = (asked.join(bound, "vec_id", "left")
               .select("vec_id", "vector", F.explode(within_reach(
                   "vector", "square", "group", F.coalesce("bound", F.lit(float("-inf"))))).alias("group")))
    return top(home.unionByName(search(index, further, k, products)), k)


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product in fixed point."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")).alias("vector"),
        F.col("embedding").alias("original")).filter(usable(F.col("original"))).drop("original")
    found = highest_products(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumn("score", F.col("score").cast("long"))
