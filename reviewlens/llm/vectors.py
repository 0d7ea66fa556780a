"""Searching vectors in groups: what the exact and the approximate search share.

Both searches deal all vectors out to groups and send every query to the groups that
may hold its nearest vectors.  A group that would be too large for one task is split,
and its queries go to every part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.runs import runs

# Vectors that one task compares at once.
ROWS_PER_PART = 20_000
# Pairs that are scored exactly at once.
PAIRS_AT_ONCE = 100_000


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def first_of_equal(vectors: DataFrame, k: int) -> DataFrame:
    """The rows of ``vectors (vec_id, vector)`` that can be among the ``k`` best of a query.

    Of equal vectors these are the ones with the ``k + 1`` smallest ids: ties go to the smaller id, and a query
    passes over no id but its own.  Repeated rows are kept once.
    """
    # Two hashes with different seeds tell vectors apart.
    hashed = vectors.select("vec_id", "vector", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))
    place = F.dense_rank().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    again = F.row_number().over(Window.partitionBy("a", "b", "vec_id").orderBy("vec_id"))
    first = hashed.withColumn("place", place).filter(F.col("place") <= k + 1)
    return first.withColumn("again", again).filter("again = 1").select("vec_id", "vector")


def search(vectors: DataFrame, queries: DataFrame, k: int,
           best: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` best of every part of every group that a query was sent to.

    ``vectors`` and ``queries`` are ``(group, vec_id, vector)``.  ``best(queries, vectors)`` gives a value
    of every query with every vector, higher for better ones, and a function of (query, vector) row numbers
    to the exact scores.  A query never finds its own id.
    """
    schema = "query_id bigint, vec_id bigint, score double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, "part"):
            asked = part["asks"].to_numpy()
            asking, found = part.filter(pa.array(asked)), part.filter(pa.array(~asked))
            if not len(asking) or not len(found):
                continue
            ids, all_vectors = found["vec_id"].to_numpy(), matrix(found["vector"])
            for start in range(0, len(asking), 256):
                some = asking.slice(start, 256)
                query_ids = some["vec_id"].to_numpy()
                value, exact = best(matrix(some["vector"]), all_vectors)
                value[query_ids[:, None] == ids] = -np.inf
                # All that tie with the k-th best, up to rounding, are scored exactly.
                least = np.partition(value, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                row, column = np.nonzero((value >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (value > -np.inf))
                score = np.concatenate([np.zeros(0), *(exact(row[i : i + PAIRS_AT_ONCE], column[i : i + PAIRS_AT_ONCE])
                                                       for i in range(0, len(row), PAIRS_AT_ONCE))])
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.record_batch([pa.array(query_ids[row[rank < k]]), pa.array(ids[column[rank < k]]),
                                       pa.array(score[rank < k])], ["query_id", "vec_id", "score"])

    # There are few groups, and each is split by its own size.
    sizes = F.broadcast(vectors.groupBy("group").agg(F.ceil(F.count("*") / ROWS_PER_PART).alias("split")))
    part = F.xxhash64("group", F.pmod(F.xxhash64("vec_id"), "split"))
    asked = queries.join(sizes, "group").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("split") - 1)).alias("n"))
    rows = vectors.join(sizes, "group").select(part.alias("part"), F.lit(False).alias("asks"), "vec_id", "vector").unionByName(
        asked.select(F.xxhash64("group", "n").alias("part"), F.lit(True).alias("asks"), "vec_id", "vector"))
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(compare, schema)


def top(found: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each query, ties to the smaller id."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
