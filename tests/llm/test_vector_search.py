"""Exact and approximate search against brute force, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import curve_search, exact_search
from reviewlens.llm import vectors as groups
from reviewlens.llm.curve_search import hilbert, nearest_vectors
from reviewlens.llm.exact_search import highest_products

SCHEMA = "vec_id long, vector array<double>, rank int, score string"
ODD = [(10_000, None), (10_050, [1.0, None] * 4), (10_100, [float("nan")] * 8), (10_150, [float("inf")] * 8), (None, [1.0] * 8), (10_200, [])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(4)


def best(rows, asks, k, value):
    want = []
    for q in (i for i, _ in rows if asks(i)):
        scored = sorted((-value(dict(rows)[q], v), i) for i, v in rows if i != q)[:k]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(want)


@pytest.mark.parametrize("rows_per_part", [20_000, 10])
def test_exact_search(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(groups, "ROWS_PER_PART", rows_per_part)
    random = np.random.default_rng(5)
    rows = [(i, random.integers(-9, 10, 8).astype(float).tolist()) for i in range(700)]
    rows += [(i, rows[0][1]) for i in range(700, 900)]  # one common vector
    rows += [(900, [0.0] * 8)]
    found = highest_products(table(spark, rows + ODD), F.col("vec_id") % 50 == 0, 5).collect()
    assert sorted(map(tuple, found)) == best(rows, lambda i: i % 50 == 0, 5, np.dot)


def test_few_or_no_vectors(spark):
    for search in (highest_products, nearest_vectors):
        few = table(spark, [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (50, [2.0, 2.0])] + [r for r in ODD if r[1] is None])
        assert {(r.query_id, r.vec_id) for r in search(few, F.col("vec_id") % 50 == 0).collect()} == {(0, 1), (0, 50), (50, 0), (50, 1)}
        assert search(few.limit(0), F.lit(True)).count() == 0


def test_approximate_search(spark):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(0, 1, 8).tolist()) for i in range(1, 2000)] + [(2000, random.normal(0, 1, 8).tolist())]
    found = nearest_vectors(table(spark, rows + ODD + [(3000, [0.0] * 8)]), F.col("vec_id") % 100 == 0).collect()
    want = best(rows, lambda i: i % 100 == 0, 10, lambda a, b: -float(np.linalg.norm(np.subtract(a, b))))
    distance = {(q, i): -s for q, _, i, s in want}
    hits = [r for r in found if (r.query_id, r.vec_id) in distance]
    assert len(found) == 200 and len(hits) >= 0.9 * len(want)
    assert all(r.score == pytest.approx(distance[r.query_id, r.vec_id], abs=1e-12) for r in hits)


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = hilbert(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("module, search", [(curve_search, nearest_vectors), (exact_search, highest_products)])
def test_copies_of_a_vector_are_not_all_scored(spark, monkeypatch, module, search):
    name = "nearness" if module is curve_search else "products"
    usual = getattr(module, name)

    def watched(queries, vectors):
        value, exact = usual(queries, vectors)

        def few(row, column):
            assert len(row) <= 40 * len(queries)
            return exact(row, column)

        return value, few

    monkeypatch.setattr(module, name, watched)
    random = np.random.default_rng(8)
    rows = [(i, [9.0] * 8 if i % 3 == 0 else random.integers(-9, 9, 8).astype(float).tolist()) for i in range(1, 1500)]
    found = search(table(spark, rows + rows[:30]), F.col("vec_id") % 150 == 0, 5).collect()
    of_copies = {(r.query_id, r.rank): r.vec_id for r in found}
    assert of_copies == {(q, rank): 3 * rank for q in range(150, 1500, 150) for rank in range(1, 6)}


def test_a_large_group_is_split_by_its_own_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_PART", 100)

    def best(queries, vectors):
        assert len(vectors) < 200
        return exact_search.products(queries, vectors)

    rows = spark.range(1000).select(F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("group"), F.col("id").alias("vec_id"),
                                    F.array(F.col("id").cast("double")).alias("vector"))
    found = groups.top(groups.search(rows, rows.filter("vec_id = 7"), 3, best), 3).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [899, 898, 897]
