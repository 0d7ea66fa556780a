"""Threads, link checks, label ablation and outcome tests against plainer statements of them."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.independence import independence_tests
from reviewlens.operators.links import link_audit
from reviewlens.operators.threads import review_threads, thread_links
from reviewlens.plans import queries as Q
from reviewlens.plans.study import Study
from tests.conftest import data_dir


def test_threads_follow_links_in_both_directions(spark):
    # Made-up comments: a long chain, a circle, a reply to itself and two replies to a missing comment.
    rows = [(i, i - 1 if i > 1 else None, f"u{i % 3}", "please refactor this") for i in range(1, 41)]
    rows += [(50, 51, "a", "ok"), (51, 50, "b", "refactor"), (60, 60, "a", "refactor"), (70, 5000, "a", None), (71, 5000, "A", "ok")]
    df = thread_links(spark.createDataFrame(rows, "id long, in_reply_to_id long, user string, body string"))
    assert {tuple(r) for r in review_threads(df.repartition(5)).collect()} == {
        (1, 40, 3, 40, 39), (50, 2, 2, 1, 1), (60, 1, 1, 1, 0), (70, 2, 2, 0, 0)}
    assert review_threads(df.limit(0)).count() == 0


def test_link_audit_counts_rows(spark):
    refs = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k long")
    targets = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "id long")
    found = link_audit({"a": (F.col("k"), refs, F.col("id"), targets),
                        "b": (F.col("k"), refs.limit(0), F.col("id"), targets.limit(0))})
    assert {tuple(r) for r in found.collect()} == {("a", 5, 1, 1, 1), ("b", 0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ablation_takes_away_what_only_one_label_finds(spark, folder):
    base = data_dir(folder)
    labels = {r.comment_id: r.labels for r in Q.matched_keywords(spark, base).collect()}
    rows = [(set(labels[r.comment_id]), r.actual) for r in Q.annotated_comments(spark, base).collect()]
    found = Q.lexicon_ablation_study(spark, base).collect()
    assert len(found) == len({r.label for r in found}) == 43
    for r in found:
        tp = sum(bool(have - {r.label}) and true for have, true in rows)
        fp = sum(bool(have - {r.label}) and not true for have, true in rows)
        true = sum(t for _, t in rows)
        assert r.matched == sum(r.label in have for have, _ in rows)
        assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0)
        assert r.recall == pytest.approx(tp / true if true else 0)
        assert r.f1 == pytest.approx(2 * tp / (tp + fp + true) if tp else 0)


def test_review_rounds_equal_counting_pairs(spark):
    base = data_dir("sf0.01")
    first = {r.comment_id: r.first for r in Study(spark, base).later_pairs.where("commit_id IS NOT NULL")
             .groupBy("comment_id").agg(F.min("commit_time").alias("first")).collect()}
    reviews = defaultdict(list)
    for r in spark.read.parquet(f"{base}/pr_reviews.parquet").select(
            "pr_id", F.try_to_timestamp("submitted_at", F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")).alias("at")).collect():
        if r.at:
            reviews[r.pr_id].append(r.at)
    rows = Q.review_rounds_before_followup(spark, base).collect()
    assert len(rows) == Q.timed_suggestions(spark, base).count()
    for r in rows:
        end = first.get(r.comment_id)
        assert r.first_followup_at == end
        assert r.review_rounds == (None if end is None else sum(r.submitted_at < t < end for t in reviews[r.pr_id]))
    assert any(r.review_rounds for r in rows)


def test_independence_statistic(spark):
    pairs = [("x", "p")] * 12 + [("x", "q")] * 5 + [("y", "q")] * 9 + [("z", "p")] * 4
    df = spark.createDataFrame([(a, b, "same") for a, b in pairs], "f string, o string, g string")
    tested = {r.factor: r for r in independence_tests(df, ("o", ["p", "q", "r"]), {"f": ["x", "y", "z"], "g": ["same"]}).collect()}
    cells, rows, cols, n = Counter(pairs), Counter(a for a, _ in pairs), Counter(b for _, b in pairs), len(pairs)
    chi = sum((cells[a, b] - rows[a] * cols[b] / n) ** 2 / (rows[a] * cols[b] / n) for a in rows for b in cols)
    f = tested["f"]
    assert (f.n, f.degrees_of_freedom) == (30, 2) and f.chi_square == pytest.approx(chi)
    assert f.p_value == pytest.approx(math.exp(-chi / 2), abs=1e-6)  # two degrees of freedom
    assert f.cramers_v == pytest.approx(math.sqrt(chi / n))
    assert tuple(tested["g"]) == ("g", 30, 0.0, 0, None, None)
    assert tuple(independence_tests(df.limit(0), ("o", ["p"]), {"f": ["x"]}).first()) == ("f", 0, 0.0, 0, None, None)
