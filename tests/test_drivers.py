"""What drives suggestions to be applied, and which refactorings were asked for."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators.detections import prompted_refactorings
from reviewlens.operators.odds import factor_odds
from reviewlens.plans import queries

from .conftest import data_dir


def test_each_coefficient_is_what_the_model_leaves_over(spark):
    random = np.random.default_rng(4)
    rows = [(f"a{random.integers(3)}", f"b{random.integers(2)}", bool(random.random() < 0.3)) for _ in range(400)]
    rows += [("rare", "b0", True)] * 3  # always happens: only the penalty keeps its odds finite
    found = factor_odds(spark.createDataFrame(rows, "a string, b string, hit boolean"), ["a", "b"], F.col("hit"), "n", "hits").collect()
    b = {(r.factor, r.value): math.log(r.odds_ratio) for r in found}
    assert set(b) == {("intercept", ""), ("a", "a0"), ("a", "a1"), ("a", "a2"), ("a", "rare"), ("b", "b0"), ("b", "b1")}
    for r in found:
        mine = [x for x in rows if r.factor == "intercept" or x[0 if r.factor == "a" else 1] == r.value]
        assert (r.n, r.hits) == (len(mine), sum(x[2] for x in mine))
        fitted = sum(1 / (1 + math.exp(-b["intercept", ""] - b["a", x[0]] - b["b", x[1]])) for x in mine)
        assert b[r.factor, r.value] == pytest.approx(r.hits - fitted, abs=1e-6)


def test_no_rows_leave_the_odds_alone(spark):
    empty = spark.createDataFrame([], "a string, hit boolean")
    assert [tuple(r) for r in factor_odds(empty, ["a"], F.col("hit"), "n", "hits").collect()] == [("intercept", "", 0, 0, 1.0)]


def test_prompted_refactorings(spark):
    day = [datetime(2025, 1, d) for d in range(1, 10)]
    made = spark.createDataFrame([
        (1, "s5", "Rename", ["f"], ["g"]), (1, "s5", "Rename", ["f"], ["g"]),  # repeated: both count
        (1, "s2", "Rename", ["f"], ["f"]),  # before the suggestion
        (1, "s5", "Move", ["other"], None), (1, "", None, ["f"], ["f"]), (1, None, "Move", ["f"], ["f"]),
        (2, "s5", "Move", ["f"], ["f"]), (3, "s5", "Move", ["f"], ["f"])],
        "pr_id long, sha string, type string, left_files array<string>, right_files array<string>")
    prs = spark.createDataFrame([(1, "Devin"), (2, "Cursor")], "pr_id long, agent string")
    asks = spark.createDataFrame([(1, "g", day[3]), (1, "g", day[8]), (1, "f", day[2]), (1, None, day[0])], "pr_id long, path string, submitted_at timestamp")
    commits = spark.createDataFrame([(1, "s5", day[5]), (1, "s2", day[2]), (2, "s5", day[5]), (1, "", day[7]), (1, None, day[7])],
                                    "pr_id long, sha string, T timestamp")
    found = {(r.agent, r.type): (r.refactorings, r.prompted) for r in prompted_refactorings(made, prs, asks, commits).collect()}
    assert found == {("Devin", "Rename"): (3, 2), ("Devin", "Move"): (2, 0), ("Devin", ""): (1, 0), ("Cursor", "Move"): (1, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prompted_study_agrees_with_followup_lists(spark, folder):
    base = data_dir(folder)
    asked = {(r.pr_id, r.path, sha) for r in queries.timed_suggestions(spark, base).join(
        queries.followup_commit_study(spark, base).select("comment_id", "followup_shas"), "comment_id").collect()
        for sha in r.followup_shas if r.path is not None}
    agents = {r.id: r.agent for r in queries.agent_prs(spark, base).select("id", "agent").collect()}
    want = {}
    for r in queries.pr_refactorings(spark, base).collect():
        if r.pr_id in agents:
            n = want.setdefault((agents[r.pr_id], r.type or ""), [0, 0])
            n[0] += 1
            n[1] += bool(r.sha) and any((r.pr_id, f, r.sha) in asked for f in [*(r.left_files or []), *(r.right_files or [])])
    found = {(r.agent, r.type): [r.refactorings, r.prompted] for r in queries.prompted_refactoring_study(spark, base).collect()}
    assert found == want


def test_drivers_count_every_outcome(spark):
    base = data_dir("sf0.01")
    found = queries.application_drivers(spark, base).collect()
    outcomes = queries.suggestion_outcomes_by_category(spark, base).groupBy("category").agg(F.sum("suggestions").alias("n")).collect()
    assert {r.value: r.suggestions for r in found if r.factor == "category"} == {r.category: r.n for r in outcomes}
    assert all(r.odds_ratio > 0 for r in found)
