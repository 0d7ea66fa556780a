"""Part two agrees with a plain-Python, row-by-row statement of the same rules."""

import pytest

from reviewlens.plans import queries as Q
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir


def check(spark_df, expected):
    ok, why = same_rows(spark_rows(spark_df)[1], expected)
    assert ok, why


STUDY_QUERIES = [
    ("comments_with_reviews", "comments_with_reviews"),
    ("suggestions_with_language", "suggestions_with_language"),
    ("prevalence_by_agent_and_author", "prevalence_by_author"),
    ("category_by_agent", "category_by_agent"),
    ("bot_comment_counts", "bot_counts"),
    ("pr_refactorings", "pr_refactorings"),
    ("refactoring_counts", "refactoring_counts"),
    ("pending_detector_prs", "pending"),
    ("detector_work_items", "work_items"),
    ("stored_result_coverage", "coverage"),
    ("refactoring_types_by_agent", "types_by_agent"),
    ("later_commit_pairs", "pairs"),
    ("followup_refactoring_matches", "matches"),
    ("semantic_match_study", "semantic"),
]


MORE_QUERIES = [
    ("annotated_comments", "annotated"),
    ("confusion_metrics_by_agent", "confusion_by_agent"),
    ("author_type_distribution", "author_types"),
    ("agent_language_suggestions", "agent_language"),
]


def test_approximate_commenters_within_five_percent(spark):
    from pyspark.sql import functions as F
    base = data_dir("sf0.1")
    exact = {r.agent: r.n for r in Q.agent_pr_comments(spark, base).groupBy("agent").agg(
        F.count_distinct("user").alias("n")).collect()}
    got = {r.agent: r.commenters for r in Q.approx_distinct_commenters_by_agent(spark, base).collect()}
    assert set(got) == set(exact)
    for agent, n in exact.items():
        assert abs(got[agent] - n) <= 0.05 * n, agent


def _grid(pairs, rows_first=True):
    """Every (row, column) of the occurring values with its count; rows are the first item."""
    from collections import Counter
    counts = Counter(pairs)
    rows = sorted({r for r, _ in pairs})
    cols = sorted({c for _, c in pairs})
    return [(r, c, counts.get((r, c), 0)) for r in rows for c in cols]
