"""Spark queries agree with independent single-machine SQL over the same tables."""

import pytest

from reviewlens.plans import queries as Q
from reviewlens.plans import queries_sql as S
from tests.compare import duckdb_rows, same_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    ("agent_prs", S.AGENT_PRS_SQL),
    ("flag_refactoring_comments", S.FLAG_REFACTORING_COMMENTS_SQL),
    ("keyword_prevalence", S.KEYWORD_PREVALENCE_SQL),
    ("refactoring_prevalence_study", S.REFACTORING_PREVALENCE_SQL),
    ("agent_pr_comments", S.AGENT_PR_COMMENTS_SQL),
    ("bot_share_by_agent", S.BOT_SHARE_BY_AGENT_SQL),
    ("prevalence_by_language", S.PREVALENCE_BY_LANGUAGE_SQL),
    ("java_python_agent_prs", S.JAVA_PYTHON_AGENT_PRS_SQL),
    ("prs_with_suggestions", S.PRS_WITH_SUGGESTIONS_SQL),
    ("timed_suggestions", S.TIMED_SUGGESTIONS_SQL),
    ("filled_event_times", S.FILLED_EVENT_TIMES_SQL),
    ("timestamp_coverage", S.TIMESTAMP_COVERAGE_SQL),
    ("followup_stats", S.FOLLOWUP_STATS_SQL),
    ("quarantined_detector_files", S.QUARANTINED_DETECTOR_FILES_SQL),
    ("top_languages", S.TOP_LANGUAGES_SQL),
    ("prs_per_agent", S.PRS_PER_AGENT_SQL),
    ("keyword_validation_study", S.KEYWORD_VALIDATION_SQL),
    ("merge_rate_by_suggestion", S.MERGE_RATE_BY_SUGGESTION_SQL),
    ("java_python_repositories", S.JAVA_PYTHON_REPOSITORIES_SQL),
    ("distinct_agents", S.DISTINCT_AGENTS_SQL),
    ("comments_with_pull_requests", S.COMMENTS_WITH_PULL_REQUESTS_SQL),
    ("comments_with_reviews", S.COMMENTS_WITH_REVIEWS_SQL),
    ("author_type_distribution", S.AUTHOR_TYPE_DISTRIBUTION_SQL),
    ("bot_comment_counts", S.BOT_COMMENT_COUNTS_SQL),
    ("prevalence_by_agent_and_author", S.PREVALENCE_BY_AGENT_AND_AUTHOR_SQL),
    ("suggestions_with_language", S.SUGGESTIONS_WITH_LANGUAGE_SQL),
    ("annotated_comments", S.ANNOTATED_COMMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    s_cols, s_rows = spark_rows(getattr(Q, name)(spark, base))
    d_cols, d_rows = duckdb_rows(base, sql)
    assert s_cols == d_cols
    ok, why = same_rows(s_rows, d_rows)
    assert ok, why
