"""Times to the first follow-up and outcomes by category, against plainer statements of them."""

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import queries as Q
from reviewlens.plans.study import Study
from tests.conftest import data_dir


def test_first_followup_equals_earliest_pair(spark):
    base = data_dir("sf0.01")
    study = Study(spark, base)
    first = {r.comment_id: r.first for r in study.later_pairs.where("commit_id IS NOT NULL")
             .groupBy("comment_id").agg(F.min("commit_time").alias("first")).collect()}
    delays = {}
    for s in study.suggestions.collect():
        found = delays.setdefault(s.agent, [])
        if s.comment_id in first:
            found.append((first[s.comment_id] - s.submitted_at).total_seconds())

    def quantile(values, q):
        values = sorted(values)
        place = q * (len(values) - 1)
        low = int(place)
        return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    rows = {r.agent: r for r in Q.time_to_first_followup(spark, base).collect()}
    assert set(rows) == set(delays)
    for agent, values in delays.items():
        assert rows[agent].with_followup == len(values)
        if values:
            assert rows[agent].median_seconds == pytest.approx(quantile(values, 0.5))
            assert rows[agent].p90_seconds == pytest.approx(quantile(values, 0.9))


def test_outcomes_by_category_add_up(spark):
    base = data_dir("sf0.01")
    rows = Q.suggestion_outcomes_by_category(spark, base).collect()
    shares, outcomes = {}, {}
    for r in rows:
        shares[r.category] = shares.get(r.category, 0) + r.pct
        outcomes[r.outcome] = outcomes.get(r.outcome, 0) + r.suggestions
    assert all(total == pytest.approx(100) for total in shares.values())
    by_agent = {}
    for r in Q.application_rates(spark, base).collect():
        by_agent[r.outcome] = by_agent.get(r.outcome, 0) + r.suggestions
    assert outcomes == by_agent and len(rows) == len(shares) * len(outcomes)
