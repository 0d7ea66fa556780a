"""Rules, event patterns, shifts and intervals, against direct counts."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest

from reviewlens.operators.breaks import best_split, misfit, monday
from reviewlens.operators.patches import applied_suggestions
from reviewlens.operators.patterns import association_rules, frequent_sequences
from reviewlens.plans import histories
from reviewlens.plans import queries as Q
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def rules_of(baskets):
    baskets = [frozenset(b) for b in baskets if b]
    count, out = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n)), []
    for labels, n in count.items():
        if len(labels) < 2 or n < 2 or n * 100 < len(baskets):
            continue
        for then in labels:
            rest = tuple(x for x in labels if x != then)
            if n / count[rest] >= 0.5:
                out.append((rest, then, n, n / len(baskets), n / count[rest], n / count[rest] / (count[then,] / len(baskets))))
    return out


def test_rule_of_four_baskets(spark):
    rows = spark.createDataFrame([(["a", "b", "a"],), (["b", "a"],), (["a"],), (["c"],), ([],), (None,)], "l array<string>")
    assert sorted(map(tuple, association_rules(rows, "l").collect())) == [
        (["a"], "b", 2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 3)), (["b"], "a", 2, 0.5, 1.0, pytest.approx(4 / 3))]
    assert association_rules(rows.limit(0), "l").count() == 0


def holds(sequence, pattern):
    events = iter(sequence)
    return all(e in events for e in pattern)


def test_event_patterns(spark):
    """Timelines made up for the test; one is far longer than all others."""
    rng = random.Random(1)
    lists = {("A", i): rng.choices("abcd", [6, 3, 2, 1], k=rng.randint(1, 7)) for i in range(60)}
    lists |= {("B", i): rng.choices("ab", k=3) for i in range(60, 75)} | {("A", 99): rng.choices("abcd", k=30_000)}
    rows = [(g, s, place, e) for (g, s), events in lists.items() for place, e in enumerate(events)]
    rng.shuffle(rows)
    found = frequent_sequences(spark.createDataFrame(rows, "group string, sequence long, place long, event string"), least=10, least_percent=20)
    want, level = {}, [()]
    while level:
        level = [p + (e,) for p in level for e in "abcd"]
        level = [p for p in level if sum(holds(s, p) for (g, _), s in lists.items() if g == "A") >= 13]
        want |= {("A", p): sum(holds(s, p) for (g, _), s in lists.items() if g == "A") for p in level}
    level = [()]
    while level:
        level = [p for p in (q + (e,) for q in level for e in "ab") if sum(holds(s, p) for (g, _), s in lists.items() if g == "B") >= 10]
        want |= {("B", p): sum(holds(s, p) for (g, _), s in lists.items() if g == "B") for p in level}
    assert {(r.group, tuple(r.pattern)): r.n for r in found.collect()} == want
    assert max(len(p) for _, p in want) > 2


def test_breaks_are_the_best_of_all_splits():
    rng = random.Random(4)
    for _ in range(40):
        trials = [rng.randint(1, 40) for _ in range(rng.randint(1, 8))]
        hits = [rng.randint(0, n) for n in trials]

        def cost(starts):
            parts = list(zip(starts, [*starts[1:], len(trials)], strict=True))
            return sum(misfit(sum(trials[a:b]), sum(hits[a:b])) for a, b in parts) + 2 * np.log(sum(trials)) * (len(parts) - 1)

        splits = [(0, *more) for n in range(len(trials)) for more in combinations(range(1, len(trials)), n)]
        assert tuple(best_split(trials, hits)) == min(splits, key=lambda s: (round(cost(s), 9), len(s), s))
    assert best_split([100] * 30, [20] * 30) == [0]
    assert best_split([100] * 30, [20] * 11 + [60] * 19) == [0, 11]
    assert best_split([1], [1]) == [0]


def test_prevalence_breaks(spark, base):
    found, by_agent = defaultdict(list), {r.agent: r for r in Q.refactoring_prevalence_study(spark, base).collect()}
    for r in histories.prevalence_breaks(spark, base).orderBy("agent", "segment").collect():
        found[r.agent].append(r)
        assert r.first_week.weekday() == r.last_week.weekday() == 0 and r.pct_flagged == r.flagged / r.comments * 100
    for agent, segments in found.items():
        assert [s.segment for s in segments] == list(range(1, len(segments) + 1))
        assert all(a.last_week < b.first_week for a, b in zip(segments, segments[1:]))
        assert sum(s.comments for s in segments) <= by_agent[agent].comments
    times = [(datetime(2025, 3, 2, 23, 59, tzinfo=timezone.utc),), (datetime(2025, 3, 3, tzinfo=timezone.utc),), (datetime(1969, 12, 30, tzinfo=timezone.utc),)]
    assert [r.m for r in spark.createDataFrame(times, "t timestamp").coalesce(1).select(monday("t").alias("m")).collect()] == [
        date(2025, 2, 24), date(2025, 3, 3), date(1969, 12, 29)]


def test_validation_intervals(spark, base):
    rows = [(r.predicted, r.actual) for r in Q.annotated_comments(spark, base).collect()]
    weights = np.random.default_rng(0).poisson(1, (6000, len(rows)))
    tp, fp, fn = (weights @ np.array([r == case for r in rows], float) for case in ((True, True), (True, False), (False, True)))
    with np.errstate(invalid="ignore", divide="ignore"):
        precision, recall = np.nan_to_num(tp / (tp + fp)), np.nan_to_num(tp / (tp + fn))
        values = {"precision": precision, "recall": recall, "f1": np.nan_to_num(2 * precision * recall / (precision + recall))}
    whole, found = Q.keyword_validation_study(spark, base).first(), Q.validation_intervals(spark, base).collect()
    assert {r.metric for r in found} == set(values)
    for r in found:
        assert r.value == pytest.approx(whole[r.metric]) and 0 <= r.low <= r.high <= 1
        bounds = np.quantile(values[r.metric], [0.01, 0.04, 0.96, 0.99])
        assert bounds[0] <= r.low <= bounds[1] and bounds[2] <= r.high <= bounds[3]
    assert found == Q.validation_intervals(spark, base).collect()


def test_suggested_lines_that_commits_take_over(spark):
    """Comments and patches are made up for the test."""
    at = [datetime(2025, 1, 1) + timedelta(hours=h) for h in range(9)]
    body = "```suggestion\n x = 1\ny = 2\nx = 1\nz\n```\n```suggestion\nq\n```"
    comments = [(1, 5, "f", at[1], body), (2, 5, "f", at[4], body), (3, 5, None, at[1], body), (4, 6, "f", at[1], body), (5, 5, "f", at[1], None)]
    commits = [(5, 1, "early", at[0]), (5, 3, "later", at[3]), (5, 2, "first", at[3]), (5, 4, "last", at[5]), (5, 5, None, at[5])]
    patches = [("early", "f", "+z"), ("first", "f", "@@ -1 +1,2 @@\n+x = 1  \n-q"), ("later", "f", "+ y = 2\n+x = 1"), ("last", "f", "+Z\n+q"), ("last", "g", "+z"), ("later", "h", None)]
    found = applied_suggestions(
        spark.createDataFrame(comments, "comment_id long, pr_id long, path string, submitted_at timestamp, body string"),
        spark.createDataFrame(commits, "pr_id long, seq long, commit_id string, created_at timestamp"),
        spark.createDataFrame(patches, "sha string, filename string, patch string").selectExpr("*", "'modified' AS status"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 4, 3, "first"), (1, 2, 1, 1, "last"), (2, 1, 4, 0, None), (2, 2, 1, 1, "last"),
        (3, 1, 4, 0, None), (3, 2, 1, 0, None), (4, 1, 4, 0, None), (4, 2, 1, 0, None)]
