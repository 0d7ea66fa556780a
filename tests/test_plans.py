"""Physical plans stay inside the JVM and never pair every row with every row."""

import inspect

import pytest

from reviewlens.plans import histories
from reviewlens.plans import queries as Q
from tests.conftest import data_dir

NAMES = sorted(n for n, f in inspect.getmembers(Q, inspect.isfunction)
               if f.__module__ == Q.__name__ and not n.startswith("_"))
# The learned classifier runs Spark ML stages, whose plans are not single queries.
SKIP = {"learned_suggestion_classifier"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SKIP])
def test_plan_is_native_and_pairless(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("query", [histories.prevalence_breaks, histories.commented_line_history])
def test_histories_take_one_python_step(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("FlatMapGroupsInPandas") == 1
    assert not any(node in plan for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"))


def test_filters_reach_the_scan(spark):
    df = Q.agent_prs(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(agent" in plan


def test_scan_reads_only_needed_columns(spark):
    df = Q.keyword_prevalence(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,body:string,updated_at:string>" in plan
