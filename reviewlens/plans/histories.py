"""Named queries about the order of things: weeks, timeline events and successive patches.

Each follows a sequence step by step, which no built-in function does, in one Python
step on the executors.  All joins, counts and sorts around it are Spark's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.functions.numeric import percent
from reviewlens.functions.temporal import parse_instant
from reviewlens.operators import prs as pr
from reviewlens.operators.breaks import monday, share_segments
from reviewlens.operators.patches import line_history
from reviewlens.operators.patterns import frequent_sequences
from reviewlens.plans.study import Study


def prevalence_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of weeks in which the share of refactoring suggestions on an agent's PRs stayed the same."""
    c = Study(spark, base_dir).agent_pr_comments.select(
        "agent", monday(parse_instant("submitted_at")).alias("week"), text.is_refactoring("body").alias("flagged"))
    weekly = c.where("week IS NOT NULL").groupBy("agent", "week").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("flagged").alias("flagged"))
    return share_segments(weekly, "agent").withColumn("pct_flagged", percent(F.col("flagged"), F.col("comments")))


def event_sequences_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event patterns that recur in the PR timelines of each agent."""
    s = Study(spark, base_dir)
    events = s.t["pr_timeline"].where("pr_id IS NOT NULL").dropDuplicates(["seq"])
    agents = pr.agent_prs(s.t["pull_request"]).select(F.col("id").alias("pr_id"), "agent")
    found = frequent_sequences(events.join(agents, "pr_id").select(
        F.col("agent").alias("group"), F.col("pr_id").alias("sequence"), F.col("seq").alias("place"), "event"))
    return found.select(F.col("group").alias("agent"), "pattern", F.col("n").alias("prs"), (F.col("n") / F.col("total")).alias("share"))


def commented_line_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each commented line stayed, moved, or was changed or deleted by later commits."""
    s = Study(spark, base_dir)
    return line_history(s.line_suggestions, s.commit_events, s.t["pr_commit_details"])
