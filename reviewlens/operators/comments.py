"""Inline review comments: current versions, their reviews, PRs and flags.

Comments are re-fetched over time, so one comment id may appear several times:
as an exact copy, or as an edited version with a later ``updated_at``.  Every
analysis counts a comment once, in its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.functions.temporal import parse_instant
from reviewlens.operators.prs import agent_prs


def latest_versions(comments: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Keep, per comment id, the row whose ``updated_at`` is the latest instant.

    Unparsable times rank below every real time.  The filter on ``row_number``
    lets Spark keep only the top row per id before the shuffle.
    """
    order = Window.partitionBy(key).orderBy(
        parse_instant(version).desc_nulls_last(), F.col(version).desc_nulls_last())
    return (
        comments.withColumn("_version_rank", F.row_number().over(order))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def _comment_columns(current: DataFrame) -> DataFrame:
    return current.select(
        F.col("id").alias("comment_id"),
        "pull_request_review_id", "user", "user_type", "path", "body",
    )


def comments_with_reviews(current: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each current comment with its review's PR, time and body; kept without one."""
    c = _comment_columns(current)
    r = reviews.select(
        F.col("id").alias("review_id"), "pr_id", "submitted_at", F.col("body").alias("review_body"))
    joined = c.join(r, c["pull_request_review_id"] == r["review_id"], "left")
    return joined.select(
        "comment_id", "pull_request_review_id", "review_id", "pr_id", "submitted_at", "review_body",
        "user", "user_type", "path", "body",
    )


def comments_on_prs(current: DataFrame, reviews: DataFrame) -> DataFrame:
    """Current comments that reach a PR through their review (inner join)."""
    c = _comment_columns(current)
    r = reviews.select(F.col("id").alias("review_id"), "pr_id", "submitted_at")
    return c.join(r, c["pull_request_review_id"] == r["review_id"]).drop("pull_request_review_id")


def agent_pr_comments(current: DataFrame, reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Current comments whose review belongs to an agent PR, bots included."""
    p = agent_prs(prs).select(
        F.col("id").alias("pr_id"), "agent", "number", "repo_id", "merged_at", "html_url")
    joined = comments_on_prs(current, reviews).join(p, "pr_id")
    return joined.select(
        "comment_id", "review_id", "pr_id", "submitted_at", "agent", "number", "repo_id",
        "merged_at", "html_url", "user", "user_type", "path", "body",
    )


def comments_with_pull_requests(current: DataFrame, reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Every current comment with its review and PR, whoever opened it; kept without either."""
    r = reviews.select(F.col("id").alias("review_id"), "pr_id", "submitted_at")
    p = prs.select(F.col("id").alias("pr_id"), "agent", "number", "repo_id", "merged_at", "html_url")
    c = _comment_columns(current)
    joined = c.join(r, c["pull_request_review_id"] == r["review_id"], "left").join(p, "pr_id", "left")
    return joined.select(
        "comment_id", "review_id", "pr_id", "submitted_at", "agent", "number", "repo_id",
        "merged_at", "html_url", "user", "user_type", "path", "body",
    )


def flagged(df: DataFrame, body: str = "body") -> DataFrame:
    """Rows whose text holds a lexicon label."""
    return df.where(text.is_refactoring(body))
