"""Pull requests and repositories: agent PRs and the Java/Python selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five coding agents of the study, spelled exactly as in the data.
AGENTS = ("OpenAI_Codex", "Copilot", "Devin", "Cursor", "Claude_Code")
# Repository languages of the second part of the study.
STUDY_LANGUAGES = ("Java", "Python")


def agent_prs(prs: DataFrame, agents: tuple[str, ...] = AGENTS) -> DataFrame:
    """PRs whose agent is exactly one of the studied agents (no case folding)."""
    return prs.where(F.col("agent").isin(*agents))


def study_repositories(repos: DataFrame, languages: tuple[str, ...] = STUDY_LANGUAGES) -> DataFrame:
    """Repositories whose language is exactly one of the study languages."""
    return repos.where(F.col("language").isin(*languages)).select("id", "full_name", "language")


def java_python_agent_prs(prs: DataFrame, repos: DataFrame,
                          languages: tuple[str, ...] = STUDY_LANGUAGES) -> DataFrame:
    """Agent PRs in Java or Python repositories, with repository name and language."""
    r = study_repositories(repos, languages).withColumnRenamed("id", "repo_id")
    p = agent_prs(prs).select(F.col("id").alias("pr_id"), "number", "agent", "merged_at", "html_url", "repo_id")
    return p.join(r, "repo_id").select(
        "pr_id", "number", "agent", "merged_at", "html_url", "repo_id", "full_name", "language")


def prs_with_suggestions(jp_prs: DataFrame, flagged_comment_prs: DataFrame) -> DataFrame:
    """Java/Python agent PRs with at least one flagged comment (semi join)."""
    keys = flagged_comment_prs.select("pr_id")
    return jp_prs.join(keys, "pr_id", "left_semi")


def with_repository_language(df: DataFrame, repos: DataFrame) -> DataFrame:
    """Attach the language of the repository whose id is ``repo_id`` (null if none)."""
    r = repos.select(F.col("id").alias("repo_id"), "language")
    return df.join(r, "repo_id", "left")
