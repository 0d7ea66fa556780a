"""The study's shared intermediate tables, defined once over a data folder.

Every named query is a small plan on top of these.  They are plain lazy
DataFrames: Spark plans each query as a whole, pushing filters and column
pruning down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import comments as cm
from reviewlens.operators import detections as det
from reviewlens.operators import followups as fu
from reviewlens.operators import prs as pr
from reviewlens.operators import report as rp
from reviewlens.operators import timeline as tl
from reviewlens.sources import detector
from reviewlens.plans.workspace import materialize_all
from reviewlens.sources.tables import Tables


class Study:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.t = Tables(spark, base_dir)
        self._stored: dict[str, DataFrame] = {}

    # Part one: comments, flags and agent PRs.
    @cached_property
    def current_comments(self) -> DataFrame:
        return cm.latest_versions(self.t["pr_review_comments_v2"])

    @cached_property
    def comment_flags(self) -> DataFrame:
        return self.current_comments.select(
            F.col("id").alias("comment_id"), "updated_at", "body",
            text.is_refactoring("body").alias("is_refactoring"))

    @cached_property
    def comments_on_prs(self) -> DataFrame:
        return cm.comments_on_prs(self.current_comments, self.t["pr_reviews"])

    @cached_property
    def agent_pr_comments(self) -> DataFrame:
        return cm.agent_pr_comments(self.current_comments, self.t["pr_reviews"], self.t["pull_request"])

    @cached_property
    def flagged_agent_comments(self) -> DataFrame:
        return cm.flagged(self.agent_pr_comments)

    @cached_property
    def jp_prs(self) -> DataFrame:
        return pr.java_python_agent_prs(self.t["pull_request"], self.t["repository"])

    @cached_property
    def flagged_jp_comments(self) -> DataFrame:
        """Flagged comments on Java/Python agent PRs, with the PR's columns.

        Their PRs are exactly the selected PRs (those with a flagged comment).
        """
        return cm.flagged(self.comments_on_prs).join(self.jp_prs, "pr_id")

    @cached_property
    def selected_prs(self) -> DataFrame:
        cols = self.jp_prs.columns
        return self.flagged_jp_comments.select(*cols).dropDuplicates(["pr_id"])

    # Part two: timeline, suggestions and follow-ups.
    @cached_property
    def filled_events(self) -> DataFrame:
        return tl.fill_event_times(self.t["pr_timeline"])

    @cached_property
    def commit_events(self) -> DataFrame:
        return tl.commit_events(self.filled_events)

    @cached_property
    def suggestions(self) -> DataFrame:
        """Timed suggestions with their PR's agent, language, number, name and merge time."""
        return tl.timed_suggestions(
            self.flagged_jp_comments, keep=("merged_at", "agent", "language", "number", "full_name", "body"))

    @cached_property
    def line_suggestions(self) -> DataFrame:
        """Timed suggestions with the line that their comment's current version names."""
        lines = self.current_comments.select(F.col("id").alias("comment_id"), "line")
        return self.suggestions.select("comment_id", "pr_id", "path", "submitted_at").join(lines, "comment_id")

    def _later(self, listed: bool) -> DataFrame:
        stored = self._followup_inputs("suggestions", "commit-events")  # side by side
        return tl.later_commit_pairs(stored["suggestions"], stored["commit-events"], listed)

    @cached_property
    def later_pairs(self) -> DataFrame:
        return self._later(listed=False)

    def _followup_inputs(self, *names: str) -> dict[str, DataFrame]:
        """The small tables the follow-up checks read several times, written when first used.

        Suggestions, commit events, their per-(PR, SHA) summary and the stored detector
        documents are far smaller than the comment, timeline and result tables
        they come from; writing them (side by side) and reading them back means
        no branch of a plan recomputes those pipelines.
        """
        made = {
            "suggestions": lambda: self.suggestions,
            "commit-events": lambda: self.commit_events,
            "commit-summary": lambda: fu.commit_summary(self.commit_events),
            "stored-documents": lambda: self.stored_documents,
        }
        self._stored.update(materialize_all({n: made[n]() for n in names if n not in self._stored}))
        return self._stored

    @property
    def suggestion_table(self) -> DataFrame:
        return self._followup_inputs("suggestions")["suggestions"]

    @property
    def commit_summary(self) -> DataFrame:
        """Latest commit time per (PR, SHA): the follow-up checks' only timeline input."""
        return self._followup_inputs("commit-summary")["commit-summary"]

    @property
    def stored_document_table(self) -> DataFrame:
        return self._followup_inputs("stored-documents")["stored-documents"]

    @cached_property
    def followup_counts(self) -> DataFrame:
        """Per suggestion: follow-up count and whether a later commit event exists."""
        self._followup_inputs("suggestions", "commit-summary")  # side by side
        return tl.followup_counts(self.suggestion_table, self.commit_summary)

    @cached_property
    def followups(self) -> DataFrame:
        return tl.followup_commits(self._later(listed=True))

    # Detector results.
    @cached_property
    def stored_documents(self) -> DataFrame:
        return detector.stored_documents(self.t["detector_results"])

    @cached_property
    def stored_refactorings(self) -> DataFrame:
        return detector.flatten_refactorings(self.stored_documents)

    @cached_property
    def result_files(self) -> DataFrame:
        return det.pr_result_files(self.t["pull_request"], self.t["repository"])

    def analysed_prs(self, stored: DataFrame) -> DataFrame:
        """Java/Python agent PRs whose per-PR result file is among the ``stored`` documents."""
        files = self.jp_prs.select("pr_id", text.detector_result_file("full_name", "number").alias("file_name"))
        return files.join(stored.select("file_name"), "file_name", "left_semi").select("pr_id")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.outcomes_keeping("agent", "language")

    def outcomes_keeping(self, *keep: str, before: str | None = None) -> DataFrame:
        """Outcomes of suggestions on analysed PRs, carrying suggestion columns ``keep``.

        With ``before``, only detector results written before that time count.
        """
        self._followup_inputs("suggestions", "commit-summary", "stored-documents")  # side by side
        stored = self.stored_document_table
        if before is not None:  # the stored version of a file is its earliest valid one
            stored = stored.where(F.col("written_at") < F.to_timestamp(F.lit(before)))
        s = self.suggestion_table.join(self.analysed_prs(stored), "pr_id", "left_semi")
        return det.suggestion_outcomes(s, self.commit_summary, detector.flatten_refactorings(stored),
                                       self.t["pr_commit_details"], keep=keep)

    # The tagged comment sheet.
    @cached_property
    def enriched_sheet(self) -> DataFrame:
        return rp.enrich_comments(self.t["tagged_comments"])

    @cached_property
    def pr_rollup(self) -> DataFrame:
        return rp.pr_rollup(self.enriched_sheet)

    @cached_property
    def agent_rollup(self) -> DataFrame:
        return rp.agent_rollup(self.pr_rollup)
