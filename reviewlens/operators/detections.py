"""Refactoring-detector work items, stored results and suggestion outcomes.

The detector is run per PR (or per commit) and writes one JSON document under
a file name derived from the PR.  These operators decide what still has to be
analysed, attribute stored refactorings to PRs and decide, for every
suggestion, whether a later commit applied it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.functions.numeric import percent
from reviewlens.operators import followups as fu
from reviewlens.sources import detector
from reviewlens.operators.summaries import complete_grid

APPLIED_CONFIRMED = "Appliqué (confirmé)"
APPLIED_UNCONFIRMED = "Appliqué (non confirmé)"
NOT_APPLIED = "Non appliqué"
PR_ABANDONED = "PR abandonnée"
OUTCOMES = (PR_ABANDONED, NOT_APPLIED, APPLIED_CONFIRMED, APPLIED_UNCONFIRMED)

# Stem rules of the wording check: a body containing the stem fits a detected
# type starting with the prefix.
SEMANTIC_RULES = (("extract", "Extract"), ("renam", "Rename"), ("inlin", "Inline"))


def pr_result_files(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """The result file name of every PR whose repository is known."""
    r = repos.select(F.col("id").alias("repo_id"), "full_name")
    p = prs.select(F.col("id").alias("pr_id"), "number", "repo_id", "agent")
    return p.join(r, "repo_id").select(
        "pr_id", "number", "agent", "full_name",
        text.detector_result_file("full_name", "number").alias("result_file"))


def work_items(selected: DataFrame, timeline: DataFrame) -> DataFrame:
    """One PR item per selected PR and one commit item per distinct commit SHA."""
    pr_items = selected.select(
        F.lit("pr").alias("item_kind"), "pr_id", F.lit(None).cast("string").alias("sha"),
        text.clone_url("full_name").alias("clone_url"),
        text.detector_result_file("full_name", "number").alias("result_file"))
    shas = (
        timeline.where((F.col("event") == F.lit("committed")) & F.col("commit_id").isNotNull())
        .select("pr_id", F.col("commit_id").alias("sha")).distinct()
    )
    commit_items = shas.join(selected.select("pr_id", "full_name"), "pr_id").select(
        F.lit("commit").alias("item_kind"), "pr_id", "sha",
        text.clone_url("full_name").alias("clone_url"),
        text.commit_result_file("sha").alias("result_file"))
    return pr_items.unionByName(commit_items)


def pending_prs(selected: DataFrame, stored: DataFrame) -> DataFrame:
    """Selected PRs whose result file has no stored document (failures stay pending)."""
    items = selected.select(
        "pr_id", "number", "full_name", text.detector_result_file("full_name", "number").alias("result_file"))
    return items.join(stored.select(F.col("file_name").alias("result_file")), "result_file", "left_anti").select(
        "pr_id", "number", "full_name", "result_file")


def pr_refactorings(stored: DataFrame, result_files: DataFrame) -> DataFrame:
    """Refactorings of stored per-PR documents, attributed to their PR."""
    flat = detector.flatten_refactorings(stored)
    return flat.join(
        result_files.select("pr_id", F.col("result_file").alias("file_name")), "file_name"
    ).select("pr_id", "sha", "type", "description", "left_files", "right_files")


def refactoring_counts(selected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per selected PR: whether it was analysed and how many refactorings it has."""
    items = selected.select("pr_id", text.detector_result_file("full_name", "number").alias("file_name"))
    docs = stored.select("file_name", detector.refactoring_total("document").alias("_n"))
    return items.join(docs, "file_name", "left").select(
        "pr_id", F.col("_n").isNotNull().alias("analysed"), F.col("_n").alias("refactorings"))


def stored_result_coverage(counts: DataFrame, selected: DataFrame) -> DataFrame:
    c = counts.join(selected.select("pr_id", "agent"), "pr_id")
    return c.groupBy("agent").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("analysed")).alias("analysed"),
        F.coalesce(F.sum("refactorings"), F.lit(0)).cast("bigint").alias("refactorings"),
    ).select("agent", "requested", "analysed",
             percent(F.col("analysed"), F.col("requested")).alias("pct_analysed"), "refactorings")


def refactoring_types_by_agent(attributed: DataFrame, prs: DataFrame) -> DataFrame:
    a = attributed.join(prs.select(F.col("id").alias("pr_id"), "agent"), "pr_id", "left")
    return a.groupBy("agent", "type").agg(
        F.count(F.lit(1)).alias("refactorings"), F.count_distinct("pr_id").alias("prs"))


def prompted_refactorings(attributed: DataFrame, prs: DataFrame, suggestions: DataFrame, summary: DataFrame) -> DataFrame:
    """Per agent and type: refactorings, and those that a suggestion in the same file came before.

    ``attributed`` holds the refactorings of PRs, ``prs`` (pr_id, agent) the PRs that count, ``suggestions``
    pr_id, path and submitted_at; ``summary`` is ``followups.commit_summary``.  A commit follows some suggestion
    of a file if it follows the file's earliest one, so each file is compared once, however many there are.
    """
    files = F.array_union(F.coalesce("left_files", F.array()), F.coalesce("right_files", F.array()))
    made = attributed.join(prs, "pr_id").select("agent", "pr_id", "sha", F.coalesce("type", F.lit("")).alias("type"), files.alias("_files"))
    asked = suggestions.where("path IS NOT NULL").groupBy("pr_id", "path").agg(F.min("submitted_at").alias("_asked"))
    answers = (made.where("sha <> ''").select("pr_id", "sha", F.explode("_files").alias("path")).distinct()
               .join(asked, ["pr_id", "path"]).join(fu.sha_times(summary), ["pr_id", "sha"]).where("T > _asked")
               .groupBy("pr_id", "sha").agg(F.collect_set("path").alias("_answered")))
    prompted = F.coalesce(F.arrays_overlap("_files", "_answered"), F.lit(False))
    return made.join(answers, ["pr_id", "sha"], "left").groupBy("agent", "type").agg(
        F.count(F.lit(1)).alias("refactorings"), F.count_if(prompted).alias("prompted")).withColumn(
        "pct_prompted", F.col("prompted") / F.col("refactorings") * 100)


def merge_results(results: DataFrame, cutoff: str) -> DataFrame:
    """Upsert the versions written at or after ``cutoff`` into the earlier store.

    The old store keeps, per file name, its earliest valid version written
    before the cutoff; from the new batch only file names absent from it are
    added (their earliest valid version).  Existing entries are never replaced.
    """
    cut = F.to_timestamp(F.lit(cutoff))
    valid = results.where(detector.is_json_object("document"))
    old = detector.stored_documents(valid.where(F.col("written_at") < cut)).withColumn("origin", F.lit("old"))
    batch = detector.stored_documents(valid.where(F.col("written_at") >= cut))
    new = batch.join(old.select("file_name"), "file_name", "left_anti").withColumn("origin", F.lit("new"))
    return old.unionByName(new)


def touched_files(stored_refactorings: DataFrame, commit_details: DataFrame) -> DataFrame:
    """(sha, path, type, _refactored) of every file a commit touched.

    Files named by a stored refactoring carry its type and ``_refactored``
    true; files changed according to the commit details carry no type.
    """
    refs = stored_refactorings.select(
        "sha", F.explode(F.array_union("left_files", "right_files")).alias("path"), "type",
        F.lit(True).alias("_refactored"))
    changed = commit_details.select(
        "sha", F.col("filename").alias("path"), F.lit(None).cast("string").alias("type"),
        F.lit(False).alias("_refactored"))
    return refs.unionByName(changed)


def suggestion_outcomes(suggestions: DataFrame, summary: DataFrame, stored_refactorings: DataFrame,
                        commit_details: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outcome of every suggestion; the first matching rule wins.

    ``suggestions`` (already limited to analysed PRs) carries comment_id,
    pr_id, path, submitted_at and merged_at; ``summary`` is the commit summary
    of ``followups.commit_summary``.  Its follow-ups are the distinct
    non-null SHAs of strictly later commit events of the PR.  Nothing pairs
    suggestions with commits: the follow-up count comes from bucketed counting,
    and "a follow-up touches the path" is "the latest time of a SHA of the PR
    touching the path is later than the suggestion" (see ``followups``).
    ``detected_types`` lists the types of stored refactorings of a follow-up
    that touch the path.
    """
    shas = fu.sha_times(summary)
    s = suggestions.select("comment_id", "pr_id", "path", "submitted_at", "merged_at", *keep)
    # Per (PR, path, type, source): the latest time of a SHA of the PR touching the path.
    latest = fu.latest_touch(shas, touched_files(stored_refactorings, commit_details), ("type", "_refactored"))
    touch = latest.select(F.col("pr_id").alias("_pr"), F.col("path").alias("_path"), "type", "_refactored",
                          "_touched_at")
    counted = fu.later_sha_counts(s, shas)
    o = counted.join(touch, (F.col("pr_id") == F.col("_pr")) & (F.col("path") == F.col("_path"))
                     & (F.col("_touched_at") > F.col("submitted_at")), "left")
    carried = ["pr_id", "path", "merged_at", *keep]
    per = o.groupBy("comment_id").agg(
        *[F.any_value(c).alias(c) for c in carried],
        F.coalesce(F.any_value("n_followups"), F.lit(0).cast("bigint")).alias("n_followups"),
        F.array_sort(F.collect_set(F.when(F.col("_refactored"), F.col("type")))).alias("detected_types"),
        F.coalesce(F.bool_or(~F.col("_refactored")), F.lit(False)).alias("_changed"),
    )
    none = F.col("n_followups") == 0
    outcome = (
        F.when(none & F.col("merged_at").isNull(), F.lit(PR_ABANDONED))
        .when(none, F.lit(NOT_APPLIED))
        .when(F.size("detected_types") > 0, F.lit(APPLIED_CONFIRMED))
        .when(F.col("_changed"), F.lit(APPLIED_UNCONFIRMED))
        .otherwise(F.lit(NOT_APPLIED))
    )
    return per.withColumn("outcome", outcome).drop("_changed")


def _later_in_file(suggestions: DataFrame, touched: DataFrame, shas: DataFrame, *more: str) -> DataFrame:
    """Suggestions with every refactoring of ``touched (sha, path, ...)`` in their file by a later commit of the PR.

    Refactorings find their PR first and then meet suggestions on (PR, path), so no
    suggestion is paired with commits that leave its file alone.
    """
    of_pr = touched.join(shas, "sha")
    return suggestions.join(of_pr, ["pr_id", "path", *more]).where(F.col("T") > F.col("submitted_at"))


def followup_refactoring_matches(suggestions: DataFrame, summary: DataFrame, stored_refactorings: DataFrame) -> DataFrame:
    """(suggestion, follow-up sha, refactoring) where the refactoring touches the path.

    ``summary`` is ``followups.commit_summary`` of the commit events.
    """
    touched = stored_refactorings.select(
        "sha", "type", "description", F.explode(F.array_union("left_files", "right_files")).alias("path"))
    return _later_in_file(suggestions.select("comment_id", "pr_id", "path", "submitted_at"), touched, fu.sha_times(summary)).select(
        "comment_id", "pr_id", "sha", "type", "description")


# Code ranges meet lines in bins.  A refactoring uses the narrowest bins of which its longest range fills 256 at most.
BIN_BITS = tuple(range(6, 63, 8))


def refactorings_at_line(suggestions: DataFrame, summary: DataFrame, stored_refactorings: DataFrame) -> DataFrame:
    """Follow-up refactorings whose code range before the change covers the commented line.

    ``suggestions`` holds comment_id, pr_id, path, line and submitted_at; ``stored_refactorings`` comes with
    ``left_locations``.  ``start_line`` and ``end_line`` are those of the shortest covering range.  Lines and
    ranges are joined in bins of lines, so a file with very many of both spreads over many tasks.
    """
    usable = F.filter("left_locations", lambda r: r["startLine"] <= r["endLine"])
    ranges = stored_refactorings.select("sha", "type", "description", usable.alias("_ranges")).select(
        "*", F.explode(F.array_distinct(F.transform("_ranges", lambda r: r["filePath"]))).alias("path")).withColumn(
        "_ranges", F.expr("filter(_ranges, r -> r.filePath = path)"))
    longest = F.array_max(F.transform("_ranges", lambda r: r["endLine"] - r["startLine"]))
    level = sum((longest >= F.lit(1 << (bits + 8))).cast("int") for bits in BIN_BITS[:-1])
    width = F.element_at(F.array(*[F.lit(1 << bits) for bits in BIN_BITS]), F.col("_level") + 1)
    binned = ranges.withColumn("_level", level).withColumn("_width", width).withColumn("_bin", F.explode(F.expr(
        "array_distinct(flatten(transform(_ranges, r -> sequence(r.startLine div _width, r.endLine div _width))))")))
    levels = F.array(*[F.struct(F.lit(i).alias("_level"), F.expr(f"line div {1 << bits}L").alias("_bin")) for i, bits in enumerate(BIN_BITS)])
    lines = suggestions.where(F.col("line").isNotNull()).select("comment_id", "pr_id", "path", "line", "submitted_at", F.inline(levels))
    met = _later_in_file(lines, binned, fu.sha_times(summary), "_level", "_bin")
    covering = F.expr("array_min(transform(filter(_ranges, r -> line BETWEEN r.startLine AND r.endLine), "
                      "r -> struct(r.endLine - r.startLine AS size, r.startLine AS start, r.endLine AS end)))")
    return met.withColumn("_best", covering).where("_best IS NOT NULL").select(
        "comment_id", "pr_id", "line", "sha", "type", "description",
        F.col("_best.start").alias("start_line"), F.col("_best.end").alias("end_line"))


def _starts_with(prefix: str):
    def test(t):
        return t.startswith(prefix)
    return test


def semantic_matches(confirmed: DataFrame) -> DataFrame:
    """For confirmed suggestions (with body and detected_types): the wording check."""
    fits = None
    for stem, prefix in SEMANTIC_RULES:
        rule = F.coalesce(F.col("body").rlike(f"(?iu){stem}"), F.lit(False)) & F.exists(
            "detected_types", _starts_with(prefix))
        fits = rule if fits is None else fits | rule
    return confirmed.select("comment_id", "pr_id", "detected_types", fits.alias("semantic_match"))


def semantic_matches_by_rule(confirmed: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Per wording rule (word, type prefix): does the word in a confirmed suggestion foretell the detected type?

    ``confirmed`` holds body and detected_types.  All rules are counted in one pass.
    """
    counts = [F.count(F.lit(1)).alias("_all")]
    for i, (word, prefix) in enumerate(rules):
        # As a literal, without regard to case.
        has_word = F.coalesce(F.col("body").rlike(r"(?iu)\Q" + word + r"\E"), F.lit(False))
        has_type = F.exists("detected_types", _starts_with(prefix))
        counts += [F.count_if(has_word).alias(f"_word{i}"), F.count_if(has_word & has_type).alias(f"_both{i}"), F.count_if(has_type).alias(f"_type{i}")]
    rows = F.array(*[F.struct(
        F.lit(word).alias("word"), F.lit(prefix).alias("type_prefix"), F.col(f"_word{i}").alias("with_word"), F.col(f"_both{i}").alias("matched"),
        percent(F.col(f"_both{i}"), F.col(f"_word{i}")).alias("pct_matched"), percent(F.col(f"_type{i}"), F.col("_all")).alias("pct_overall"))
        for i, (word, prefix) in enumerate(rules)])
    return confirmed.agg(*counts).select(F.inline(rows))


def outcome_rates(outcomes: DataFrame, group: str) -> DataFrame:
    """Outcome counts and row percentages per group, over every occurring pair."""
    counts = outcomes.groupBy(group, "outcome").agg(F.count(F.lit(1)).alias("suggestions"))
    grid = complete_grid(counts, group, "outcome", "suggestions", list(OUTCOMES))
    total = F.sum("suggestions").over(Window.partitionBy(group))
    return grid.withColumn("pct", percent(F.col("suggestions"), total))


def changed_outcomes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """The ``current`` outcomes that ``previous`` lacks or has otherwise."""
    old = previous.select("comment_id", F.col("outcome").alias("previous_outcome"))
    return current.join(old, "comment_id", "left").where(~F.col("outcome").eqNullSafe(F.col("previous_outcome"))).select(
        "comment_id", "pr_id", "previous_outcome", "outcome")
