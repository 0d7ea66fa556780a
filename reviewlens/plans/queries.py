"""The study's named queries.

Each function takes a Spark session and the folder holding the source tables
(one ``<name>.parquet`` per table) and returns a lazy DataFrame.  Queries that
must write (stage tables, stores, report bundles) write under the session's
shared folder and return the table read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import lexicon, text
from reviewlens.functions.numeric import percent
from reviewlens.functions.temporal import parse_instant
from reviewlens.operators import comments as cm
from reviewlens.operators import detections as det
from reviewlens.operators import export as ex
from reviewlens.operators import followups as fu
from reviewlens.operators.independence import independence_tests
from reviewlens.operators.links import link_audit
from reviewlens.operators.odds import factor_odds
from reviewlens.operators import prs as pr
from reviewlens.operators import report as rp
from reviewlens.operators import summaries as su
from reviewlens.operators import timeline as tl
from reviewlens.operators.patches import applied_suggestions
from reviewlens.operators.patterns import association_rules
from reviewlens.operators.survival import survival_by_day
from reviewlens.operators import validation as va
from reviewlens.operators.threads import review_threads, thread_links
from reviewlens.plans.study import Study
from reviewlens.plans.workspace import materialize
from reviewlens.sources import detector
from reviewlens.sources.sheet import as_text_sheet
from reviewlens.sources.tables import SOURCE_TABLES, Tables

# Part one: prevalence of refactoring suggestions.


def agent_prs(spark: SparkSession, base_dir: str) -> DataFrame:
    """PRs opened by one of the five studied agents, all columns."""
    return pr.agent_prs(Tables(spark, base_dir)["pull_request"])


def java_python_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.study_repositories(Tables(spark, base_dir)["repository"])


def distinct_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct agent spellings, to check them before filtering."""
    return su.distinct_values(Tables(spark, base_dir)["pull_request"], "agent")


def prs_per_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return su.counted_ranked(Tables(spark, base_dir)["pull_request"], "agent", "pr_count")


def top_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return su.counted_ranked(Tables(spark, base_dir)["repository"], "language", "repositories", limit=10)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return su.union_all([su.table_profile(name, t[name]) for name in SOURCE_TABLES])


def latest_comment_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).current_comments


def comments_with_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return cm.comments_with_reviews(s.current_comments, s.t["pr_reviews"])


def agent_pr_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).agent_pr_comments


def comments_with_pull_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current comment with its PR, by an agent or not; comments without one are kept."""
    s = Study(spark, base_dir)
    return cm.comments_with_pull_requests(s.current_comments, s.t["pr_reviews"], s.t["pull_request"])


def java_python_agent_prs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).jp_prs


def flag_refactoring_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).comment_flags.select("comment_id", "is_refactoring")


def matched_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    flags = Study(spark, base_dir).comment_flags
    return text.with_matched_labels(flags, "body", "is_refactoring").select(
        "comment_id", "labels", F.array_join("labels", "; ").alias("keywords"))


def first_match_category(spark: SparkSession, base_dir: str) -> DataFrame:
    flags = Study(spark, base_dir).comment_flags
    return flags.where("is_refactoring").select("comment_id", text.first_match_category("body").alias("category"))


def keyword_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all current inline comments that hold a refactoring keyword."""
    flags = Study(spark, base_dir).comment_flags
    return flags.agg(
        F.count(F.lit(1)).alias("total_comments"),
        F.count_if("is_refactoring").alias("flagged_comments"),
    ).withColumn("pct_flagged", percent(F.col("flagged_comments"), F.col("total_comments")))


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_match_category(spark, base_dir).groupBy("category").agg(F.count(F.lit(1)).alias("comments"))


def _prevalence(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(text.is_refactoring("body")).alias("flagged"),
    ).withColumn("pct_flagged", percent(F.col("flagged"), F.col("comments")))


def refactoring_prevalence_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each agent's PR comments that suggest a refactoring."""
    return _prevalence(Study(spark, base_dir).agent_pr_comments, "agent")


def prevalence_by_agent_and_author(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Study(spark, base_dir).agent_pr_comments.withColumn("author_kind", text.author_kind("user"))
    return _prevalence(c, "agent", "author_kind")


def prevalence_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of refactoring suggestions by agent, language and kind of author, with all subtotals."""
    s = Study(spark, base_dir)
    c = pr.with_repository_language(s.agent_pr_comments, s.t["repository"]).select(
        "agent", "language", text.author_kind("user").alias("author_kind"), text.is_refactoring("body").alias("flagged"))
    keys = ("agent", "language", "author_kind")
    cube = c.cube(*keys).agg(
        F.array_join(F.array_compact(F.array(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])), "+").alias("level"),
        F.count(F.lit(1)).alias("comments"), F.count_if("flagged").alias("flagged"))
    return cube.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *keys, "comments", "flagged",
                       percent(F.col("flagged"), F.col("comments")).alias("pct_flagged")).where("comments > 0")


def prevalence_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    c = pr.with_repository_language(s.agent_pr_comments, s.t["repository"])
    return _prevalence(c, "language")


def category_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Study(spark, base_dir).flagged_agent_comments
    counts = f.groupBy("agent", text.first_match_category("body").alias("category")).agg(
        F.count(F.lit(1)).alias("comments"))
    return counts.withColumn(
        "share", percent(F.col("comments"), F.sum("comments").over(Window.partitionBy("agent"))))


def language_agent_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return su.crosstab(Study(spark, base_dir).jp_prs, "language", "agent", "prs", list(pr.AGENTS))


def prs_with_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).selected_prs


def suggestion_language_agent_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return su.crosstab(Study(spark, base_dir).selected_prs, "language", "agent", "prs", list(pr.AGENTS))


def suggestions_with_language(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    f = s.flagged_agent_comments.select("comment_id", "pr_id", "agent", "repo_id")
    return pr.with_repository_language(f, s.t["repository"]).select(
        "comment_id", "pr_id", "agent", "repo_id", "language")


def agent_language_suggestions(spark: SparkSession, base_dir: str, top: int = 8) -> DataFrame:
    """Suggestions per agent for the eight languages with the most suggestions.

    The counts per language and agent are stored once; all the rest is read from them.
    """
    rows = suggestions_with_language(spark, base_dir).where(F.col("language").isNotNull())
    counts = materialize(rows.groupBy("language", "agent").agg(F.count(F.lit(1)).alias("suggestions")), "agent-languages")
    langs = su.ranked(
        counts.groupBy("language").agg(F.sum("suggestions").alias("n")),
        [F.col("n").desc(), F.col("language").asc()], "language_rank", top,
    ).select("language", "language_rank")
    # At most `top` rows: safe to broadcast.
    in_top = counts.join(F.broadcast(langs), "language")
    grid = su.complete_grid(in_top.drop("language_rank"), "language", "agent", "suggestions", list(pr.AGENTS))
    return grid.join(F.broadcast(langs), "language").select("agent", "language", "suggestions", "language_rank")


def bot_share_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Study(spark, base_dir).agent_pr_comments
    return c.groupBy("agent").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(text.is_bot_login("user")).alias("bot_comments"),
    ).withColumn("pct_bot", percent(F.col("bot_comments"), F.col("comments")))


def bot_comment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Study(spark, base_dir).agent_pr_comments
    bots = text.is_bot_login("user")
    totals = c.agg(F.count_if(bots).alias("bot"), F.count_if(~bots).alias("human"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("bot").alias("author_kind"), F.col("bot").alias("comments")),
        F.struct(F.lit("human").alias("author_kind"), F.col("human").alias("comments")),
    )))


def author_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return su.counted_ranked(Study(spark, base_dir).agent_pr_comments, "user_type", "comments", limit=20)


def approx_distinct_commenters_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct comment authors per agent, estimated with HyperLogLog++ (1% error)."""
    c = Study(spark, base_dir).agent_pr_comments
    return c.groupBy("agent").agg(
        F.count(F.lit(1)).alias("comments"),
        F.approx_count_distinct("user", rsd=0.01).alias("commenters"),
    )


# The tagged comment sheet and its report.


def load_tagged_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_text_sheet(Tables(spark, base_dir)["tagged_comments"])


def parse_pr_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.parse_pr_urls(load_tagged_comments(spark, base_dir))


def enriched_tagged_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).enriched_sheet


def exploded_keyword_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.exploded_labels(Tables(spark, base_dir)["tagged_comments"])


def pr_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).pr_rollup


def pr_types_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.pr_types_view(Study(spark, base_dir).pr_rollup)


def label_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.label_category_counts(Study(spark, base_dir).enriched_sheet)


def category_agent_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.category_agent_crosstab(Study(spark, base_dir).enriched_sheet)


def top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.top_keywords(Tables(spark, base_dir)["tagged_comments"])


def keyword_labels_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.keyword_labels_by_agent(Tables(spark, base_dir)["tagged_comments"])


def keyword_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword labels that tend to occur together in tagged comments."""
    sheet = Tables(spark, base_dir)["tagged_comments"]
    return association_rules(sheet.select(text.split_keywords("matched_keywords").alias("labels")), "labels")


def summary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return rp.summary_metrics(s.t["tagged_comments"], s.pr_rollup)


def analysis_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return rp.analysis_indicators(s.enriched_sheet, s.pr_rollup, s.agent_rollup)


def sanitize_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.sanitize_strings(Tables(spark, base_dir)["pr_review_comments_v2"])


def column_width_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.column_width_profile(pr.agent_prs(Tables(spark, base_dir)["pull_request"]))


# Part two: timelines and follow-up commits.


def filled_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).filled_events


def backfilled_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.fill_event_times(Tables(spark, base_dir)["pr_timeline"], direction="backward")


def commit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).commit_events


def timestamp_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.timestamp_coverage(Study(spark, base_dir).commit_events)


def timed_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).suggestions.select("comment_id", "pr_id", "path", "submitted_at")


def later_commit_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).later_pairs


def followup_commit_study(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).followups


def followup_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.followup_stats(tl.followup_rows(Study(spark, base_dir).followup_counts))


def followups_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.followups_by_agent(Study(spark, base_dir).followup_counts)


def approx_followup_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.followup_quantiles(tl.followup_rows(Study(spark, base_dir).followup_counts))


# Detector results and suggestion outcomes.


def detector_work_items(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return det.work_items(s.selected_prs, s.t["pr_timeline"])


def pending_detector_prs(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return det.pending_prs(s.selected_prs, s.stored_documents)


def quarantined_detector_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector.quarantined_versions(Tables(spark, base_dir)["detector_results"])


def merge_detector_results(spark: SparkSession, base_dir: str, cutoff: str = "2025-08-01T00:00:00Z") -> DataFrame:
    return det.merge_results(Tables(spark, base_dir)["detector_results"], cutoff)


def detector_results_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).stored_refactorings


def pr_refactorings(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return det.pr_refactorings(s.stored_documents, s.result_files)


def refactoring_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return det.refactoring_counts(s.selected_prs, s.stored_documents)


def stored_result_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return det.stored_result_coverage(det.refactoring_counts(s.selected_prs, s.stored_documents), s.selected_prs)


def refactoring_types_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return det.refactoring_types_by_agent(det.pr_refactorings(s.stored_documents, s.result_files), s.t["pull_request"])


def suggestion_application_study(spark: SparkSession, base_dir: str) -> DataFrame:
    return Study(spark, base_dir).outcomes.select("comment_id", "pr_id", "agent", "language", "outcome")


def application_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return det.outcome_rates(Study(spark, base_dir).outcomes, "agent")


def outcomes_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return det.outcome_rates(Study(spark, base_dir).outcomes, "language")


def followup_refactoring_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return det.followup_refactoring_matches(s.suggestions, fu.commit_summary(s.commit_events), s.stored_refactorings)


def refactorings_at_comment_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow-up refactorings whose code range covers the commented line."""
    s = Study(spark, base_dir)
    return det.refactorings_at_line(s.line_suggestions, fu.commit_summary(s.commit_events),
                                    detector.flatten_refactorings(s.stored_documents, with_lines=True))


def applied_code_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready-made code in review comments that a later commit took over, line by line."""
    s = Study(spark, base_dir)
    c = s.agent_pr_comments.select("comment_id", "pr_id", "path", "body", parse_instant("submitted_at").alias("submitted_at"))
    return applied_suggestions(c.where("submitted_at IS NOT NULL"), s.commit_events, s.t["pr_commit_details"])


def semantic_match_study(spark: SparkSession, base_dir: str) -> DataFrame:
    outcomes = Study(spark, base_dir).outcomes_keeping("body")
    confirmed = outcomes.where(F.col("outcome") == F.lit(det.APPLIED_CONFIRMED))
    return det.semantic_matches(confirmed)


# A word of a suggestion and what the detected refactoring types should then start with.
WORDING_RULES = (*det.SEMANTIC_RULES, ("split", "Extract"), ("simplif", "Inline"), ("duplicat", "Extract"))


def semantic_match_by_rule(spark: SparkSession, base_dir: str, rules: Sequence[tuple[str, str]] = WORDING_RULES) -> DataFrame:
    """How well each wording rule foretells the detected refactoring type."""
    outcomes = Study(spark, base_dir).outcomes_keeping("body")
    return det.semantic_matches_by_rule(outcomes.where(F.col("outcome") == F.lit(det.APPLIED_CONFIRMED)), rules)


# Validation of the keyword detector.


def validation_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Study(spark, base_dir).agent_pr_comments.withColumn("is_refactoring", text.is_refactoring("body"))
    return va.validation_sample(c)


def annotated_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    return va.annotated_comments(s.t["annotations"], s.comment_flags)


def keyword_validation_study(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.confusion_metrics(annotated_comments(spark, base_dir))


def validation_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyword detector's precision, recall and F1 with 95% confidence intervals."""
    return va.metric_intervals(annotated_comments(spark, base_dir))


def confusion_metrics_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Study(spark, base_dir)
    a = annotated_comments(spark, base_dir).join(
        s.t["pull_request"].select(F.col("id").alias("pr_id"), "agent"), "pr_id", "left")
    return va.confusion_metrics_by(a, "agent").select(
        "agent", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def learned_suggestion_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a text classifier on the consensus labels and score every current comment."""
    from reviewlens.operators import classifier as ml

    s = Study(spark, base_dir)
    flags = s.comment_flags
    model = ml.train(ml.labelled_comments(s.t["annotations"], flags))
    return ml.score(model, flags)


def merge_rate_by_suggestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent: merge rate of agent PRs with and without a refactoring suggestion.

    A PR has a suggestion when one of its current inline comments (through its
    review) holds a lexicon label.  Shows whether suggestions go with fewer merges.
    """
    s = Study(spark, base_dir)
    with_suggestion = s.flagged_agent_comments.select("pr_id").distinct().withColumn("_s", F.lit(True))
    prs = pr.agent_prs(s.t["pull_request"]).select(F.col("id").alias("pr_id"), "agent", "merged_at")
    marked = prs.join(with_suggestion, "pr_id", "left").withColumn(
        "has_suggestion", F.coalesce("_s", F.lit(False)))
    return marked.groupBy("agent", "has_suggestion").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count("merged_at").alias("merged"),
    ).withColumn("pct_merged", percent(F.col("merged"), F.col("prs")))


def detector_type_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed suggestions per first-match category and detected refactoring type.

    A suggestion confirmed by several detected types counts once for each type.
    """
    confirmed = Study(spark, base_dir).outcomes_keeping("body").where(
        F.col("outcome") == F.lit(det.APPLIED_CONFIRMED))
    rows = confirmed.select(
        text.first_match_category("body").alias("category"), F.explode("detected_types").alias("type"))
    return rows.groupBy("category", "type").agg(F.count(F.lit(1)).alias("suggestions"))


def suggestion_outcomes_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts and shares per first-match category: which kinds of suggestion get applied."""
    outcomes = Study(spark, base_dir).outcomes_keeping("body")
    return det.outcome_rates(outcomes.withColumn("category", text.first_match_category("body")), "category")


def application_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How agent, language, kind of suggestion and kind of author each change the odds that a suggestion is applied."""
    s = Study(spark, base_dir)
    authors = s.current_comments.select(F.col("id").alias("comment_id"), text.author_kind("user").alias("author_kind"))
    outcomes = s.outcomes_keeping("agent", "language", "body").withColumn("category", text.first_match_category("body"))
    applied = F.col("outcome").isin(det.APPLIED_CONFIRMED, det.APPLIED_UNCONFIRMED)
    return factor_odds(outcomes.join(authors, "comment_id"), ["agent", "language", "category", "author_kind"],
                       applied, "suggestions", "applied")


def prompted_refactoring_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which refactorings agents make after a review asked for one in that file, and which they make unasked."""
    s = Study(spark, base_dir)
    agents = pr.agent_prs(s.t["pull_request"]).select(F.col("id").alias("pr_id"), "agent")
    return det.prompted_refactorings(det.pr_refactorings(s.stored_documents, s.result_files), agents,
                                     s.suggestions, fu.commit_summary(s.commit_events))


def time_to_first_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent, median and 90th percentile of the seconds from a suggestion to its first later commit."""
    s = Study(spark, base_dir)
    first = fu.first_later_commit(s.suggestion_table.select("pr_id", "submitted_at", "agent"), s.commit_events)
    delay = (F.unix_micros("first_commit") - F.unix_micros("submitted_at")) / 1_000_000
    # Written once: it is counted first, then the wanted ranks are looked up.
    delays = materialize(first.select("agent", delay.alias("delay")), "followup-delays")
    return su.exact_percentiles(delays, "agent", "delay", {"median_seconds": 0.5, "p90_seconds": 0.9}, "with_followup", width=600)


def followup_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent and day, the share of suggestions that no commit has answered yet.

    A suggestion without a follow-up is observed until its PR closed, or until the timelines end.
    """
    s = Study(spark, base_dir)
    first = fu.first_later_commit(s.suggestion_table.select("comment_id", "pr_id", "submitted_at", "agent"), s.commit_events)
    closed = s.t["pull_request"].select(F.col("id").alias("pr_id"), "closed_at")
    end = s.t["pr_timeline"].agg(F.unix_micros(F.max(parse_instant("created_at")))).first()[0]
    observed = F.coalesce(F.unix_micros(F.coalesce("first_commit", "closed_at")), F.lit(end)) - F.unix_micros("submitted_at")
    return survival_by_day(first.join(closed, "pr_id").select(
        "agent", F.greatest(observed, F.lit(0)).alias("duration"), F.col("first_commit").isNotNull().alias("answered")), "agent")


def review_rounds_before_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many reviews a suggestion's PR received before the first later commit."""
    s = Study(spark, base_dir)
    reviews = s.t["pr_reviews"].select("pr_id", parse_instant("submitted_at").alias("submitted_at"))
    return fu.review_rounds(s.suggestion_table, s.commit_events, reviews)


def outcome_independence_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether suggestion outcomes depend on the agent, the language or the category of the suggestion."""
    outcomes = materialize(Study(spark, base_dir).outcomes_keeping("agent", "language", "body").select(
        "outcome", "agent", "language", text.first_match_category("body").alias("category")))
    categories = [name for name, _ in lexicon.category_regexes()] + [lexicon.FIRST_MATCH_DEFAULT]
    return independence_tests(outcomes, ("outcome", list(det.OUTCOMES)), {
        "agent": list(pr.AGENTS), "language": list(pr.STUDY_LANGUAGES), "category": categories})


def lexicon_ablation_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyword detector's scores without each label: which labels cause more false alarms than finds."""
    s = Study(spark, base_dir)
    annotated = va.annotated_comments(s.t["annotations"], s.comment_flags)
    bodies = annotated.join(s.comment_flags.select("comment_id", "body"), "comment_id")
    return va.lexicon_ablation(text.with_matched_labels(bodies, "body", "predicted"))


def review_thread_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discussion threads of the inline comments, and whether their suggestions were answered."""
    return review_threads(materialize(thread_links(Study(spark, base_dir).current_comments)))


def source_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the source tables that a join would drop or repeat, per link."""
    t = Tables(spark, base_dir)
    results = t["detector_results"].where(F.col("file_name").startswith("pr_"))
    comments = t["pr_review_comments_v2"].select("id").distinct()
    files = det.pr_result_files(t["pull_request"], t["repository"])
    pr_id, key = F.col("pr_id"), F.col("id")
    return link_audit({
        "pull_request.repo_id": (F.col("repo_id"), t["pull_request"], key, t["repository"]),
        "pr_reviews.pr_id": (pr_id, t["pr_reviews"], key, t["pull_request"]),
        "pr_timeline.pr_id": (pr_id, t["pr_timeline"], key, t["pull_request"]),
        "pr_commit_details.pr_id": (pr_id, t["pr_commit_details"], key, t["pull_request"]),
        "pr_review_comments_v2.pull_request_review_id": (
            F.col("pull_request_review_id"), t["pr_review_comments_v2"], key, t["pr_reviews"]),
        "annotations.comment_id": (F.col("comment_id"), t["annotations"], key, comments),
        "detector_results.file_name": (F.col("file_name"), results, F.col("result_file"), files),
    })
