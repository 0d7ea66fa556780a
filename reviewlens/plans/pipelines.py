"""Pipelines that write: stage tables, the report bundle and cached sources.

Each writes into a folder it is given (or a new run folder under the session's
shared folder) and returns the main table read back from storage, which also
cuts the lineage of everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.functions.numeric import percent
from reviewlens.operators import detections as det
from reviewlens.operators import export as ex
from reviewlens.operators import prs as pr
from reviewlens.operators import report as rp
from reviewlens.operators import summaries as su
from reviewlens.operators import timeline as tl
from reviewlens.plans import queries
from reviewlens.plans.study import Study
from reviewlens.plans.workspace import job_dir, run_dir
from reviewlens.sources import detector
from reviewlens.sources import sheet as sh
from reviewlens.sources import tables as tb
from reviewlens.sources.versions import read_latest, write_version

# Tables of the comment report, in workbook order.
REPORT_TABLES = ("Commentaires", "PRs", "Resume", "Agents", "Analyse_P1", "Categories", "Types_PR")
# Stage tables of the dataset preparation.
STAGE_TABLES = ("PRs_Agentiques", "Comments_Reviews_PRs", "PRs_Java_Python")


def prepare_stages(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Dataset preparation: profile sources, write the three stages and their report copy.

    Every table is written as a new version of ``<out_dir>/<name>``, so a rerun
    replaces the outputs for readers of the latest version without deleting
    earlier ones.  Returns the written versions by table name, plus ``profile``
    (the source profile) and ``report/<stage>`` (cleaned copies).
    """
    s = Study(spark, base_dir)
    t = s.t
    out = out_dir.rstrip("/")
    profile = su.union_all([su.table_profile(n, t[n]) for n in
                            ("repository", "pull_request", "pr_reviews", "pr_review_comments_v2")])
    paths = {"profile": write_version(profile, f"{out}/profile")}

    agent = pr.agent_prs(t["pull_request"])
    comments = s.agent_pr_comments.select(
        "comment_id", "review_id", "pr_id", "agent", "repo_id", "user", "user_type", "path", "body",
        "submitted_at")
    repos = t["repository"].select(F.col("id").alias("repo_id"), "full_name", "language")
    jp = agent.join(repos.where(F.col("language").isin(*pr.STUDY_LANGUAGES)), "repo_id")
    stages = {"PRs_Agentiques": agent, "Comments_Reviews_PRs": comments, "PRs_Java_Python": jp}
    for name, df in stages.items():
        paths[name] = write_version(df, f"{out}/{name}")
    # The report copy is cleaned from the written stages, not recomputed.
    report = {name: spark.read.parquet(paths[name]) for name in stages}
    for name, path in ex.write_tables(report, f"{out}/report").items():
        paths[f"report/{name}"] = path
    return paths


def prepare_agent_review_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the dataset preparation; return the comment stage.  A rerun replaces the earlier outputs."""
    paths = prepare_stages(spark, base_dir, job_dir(spark, "stages", base_dir))
    return spark.read.parquet(paths["Comments_Reviews_PRs"])


def write_report_bundle(spark: SparkSession, sheet: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the seven report tables of a tagged comment sheet, strings cleaned for cells.

    The enriched sheet and the PR rollup feed several tables, so they are
    stored once (unchanged, under ``_work``) and every table is built from the
    stored copies.  Each table is a new version of ``<out_dir>/<name>``.
    Returns the written versions by table name, plus ``_work/agents``.
    """
    out = out_dir.rstrip("/")
    work = f"{out}/_work"
    enriched = spark.read.parquet(write_version(rp.enrich_comments(sheet), f"{work}/enriched"))
    rollup = spark.read.parquet(write_version(rp.pr_rollup(enriched), f"{work}/rollup"))
    agents_path = write_version(rp.agent_rollup(rollup), f"{work}/agents")
    agents = spark.read.parquet(agents_path)
    # Tables are sorted at the sink only, as they are read by people.
    paths = ex.write_tables({
        "Commentaires": enriched.orderBy("agent", "pr_id", "id_inline"),
        "PRs": rollup.orderBy("agent", "pr_id"),
        "Resume": rp.summary_metrics(sheet, rollup).orderBy("position"),
        "Agents": agents.orderBy(F.col("pr_count").desc(), F.col("agent").asc()),
        "Analyse_P1": rp.analysis_indicators(enriched, rollup, agents).orderBy("position"),
        "Categories": rp.category_agent_crosstab(enriched).orderBy("refactoring_category", "agent"),
        "Types_PR": rp.pr_types_view(rollup).orderBy("position"),
    }, out)
    paths["_work/agents"] = agents_path
    return paths


def comment_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the comment report; return its agent rows.  A rerun replaces the earlier report."""
    sheet = sh.as_text_sheet(tb.read_table(spark, base_dir, "tagged_comments"))
    paths = write_report_bundle(spark, sheet, job_dir(spark, "report", base_dir))
    return spark.read.parquet(paths["_work/agents"]).select(*rp.AGENT_COLUMNS)


def cache_source_tables(spark: SparkSession, base_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Keep a complete copy of each source table (reused when complete)."""
    return tb.cache_source_tables(spark, base_dir, cache_dir or job_dir(spark, "cache", base_dir))


def export_annotation_sample(sample: DataFrame, path: str) -> str:
    """Write the sampled comment ids and bodies as one headed CSV file (at a new ``path``).

    The sample is at most a hundred rows, so a single output file is safe;
    bodies keep their newlines and quotes (every field is quoted), and a
    missing body is written as empty text.
    """
    (
        sample.orderBy(F.col("is_refactoring").desc(), "sample_rank")
        .select("comment_id", F.coalesce("body", F.lit("")).alias("body"))
        .coalesce(1)
        .write
        .option("header", True).option("quoteAll", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def validation_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw the annotation sample, export it for annotators and return it."""
    sample = queries.validation_sample(spark, base_dir)
    out = run_dir(spark, "annotation-sample")
    sample.write.parquet(f"{out}/sample")
    stored = spark.read.parquet(f"{out}/sample")
    export_annotation_sample(stored, f"{out}/to_annotate.csv")
    return stored


def keyword_validation_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation round: export the sample for annotation, then score the keyword
    flags against the consensus labels collected so far."""
    validation_sample(spark, base_dir)
    return queries.keyword_validation_study(spark, base_dir)


def _write_all(spark: SparkSession, out: str, tables: dict[str, DataFrame],
               options: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Write independent tables under ``out`` side by side; return the stored copies."""
    from concurrent.futures import ThreadPoolExecutor

    def write(name: str) -> DataFrame:
        tables[name].write.options(**(options or {})).parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write, name) for name in tables}
        return {name: f.result() for name, f in futures.items()}


def refactoring_prevalence_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part one: flag and classify every current comment, then report prevalence
    overall, per first-match category and per agent, and the language x agent
    counts of PRs with suggestions.  The flag table (one row per comment, with
    its review and the category of flagged ones) is stored first and all reports
    read it, so comment texts are searched once."""
    out = run_dir(spark, "prevalence-study")
    s = Study(spark, base_dir)
    flags = _write_all(spark, out, {"flags": s.current_comments.select(
        F.col("id").alias("comment_id"), "updated_at", "pull_request_review_id", text.is_refactoring("body").alias("is_refactoring"),
        F.when(text.is_refactoring("body"), text.first_match_category("body")).alias("category"))})["flags"]
    on_prs = flags.join(s.t["pr_reviews"].select(F.col("id").alias("pull_request_review_id"), "pr_id"), "pull_request_review_id")
    agents = pr.agent_prs(s.t["pull_request"]).select(F.col("id").alias("pr_id"), "agent")
    selected = s.jp_prs.join(on_prs.where("is_refactoring").select("pr_id"), "pr_id", "left_semi")
    counts = [F.count(F.lit(1)).alias("comments"), F.count_if("is_refactoring").alias("flagged")]
    return _write_all(spark, out, {
        "language_agent_crosstab": su.crosstab(selected, "language", "agent", "prs", list(pr.AGENTS)),
        "by_agent": on_prs.join(agents, "pr_id").groupBy("agent").agg(*counts).withColumn(
            "pct_flagged", percent(F.col("flagged"), F.col("comments"))),
        "keyword_prevalence": flags.agg(*counts).select(
            F.col("comments").alias("total_comments"), F.col("flagged").alias("flagged_comments"),
            percent(F.col("flagged"), F.col("comments")).alias("pct_flagged")),
        "category_distribution": flags.where("is_refactoring").groupBy("category").agg(
            F.count(F.lit(1)).alias("comments")),
    })["by_agent"]


def followup_commit_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part two, first half: store the repaired commit events, then report timestamp
    coverage, the follow-up lists and their statistics."""
    out = run_dir(spark, "followup-study")
    s = Study(spark, base_dir)
    stored = _write_all(spark, out, {"commit_events": s.commit_events, "suggestions": s.suggestions.drop("body")})
    commits = stored["commit_events"]
    followups = _write_all(spark, out, {
        "timestamp_coverage": tl.timestamp_coverage(commits),
        "followups": tl.followup_commits(tl.later_commit_pairs(stored["suggestions"], commits, listed=True)),
    }, tl.LIST_OPTIONS)["followups"]
    _write_all(spark, out, {"followup_stats": tl.followup_stats(followups)})
    return followups


def suggestion_application_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part two: classify every suggestion of an analysed PR, store the outcomes, then
    report the rates by agent and by language from the stored outcomes."""
    out = run_dir(spark, "application-study")
    outcomes = _write_all(spark, out, {"outcomes": Study(spark, base_dir).outcomes})["outcomes"]
    _write_all(spark, out, {
        "application_rates": det.outcome_rates(outcomes, "agent"),
        "outcomes_by_language": det.outcome_rates(outcomes, "language"),
    })
    return outcomes.select("comment_id", "pr_id", "agent", "language", "outcome")


def refresh_outcomes(spark: SparkSession, current: DataFrame, store_dir: str) -> DataFrame:
    """Bring the outcomes stored in ``store_dir`` up to date; return the rows that changed.

    The changes are stored first, then merged into a new version of the store.
    Without changes the store stays as it is.
    """
    stored = read_latest(spark, f"{store_dir}/outcomes")
    changes = spark.read.parquet(write_version(det.changed_outcomes(stored, current), f"{store_dir}/changes"))
    if changes.limit(1).count():
        kept = stored.join(changes, "comment_id", "left_anti")
        write_version(kept.unionByName(changes.select(*stored.columns)), f"{store_dir}/outcomes")
    return changes


def refresh_application_study(spark: SparkSession, base_dir: str, cutoff: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Store the outcomes known from detector results written before ``cutoff``, then
    update them with all later results; return the suggestions whose outcome is new or differs."""
    store = run_dir(spark, "outcome-store")
    s = Study(spark, base_dir)
    write_version(s.outcomes_keeping(before=cutoff).select("comment_id", "pr_id", "outcome"), f"{store}/outcomes")
    return refresh_outcomes(spark, s.outcomes_keeping(), store)


def detector_results_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest written detector results: quarantine unreadable versions, store the
    first readable version per file and write the flattened refactorings."""
    out = run_dir(spark, "detector-ingest")
    results = tb.read_table(spark, base_dir, "detector_results")
    stored = _write_all(spark, out, {
        "quarantine": detector.quarantined_versions(results),
        "stored_documents": detector.stored_documents(results),
    })["stored_documents"]
    return _write_all(spark, out, {"refactorings": detector.flatten_refactorings(stored)})["refactorings"]


def merge_detector_results(spark: SparkSession, base_dir: str, cutoff: str = "2025-08-01T00:00:00Z") -> DataFrame:
    """Build the store of results written before ``cutoff``, then append, without
    rewriting it, the files of the later batch that it does not hold yet."""
    store = run_dir(spark, "detector-store")
    results = tb.read_table(spark, base_dir, "detector_results")
    cut = F.to_timestamp(F.lit(cutoff))
    detector.stored_documents(results.where(F.col("written_at") < cut)).withColumn(
        "origin", F.lit("old")).write.parquet(store)
    old = spark.read.parquet(store)
    batch = detector.stored_documents(results.where(F.col("written_at") >= cut))
    batch.join(old.select("file_name"), "file_name", "left_anti").withColumn(
        "origin", F.lit("new")).write.mode("append").parquet(store)
    return spark.read.parquet(store).select("file_name", "written_at", "document", "origin")


def load_tagged_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the tagged sheet as text and store it as a splittable columnar table."""
    out = run_dir(spark, "tagged-sheet")
    return sh.store_sheet(tb.read_table(spark, base_dir, "tagged_comments"), out)
