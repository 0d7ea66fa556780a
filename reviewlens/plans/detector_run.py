"""The resumable detector run: analyse pending PRs or commits and keep a result store.

The store is a Parquet table (file_name, written_at, document) that is only
ever appended to.  A run works in waves; after each wave the new non-null,
readable results are appended, which is the run's checkpoint.  A restarted run
recomputes what is pending from the store, so it retries only items without a
stored result.
"""

from __future__ import annotations

import shlex
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import analysis as an
from reviewlens.operators import detections as det
from reviewlens.plans.study import Study
from reviewlens.plans.workspace import job_dir, materialize
from reviewlens.sources import detector
from reviewlens.sources.tables import Tables, is_complete_copy, path_exists
from reviewlens.sources.versions import new_version_path

STORE_SCHEMA = "file_name string, written_at timestamp, document string"
# Session setting naming the detector command line (see command_analyser).
DETECTOR_COMMAND_CONF = "reviewlens.detector.command"
# Result files are spread over so many places by their hash; a wave takes the next ones.
PLACES = 1 << 40
# A wave is at most so many times as large as the one before.
MOST_GROWTH = 8


def configured_analyser(spark: SparkSession) -> an.Analyser:
    """The detector command set in the session, else an analyser that does nothing."""
    cmd = spark.conf.get(DETECTOR_COMMAND_CONF, None)
    return an.command_analyser(shlex.split(cmd)) if cmd else an.unavailable_analyser


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    if path_exists(spark, store_dir):
        return spark.read.schema(STORE_SCHEMA).parquet(store_dir)
    return spark.createDataFrame([], STORE_SCHEMA)


def append_to_store(spark: SparkSession, store_dir: str, candidates: DataFrame) -> None:
    """Append readable results for files the store does not hold yet.

    Existing entries are never rewritten; candidates for the same file keep the
    earliest version.
    """
    fresh = detector.stored_documents(candidates).join(
        read_store(spark, store_dir).select("file_name"), "file_name", "left_anti")
    fresh.select("file_name", "written_at", "document").write.mode("append").parquet(store_dir)


def pr_work_items(pending: DataFrame) -> DataFrame:
    return pending.select(
        F.lit("pr").alias("item_kind"), "pr_id", F.lit(None).cast("string").alias("sha"),
        text.clone_url("full_name").alias("clone_url"), "result_file", "number")


def analyse_in_waves(spark: SparkSession, items: DataFrame, store_dir: str, analyser: an.Analyser,
                     items_per_task: int = 5, timeout_s: float = 300.0, parallelism: int | None = None,
                     wave_s: float = 300.0) -> DataFrame:
    """Analyse every work item without a stored result, appending results per wave.

    Returns the analysis rows of this run (one per attempted item).  The first wave has about
    ``items_per_task`` items for each task.  Later ones are larger as long as the pace lets them
    end within ``wave_s`` seconds, so quick analyses do not wait for many small waves.  A wave's
    results are stored before the next one starts, so a stop loses no more than these.  Items that
    share a result file belong to one wave.
    """
    parallelism = parallelism or an.default_parallelism(spark)
    stored = read_store(spark, store_dir).select(F.col("file_name").alias("result_file"))
    pending = materialize(items.join(stored, "result_file", "left_anti"), "detector-items")
    total, least = max(1, pending.count()), items_per_task * parallelism
    place = F.pmod(F.xxhash64("result_file"), F.lit(PLACES))
    attempts, start, size = [], 0, least
    while start < PLACES:
        end = min(PLACES, start + -(-PLACES * size // total))
        began = time.monotonic()
        now = pending.where((place >= F.lit(start)) & (place < F.lit(end)))
        results = an.analyse_items(now, analyser, timeout_s, parallelism)
        attempt_dir = new_version_path(f"{store_dir.rstrip('/')}_attempts/wave={len(attempts)}")
        results.write.parquet(attempt_dir)
        done = spark.read.parquet(attempt_dir)
        append_to_store(spark, store_dir, done.where(F.col("document").isNotNull()).select(
            F.col("result_file").alias("file_name"), F.current_timestamp().alias("written_at"), "document"))
        attempts.append(attempt_dir)
        pace = wave_s / max(time.monotonic() - began, 0.001)
        start, size = end, max(least, int(size * min(pace, MOST_GROWTH)))
    return spark.read.schema(an.ANALYSIS_SCHEMA).parquet(*attempts)


def run_detector(spark: SparkSession, selected: DataFrame, store_dir: str, analyser: an.Analyser, **options) -> DataFrame:
    """:func:`analyse_in_waves` for every selected PR."""
    return analyse_in_waves(spark, pr_work_items(det.pending_prs(selected, read_store(spark, store_dir))),
                            store_dir, analyser, **options)


def run_commit_detector(spark: SparkSession, items: DataFrame, store_dir: str, analyser: an.Analyser, **options) -> DataFrame:
    """Analyse single commits; one row per commit item telling whether its result file
    was ``stored`` before, was ``analysed`` in this run, or ``failed`` and stays pending.
    """
    before = read_store(spark, store_dir).select(F.col("file_name").alias("result_file"), F.lit(True).alias("_before"))
    items = materialize(items.join(before, "result_file", "left"), "detector-items")
    analyse_in_waves(spark, items.where("_before IS NULL").drop("_before"), store_dir, analyser, **options)
    after = read_store(spark, store_dir).select(F.col("file_name").alias("result_file"), F.lit(True).alias("_after"))
    status = F.when(F.col("_before"), "stored").when(F.col("_after"), "analysed").otherwise("failed")
    return items.join(after, "result_file", "left").select("pr_id", "sha", "result_file", status.alias("status"))


def import_combined_results(spark: SparkSession, folder: str, store_dir: str, result_files: DataFrame) -> DataFrame:
    """Take over the combined results of another run; one row per refactoring that they hold.

    Every result is stored under its PR's file name (``result_files``: pr_id, result_file), so that the PR is no
    longer pending.  Results that the store has already stay as they are.
    """
    results = materialize(detector.read_combined_results(spark, folder), "combined-results")
    append_to_store(spark, store_dir, results.join(result_files, "pr_id").select(
        F.col("result_file").alias("file_name"), F.current_timestamp().alias("written_at"), "document"))
    rows = detector.flatten_refactorings(results.select(F.col("pr_id").cast("string").alias("file_name"), "document"))
    return rows.select(F.col("file_name").cast("bigint").alias("pr_id"), "sha", "type", "description", "left_files", "right_files")


def detector_analysis_run(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Seed a store with the readable written results, run the detector on what is
    pending, and return the store after the run."""
    s = Study(spark, base_dir)
    store = store_dir or job_dir(spark, "detector-store", base_dir)
    if not is_complete_copy(spark, store):
        append_to_store(spark, store, Tables(spark, base_dir)["detector_results"])
    run_detector(spark, s.selected_prs, store, configured_analyser(spark))
    return read_store(spark, store)


def analyse_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyse Java/Python agent PRs that have no stored detector result."""
    t = Tables(spark, base_dir)
    jp = Study(spark, base_dir).jp_prs
    pending = det.pending_prs(jp, detector.stored_documents(t["detector_results"]))
    return an.analyse_items(pr_work_items(pending), configured_analyser(spark))
