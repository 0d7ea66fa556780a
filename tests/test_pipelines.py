"""Pipelines that write: exact round trips, reuse of complete copies, resumable runs."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import analysis as an
from reviewlens.operators import classifier as ml
from reviewlens.plans import detector_run as dr
from reviewlens.plans import pipelines as pl
from reviewlens.plans import queries as Q
from reviewlens.plans.study import Study
from reviewlens.sources import detector
from reviewlens.sources import sheet as sh
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")


def test_sheet_csv_round_trip_is_exact(spark, out):
    # Made-up sheet rows with the awkward values a hand-edited export holds.
    rows = [
        ("1", "10", "Devin", " https://github.com/o/r/pull/1 ", "u", "NA", "", 'He said "refactor", ok', ";"),
        ("1", "11", "", "", " padded ", "", "a b/é.py", "line one\nline two, with comma", " Fix* ;; "),
        ("2", "12", "Copilot", "x", "", "Bot", "p", "", ""),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in sh.SHEET_COLUMNS))
    sh.write_sheet_csv(df, f"{out}/sheet.csv")
    back = sh.read_sheet_csv(spark, f"{out}/sheet.csv")
    ok, why = same_rows(spark_rows(back)[1], rows)
    assert ok, why
    stored = sh.store_sheet(back, f"{out}/sheet.parquet")
    ok, why = same_rows(spark_rows(stored)[1], rows)
    assert ok, why


def test_real_sheet_round_trip(spark, out):
    base = data_dir("odd")
    sheet = Q.load_tagged_comments(spark, base)
    sh.write_sheet_csv(sheet, f"{out}/sheet.csv")
    ok, why = same_rows(spark_rows(sh.read_sheet_csv(spark, f"{out}/sheet.csv"))[1], spark_rows(sheet)[1])
    assert ok, why


def test_report_bundle_writes_seven_clean_tables(spark, out):
    base = data_dir("odd")
    sheet = Q.load_tagged_comments(spark, base)
    paths = pl.write_report_bundle(spark, sheet, out)
    assert set(pl.REPORT_TABLES) <= set(paths)
    for name in pl.REPORT_TABLES:
        df = spark.read.parquet(paths[name])
        for field in df.schema.fields:
            if field.dataType.simpleString() == "string":
                bad = df.where(F.col(field.name).rlike(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")
                               | (F.length(field.name) > 32767)).count()
                assert bad == 0, (name, field.name)
    agents = spark.read.parquet(paths["_work/agents"])
    ok, why = same_rows(spark_rows(agents)[1], spark_rows(Study(spark, base).agent_rollup)[1])
    assert ok, why
    # Laws: PR counts sum to distinct PRs; comment totals sum to the rows.
    totals = agents.agg(F.sum("pr_count"), F.sum("total_comments")).first()
    assert totals[0] == sheet.select("pr_id").distinct().count()
    assert totals[1] == sheet.count()


def fails(result_file: str) -> bool:
    return sum(result_file.encode()) % 2 == 0


def made_up_result(item):
    """A stand-in detector for tests: fails for some result files, else returns a document."""
    if fails(item["result_file"]):
        raise RuntimeError("made-up failure")
    return json.dumps({"commits": [{"sha1": "0" * 40, "refactorings": []}]})


def test_detector_run_resumes_and_retries_only_failures(spark, out):
    base = data_dir("sf0.01")
    selected = Study(spark, base).selected_prs
    files = {r[0] for r in selected.select(text.detector_result_file("full_name", "number")).collect()}
    good = {f for f in files if not fails(f)}
    store = f"{out}/store"
    attempts = dr.run_detector(spark, selected, store, made_up_result, items_per_task=1, parallelism=4)
    assert {r.result_file for r in attempts.collect()} == files
    assert {r.file_name for r in dr.read_store(spark, store).collect()} == good
    # A restart attempts only files without a stored result, and stores nothing twice.
    retried = dr.run_detector(spark, selected, store, made_up_result, items_per_task=1, parallelism=4)
    assert {r.result_file for r in retried.collect()} == files - good
    stored = dr.read_store(spark, store)
    assert stored.count() == stored.select("file_name").distinct().count() == len(good)


def test_commit_run_retries_only_failed_commits(spark, out):
    # Made-up commits; two share a result file, and one of these can be analysed.
    items = spark.createDataFrame(
        [("commit", 1, sha, "u", f"commit_{sha[:3]}.json", good) for sha, good in
         [("aaa1", True), ("aaa2", False), ("bbb1", False), ("ccc1", True), ("ddd1", True)]],
        "item_kind string, pr_id bigint, sha string, clone_url string, result_file string, good boolean")
    dr.append_to_store(spark, f"{out}/store", spark.createDataFrame(
        [("commit_ddd.json", None, "{}"), ("commit_bbb.json", None, "{")], dr.STORE_SCHEMA))

    def analyser(item):
        return "{}" if item["good"] else 1 / 0

    def run():
        return {r.sha: r.status for r in dr.run_commit_detector(spark, items, f"{out}/store", analyser, parallelism=2).collect()}

    assert run() == {"aaa1": "analysed", "aaa2": "analysed", "bbb1": "failed", "ccc1": "analysed", "ddd1": "stored"}
    assert run() == {"aaa1": "stored", "aaa2": "stored", "bbb1": "failed", "ccc1": "stored", "ddd1": "stored"}


def test_result_folder_is_read_as_written(spark, out):
    # Made-up result files, some of them broken.
    texts = {"pr_o_r_1.json": '{"commits": []}\r\n ', "pr_A b%20é_2.json": '{"é', "commit_0.json": "", "notes.json": "{}", "pr_x.txt": ""}
    for name, content in texts.items():
        with open(os.path.join(out, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    rows = detector.read_result_folder(spark, out).collect()
    assert {r.file_name: r.document for r in rows} == {k: texts[k] for k in list(texts)[:3]}
    assert all(abs(r.written_at.timestamp() - os.path.getmtime(os.path.join(out, r.file_name))) < 1 for r in rows)


def slow_analyser(item):
    import time
    time.sleep(5)
    return "{}"


def test_analyser_timeout_gives_null(spark):
    items = spark.createDataFrame([("pr", 1, None, "u", "f.json")],
                                  "item_kind string, pr_id bigint, sha string, clone_url string, result_file string")
    row = an.analyse_items(items, slow_analyser, timeout_s=0.5).first()
    assert row.document is None and row.status == an.STATUS_TIMEOUT


def test_classifier_beats_majority_on_held_out_labels(spark):
    base = data_dir("sf0.1")
    s = Study(spark, base)
    labelled = ml.labelled_comments(s.t["annotations"], s.comment_flags)
    train = labelled.where(F.xxhash64("comment_id") % 4 != 0)
    test = labelled.where(F.xxhash64("comment_id") % 4 == 0)
    model = ml.train(train)
    scored = ml.score(model, test.select("comment_id", F.col("text").alias("body"))).join(
        test.select("comment_id", "label"), "comment_id")
    accuracy = scored.select(F.avg(((F.col("predicted_suggestion").cast("double")) == F.col("label")).cast("double"))).first()[0]
    majority = test.select(F.avg("label")).first()[0]
    majority = max(majority, 1 - majority)
    assert accuracy >= majority
    assert accuracy >= 0.7


def test_annotation_export_round_trip(spark, out):
    base = data_dir("odd")
    sample = Q.validation_sample(spark, base)
    pl.export_annotation_sample(sample, f"{out}/sample.csv")
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "\u0000").schema("comment_id bigint, body string").csv(f"{out}/sample.csv"))
    want = [(r.comment_id, r.body or "") for r in sample.collect()]
    ok, why = same_rows(spark_rows(back)[1], want)
    assert ok, why
    assert len(os.listdir(f"{out}/sample.csv")) <= 4  # one part file plus commit markers


def test_command_analyser_reads_the_result_from_stdout(spark):
    # A made-up detector command: prints a fixed document for the item it is given.
    argv = ["python", "-c", "import sys; open(sys.argv[1], 'w').write('{\"commits\": [], \"pr\": \"' + sys.argv[2] + '\"}')",
            "{output}", "{result_file}"]
    analyser = an.command_analyser(argv, timeout_s=30)
    items = spark.createDataFrame([("pr", 1, None, "u", "pr_o_r_1.json")],
                                  "item_kind string, pr_id bigint, sha string, clone_url string, result_file string")
    row = an.analyse_items(items, analyser, timeout_s=60).first()
    assert row.status == an.STATUS_OK
    assert json.loads(row.document) == {"commits": [], "pr": "pr_o_r_1.json"}
    failing = an.command_analyser(["python", "-c", "import sys; sys.exit(3)"], timeout_s=30)
    assert an.analyse_items(items, failing, timeout_s=60).first().status == an.STATUS_ERROR


@pytest.mark.parametrize("name", [
    "refactoring_prevalence_study", "followup_commit_study", "suggestion_application_study",
    "detector_results_ingest", "merge_detector_results", "load_tagged_comments",
])
def test_writing_pipelines_return_the_query_result(spark, name):
    base = data_dir("odd")
    written = getattr(pl, name)(spark, base)
    ok, why = same_rows(spark_rows(written)[1], spark_rows(getattr(Q, name)(spark, base))[1])
    assert ok, why


def test_study_side_reports_equal_their_queries(spark):
    base = data_dir("odd")
    pl.refactoring_prevalence_study(spark, base)
    pl.suggestion_application_study(spark, base)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root.removeprefix("file:")

    def latest(job, table):
        runs = sorted((os.path.join(root, "reviewlens", job, d) for d in os.listdir(os.path.join(root, "reviewlens", job))),
                      key=os.path.getmtime)
        return spark.read.parquet(os.path.join(runs[-1], table))

    for job, table, query in [
        ("prevalence-study", "keyword_prevalence", Q.keyword_prevalence),
        ("prevalence-study", "category_distribution", Q.category_distribution),
        ("prevalence-study", "language_agent_crosstab", Q.suggestion_language_agent_crosstab),
        ("application-study", "application_rates", Q.application_rates),
        ("application-study", "outcomes_by_language", Q.outcomes_by_language),
    ]:
        ok, why = same_rows(spark_rows(latest(job, table))[1], spark_rows(query(spark, base))[1])
        assert ok, (table, why)


def test_combined_results_are_imported_once(spark, tmp_path):
    """Results are made up for the test; one PR has none, one was stored before."""
    refs = '{"commits": [{"sha1": "s", "refactorings": [{"type": "T", "leftSideLocations": [{"filePath": "a"}]}, {}]}]}'
    (tmp_path / "one.json").write_text('{"5": ' + refs + ', "6": null}')
    (tmp_path / "two.json").write_text('{\n"7": {"commits": []},\n"8": ' + refs + "}")
    files = spark.createDataFrame([(i, f"pr_o_r_{i}.json") for i in (5, 6, 7, 8)], "pr_id long, result_file string")
    store = str(tmp_path / "store")
    dr.append_to_store(spark, store, spark.createDataFrame([("pr_o_r_8.json", datetime(2025, 1, 1), "{}")], "file_name string, written_at timestamp, document string"))
    rows = dr.import_combined_results(spark, f"{tmp_path}/*.json", store, files).collect()
    assert sorted(map(tuple, rows)) == sorted((i, "s", *r) for i in (5, 8) for r in [("T", "", ["a"], []), ("", "", [], [])])
    stored = {r.file_name: r.document for r in dr.read_store(spark, store).collect()}
    assert set(stored) == {"pr_o_r_5.json", "pr_o_r_7.json", "pr_o_r_8.json"} and stored["pr_o_r_8.json"] == "{}"
