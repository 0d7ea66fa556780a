"""What later commits did to commented lines, against a row-by-row statement of the rules."""

import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import detections as det
from reviewlens.operators.patches import line_history, suggestion_blocks
from reviewlens.plans import queries as Q
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def check(spark_df, expected):
    ok, why = same_rows(spark_rows(spark_df)[1], expected)
    assert ok, why


def blocks_of(body):
    found, inside = [], None
    for line in (body or "").split("\n"):
        line = line.strip()
        if line.startswith("```"):
            inside = None
        elif inside is not None and line:
            inside.append(line)
        if line == "```suggestion":
            inside = []
            found.append(inside)
    return [b for b in found if b]


def test_blocks(spark):
    bodies = ["```suggestion\n a\n\n a \n```\ntext\n```suggestion\n```\n ```suggestion \r\nb\r\n```", "```suggestion\nopen end", "```python\nx\n```", "", None,
              "```suggestion\none\n```suggestion\ntwo\n```"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").coalesce(1).select(suggestion_blocks("body").alias("b")).collect()
    assert [r.b for r in rows] == [[["a", "a"], ["b"]], [["open end"]], [], [], None, [["one"], ["two"]]]


def moved_line(patch, line):
    """The line's new number, or its fate."""
    old, shift, parts = None, 0, patch.split("\n")
    for i, text in enumerate(parts):
        head = re.match(r"@@ -(\d+)(?:,(\d+))? \+\d+(?:,\d+)? @@", text)
        if head:
            old = int(head[1]) + (head[2] == "0")
        elif old is not None and text[:1] == " ":
            old += 1
        elif old is not None and text[:1] == "+":
            shift += old <= line
        elif old is not None and text[:1] == "-":
            if old == line:
                rest = [t for t in parts[i + 1 :] if t[:1] in ("+", " ", "-") or t.startswith("@@")]
                after = next((t for t in rest if t[:1] != "-"), "")
                return "changed" if after[:1] == "+" else "deleted"
            shift -= old < line
            old += 1
    return line + shift


def test_line_history_through_several_commits(spark):
    """Patches and times are made up for the test."""
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    patches = {
        "s1": "@@ -1,3 +1,5 @@\n a\n+new\n+new\n b\n c",  # two lines before line 2
        "s2": "--- a/f\n+++ b/f\n@@ -5 +5 @@\n-old\n\\ No newline at end of file\n+better\n@@ -20,2 +20,0 @@\n-x\n-y",
        "s3": "@@ -3,0 +4 @@\n+after line 3",
        "s4": None,
    }
    commits = [(1, 10, "s1", 1), (1, 11, "s2", 2), (1, 12, "s3", 3), (1, 13, "s1", 4), (1, 14, "s4", 5), (1, 9, "s3", None), (2, 1, "s1", 9)]
    comments = [(1, 1, "f", 3, 0), (2, 1, "f", 1, 0), (3, 1, "f", 18, 0), (4, 1, "f", 3, 2), (5, 1, "g", 7, 0), (6, 1, None, 7, 0), (7, 1, "f", None, 0),
                (8, 1, "f", 30, 4), (9, 2, "f", 2, 0), (10, 1, "f", 2, 99)]
    when = {h: start + timedelta(hours=h) for h in range(100)}
    found = line_history(
        spark.createDataFrame([(i, p, f, n, when[h]) for i, p, f, n, h in comments], "comment_id long, pr_id long, path string, line long, submitted_at timestamp"),
        spark.createDataFrame([(p, q, s, when.get(h)) for p, q, s, h in commits], "pr_id long, seq long, commit_id string, created_at timestamp"),
        spark.createDataFrame([(s, "f", "modified", p) for s, p in patches.items()] * 2, "sha string, filename string, status string, patch string"))
    assert sorted((r.comment_id, r.final_line, r.fate, r.sha) for r in found.collect()) == [
        (1, None, "changed", "s2"), (2, None, "unknown", "s4"), (3, None, "deleted", "s2"), (4, None, "unknown", "s4"), (5, 7, "unchanged", None),
        (8, None, "unknown", "s4"), (9, 4, "moved", None), (10, 2, "unchanged", None)]


def test_ranges_of_all_sizes(spark):
    """Ranges are made up for the test; one spans more lines than any file has."""
    at, later = datetime(2025, 1, 1), datetime(2025, 1, 2)
    ranges = [(40, 40), (12, 90), (41, 90), (1, 70_000), (0, 1 << 60), (9, 3), (None, 50)]
    refs = [("s", "T", str(i), [("f", a, b), ("f", 5, 6), ("g", 1, 99)]) for i, (a, b) in enumerate(ranges)]
    found = det.refactorings_at_line(
        spark.createDataFrame([(1, 7, "f", 40, at), (2, 7, "f", 66_000, at), (3, 7, "f", 40, later)], "comment_id long, pr_id long, path string, line long, submitted_at timestamp"),
        spark.createDataFrame([(7, "s", later)], "pr_id long, sha string, T timestamp"),
        spark.createDataFrame(refs, "sha string, type string, description string, left_locations array<struct<filePath:string,startLine:long,endLine:long>>"))
    assert sorted((r.comment_id, r.description, r.start_line, r.end_line) for r in found.collect()) == [
        (i, str(k), *ranges[k]) for i, k in ((1, 0), (1, 1), (1, 3), (1, 4), (2, 3), (2, 4))]


def test_prevalence_cube(spark, base):
    cube = Q.prevalence_cube(spark, base)
    check(cube.where("level = 'language'").select("language", "comments", "flagged", "pct_flagged"),
          spark_rows(Q.prevalence_by_language(spark, base))[1])
    check(cube.where("level = 'agent+author_kind'").select("agent", "author_kind", "comments", "flagged", "pct_flagged"),
          spark_rows(Q.prevalence_by_agent_and_author(spark, base))[1])
    totals = {r.level: (r.c, r.f) for r in cube.groupBy("level").agg(F.sum("comments").alias("c"), F.sum("flagged").alias("f")).collect()}
    assert len(totals) == 8 and len(set(totals.values())) == 1 and "all" in totals


