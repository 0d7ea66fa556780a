"""What later patches did to the lines that a review comment speaks of.

Patches are unified diffs, one for every file of a commit.  Only the patches of files
that a comment names are opened, and lines meet by PR, path and text, so a comment is
never paired with all commits of its PR.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import strip
from reviewlens.operators.followups import next_event

HUNK = re.compile(r"@@ -(\d+)(?:,(\d+))? \+\d+(?:,\d+)? @@")
UNCHANGED, MOVED, CHANGED, DELETED, UNKNOWN = "unchanged", "moved", "changed", "deleted", "unknown"


def _lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda line: strip(line))


def suggestion_blocks(body: str | Column) -> Column:
    """The non-empty lines of every ready-made code block (```` ```suggestion ````) of a comment, blocks without any left out."""
    text = F.array_join(_lines(F.col(body) if isinstance(body, str) else body), "\n")
    blocks = F.regexp_extract_all(text, F.lit(r"(?s)(?:^|\n)```suggestion(?=\n|\z)(.*?)(?=\n```|\z)"), F.lit(1))
    lines = F.transform(blocks, lambda block: F.filter(F.split(block, "\n", -1), lambda line: line != ""))
    return F.filter(lines, lambda block: F.size(block) > 0)


def added_lines(patch: str | Column) -> Column:
    """The distinct non-empty lines that a patch adds, without outer white space."""
    patch = F.col(patch) if isinstance(patch, str) else patch
    added = F.filter(F.split(patch, "\n", -1), lambda line: line.startswith("+"))
    return F.array_distinct(F.filter(F.transform(added, lambda line: strip(F.substring(line, 2, 1 << 30))), lambda line: line != ""))


def file_patches(commits: DataFrame, details: DataFrame, files: DataFrame) -> DataFrame:
    """Dated commit events with what their commit did to one of ``files (pr_id, path)``."""
    dated = commits.where("commit_id IS NOT NULL AND created_at IS NOT NULL").select(
        "pr_id", "seq", F.col("commit_id").alias("sha"), F.col("created_at").alias("at"))
    of_file = details.select("sha", F.col("filename").alias("path"), "status", "patch")
    named = of_file.join(files.select("path").distinct(), "path", "left_semi").dropDuplicates(["sha", "path"])
    return named.join(dated, "sha").join(files, ["pr_id", "path"], "left_semi")


def applied_suggestions(comments: DataFrame, commits: DataFrame, details: DataFrame) -> DataFrame:
    """Per suggestion block, how many of its lines a later commit of the PR added to the commented file.

    ``comments`` holds comment_id, pr_id, path, submitted_at and body.  ``first_sha`` is the earliest
    later commit that adds any of the lines.
    """
    blocks = comments.select("comment_id", "pr_id", "path", "submitted_at", F.posexplode(suggestion_blocks("body")).alias("_at", "_lines"))
    lines = blocks.where(F.col("path").isNotNull()).select(
        "comment_id", "_at", "pr_id", "path", "submitted_at", F.explode("_lines").alias("line"))
    key = ["pr_id", "path", "line"]
    patches = file_patches(commits, details, lines.select("pr_id", "path").distinct())
    added = patches.select("pr_id", "path", F.struct("at", "seq", "sha").alias("event"), F.explode(added_lines("patch")).alias("line"))
    found = next_event(lines, added.join(lines.select(*key).distinct(), key, "left_semi"), key).groupBy("comment_id", "_at").agg(
        F.count("next").alias("found_lines"), F.min("next").alias("_first"))
    return blocks.join(found, ["comment_id", "_at"], "left").select(
        "comment_id", (F.col("_at") + 1).cast("bigint").alias("block"), F.size("_lines").cast("bigint").alias("suggested_lines"),
        F.coalesce("found_lines", F.lit(0)).alias("found_lines"), F.col("_first.sha").alias("first_sha"))


class Patch:
    """Which lines of a file a patch removes, which of these it replaces, and before which lines it adds some."""

    def __init__(self, text: str):
        removed, replaced, added, run, old = [], [], [], 0, None
        for line in text.split("\n"):
            head = HUNK.match(line)
            if head:
                old, run = int(head[1]) + (head[2] is not None and int(head[2]) == 0), 0
            elif old is None:
                continue
            elif line.startswith("-"):
                removed.append(old)
                replaced.append(False)
                old, run = old + 1, run + 1
            elif line.startswith("+"):
                replaced[len(replaced) - run :] = [True] * run
                added.append(old)
                run = 0
            elif line.startswith(" "):
                old, run = old + 1, 0
        order = np.argsort(np.array(removed, np.int64), kind="stable")
        self.removed, self.replaced = np.array(removed, np.int64)[order], np.array(replaced, bool)[order]
        self.added = np.sort(np.array(added, np.int64))

    def follow(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The new numbers of old lines, which of them are removed, and which of those are replaced."""
        above = np.searchsorted(self.removed, lines)
        here = np.minimum(above, max(0, len(self.removed) - 1))
        gone = self.removed[here] == lines if len(self.removed) else np.zeros(len(lines), bool)
        replaced = gone & self.replaced[here] if len(self.removed) else gone
        return lines + np.searchsorted(self.added, lines, side="right") - above, gone, replaced


class FileHistory:
    """The commented lines of one file of a PR, as its patches come by in order."""

    def __init__(self, comments: list[dict]):
        self.comments = comments
        self.time = np.array([c["time"] for c in comments], np.int64)
        self.line = np.array([c["line"] for c in comments], np.int64)
        self.fate = np.array([None] * len(comments), object)
        self.sha = self.fate.copy()
        self.last_time: dict[str, int] = {}

    def apply(self, event: dict) -> None:
        """A commit acts once on each comment made before it, although it may have several events."""
        before = self.last_time.get(event["sha"])
        self.last_time[event["sha"]] = max(event["time"], before if before is not None else event["time"])
        acts = (self.time < event["time"]) & np.equal(self.fate, None)
        if before is not None:
            acts &= self.time >= before
        acts = np.flatnonzero(acts)
        if not len(acts):
            return
        if event["status"] == "removed" or event["patch"] is None:
            ended, fates = acts, DELETED if event["status"] == "removed" else UNKNOWN
        else:
            self.line[acts], gone, replaced = Patch(event["patch"]).follow(self.line[acts])
            ended, fates = acts[gone], np.where(replaced[gone], CHANGED, DELETED)
        self.fate[ended], self.sha[ended] = fates, event["sha"]

    def rows(self) -> Iterator[dict]:
        for comment, line, fate, sha in zip(self.comments, self.line.tolist(), self.fate, self.sha, strict=True):
            kept = fate is None
            yield {"comment_id": comment["comment_id"], "pr_id": comment["pr_id"], "line": comment["line"], "final_line": line if kept else None,
                   "fate": (UNCHANGED if line == comment["line"] else MOVED) if kept else fate, "sha": sha}


HISTORY = pa.schema([("comment_id", pa.int64()), ("pr_id", pa.int64()), ("line", pa.int64()), ("final_line", pa.int64()),
                     ("fate", pa.string()), ("sha", pa.string())])


def _follow_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by file; in each file comments come first, then commit events by ``seq``."""
    file, comments, history = None, [], None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if (row["pr_id"], row["path"]) != file:
                done += (history or FileHistory(comments)).rows()
                file, comments, history = (row["pr_id"], row["path"]), [], None
            if row["seq"] is None:
                comments.append(row)
            else:
                history = history or FileHistory(comments)
                history.apply(row)
        yield pa.RecordBatch.from_pylist(done, HISTORY)
    yield pa.RecordBatch.from_pylist(list((history or FileHistory(comments)).rows()), HISTORY)


def line_history(suggestions: DataFrame, commits: DataFrame, details: DataFrame) -> DataFrame:
    """Where each commented line of ``suggestions (comment_id, pr_id, path, line, submitted_at)`` ended up.

    The PR's later commits act in the order of the timeline.  A line is followed until a commit
    removes or replaces it or its file, or until a patch is missing.  The patches of a file pass through its
    task one by one; only the commented lines are held.
    """
    asked = suggestions.where("path IS NOT NULL AND line IS NOT NULL")
    patches = file_patches(commits, details, asked.select("pr_id", "path").distinct()).select(
        "pr_id", "path", "seq", F.unix_micros("at").alias("time"), "sha", "status", "patch")
    rows = asked.select("pr_id", "path", F.unix_micros("submitted_at").alias("time"), "comment_id", "line").unionByName(
        patches, allowMissingColumns=True)
    ordered = rows.repartition("pr_id", "path").sortWithinPartitions("pr_id", "path", F.asc_nulls_first("seq"), "comment_id")
    return ordered.mapInArrow(_follow_lines, "comment_id bigint, pr_id bigint, line bigint, final_line bigint, fate string, sha string")
