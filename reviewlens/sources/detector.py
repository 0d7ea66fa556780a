"""Detector result documents: validity, the stored version and their contents.

The refactoring detector writes one JSON document per PR or per commit.  Runs
can fail and be repeated, so one file name may have several versions, some
truncated, empty or not an object.  A document is valid when it parses as a
JSON object; per file name the stored result is the earliest valid version.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import strip

# Parts of the detector document that the study reads.  Every list is read as
# texts first and each element on its own, so an odd element costs only itself.
DOCUMENT = "commits array<string>"
COMMIT = "sha1 string, refactorings array<string>"
REFACTORING = "type string, description string, leftSideLocations array<string>, rightSideLocations array<string>"
LOCATION = "filePath string"
LINES = "filePath string, startLine bigint, endLine bigint"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Names of the files that the detector writes: one per PR or per commit.
RESULT_FILES = ("pr_*.json", "commit_*.json")

REASON_EMPTY = "empty"
REASON_NOT_OBJECT = "not_object"
REASON_UNPARSABLE = "unparsable"


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, written_at, document)`` of every result file in a folder, whole and as written.

    Contents are not judged here, so that unreadable ones can be quarantined.
    ``folder`` is an absolute path or an address that ``pyarrow.fs`` knows too:
    Spark's reader passes over empty files, so these are taken from the listing.
    """
    written = spark.read.format("binaryFile").option("pathGlobFilter", "{" + ",".join(RESULT_FILES) + "}").load(folder)
    store, root = fs.FileSystem.from_uri(folder)
    empty = [(f.base_name, f.mtime, "") for f in store.get_file_info(fs.FileSelector(root))
             if f.size == 0 and any(fnmatchcase(f.base_name, names) for names in RESULT_FILES)]
    return written.select(
        F.substring_index("path", "/", -1).alias("file_name"), F.col("modificationTime").alias("written_at"),
        F.col("content").cast("string").alias("document"),
    ).unionByName(spark.createDataFrame(empty, "file_name string, written_at timestamp, document string"))


def read_combined_results(spark: SparkSession, folder: str) -> DataFrame:
    """``(pr_id, document)`` from a run's combined results: files that each hold one JSON object of documents by PR id.

    A null member stands for a PR without a result and is left out.
    """
    members = spark.read.text(folder, wholetext=True).select(F.explode(F.from_json("value", "map<string,string>", STRICT_JSON)).alias("pr", "document"))
    return members.where("document IS NOT NULL").select(F.expr("try_cast(pr AS bigint)").alias("pr_id"), "document")


def is_json(doc: Column) -> Column:
    """True when the text is one JSON value with nothing after it.

    The parser stops at the end of the first value, so the text is put inside
    a list and inside an object: whatever follows its value breaks one of them.
    """
    in_list = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), doc, F.lit("}")), "v string, broken string",
                            {**STRICT_JSON, "columnNameOfCorruptRecord": "broken"})
    return F.coalesce((F.size(in_list) == 1) & in_object["broken"].isNull(), F.lit(False))


def is_json_object(doc: str | Column) -> Column:
    """True when the text parses as JSON and its top value is an object."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.coalesce(doc.rlike(r"^[ \t\n\r]*\{"), F.lit(False)) & is_json(doc)


def invalid_reason(doc: str | Column) -> Column:
    """Why a document is unusable: empty (or blank), not_object, unparsable; null if valid."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return (
        F.when(is_json_object(doc), F.lit(None).cast("string"))
        .when(F.coalesce(strip(doc), F.lit("")) == F.lit(""), F.lit(REASON_EMPTY))
        .when(is_json(doc), F.lit(REASON_NOT_OBJECT))
        .otherwise(F.lit(REASON_UNPARSABLE))
    )


def earliest_versions(results: DataFrame) -> DataFrame:
    """Per file name, the version written first.  Copies of a version are alike, so any one of them serves."""
    return (
        results.groupBy("file_name")
        .agg(F.min_by(F.struct("written_at", "document"), F.col("written_at")).alias("v"))
        .select("file_name", "v.written_at", "v.document")
    )


def stored_documents(results: DataFrame) -> DataFrame:
    """Per file name, the earliest version whose document is a JSON object.

    A stored result is never replaced by a later version.
    """
    return earliest_versions(results.where(is_json_object("document")))


def quarantined_versions(results: DataFrame) -> DataFrame:
    """Unusable versions with their reason, and whether the file was repaired."""
    per_file = Window.partitionBy("file_name")
    flagged = results.select(
        "file_name", "written_at",
        invalid_reason("document").alias("reason"),
        F.max(is_json_object("document").cast("int")).over(per_file).alias("any_valid"),
    )
    return (
        flagged.where(F.col("reason").isNotNull())
        .select("file_name", "written_at", "reason", (F.col("any_valid") == 1).alias("repaired"))
        .dropDuplicates(["file_name", "written_at"])
    )


def _files(locations: Column) -> Column:
    return F.coalesce(
        F.transform(locations, lambda loc: F.coalesce(F.from_json(loc, LOCATION)["filePath"], F.lit(""))),
        F.array().cast("array<string>"),
    )


def flatten_refactorings(documents: DataFrame, with_lines: bool = False) -> DataFrame:
    """One row per (commit, refactoring) element of each document.

    Missing strings give '', missing file lists give [], documents without a
    list of commits give no rows, and repeated elements give repeated rows.
    ``with_lines`` adds ``left_locations``: the code ranges before the change,
    as (filePath, startLine, endLine).
    """
    parsed = documents.select("file_name", F.from_json("document", DOCUMENT).alias("doc"))
    commits = parsed.select("file_name", F.explode("doc.commits").alias("c")).select(
        "file_name", F.from_json("c", COMMIT).alias("c"))
    refs = commits.select("file_name", "c.sha1", F.explode("c.refactorings").alias("r")).select(
        "file_name", "sha1", F.from_json("r", REFACTORING).alias("r"))
    return refs.select(
        "file_name",
        F.coalesce(F.col("sha1"), F.lit("")).alias("sha"),
        F.coalesce(F.col("r.type"), F.lit("")).alias("type"),
        F.coalesce(F.col("r.description"), F.lit("")).alias("description"),
        _files(F.col("r.leftSideLocations")).alias("left_files"),
        _files(F.col("r.rightSideLocations")).alias("right_files"),
        *[F.transform("r.leftSideLocations", lambda loc: F.from_json(loc, LINES)).alias("left_locations")] * with_lines,
    )


def refactoring_total(document: str | Column) -> Column:
    """Number of refactoring elements over all commits; 0 when lists are missing."""
    doc = F.from_json(F.col(document) if isinstance(document, str) else document, DOCUMENT)
    sizes = F.transform(doc["commits"], lambda c: F.coalesce(F.array_size(F.from_json(c, COMMIT)["refactorings"]), F.lit(0)))
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, n: acc + n.cast("bigint"))
    return F.coalesce(total, F.lit(0).cast("bigint"))
