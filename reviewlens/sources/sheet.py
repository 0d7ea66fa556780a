"""The hand-tagged comment sheet: an all-text export, one row per inline comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the tagged comment sheet, in sheet order.
SHEET_COLUMNS = (
    "pr_id",
    "id_inline",
    "agent",
    "html_url",
    "user_inline",
    "user_type_inline",
    "path",
    "body_inline",
    "matched_keywords",
)


def as_text_sheet(df: DataFrame) -> DataFrame:
    """Every sheet column as text exactly as written; a missing value becomes ''."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in SHEET_COLUMNS])


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet from a headed CSV file without reinterpreting any value.

    Quoted fields may hold commas, quotes and newlines (hence ``multiLine``);
    ``NA`` stays text, spaces are kept and empty fields become ''.  A multi-line
    CSV cannot be split, so convert it once with :func:`store_sheet`.
    """
    schema = ", ".join(f"`{c}` string" for c in SHEET_COLUMNS)
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return as_text_sheet(raw)


def write_sheet_csv(df: DataFrame, path: str) -> None:
    """Write the sheet as headed CSV that :func:`read_sheet_csv` reads back exactly.

    ``path`` must not exist yet: nothing already there is replaced.
    """
    (
        as_text_sheet(df).write
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def store_sheet(df: DataFrame, path: str) -> DataFrame:
    """Store the text sheet as splittable Parquet at a new ``path`` and return the stored copy."""
    sheet = as_text_sheet(df)
    sheet.write.parquet(path)
    return sheet.sparkSession.read.parquet(path)
