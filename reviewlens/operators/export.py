"""Preparing tables for spreadsheet export: clean text and column widths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import sanitize_cell
from reviewlens.sources.versions import write_version

# Widest column of the exported report, in characters.
MAX_COLUMN_WIDTH = 80
COLUMN_PADDING = 2


def sanitize_strings(df: DataFrame) -> DataFrame:
    """Clean every string column for a spreadsheet cell; other columns unchanged."""
    return df.select(*[
        sanitize_cell(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def _text_length(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        # 'yyyy-MM-dd HH:mm:ss', '.ffffff' when there are microseconds, '+00:00':
        # the length does not depend on the time zone used to print it.
        micros = F.unix_micros(c) % F.lit(1_000_000)
        return F.when(c.isNull(), F.lit(0)).otherwise(F.lit(25) + F.when(micros != 0, F.lit(7)).otherwise(F.lit(0)))
    return F.coalesce(F.length(c.cast("string")), F.lit(0))


def column_width_profile(df: DataFrame) -> DataFrame:
    """Per column: min(longest text, header included, + 2, 80), in schema order."""
    fields = df.schema.fields
    longest = df.agg(*[F.max(_text_length(f)).alias(f"_w{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("bigint").alias("position"),
            F.least(
                F.greatest(F.coalesce(F.col(f"_w{i}"), F.lit(0)), F.lit(len(f.name))) + F.lit(COLUMN_PADDING),
                F.lit(MAX_COLUMN_WIDTH),
            ).cast("bigint").alias("width"),
        )
        for i, f in enumerate(fields)
    ])
    return longest.select(F.inline(rows))


def write_tables(tables: dict[str, DataFrame], out_dir: str, sanitize: bool = True) -> dict[str, str]:
    """Write a named set of tables as new versions of ``<out_dir>/<name>``.

    Returns the written version of each table; earlier versions stay untouched
    and readers of the latest version see the new one.
    """
    return {
        name: write_version(sanitize_strings(df) if sanitize else df, f"{out_dir.rstrip('/')}/{name}")
        for name, df in tables.items()
    }
