"""Numbering the rows of a large sorted table without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.plans.workspace import materialize


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (a total order) across the whole table.

    A window without ``partitionBy`` would pull every row into one task.  Here
    the table is range-sorted across tasks; each task numbers its own rows, and
    the offset of each task is the running total of the row counts of the tasks
    before it (a table of one row per task, small enough to broadcast).

    The numbered rows are stored once and both steps read them: a second sort
    could cut the ranges elsewhere, and the offsets would not fit.
    """
    local = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)),
        "positions")
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
