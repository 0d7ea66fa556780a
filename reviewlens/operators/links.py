"""Checking the links between tables before they are joined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_audit(links: dict[str, tuple[Column, DataFrame, Column, DataFrame]]) -> DataFrame:
    """Per link, how many referring rows have no key, no target or several targets.

    ``links`` maps a link's name to (referring column, its table, target column,
    its table).  Referring and target rows are counted per key in one
    aggregation, so a key that most rows share is summed before it is shuffled,
    and no rows are joined.
    """
    def side(name: str, key: Column, table: DataFrame, refers: int) -> DataFrame:
        return table.select(F.lit(name).alias("link"), key.cast("string").alias("key"),
                            F.lit(refers).alias("_refers"), F.lit(1 - refers).alias("_target"))

    parts = []
    for name, (key, table, target, targets) in links.items():
        parts += [side(name, key, table, 1), side(name, target, targets, 0).where("key IS NOT NULL")]
    # One row without a count for each link, so that a link between empty tables is listed too.
    spark = parts[0].sparkSession
    parts.append(spark.createDataFrame([(name, None, 0, 0) for name in links], parts[0].schema))
    per_key = reduce(DataFrame.unionByName, parts).groupBy("link", "key").agg(
        F.sum("_refers").alias("_refers"), F.sum("_target").alias("_targets"))

    def referring(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("_refers")).otherwise(0)).cast("bigint")

    return per_key.groupBy("link").agg(
        F.sum("_refers").cast("bigint").alias("rows"),
        referring("key IS NULL").alias("null_keys"),
        referring("key IS NOT NULL AND _targets = 0").alias("unmatched"),
        referring("key IS NOT NULL AND _targets > 1").alias("ambiguous"))
