"""How long suggestions stay unanswered, counting those that were never answered (Kaplan-Meier)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def survival_by_day(durations: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and whole day, the share of subjects whose event has not come yet.

    ``durations`` holds ``group``, ``duration`` (microseconds, at least 0) and ``answered``: whether
    the event ended the duration; otherwise it was only observed that long.  Equal durations are counted
    first, then running totals are taken within each day and over the short list of days, so no task
    sorts all durations of a group.
    """
    # Day d holds the durations above d - 1 days and up to d days.
    day = F.expr(f"(duration + {DAY - 1}) div {DAY}")
    counts = durations.groupBy(group, day.alias("day"), "duration").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("answered").alias("ended"))
    days = counts.groupBy(group, "day").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"))
    later = Window.partitionBy(group).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    after = days.select(group, "day", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("after"))
    in_day = Window.partitionBy(group, "day").orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = counts.withColumn("in_day", F.sum("n").over(in_day)).join(after, [group, "day"])
    kept = risk.groupBy(group, "day").agg(F.product(1 - F.col("ended") / (F.col("in_day") + F.col("after"))).alias("kept"))

    whole = days.groupBy(group).agg(F.max("day").alias("last"), F.sum("n").alias("all")).select(
        group, "all", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("day"))
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = whole.join(days, [group, "day"], "left").join(kept, [group, "day"], "left")
    return filled.select(
        group, "day", F.coalesce(F.sum("ended").over(so_far), F.lit(0)).alias("answered"),
        (F.col("all") - F.coalesce(F.sum("n").over(so_far), F.lit(0))).alias("at_risk"),
        F.product(F.coalesce("kept", F.lit(1.0))).over(so_far).alias("survival"))
