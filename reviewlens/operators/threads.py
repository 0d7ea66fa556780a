"""Discussion threads: review comments connected by reply links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators.graph import components


def thread_links(current: DataFrame) -> DataFrame:
    """What ``review_threads`` needs of current comments: whether the text suggests a refactoring, but not the text."""
    return current.select("id", "in_reply_to_id", "user", text.is_refactoring("body").alias("is_refactoring"))


def review_threads(comments: DataFrame) -> DataFrame:
    """One row per thread of ``comments`` (see ``thread_links``), single comments included.

    A reply links its comment to the answered id, whether or not that comment
    exists, so replies to the same deleted comment stay together.  A flagged
    comment is answered when another comment replies to it directly.
    """
    links = comments.where("in_reply_to_id IS NOT NULL AND in_reply_to_id <> id").select(
        F.col("id").alias("a"), F.col("in_reply_to_id").alias("b"))
    answered = links.select(F.col("b").alias("id")).distinct().withColumn("_answered", F.lit(True))
    thread = components(links).withColumnRenamed("node", "id")
    rows = (
        comments.select("id", "user", F.col("is_refactoring").alias("_flagged"))
        .join(thread, "id", "left").join(answered, "id", "left")
        .withColumn("_thread", F.coalesce("component", "id"))
    )
    return rows.groupBy("_thread").agg(
        F.min("id").alias("thread_id"),
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("user").alias("participants"),
        F.count_if("_flagged").alias("suggestions"),
        F.count_if(F.col("_flagged") & F.col("_answered").isNotNull()).alias("answered_suggestions"),
    ).drop("_thread")
