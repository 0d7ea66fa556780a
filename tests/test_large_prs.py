"""PRs with many commits and suggestions: results stay whole and small on disk."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import timeline as tl
from reviewlens.plans import detector_run as dr
from tests.compare import same_rows, spark_rows


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="large-", dir="/tmp")


def suggestions(spark, n):
    return spark.range(n).select(
        F.col("id").alias("comment_id"), F.lit(7).cast("long").alias("pr_id"), F.concat(F.lit("f"), F.col("id") % 9).alias("path"),
        F.timestamp_seconds(F.col("id") * 10).alias("submitted_at"))


def test_pairs_of_a_large_pr_take_little_space(spark, out):
    commits = spark.range(60_000).select(
        F.lit(7).cast("long").alias("pr_id"), F.col("id").alias("seq"), F.sha1(F.col("id").cast("string")).alias("commit_id"),
        F.timestamp_seconds(F.col("id") + 1000).alias("created_at"))
    tl.later_commit_pairs(suggestions(spark, 40), commits).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    assert pairs.count() == pairs.distinct().count() == 40 * 60_000
    size = sum(os.path.getsize(f"{out}/pairs/{f}") for f in os.listdir(f"{out}/pairs"))
    assert size < 5 * 40 * 60_000


def test_lists_hold_what_the_pairs_hold(spark):
    # Made-up commits with repeated and missing SHAs, missing times and times equal to a suggestion's.
    rng = random.Random(5)
    rows = [(rng.choice([7, 8, None]), i, rng.choice([None, *"abcdefgh"]), rng.choice([None, *range(0, 7000, 10)])) for i in range(900)]
    commits = spark.createDataFrame(rows, "pr_id long, seq long, commit_id string, at long").select(
        "pr_id", "seq", "commit_id", F.timestamp_seconds("at").alias("created_at"))
    asked = suggestions(spark, 700).withColumn("path", F.when(F.col("comment_id") % 5 > 0, F.col("path")))
    pairs = tl.later_commit_pairs(asked, commits)
    want = asked.alias("s").join(commits.alias("c"), "pr_id").where("c.created_at > s.submitted_at").select(
        "comment_id", "pr_id", F.col("path").alias("comment_path"), "seq", "commit_id", F.col("created_at").alias("commit_time"))
    ok, why = same_rows(spark_rows(pairs)[1], spark_rows(want)[1])
    assert ok, why
    lists = tl.followup_commits(tl.later_commit_pairs(asked, commits, listed=True))
    ok, why = same_rows(spark_rows(lists)[1], spark_rows(tl.followup_commits(want))[1])
    assert ok, why


def nothing_found(item):
    return None


def test_quick_analyses_take_few_waves(spark, out):
    items = spark.range(200).select(
        F.lit("pr").alias("item_kind"), F.col("id").alias("pr_id"), F.lit(None).cast("string").alias("sha"), F.lit("u").alias("clone_url"),
        F.concat(F.lit("pr_"), "id", F.lit(".json")).alias("result_file"), F.col("id").alias("number"))
    done = dr.analyse_in_waves(spark, items, f"{out}/store", nothing_found, items_per_task=1, parallelism=4)
    assert sorted(r.pr_id for r in done.collect()) == list(range(200))
    assert len(os.listdir(f"{out}/store_attempts")) < 6
