"""Follow-up counts and checks without pairing suggestions with commits.

A commit SHA is a follow-up of a suggestion made at time ``t`` when one of its
commit events in the PR is dated strictly after ``t``, i.e. when the SHA's
latest time ``T`` in the PR exceeds ``t``.  So the number of follow-ups is a
count of values greater than ``t``, and "some follow-up touches this file" is
"the latest ``T`` among SHAs touching (PR, file) exceeds ``t``".

Counting uses time buckets: per (PR, bucket) the SHA count is aggregated, later
buckets are summed over a small per-bucket table, and only SHAs in the
suggestion's own bucket are compared with it, in a window over that bucket.
No task ever holds more than one PR's events of one bucket, and no pair of
(suggestion, commit) rows is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket.  A bucket of one PR is the largest group one task sees.
DEFAULT_BUCKET_SECONDS = 3600


def commit_summary(commits: DataFrame) -> DataFrame:
    """Per (PR, SHA), a null SHA included: the latest time of its dated commit events.

    Everything the follow-up checks need from the timeline, in one small table.
    """
    return (
        commits.where(F.col("created_at").isNotNull())
        .groupBy("pr_id", F.col("commit_id").alias("sha"))
        .agg(F.max("created_at").alias("T"))
    )


def sha_times(summary: DataFrame) -> DataFrame:
    """Per (PR, SHA): the latest time of its dated commit events (SHAs only)."""
    return summary.where(F.col("sha").isNotNull())


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def later_sha_counts(suggestions: DataFrame, shas: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Suggestions with ``n_followups``: the SHAs of their PR whose ``T`` is later.

    ``suggestions`` needs comment_id, pr_id and submitted_at; its other
    columns are carried through.  Suggestion and SHA rows form one table; per
    (PR, bucket) it gives the SHA count (for the buckets after a suggestion's)
    and, in a window, the SHAs of the suggestion's own bucket that are later.
    """
    carried = [c for c in suggestions.columns if c not in ("pr_id", "submitted_at")]
    s = suggestions.select(
        "pr_id", F.col("submitted_at").alias("_time"), _bucket("submitted_at", bucket_seconds).alias("_b"),
        F.lit(1).alias("_kind"), F.struct(*carried, "submitted_at").alias("_s"))
    h = shas.select(
        "pr_id", F.col("T").alias("_time"), _bucket("T", bucket_seconds).alias("_b"),
        F.lit(0).alias("_kind"), F.lit(None).cast(s.schema["_s"].dataType).alias("_s"))
    rows = s.unionByName(h)

    # SHAs in buckets strictly after each bucket of the PR.
    per_bucket = rows.groupBy("pr_id", "_b").agg(F.sum(1 - F.col("_kind")).alias("_n"))
    later_buckets = Window.partitionBy("pr_id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    after = per_bucket.select("pr_id", "_b", F.coalesce(F.sum("_n").over(later_buckets), F.lit(0)).alias("_after"))

    # SHAs in the same bucket and strictly later: newest first, a suggestion
    # placed before SHAs of the same time so that ties do not count.
    newest_first = Window.partitionBy("pr_id", "_b").orderBy(F.col("_time").desc(), F.col("_kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("_within", F.sum(1 - F.col("_kind")).over(newest_first)).where(F.col("_kind") == 1)

    return within.join(after, ["pr_id", "_b"]).select(
        "pr_id", "_s.*", (F.col("_within") + F.col("_after")).cast("bigint").alias("n_followups"))


def latest_touch(shas: DataFrame, files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per (PR, path, *extra): the latest ``T`` of a SHA of the PR whose files include the path.

    ``files`` holds (sha, path, *extra) rows.
    """
    return shas.join(files, "sha").groupBy("pr_id", "path", *extra).agg(F.max("T").alias("_touched_at"))


def latest_commit_time(summary: DataFrame) -> DataFrame:
    """Per PR: the latest time of any dated commit event (SHA or not)."""
    return summary.groupBy("pr_id").agg(F.max("T").alias("_last_commit"))


def next_event(asks: DataFrame, events: DataFrame, keys: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``asks`` with ``next``: the earliest event of the same ``keys`` strictly after ``submitted_at``, or null.

    ``events`` holds the keys and ``event``, a struct whose first field ``at`` is its time; events of one time
    are told apart by the further fields.  The next event is that of the ask's own time bucket, else the
    earliest of the later buckets.  Other columns of ``asks`` are carried through.
    """
    carried = [c for c in asks.columns if c not in keys]
    kind = events.schema["event"].dataType
    s = asks.select(*keys, F.col("submitted_at").alias("_time"), F.lit(1).alias("_kind"),
                    F.lit(None).cast(kind).alias("_event"), F.struct(*carried).alias("_s"))
    e = events.select(*keys, F.col("event.at").alias("_time"), F.lit(0).alias("_kind"), F.col("event").alias("_event"),
                      F.lit(None).cast(s.schema["_s"].dataType).alias("_s"))
    rows = s.unionByName(e).withColumn("_b", _bucket("_time", bucket_seconds))

    later_buckets = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    after = rows.groupBy(*keys, "_b").agg(F.min("_event").alias("_first")).select(
        *keys, "_b", F.min("_first").over(later_buckets).alias("_after"))
    # Newest first; at equal times the ask comes before the events, so they do not count.
    newest_first = Window.partitionBy(*keys, "_b").orderBy(F.desc("_time"), F.desc("_kind")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("_within", F.min("_event").over(newest_first)).where("_kind = 1")
    return within.join(after, [*keys, "_b"]).select(*keys, "_s.*", F.coalesce("_within", "_after").alias("next"))


def first_later_commit(suggestions: DataFrame, commits: DataFrame,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Suggestions with ``first_commit``: the time of the PR's earliest commit event with
    a SHA strictly after them, or null.  ``suggestions`` needs pr_id and submitted_at.
    """
    dated = commits.where("created_at IS NOT NULL AND commit_id IS NOT NULL").select(
        "pr_id", F.struct(F.col("created_at").alias("at")).alias("event"))
    found = next_event(suggestions, dated, ["pr_id"], bucket_seconds)
    return found.withColumn("first_commit", F.col("next.at")).drop("next")


def review_rounds(suggestions: DataFrame, commits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per suggestion (comment_id, pr_id, submitted_at): its first follow-up time and the
    reviews (pr_id, submitted_at) of the PR strictly between the two.

    Reviews are counted, never paired with suggestions: those after the suggestion,
    less those at or after the first follow-up.
    """
    made = reviews.where("pr_id IS NOT NULL AND submitted_at IS NOT NULL").select("pr_id", F.col("submitted_at").alias("T"))
    first = first_later_commit(suggestions.select("comment_id", "pr_id", "submitted_at"), commits)
    later = later_sha_counts(first, made).withColumnsRenamed({"n_followups": "_later", "submitted_at": "_suggested"})
    # Times are whole microseconds, so "at or after" is "later than one microsecond before".
    just_before = F.col("first_commit") - F.expr("INTERVAL '0.000001' SECOND")
    ended = later_sha_counts(later.withColumn("submitted_at", F.coalesce(just_before, "_suggested")), made)
    return ended.select(
        "comment_id", "pr_id", F.col("_suggested").alias("submitted_at"), F.col("first_commit").alias("first_followup_at"),
        F.when(F.col("first_commit").isNotNull(), F.col("_later") - F.col("n_followups")).alias("review_rounds"))
