"""PR timelines: repaired event times, commit events and follow-up commits.

Timeline exports lose many commit times.  A missing time is repaired from the
PR's neighbouring events in file order (``seq``): by default from the last
earlier known time, else the first later one.  One PR can hold a large share
of all events, so the repair never puts a whole PR into one task: the events
are cut into ``seq`` ranges (chunks), each chunk is filled on its own, and the
time carried into a chunk comes from a small per-chunk summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.temporal import parse_instant
from reviewlens.operators import followups as fu

# Width of a seq range filled by one window partition.  Events of one PR in one
# range are at most this many, whatever the size of the PR.
DEFAULT_CHUNK_SEQS = 1 << 16

COMMITTED = "committed"

# Suggestions of a PR that are paired with commits together, and the width of the seq
# range whose commits they meet together.
BLOCK_SUGGESTIONS = 256
RANGE_SEQS = 1 << 14

# How follow-up lists are written.  The lists of a PR repeat its SHAs, so a dictionary that
# holds them all saves most of the space; small row groups keep few long lists in memory.
LIST_OPTIONS = {"parquet.dictionary.page.size": str(64 << 20), "parquet.block.size": str(32 << 20)}


def fill_event_times(timeline: DataFrame, direction: str = "forward",
                     chunk_seqs: int = DEFAULT_CHUNK_SEQS) -> DataFrame:
    """One row per ``seq`` with ``parsed_at`` and the repaired ``filled_at``.

    ``forward``: a null time takes the last earlier known time of its PR, else
    the first later one.  ``backward``: the first later one, else the last
    earlier one.  A PR with no time stays null; rows without a PR keep their own
    time.  Known times are never changed.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    parsed = timeline.select(
        "pr_id", "seq", "event", "commit_id",
        parse_instant("created_at").alias("parsed_at"),
        F.expr(f"seq div {int(chunk_seqs)}").alias("_chunk"),
    )
    # Rows sharing a seq are copies; they also share the PR and the chunk, so
    # one exchange on (pr_id, chunk) serves both the deduplication and the
    # chunk windows.
    events = parsed.repartition("pr_id", "_chunk").dropDuplicates(["pr_id", "_chunk", "seq"])

    in_chunk = Window.partitionBy("pr_id", "_chunk").orderBy("seq")
    if direction == "forward":
        local = F.last("parsed_at", ignorenulls=True).over(
            in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        # Latest first, so that the frame only grows and one pass fills the chunk.
        latest_first = Window.partitionBy("pr_id", "_chunk").orderBy(F.desc("seq"))
        local = F.last("parsed_at", ignorenulls=True).over(
            latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled_local = events.withColumn("_local", local)

    # Per-chunk summary straight from the scan: copies do not change it, and
    # partial aggregation shuffles one row per chunk and task.
    known_seq = F.when(F.col("parsed_at").isNotNull(), F.col("seq"))
    chunks = parsed.groupBy("pr_id", "_chunk").agg(
        F.max_by("parsed_at", known_seq).alias("_last"),
        F.min_by("parsed_at", known_seq).alias("_first"),
    ).where(F.col("pr_id").isNotNull())
    across = Window.partitionBy("pr_id").orderBy("_chunk")
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if direction == "forward":
        carry = F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
        fallback = F.first("_first", ignorenulls=True).over(whole)
    else:
        latest_first = Window.partitionBy("pr_id").orderBy(F.desc("_chunk"))
        carry = F.last("_first", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
        fallback = F.last("_last", ignorenulls=True).over(whole)
    carried = chunks.select("pr_id", "_chunk", carry.alias("_carry"), fallback.alias("_fallback"))

    out = filled_local.join(carried, ["pr_id", "_chunk"], "left")
    filled = F.when(F.col("pr_id").isNull(), F.col("parsed_at")).otherwise(
        F.coalesce("parsed_at", "_local", "_carry", "_fallback"))
    return out.select("pr_id", "seq", "event", "commit_id", "parsed_at", filled.alias("filled_at"))


def commit_events(filled: DataFrame) -> DataFrame:
    """Commit events after the repair (the filter follows the fill)."""
    return filled.where(F.col("event") == F.lit(COMMITTED)).select(
        "pr_id", "seq", "commit_id", F.col("filled_at").alias("created_at"))


def timestamp_coverage(commits: DataFrame) -> DataFrame:
    return commits.agg(
        F.count(F.lit(1)).alias("commit_events"),
        F.count("created_at").alias("with_time"),
    ).withColumn("pct_with_time", F.try_divide(F.col("with_time").cast("double"), F.col("commit_events")) * 100)


def timed_suggestions(flagged_on_prs: DataFrame, selected_prs: DataFrame | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Flagged comments of selected PRs whose review time parses.

    Pass ``selected_prs`` when ``flagged_on_prs`` is not already limited to them.
    """
    s = flagged_on_prs
    if selected_prs is not None:
        s = s.join(selected_prs.select("pr_id"), "pr_id", "left_semi")
    return (
        s.select("comment_id", "pr_id", "path", parse_instant("submitted_at").alias("submitted_at"), *keep)
        .where(F.col("submitted_at").isNotNull())
    )


def _blocks(suggestions: DataFrame) -> DataFrame:
    """Suggestions with ``_block``: about BLOCK_SUGGESTIONS neighbours in time of one PR share a number."""
    s = suggestions.where("pr_id IS NOT NULL AND submitted_at IS NOT NULL").select(
        "comment_id", "pr_id", F.col("path").alias("comment_path"), "submitted_at")
    ranked = fu.later_sha_counts(s, s.select("pr_id", F.col("submitted_at").alias("T")))
    return ranked.withColumn("_block", F.expr(f"n_followups div {BLOCK_SUGGESTIONS}")).drop("n_followups")


def later_commit_pairs(suggestions: DataFrame, commits: DataFrame, listed: bool = False) -> DataFrame:
    """Every commit event of the suggestion's PR dated strictly after it.

    Both inputs are read several times, so they should be stored tables.  A block of suggestions
    meets a ``seq`` range of commits as a whole, so the pairs of a large PR are made in many
    tasks.  They come out commit by commit, each time with the same run of suggestions: stored
    as Parquet, a pair then takes far less than its values.

    With ``listed``, one row per comment that has later commits, with these in seq order
    in the list ``later``.  Only commits are shuffled for it, once per block, never pairs.
    """
    s = _blocks(suggestions)
    dated = commits.where("pr_id IS NOT NULL AND created_at IS NOT NULL").select(
        "pr_id", "seq", "commit_id", F.col("created_at").alias("commit_time"))
    if listed:
        return _later_lists(s, dated)
    asked = s.groupBy("pr_id", "_block").agg(
        F.array_sort(F.collect_list(F.struct("submitted_at", "comment_id", "comment_path"))).alias("_asked"),
        F.min("submitted_at").alias("_from"), F.max("submitted_at").alias("_to"))
    dated = dated.withColumn("_range", F.coalesce(F.expr(f"seq div {RANGE_SEQS}"), F.lit(-1)))
    ranges = dated.groupBy("pr_id", "_range").agg(F.max("commit_time").alias("_until"))
    made = dated.groupBy("pr_id", "_range").agg(
        F.array_sort(F.collect_list(F.struct("commit_time", "seq", "commit_id"))).alias("_made"))
    met = asked.join(ranges, "pr_id").where("_until > _from").drop("_until").join(made, ["pr_id", "_range"])
    each = met.select("pr_id", "_asked", "_from", "_to", F.explode("_made").alias("c")).where("c.commit_time > _from")
    before = F.when(F.col("c.commit_time") > F.col("_to"), F.col("_asked")).otherwise(
        F.filter("_asked", lambda a: a["submitted_at"] < F.col("c.commit_time")))
    return each.select("pr_id", "c", F.explode(before).alias("s")).select(
        "s.comment_id", "pr_id", "s.comment_path", "c.seq", "c.commit_id", "c.commit_time")


def _later_lists(blocks: DataFrame, dated: DataFrame) -> DataFrame:
    starts = blocks.groupBy("pr_id", "_block").agg(F.min("submitted_at").alias("_from"))
    # Dealt out by block first: lists are then built once, not in parts that are merged.
    made = (
        dated.join(starts, "pr_id").where("commit_time > _from").repartition("pr_id", "_block")
        .groupBy("pr_id", "_block").agg(
            F.array_sort(F.collect_list(F.struct("seq", "commit_id", "commit_time"))).alias("_made"),
            F.max("commit_time").alias("_until"))
    )
    # What follows any of a comment's copies follows the earliest one.
    s = blocks.groupBy("pr_id", "comment_id", "comment_path").agg(F.min_by(F.struct("submitted_at", "_block"), "submitted_at").alias("s")).select(
        "pr_id", "comment_id", "comment_path", "s.*")
    return s.join(made, ["pr_id", "_block"]).where("_until > submitted_at").select(
        "comment_id", "pr_id", "comment_path",
        F.filter("_made", lambda c: c["commit_time"] > F.col("submitted_at")).alias("later"))


def followup_commits(pairs: DataFrame) -> DataFrame:
    """Per (PR, comment, path): distinct non-null follow-up SHAs in seq order.

    ``pairs`` are rows of :func:`later_commit_pairs`, or its lists, which scale to PRs with many commits.
    """
    if "later" not in pairs.columns:
        pairs = pairs.where(F.col("comment_path").isNotNull()).groupBy("pr_id", "comment_id", "comment_path").agg(
            F.array_sort(F.collect_list(F.struct("seq", "commit_id"))).alias("later"))
    shas = F.transform(F.filter("later", lambda c: c["commit_id"].isNotNull()), lambda c: c["commit_id"])
    return (
        pairs.where(F.col("comment_path").isNotNull())
        .select("pr_id", "comment_id", "comment_path", F.array_distinct(shas).alias("followup_shas"))
        .withColumn("n_followups", F.size("followup_shas").cast("bigint"))
    )


def followup_stats(followups: DataFrame) -> DataFrame:
    return followups.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("n_followups").alias("mean_followups"),
        F.coalesce(F.sum("n_followups"), F.lit(0)).cast("bigint").alias("total_followups"),
    )


def followup_counts(suggestions: DataFrame, summary: DataFrame) -> DataFrame:
    """Per suggestion: follow-up SHA count and whether any commit event is later.

    ``summary`` is ``followups.commit_summary`` of the commit events.  Computed
    without pairing suggestions with commits (see ``followups``).
    """
    s = suggestions.select("comment_id", "pr_id", "path", "submitted_at", *(
        ["agent"] if "agent" in suggestions.columns else []))
    last = fu.latest_commit_time(summary)
    return (
        fu.later_sha_counts(s, fu.sha_times(summary)).join(last, "pr_id", "left")
        .withColumn("has_later_commit", F.coalesce(F.col("_last_commit") > F.col("submitted_at"), F.lit(False)))
        .drop("_last_commit")
    )


def followups_by_agent(counts: DataFrame) -> DataFrame:
    """Per agent: suggestions, those with a follow-up, mean follow-ups (zeros in)."""
    return counts.groupBy("agent").agg(
        F.count(F.lit(1)).alias("suggestions"),
        F.count_if(F.col("n_followups") > 0).alias("with_followup"),
        F.avg("n_followups").alias("avg_followups"),
    )


def followup_rows(counts: DataFrame) -> DataFrame:
    """The suggestions that have a follow-up row: a path and a later commit event."""
    return counts.where(F.col("path").isNotNull() & F.col("has_later_commit"))


def followup_quantiles(followups: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``n_followups``."""
    q = F.percentile_approx("n_followups", [0.5, 0.9, 0.99], accuracy)
    return followups.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "rows",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
