"""Patterns that recur: keyword labels that go together, and events that follow one another in PR timelines."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numeric import ratio
from reviewlens.plans.workspace import materialize

Pattern = tuple[str, ...]


def association_rules(baskets: DataFrame, items: str, least_baskets: int = 2, least_percent: int = 1, least_confidence: float = 0.5) -> DataFrame:
    """Rules "baskets with all of these labels also have that one" over the label lists ``items``.

    A rule's labels occur together in at least ``least_baskets`` baskets and ``least_percent`` of a
    hundred.  Lists without labels are no baskets; a repeated label counts once.
    """
    rows = materialize(baskets.select(F.array_distinct(items).alias("items")).where(F.size("items") > 0), "baskets")
    total = rows.count()
    if not total:
        return rows.sparkSession.createDataFrame(
            [], "if_labels array<string>, then_label string, baskets bigint, support double, confidence double, lift double")
    least = max(least_baskets, -(-total * least_percent // 100))
    # The library rounds the share up to a number of baskets; half a basket less gives exactly `least`.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=least_confidence).fit(rows)
    count = F.round(F.col("support") * total).cast("bigint")
    return model.associationRules.select(
        F.array_sort("antecedent").alias("if_labels"), F.col("consequent")[0].alias("then_label"), count.alias("baskets"),
        ratio(count, F.lit(total)).alias("support"), "confidence", "lift")


def longer(frequent: set[Pattern], events: list[str]) -> list[Pattern]:
    """Patterns one event longer that may be frequent: without any one of their events they are frequent."""
    found = (pattern + (event,) for pattern in sorted(frequent) for event in events)
    return [p for p in found if all(p[:i] + p[i + 1 :] in frequent for i in range(len(p) - 1))]


class Matcher:
    """Which of many patterns a sequence holds, as its events come by in order.

    Every pattern waits for one event at a time, so an event costs only the patterns that wait for it, and
    a sequence of any length needs no more memory than the patterns.
    """

    def __init__(self, patterns: list[Pattern]):
        self.first: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, pattern in enumerate(patterns):
            self.first[pattern[0]].append((number, 1))
        self.patterns = patterns
        self.start()

    def start(self) -> None:
        self.waiting, self.held = {event: list(waiting) for event, waiting in self.first.items()}, []

    def see(self, event: str) -> None:
        for number, matched in self.waiting.pop(event, ()):
            pattern = self.patterns[number]
            if matched == len(pattern):
                self.held.append(number)
            else:
                self.waiting.setdefault(pattern[matched], []).append((number, matched + 1))


def _count_patterns(patterns: dict[str, list[Pattern]]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group, sequence and place."""
        matchers, held, before, matcher = {g: Matcher(p) for g, p in patterns.items()}, Counter(), None, None
        for batch in batches:
            for group, sequence, event in zip(*(batch[c].to_pylist() for c in ("group", "sequence", "event")), strict=True):
                if (group, sequence) != before:
                    if matcher:
                        held.update((before[0], number) for number in matcher.held)
                    before, matcher = (group, sequence), matchers.get(group)
                    if matcher:
                        matcher.start()
                if matcher and matcher.waiting:
                    matcher.see(event)
        if matcher:
            held.update((before[0], number) for number in matcher.held)
        yield pa.record_batch([pa.array([g for g, _ in held], pa.string()), pa.array([n for _, n in held], pa.int64()),
                               pa.array(list(held.values()), pa.int64())], ["group", "number", "n"])

    return count


def frequent_sequences(events: DataFrame, least: int = 20, least_percent: int = 5) -> DataFrame:
    """``(group, pattern, n, total)``: event patterns that many sequences of a group hold.

    ``events`` holds group, sequence, place and event, each place of a sequence once.  A sequence holds a
    pattern if its events occur in that order, others in between allowed; ``n`` is the number of such
    sequences, at least ``least`` and ``least_percent`` of a hundred of the group's ``total``.  Patterns grow
    by one event a round.  Only counts reach the driver, and a sequence streams through its task.
    """
    spark = events.sparkSession
    rows = materialize(events, "event-sequences")
    ordered = rows.repartition("group", "sequence").sortWithinPartitions("group", "sequence", "place").select("group", "sequence", "event")
    totals = {r.group: r.n for r in rows.groupBy("group").agg(F.count_distinct("sequence").alias("n")).collect()}
    needed = {g: max(least, -(-n * least_percent // 100)) for g, n in totals.items()}
    alphabet = defaultdict(list)
    for r in rows.select("group", "event").distinct().orderBy("group", "event").collect():
        alphabet[r.group].append(r.event)
    patterns, found = {g: [(e,) for e in events_] for g, events_ in alphabet.items()}, []
    while any(patterns.values()):
        counts = ordered.mapInArrow(_count_patterns(patterns), "group string, number bigint, n bigint")
        frequent = defaultdict(set)
        for r in counts.groupBy("group", "number").agg(F.sum("n").alias("n")).collect():
            if r.n >= needed[r.group]:
                pattern = patterns[r.group][r.number]
                frequent[r.group].add(pattern)
                found.append((r.group, list(pattern), r.n, totals[r.group]))
        alphabet = {g: [e for e in alphabet[g] if (e,) in p] if all(len(x) == 1 for x in p) else alphabet[g] for g, p in frequent.items()}
        patterns = {g: longer(p, alphabet[g]) for g, p in frequent.items()}
    return spark.createDataFrame(found, "group string, pattern array<string>, n bigint, total bigint")
