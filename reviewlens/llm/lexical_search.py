"""Ranked search for many queries at once, straight from the texts.

No index of the documents is kept.  The terms of all queries form one automaton
(Aho-Corasick) that every task runs over its texts: one pass counts in how many
documents each term occurs, a second one scores the documents and keeps the best of
each query.  Every term is guarded by a space on both sides, and texts are written with
one space for every sign between terms, so only whole terms match.

Queries are searched in blocks of bounded size, so the automaton stays small however
many there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.plans.workspace import materialize
from reviewlens.sources.tables import read_table

BEST = 10
# Bytes of query texts that are searched together, which bounds the automaton and the table of terms by queries.
BLOCK_BYTES = 128 << 10
# Cells of the table of documents by queries that a task scores at once.
CELLS = 4_000_000
SCALE = 1_000_000_000
# Terms consist of ASCII letters and digits and of all signs beyond ASCII; of these, only A-Z is lower-cased.
SPACE = ord(" ")
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else SPACE for b in bytes(range(256)).lower())


def plain(text: bytes | None) -> bytes:
    """The UTF-8 text with its terms in lower case and spaces between them, before them and behind them."""
    return b" " + (text or b"").translate(PLAIN) + b" "


def count_terms(text: bytes) -> int:
    """Number of terms of a plain text."""
    inside = np.frombuffer(text, np.uint8) != SPACE
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]))


@dataclass
class Queries:
    """The terms of a block of queries and the automaton that finds them."""

    item_ids: list[int | None]
    terms: list[bytes]
    has: np.ndarray  # terms by queries: 1 if the query has the term
    automaton: ahocorasick.Automaton | None

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Queries:
        texts: dict[int | None, set[bytes]] = {}
        for item_id, text in rows:
            texts.setdefault(item_id, set()).update(plain((text or "").encode()).split())
        terms = sorted(set().union(*texts.values()))
        number = {term: i for i, term in enumerate(terms)}
        has = np.zeros((len(terms), len(texts)))
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            automaton.add_word(f" {term.decode('latin-1')} ", i)
        for column, own in enumerate(texts.values()):
            has[[number[t] for t in own], column] = 1
        if terms:
            automaton.make_automaton()
        return cls(list(texts), terms, has, automaton if terms else None)

    def counts(self, text: bytes) -> Counter[int]:
        """How often each term occurs in a plain text."""
        return Counter(i for _, i in self.automaton.iter(text.decode("latin-1"))) if self.automaton else Counter()


def _statistics(shared):
    """Per task: number -2 has the documents with a term, -1 all terms, and the others the documents that hold a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                text = plain(text.as_py())
                size = count_terms(text)
                found.update({-2: size > 0, -1: size})
                found.update(shared.value.counts(text).keys())
        yield pa.record_batch([pa.array(list(found.keys()), pa.int32()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    return count


class Best:
    """The best documents of every query so far."""

    def __init__(self, queries: int, size: int):
        self.size, self.floor = size, np.zeros(queries)  # a document below the floor is not among the best
        self.rows = np.zeros((4, 0), np.int64)  # query, score, whether the doc_id is null, doc_id

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, null: np.ndarray) -> None:
        row, query = np.nonzero((scores > 0) & (scores >= self.floor))
        new = np.stack([query, scores[row, query].astype(np.int64), null[row], doc_ids[row]])
        rows = np.hstack([self.rows, new])
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.floor)))
        place = np.arange(rows.shape[1]) - first[rows[0]]
        last = place == self.size - 1
        self.floor[rows[0, last]] = rows[1, last]
        self.rows = rows[:, place < self.size]


def _scores(shared, weights: np.ndarray, documents: int, all_terms: int, size: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of this task for every query."""
        queries: Queries = shared.value
        best, at_once = Best(len(queries.item_ids), size), max(1, CELLS // max(1, *queries.has.shape))
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                values = np.zeros((len(part), len(queries.terms)))
                for row, text in enumerate(part["text"]):
                    text = plain(text.as_py())
                    tf = queries.counts(text)
                    if tf:
                        longer = 10 + 90 * count_terms(text) * documents // all_terms
                        often = np.fromiter(tf.values(), np.int64, len(tf))
                        values[row, np.fromiter(tf.keys(), np.int64, len(tf))] = SCALE * often // (1000 * often + 8 * longer)
                # Whole numbers below 2 ** 53, so sums of doubles are exact.
                doc_ids = part["doc_id"]
                best.add((values * weights) @ queries.has, doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False))
        query, score, null, doc_id = best.rows
        yield pa.record_batch([pa.array([queries.item_ids[q] for q in query], pa.int64()), pa.array(doc_id, pa.int64(), mask=null > 0),
                               pa.array(score)], ["item_id", "doc_id", "score"])

    return score


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` highest-scoring rows of ``docs (doc_id, text)`` for every item.

    ``items`` is ``(item_id, text)``; rows that repeat an item_id are one item with the terms of all of them.
    A rarer term weighs more, a further occurrence adds less, and long documents count for less.  Documents
    without any of an item's terms are left out, so an item may have fewer rows, and one without terms has none.
    Equal scores are ranked by ascending doc_id, null last; rows that repeat a doc_id are documents of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        queries = Queries.of([tuple(r) for r in rows])
        if not queries.terms:
            continue
        shared = spark.sparkContext.broadcast(queries)
        counted = texts.mapInArrow(_statistics(shared), "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
        counts = {r.term: r.n for r in counted}
        documents, all_terms = counts.get(-2, 0), counts.get(-1, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(queries.terms))])
        top = texts.mapInArrow(_scores(shared, weights, documents, all_terms, best), "item_id bigint, doc_id bigint, score bigint")
        found = found.unionByName(materialize(top, "lexical-search"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
