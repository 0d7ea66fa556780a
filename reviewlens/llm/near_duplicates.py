"""Texts that share most of their word sequences (Jaccard join on five-word shingles).

Candidates come from an LSH forest.  Every tree is a prefix trie: it keeps the texts
sorted by another series of minimum hashes.  Texts first meet where whole series agree,
then at shorter and shorter prefixes, until all trees together find the target share
of the pairs that are just similar enough.  Close copies meet early; from there on, one
of them stands for the others in that tree, so a large group of copies stays small.

Candidates only tell which texts have to be compared.  Each connected set of them is
then verified exactly on its shingles, in blocks, so a set of any size is spread over
many tasks.  Links are counted where they are found and never listed as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe import slices
from reviewlens.llm.runs import runs
from reviewlens.llm.text_codes import mix, word_hashes
from reviewlens.operators.graph import components
from reviewlens.plans.workspace import materialize
from reviewlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
TARGET_RECALL = 0.995
# Minimum hashes of a text in each tree, and bytes of each.
LONGEST_PREFIX = 8
HASH_BYTES = 4
# A copy this close can stand for a text.  It may do so twice in a row, so a text that is similar to
# the hidden one has at least 0.8 - 2 * (1 - 0.9) in common with the one that stands for it.
CLOSE_COPY = 0.9
ESTIMATE_MARGIN = 2 * (1 - CLOSE_COPY)
# Texts that are kept at once before their close copies are looked for.
KEPT_AT_ONCE = 4
# Bytes that are compared at once to estimate similarities.
COMPARED_AT_ONCE = 32_000_000
# Texts of one candidate set that are verified together.
BLOCK = 1000


def shingles(texts: list[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's number of them.

    A shorter text is one shingle, and a text without words has none.
    """
    words, counts = word_hashes(texts)
    made = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    first, last = np.cumsum(counts) - counts, np.cumsum(counts)
    text = np.repeat(np.arange(len(texts)), made)
    at = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    words, out = np.append(words, np.uint64(0)), np.zeros(len(text), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[np.where(at + k < last[text], at + k, len(words) - 1)]
    return mix(out), made


def prefix_length(similarity: float, trees: int, recall: float) -> int:
    """The longest prefix at which ``trees`` trees find ``recall`` of the pairs that are just similar enough."""
    length = 1
    while length < LONGEST_PREFIX and 1 - (1 - similarity ** (length + 1)) ** trees >= recall:
        length += 1
    return length


def signatures(texts: list[str | None], trees: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimum hashes of every text as sortable bytes, tree after tree; and which texts have words."""
    hashes, made = shingles(texts)
    some = made > 0
    first = (np.cumsum(made) - made)[some]
    random = np.random.default_rng(11)
    least = np.zeros((len(texts), trees * LONGEST_PREFIX), ">u4")
    for k in range(least.shape[1] if some.any() else 0):
        factor, shift = random.integers(0, 2**63, 2, np.uint64)
        least[some, k] = mix(np.minimum.reduceat((hashes ^ shift) * (factor | np.uint64(1)), first)) >> np.uint64(32)
    return least.view(np.uint8).reshape(len(texts), -1), some


def alike(marks: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of every text of ``marks`` to every one of ``others``, by one byte of each minimum hash."""
    wide = max(1, COMPARED_AT_ONCE // max(1, others.size))
    equal = np.vstack([(marks[i : i + wide, None, :] == others[None, :, :]).mean(axis=2, dtype=np.float32)
                       for i in range(0, len(marks), wide)])
    return (equal - 1 / 256) / (1 - 1 / 256)


def linked(count: int, near) -> np.ndarray:
    """For ``count`` texts, the first one of each one's connected set; ``near(some, others)`` tells who is linked."""
    root, rest = np.full(count, -1), np.arange(count)
    while len(rest):
        seed, rest = rest[0], rest[1:]
        root[seed] = seed
        waiting = np.array([seed])
        while len(waiting) and len(rest):
            now, waiting = waiting[:64], waiting[64:]
            met = near(now, rest).any(axis=0)
            root[rest[met]] = seed
            waiting, rest = np.append(waiting, rest[met]), rest[~met]
    return root


EDGES = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def edge_batch(keys: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.binary()), pa.array(other, pa.binary())], schema=EDGES)


def nodes(prefixes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every stretch of equal neighbouring rows, single rows left out."""
    start = np.flatnonzero(np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1)))
    end = np.append(start[1:], len(prefixes))
    shared = end - start > 1
    return zip(start[shared].tolist(), end[shared].tolist(), strict=True)


def stand_ins(marks: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """For every text the position of a close copy that stands for it, or its own; those that ``stays`` keep theirs."""
    place, left = np.arange(len(marks)), np.argsort(~stays, kind="stable")
    while len(left) > KEPT_AT_ONCE:
        kept, left = left[:KEPT_AT_ONCE], left[KEPT_AT_ONCE:]
        near = alike(marks[kept], marks[left])
        hidden = (near.max(axis=0) >= CLOSE_COPY) & ~stays[left]
        place[left[hidden]] = kept[near.argmax(axis=0)[hidden]]
        left = left[~hidden]
    return place


def _byte_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1 if values else 0)


def first_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``count`` texts, the first one of each one's connected set; ``a`` and ``b`` are linked."""
    first = np.arange(count)
    while (first[a] != first[b]).any():
        least = np.minimum(first[a], first[b])
        for end in (a, b, first[a], first[b]):
            np.minimum.at(first, end, least)
        first = first[first]
    return first[first]


def _plant(trees: int):
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row ``(branch, key, marks)`` for every text in every tree, unless a close copy stands for it there.

        That copy agrees on the whole series of the tree.  Such texts are linked by rows with ``near``, one for
        each text however many trees it is hidden in.
        """
        schema = pa.schema([(name, pa.binary()) for name in ("branch", "key", "marks", "near")])
        for batch in batches:
            batch = batch.sort_by("key")
            keys, series = np.array(batch["key"].to_pylist(), dtype=object), _byte_rows(batch["signature"])
            if not len(keys):
                continue
            marks = np.ascontiguousarray(series[:, HASH_BYTES - 1 :: HASH_BYTES])
            all_marks, places = pa.array([m.tobytes() for m in marks], pa.binary()), []
            for tree, own in enumerate(np.split(series, trees, axis=1)):
                order, place = np.lexsort(own.T[::-1]), np.arange(len(keys))
                for start, end in nodes(own[order]):
                    group = order[start:end]
                    place[group] = group[stand_ins(marks[group], np.zeros(len(group), bool))]
                goes_on = np.flatnonzero(place == np.arange(len(keys)))
                places.append(place)
                yield pa.record_batch([
                    pa.array([bytes([tree]) + o.tobytes() for o in own[goes_on]], pa.binary()), pa.array(keys[goes_on], pa.binary()),
                    all_marks.take(pa.array(goes_on)), pa.nulls(len(goes_on), pa.binary())], schema=schema)
            first = first_linked(len(keys), np.tile(np.arange(len(keys)), trees), np.concatenate(places))
            hidden = np.flatnonzero(first != np.arange(len(keys)))
            copies, near = pa.array(keys[hidden], pa.binary()), pa.array(keys[first[hidden]], pa.binary())
            # These rows are only passed on, so any place will do.
            yield pa.record_batch([copies, copies, pa.nulls(len(copies), pa.binary()), near], schema=schema)

    return plant


def _climb(shortest: int, least: float):
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links texts that look similar where they meet in a tree, from whole series to the ``shortest`` prefix.

        Rows come sorted by branch.  Only what is left of the last, open node is kept for the next batch.
        """
        keys = branches = marks = stays = None
        for batch in batches:
            passed = batch.filter(batch["near"].is_valid())
            if len(passed):
                yield pa.record_batch([passed["near"], passed["key"]], schema=EDGES)
            batch = batch.filter(batch["near"].is_null())
            if not len(batch):
                continue
            new = np.array(batch["key"].to_pylist(), dtype=object), _byte_rows(batch["branch"]), _byte_rows(batch["marks"]), np.zeros(len(batch), bool)
            keys, branches, marks, stays = new if keys is None else (
                np.concatenate(x) for x in zip((keys, branches, marks, stays), new, strict=True))
            by_key = np.argsort(np.argsort(keys))
            live, known, hidden = np.arange(len(keys)), np.ones(len(keys), int), np.zeros(len(keys), bool)
            for length in range(LONGEST_PREFIX, shortest - 1, -1):
                for start, end in nodes(branches[live, : 1 + HASH_BYTES * length]):
                    group = live[start:end]
                    if known[group[0]] == len(group):  # nobody new since the longer prefix
                        continue
                    group = group[np.argsort(by_key[group])]  # all trees link to the smallest key they can
                    own = marks[group]
                    root = linked(len(group), lambda some, rest, own=own: alike(own[some], own[rest]) >= least)
                    other = root != np.arange(len(group))
                    if other.any():
                        yield edge_batch(keys[group[root[other]]], keys[group[other]])
                    place = stand_ins(own, stays[group])
                    gone = place != np.arange(len(group))
                    stays[group[place[gone]]] = True
                    hidden[group[gone]] = True
                    known[group] = len(group) - gone.sum()
                live = live[~hidden[live]]
            node = branches[:, : 1 + HASH_BYTES * shortest]
            live = live[(node[live] == node[-1]).all(axis=1)]
            keys, branches, marks, stays = keys[live], branches[live], marks[live], stays[live]

    return climb


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[here], column[here] - start] = 1
        out += has @ has.T
    return out


def _verify(similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts the links of every text within its block, or across two blocks, and links it to the first of its set."""
        for group in runs(batches, "blocks"):
            _, first = np.unique(np.array(group["key"].to_pylist(), dtype=object), return_index=True)
            group = group.take(pa.array(first))  # a repeated row counts once
            keys, block = np.array(group["key"].to_pylist(), dtype=object), group["block"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            sizes, both = np.array([len(s) for s in sets]), common(sets)
            links = both >= similarity * (sizes[:, None] + sizes - both) - 1e-6
            np.fill_diagonal(links, False)
            if not group["within"][0].as_py():  # pairs of one block are counted where it is alone
                links &= block[:, None] != block
            root = linked(len(keys), lambda some, rest: links[np.ix_(some, rest)])
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(keys[root], pa.binary()),
                                   pa.array(links @ group["copies"].to_numpy())], ["a", "b", "links"])

    return verify


def text_key(text: str = "text") -> Column:
    """What tells texts apart: null for a null text."""
    return F.unhex(F.md5(text))


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, trees: int = TREES,
                      recall: float = TARGET_RECALL, block: int = BLOCK) -> DataFrame:
    """``(key, component, class_id, n_links)`` for every different text of ``docs (doc_id, text)`` that has a link.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``similarity``.  ``class_id`` is the smallest doc_id that links lead to, ``n_links`` the number of other
    rows that the text is linked to, equal texts included.  Texts that are null or have no word are linked to
    none.  At least the share ``recall`` of the pairs that are just similar enough is found.
    """
    shortest = prefix_length(similarity, trees, recall)

    @F.arrow_udf("binary")
    def sign(texts: pa.Array) -> pa.Array:
        signed = [signatures(part, trees) for part in slices(texts)]
        return pa.array([row.tobytes() if has else None for rows, some in signed for row, has in zip(rows, some, strict=True)], pa.binary())

    @F.arrow_udf("binary")
    def shingle_set(texts: pa.Array) -> pa.Array:
        sets = []
        for part in slices(texts):
            hashes, made = shingles(part)
            sets += [np.unique(x).tobytes() for x in np.split(hashes, np.cumsum(made)[:-1])]
        return pa.array(sets, pa.binary())

    rows = docs.select("doc_id", "text", text_key().alias("key"))
    signed = materialize(rows.select("doc_id", "key", sign.asNondeterministic()("text").alias("signature"))
                         .filter("signature IS NOT NULL"), "near-duplicates")
    texts = materialize(signed.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "near-duplicates")

    planted = texts.select("key", "signature").mapInArrow(_plant(trees), "branch binary, key binary, marks binary, near binary")
    candidates = components(
        planted.repartition(F.substring("branch", 1, 1 + HASH_BYTES * shortest)).sortWithinPartitions("branch")
        .mapInArrow(_climb(shortest, similarity - ESTIMATE_MARGIN), "a binary, b binary"))

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    compared = (candidates.join(sizes, "component").withColumnRenamed("node", "key")
                .join(texts.select("key", "doc_id", "copies"), "key")
                .withColumn("block", F.expr("CAST(pmod(xxhash64(key), blocks) AS INT)")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # One row of each text, which may be one without a doc_id.
    same = (rows["key"] == compared["key"]) & rows["doc_id"].eqNullSafe(compared["doc_id"])
    pairs = (rows.join(compared, same).drop(rows["key"])
             .select("key", "component", "copies", "block", "blocks", shingle_set.asNondeterministic()("text").alias("shingles"))
             .select("*", other.alias("other"))
             .select("key", "copies", "block", "shingles", (F.col("block") == F.col("other")).alias("within"),
                     F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("blocks")))
    verified = materialize(pairs.repartition("blocks").sortWithinPartitions("blocks")
                           .mapInArrow(_verify(similarity), "a binary, b binary, links bigint"), "near-duplicates")

    classes = components(verified.select("a", "b"))
    links = verified.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    known = (texts.select("key", "doc_id", "copies").join(links, "key", "left")
             .join(classes.withColumnRenamed("node", "key"), "key", "left")
             .filter("copies > 1 OR component IS NOT NULL")
             .withColumn("component", F.coalesce("component", "key")))
    first = known.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return known.join(first, "component").select(
        "key", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row of ``docs``, with the options of :func:`duplicate_classes`.

    A row without links is a class of its own.
    """
    known = duplicate_classes(docs, **options).drop("component")
    return docs.select("doc_id", text_key().alias("key")).join(known, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without links, and of every class one row with the smallest doc_id.

    Rows whose text is null or has no word have no links and are all kept, repeated ones too; of other repeated
    rows one is kept.  All columns of ``docs``, whatever their names, are returned as they are.
    """
    known = duplicate_classes(docs, **options).select("key", "component", "class_id")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("key")).join(known, "key", "left")
    first = rows.filter(F.col("component").isNotNull() & F.col("doc_id").eqNullSafe(F.col("class_id"))).dropDuplicates(["component"])
    return rows.filter("component IS NULL").unionByName(first).select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
