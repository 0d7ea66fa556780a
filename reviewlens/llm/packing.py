"""Packing token sequences of many lengths into sequences of one fixed size.

Every partition packs its own items by best fit, longest first.  Sequences that
are nearly full are done.  The others go on as items of their own: fewer tasks
each take the underfull sequences of several former tasks and pack them again,
until one task's worth is left.  Only integers are moved; texts stay behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe import codec_of, read_tokenizer, slices
from reviewlens.plans.workspace import materialize
from reviewlens.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
# A sequence with at most this share of free places is not packed again.
NEARLY_FULL = 0.002
# Items that one task packs at once; a larger partition is packed in several goes.
ITEMS_AT_ONCE = 400_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there: longest items first, each into the fullest bin that takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms is set while a bin has exactly r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, made
            made += 1
        bins[i], offsets[i] = target, capacity - room
        left = room - size
        by_room[left].append(target)
        rooms |= 1 << left
    return bins, offsets


def _pack_level(capacity: int, least_fill: int, at_once: int, level: int):
    """The task of one level.  At level 0 every row is an item, later every underfull sequence is."""

    def repack(rows: pa.Table, first_number: int) -> tuple[pa.Table, int]:
        length, offset = rows["filled"].to_numpy(), rows["offset"].to_numpy()
        if level:
            _, first, item = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        else:
            first = item = np.arange(len(length))
        bins, offsets = best_fit(length[first], capacity)
        filled = np.bincount(bins, weights=length[first]).astype(np.int64)
        columns = {"sequence_id": first_number + bins[item], "offset": offset + offsets[item],
                   "filled": filled[bins[item]], "done": filled[bins[item]] >= least_fill}
        for name, values in columns.items():
            rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))
        return rows, first_number + len(filled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (level << 56) + (TaskContext.get().partitionId() << 32)
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            if len(waiting) >= at_once:
                ready = len(waiting)
                if level:  # the last sequence may go on in the next batch
                    ids = waiting["sequence_id"].to_numpy()
                    ready = int(np.searchsorted(ids, ids[-1]))
                packed, number = repack(waiting.slice(0, ready), number)
                yield from packed.to_batches()
                waiting = waiting.slice(ready)
        if waiting is not None and len(waiting):
            yield from repack(waiting, number)[0].to_batches()

    return run


def pack(items: DataFrame, length: str, capacity: int = CAPACITY, nearly_full: float = NEARLY_FULL,
         at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Place every row of ``items`` in a sequence of at most ``capacity`` places.

    ``length`` names the column with the row's size, from 1 to ``capacity``.  The result has all
    columns of ``items`` and ``sequence_id`` (long) and ``offset`` (long, gapless from 0 in each
    sequence); columns of these two names are replaced.  Repeated rows are packed one by one, and an
    empty table gives an empty result.
    """
    least_fill = round(capacity * (1 - nearly_full))
    rows = items.select(
        F.struct(*[items[c] for c in items.columns if c not in ("sequence_id", "offset")]).alias("item"),
        F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.col(length).cast("long").alias("filled"), F.lit(False).alias("done"))
    done, before, tasks, level = [], None, None, 0
    while True:
        rows = materialize(rows.mapInArrow(_pack_level(capacity, least_fill, at_once, level), rows.schema), "packing")
        underfull = rows.filter("NOT done")
        left = underfull.count()
        if not left or tasks == 1 or (before and left > 0.9 * before):
            done.append(rows)
            return reduce(DataFrame.unionByName, done).select("item.*", "sequence_id", "offset")
        done.append(rows.filter("done"))
        before, tasks, level = left, -(-left // at_once), level + 1
        rows = underfull.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id")


def token_pieces(spark: SparkSession, text: Column, capacity: int = CAPACITY, tokenizer_json: str | None = None) -> Column:
    """A text's tokens and the end-of-document id, cut into pieces of at most ``capacity`` ids.

    An array of (piece from 0, start, length, ids_crc32 over the ids as little-endian 32-bit numbers).
    Only the last piece may be shorter than ``capacity``; a null or empty text is the end id alone.
    """
    shared = spark.sparkContext.broadcast(tokenizer_json or read_tokenizer())

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for batch in batches:
            counts, starts, lengths, sums = [0], [], [], []
            for part in slices(batch):
                ids, ends = codec.encode(part)
                ids = np.insert(ids, ends[1:], END_OF_DOCUMENT).astype("<u4")
                ends = ends + np.arange(len(ends))
                for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    cuts = range(begin, end, capacity)
                    counts.append(len(cuts))
                    for cut in cuts:
                        piece = ids[cut : min(cut + capacity, end)]
                        starts.append(cut - begin)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece))
            starts = np.array(starts, np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(starts // capacity, pa.int32()), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["piece", "start", "length", "ids_crc32"]))

    return pieces.asNondeterministic()(text)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_json: str | None = None) -> DataFrame:
    """Tokenise whole documents and pack their pieces; one row per piece with its place.

    A null or empty text is one piece, the end id alone; repeated rows are packed one by one.  Of the columns
    of ``docs`` only doc_id is returned.
    """
    pieces = docs.select("doc_id", token_pieces(docs.sparkSession, F.col("text"), capacity, tokenizer_json).alias("pieces"))
    return pack(pieces.select("doc_id", F.inline("pieces")), "length", capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
