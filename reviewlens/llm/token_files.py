"""Documents as compressed files of token ids.

Documents are sorted by doc_id over all tasks, and every task writes the ids of its
documents to files of its own.  A file is a row of frames (see ``range_coder``), then
an index of its documents as an Arrow stream, then the index's size.  Frames hold a
fixed number of ids, so a document of any length may span several of them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.bpe import codec_of, read_tokenizer, slices
from reviewlens.llm.range_coder import FRAME_IDS, encode_frame, read_frame
from reviewlens.plans.workspace import materialize, run_dir
from reviewlens.sources.tables import read_table

END_OF_DOCUMENT = 2
# A file is closed after so many ids.
FILE_IDS = 64 * FRAME_IDS
# Tasks that read files, at most.
READ_TASKS = 10_000
INDEX_SIZE = struct.Struct("<Q")
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
FILES = "part int, number int, file string, documents bigint, ids bigint"


class TokenFile:
    """Writes the ids of documents to one file, a frame at a time."""

    def __init__(self, out):
        self.out, self.waiting, self.held, self.ids = out, [], 0, 0
        self.index: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.index.append(pa.record_batch([doc_ids, pa.array(lengths, pa.int64())], schema=INDEX))
        self.waiting.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        if self.held >= FRAME_IDS:
            held = np.concatenate(self.waiting)
            whole = len(held) - len(held) % FRAME_IDS
            for start in range(0, whole, FRAME_IDS):
                self.out.write(encode_frame(held[start : start + FRAME_IDS]))
            self.waiting, self.held = [held[whole:].copy()], len(held) - whole

    def close(self) -> None:
        if self.held:
            self.out.write(encode_frame(np.concatenate(self.waiting)))
        self.out.write(encode_frame(np.zeros(0, np.int32)))  # the frames end here
        start = self.out.tell()
        with pa.ipc.new_stream(self.out, INDEX, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(pa.Table.from_batches(self.index, INDEX).combine_chunks())
        self.out.write(INDEX_SIZE.pack(self.out.tell() - start))
        self.out.close()


def read_documents(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """The doc_id and ids of every document of a token file, in the file's order."""
    source.seek(source.size() - INDEX_SIZE.size)
    size = INDEX_SIZE.unpack(source.read())[0]
    source.seek(source.size() - INDEX_SIZE.size - size)
    index = pa.ipc.open_stream(source.read(size)).read_all()
    source.seek(0)
    frame, at = np.zeros(0, np.int32), 0
    for doc_id, left in zip(index["doc_id"].to_pylist(), index["n_tokens"].to_pylist(), strict=True):
        parts = [frame[at : at + left]]
        at += left
        while at > len(frame):
            at -= len(frame)
            frame = read_frame(source)
            if frame is None or not len(frame):
                raise ValueError("the file ends within a document")
            parts.append(frame[:at])
        yield doc_id, np.concatenate(parts) if len(parts) > 1 else parts[0]


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str | None = None, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Write the tokens of ``docs (doc_id, text)`` to files in ``folder``, which all executors must reach.

    Every document is its text's ids and the id ``end``; a null text is empty.  Documents lie in ascending order
    of doc_id (null first) through the files as ``part`` and ``number`` order them; rows that repeat a doc_id lie
    side by side, in an order told by their texts.  Returns one row per file; a task that runs again writes new
    files, and only the listed ones count.  An empty table gives no file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json or read_tokenizer())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part = codec_of(shared.value), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        number, file = 0, None

        def close() -> pa.RecordBatch:
            file.close()
            row = {"part": part, "number": number, "file": name, "documents": sum(map(len, file.index)), "ids": file.ids}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                if file is None:
                    name = f"{uuid.uuid4().hex}.ids"
                    store.create_dir(root, recursive=True)
                    file = TokenFile(store.open_output_stream(f"{root}/{name}", compression=None))
                ids, ends = codec.encode(texts)
                file.add(batch["doc_id"].slice(done, len(texts)), np.diff(ends) + 1, np.insert(ids, ends[1:], end))
                done += len(texts)
                if file.ids >= FILE_IDS:
                    yield close()
                    number, file = number + 1, None
        if file is not None:
            yield close()

    # The text's hash spreads the rows of a doc_id that repeats very often over several tasks.
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(rows.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """What the files hold: ``(doc_id, start, n_tokens, ids_crc32)`` and, if asked for, the ``ids`` of every document.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the checksum of its ids as
    little-endian unsigned 32-bit numbers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.list_(pa.int32()))] * with_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows, held = [], 0
                with store.open_input_file(f"{root}/{name}") as source:
                    for doc_id, ids in read_documents(source):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))) + (ids,) * with_ids)
                        start += len(ids)
                        held += 100 + len(ids) * with_ids
                        if held >= FRAME_IDS:
                            yield pa.record_batch(list(map(pa.array, zip(*rows, strict=True), schema.types)), schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch(list(map(pa.array, zip(*rows, strict=True), schema.types)), schema=schema)

    # One row per task that wrote, so the running total over them is small.
    parts = files.groupBy("part").agg(F.sum("ids").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    of_part = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("before"))
    of_file = F.coalesce(F.sum("ids").over(before.partitionBy("part").orderBy("number")), F.lit(0))
    placed = files.join(F.broadcast(of_part), "part").select("file", (F.col("before") + of_file).alias("start"))
    # A task for each file: the list is so short that Spark would read them all in one.
    tasks = max(1, min(files.count(), READ_TASKS))
    return placed.repartition(tasks, "file").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the tokens of all documents in a new folder of the cluster's shared one, and read the files back."""
    folder = run_dir(spark, "token-files")
    return read_token_files(write_token_files(read_table(spark, sf_dir, "documents"), folder), folder, with_ids=False)
