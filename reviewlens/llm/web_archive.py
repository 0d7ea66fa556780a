"""Web pages as compressed WARC archives (``.warc.zst``).

Every record is a Zstandard frame of its own, so a reader can start at any record.
Small frames compress well only with a dictionary; each archive trains one on its own
records and carries it in a skippable frame at its start.  Pages with equal contents
are stored once: the first is a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.workspace import materialize, run_dir
from reviewlens.sources.tables import read_table

# Of the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
# Records before compression that go to one archive, and the bytes of them that its dictionary is trained on.
ARCHIVE_BYTES = 32 * 1024 * 1024
TRAINING_BYTES = 4 * 1024 * 1024
# Tasks that read archives, at most.
READ_TASKS = 10_000
# Shorter payloads are stored again and again: a revisit record would be no smaller.
LEAST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; with ``first``, a revisit of that page, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if first is None else f"<{PAGE_URN}{first}>",
        "WARC-Profile": None if first is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def dictionary_of(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on records from all over the archive; none if there is too little to learn from."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in records[::step]], k=1000, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(out, records: list[bytes]) -> None:
    dictionary = dictionary_of(records)
    if dictionary:
        stored = zstandard.compress(dictionary.as_bytes())
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(stored)) + stored)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for r in records:
        out.write(compressor.compress(r))


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a ``.warc.zst`` file, one at a time."""
    start, dictionary = source.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_MAGIC:
        stored = source.read(struct.unpack("<II", start)[1])
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(stored))
    else:
        source.seek(0)
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True))
    while text.readline():
        fields = {}
        while (line := text.readline()) != b"\r\n":
            name, value = line.decode().rstrip("\r\n").split(": ", 1)
            fields[name] = value
        yield fields, text.read(int(fields["Content-Length"]))
        text.read(4)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` to archives in ``folder``, which all executors must reach.

    Returns one row per archive: ``file`` and its number of ``records``.  A task that runs again writes new
    files; only the listed ones count.  A null html is an empty payload.  Of equal payloads of at least
    ``LEAST_REVISITED`` bytes, the rows with the smallest page_id are responses and all others revisits.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    first = (rows.filter(F.col("size") >= LEAST_REVISITED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").withColumn("first", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

        def close(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            store.create_dir(root, recursive=True)
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                write_archive(out, records)
            return pa.record_batch([pa.array([name]), pa.array([len(records)])], ["file", "records"])

        records, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                records.append(record(row["page_id"], row["url"], row["payload"].encode(), row["size"], row["digest"], row["first"], date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(records)
                    records, size = [], 0
        if records:
            yield close(records)

    return materialize(rows.mapInArrow(write, "file string, records bigint"), "web-archive-files")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """What the archives hold: one row per record, with the size and digest of its page's full payload."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(PAGE_URN)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                found = []
                with store.open_input_file(f"{root}/{name}") as source:
                    for fields, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                        found.append({
                            "page_id": number(fields["WARC-Record-ID"]), "payload_digest": digest, "record_type": kind,
                            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "refers_to": number(fields.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(found, schema)

    # A task for each archive: the list is so short that Spark would read them all in one.
    tasks = max(1, min(archives.count(), READ_TASKS))
    return archives.repartition(tasks, "file").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in a new folder of the cluster's shared one, and read the archives back."""
    folder = run_dir(spark, "web-archive")
    return read_archives(write_archives(read_table(spark, sf_dir, "pages"), folder), folder)
