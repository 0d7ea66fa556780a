"""Token files: exact round trips, damage and order, on texts made up for the test."""

import io
import zlib

import numpy as np
import pytest

from reviewlens.llm import range_coder, token_files
from reviewlens.llm.bpe import BpeCodec, read_tokenizer
from reviewlens.llm.range_coder import encode_frame, read_frame
from reviewlens.llm.token_files import read_token_files, write_token_files
from reviewlens.plans.workspace import run_dir

RANDOM = np.random.default_rng(4)
CASES = {
    "none": [], "one": [5], "equal": [0] * 5000, "two in turn": [7, 8] * 3000, "all different": range(5000),
    "largest": [range_coder.LARGEST_ID, 0, 3], "random": RANDOM.integers(0, 49_408, 30_000),
    "rare and frequent": np.minimum(RANDOM.zipf(1.3, 100_000), 40_000), "phrases": np.tile(RANDOM.integers(0, 900, 700), 30),
}


@pytest.mark.parametrize("name", CASES)
def test_frame_round_trip(name):
    ids = np.array(list(CASES[name]), np.int64)
    source = io.BytesIO(encode_frame(ids) + encode_frame(ids[:3]))
    assert read_frame(source).tolist() == ids.tolist()
    assert read_frame(source).tolist() == ids[:3].tolist()
    assert read_frame(source) is None


def test_repeated_phrases_take_less_than_their_frequencies():
    ids = np.tile(RANDOM.integers(0, 900, 100), 300)
    assert len(encode_frame(ids)) < 0.4 * len(ids) * np.log2(100) / 8


def test_damage_is_noticed():
    frame = bytearray(encode_frame(CASES["random"]))
    frame[-5000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        read_frame(io.BytesIO(bytes(frame)))


def test_documents_in_order(spark, monkeypatch):
    texts = ["a b c", None, "", "word " * 3000, "Ünïcode 日本語 \U0001d400", "the end", "a b c", "x" * 50_000]
    rows = [(i * 7 % 40, t) for i, t in enumerate(texts * 5)] + [(3, "twice"), (3, "twice"), (None, "no number")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, ids string").repartition(6)
    folder = run_dir(spark, "test-token-files")
    files = write_token_files(docs, folder)
    found = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)
    codec, want = BpeCodec(read_tokenizer()), {}
    for doc_id, text in rows:
        want.setdefault(doc_id, []).append([*codec.encode([text])[0].tolist(), token_files.END_OF_DOCUMENT])
    start, order = 0, [r.doc_id for r in found]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    for row in found:
        want[row.doc_id].remove(row.ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        start += row.n_tokens
    assert not any(want.values())
    assert read_token_files(write_token_files(docs.limit(0), folder), folder).count() == 0


def test_documents_across_frames(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 1000)
    out, documents = io.BytesIO(), [np.arange(n) % 77 for n in (10, 2500, 0, 990, 1, 1000, 999)]
    out.close = lambda: None
    file = token_files.TokenFile(out)
    for i, ids in enumerate(documents):
        file.add(token_files.pa.array([i]), np.array([len(ids)]), ids)
    file.close()
    source = token_files.pa.BufferReader(out.getvalue())
    read = [(i, ids.tolist()) for i, ids in token_files.read_documents(source)]
    assert read == [(i, ids.tolist()) for i, ids in enumerate(documents)]
