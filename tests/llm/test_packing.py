"""Packing: whole items, no gaps, no overfull sequence, and few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm.packing import best_fit, pack, pack_documents


def test_best_fit_takes_the_fullest_bin():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1]
    assert offsets.tolist() == [0, 0, 6, 5, 8]


def sequences(rows, capacity):
    """Checks that every sequence is gapless and fits; returns how many there are."""
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.sequence_id].append((r.offset, r.length))
    for places in by_id.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_id)


@pytest.mark.parametrize("at_once", [50, 100_000])
def test_levels_keep_all_items(spark, at_once):
    sizes = np.random.default_rng(1).integers(1, 101, 2000).tolist()
    items = spark.createDataFrame([(i // 2, s, "x", s) for i, s in enumerate(sizes)], "id long, length long, offset string, w int")
    rows = pack(items.repartition(7), "length", 100, at_once=at_once).collect()
    assert sorted((r.id, r.length) for r in rows) == sorted((i // 2, s) for i, s in enumerate(sizes))
    assert sequences(rows, 100) <= 1.03 * -(-sum(sizes) // 100)


def test_items_that_never_share_a_sequence(spark):
    items = spark.createDataFrame([(i, 60) for i in range(300)], "id long, length long")
    assert sequences(pack(items, "length", 100, at_once=40).collect(), 100) == 300


def test_documents(spark):
    texts = ["one two three", None, "", "word " * 250, "one two three"]  # made up for the test
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length long")
    rows = pack_documents(docs, 100).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, k // 100, k, len(ids[k:k + 100]), zlib.crc32(ids[k:k + 100].tobytes())) for k in range(0, len(ids), 100)]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    assert sequences(rows, 100) == 3
    assert pack_documents(docs.limit(0)).count() == 0
