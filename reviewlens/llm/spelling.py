"""Words of a corpus that are spelling variants of more frequent words.

Two words are near if one edit (a code point inserted, deleted or replaced) leads from
one to the other.  Each word's edits are generated and looked up in a Bloom filter of
the vocabulary, which is kept in one part for every word length and made of blocks of
one machine word.  Only edits that the filter may hold are shuffled, to an exact join
with the vocabulary that removes the filter's false positives.

Filters have a size limit.  A larger vocabulary is split over several filters, which are
broadcast one after another, so a task never holds more than one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text_codes import mix
from reviewlens.plans.workspace import materialize
from reviewlens.sources.tables import read_table

# Runs of ASCII letters (lower-cased before) and of U+00C0 to U+00FF in UTF-8, and what ends them.
WORD, GAP = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+"), re.compile(rb"[\x00-\x60\x7b-\x7f]")
ALPHABET = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
LEAST_LETTERS, LEAST_COUNT = 5, 3
# A form occurs at least so many times as often as its variant.
MORE_OFTEN = 2
# Every MISTYPED-th word of a document, as a checksum tells, loses a letter.
MISTYPED = 97
# Different words that a task counts before it passes them on, and bytes of a text that are counted together.
WORDS_AT_ONCE, TEXT_BYTES = 400_000, 1 << 22
# Words in a filter, 64-bit blocks of a filter by word, and letters whose edits are looked up together.
FILTER_WORDS, BLOCKS_PER_WORD, LETTERS_AT_ONCE = 16_000_000, 0.5, 400_000
# Words of this length and longer ones share a part of the filter.
LONGEST = 256


def mistyped(word: bytes, checksum: int) -> bytes:
    """The word as a document writes it: without one letter if its checksum says so."""
    if checksum % MISTYPED:
        return word
    letters = word.decode()
    at = checksum % len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def pieces(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end between words."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + TEXT_BYTES)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            of_document = zlib.crc32(b"%s:" % ("" if doc_id is None else doc_id).encode())
            for part in pieces((text.as_py() or b"").lower()):
                for word, n in Counter(WORD.findall(part)).items():
                    found[mistyped(word, zlib.crc32(word, of_document))] += n
                if len(found) > WORDS_AT_ONCE:
                    yield counted()
                    found.clear()
    yield counted()


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the words of ``docs (doc_id, text)`` with enough letters and occurrences, and how often they occur."""
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(_count, "word string, n bigint").filter(F.length("word") >= least_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


class Letters:
    """The letters of many words in flat arrays, with hashes that an edit changes in one place."""

    def __init__(self, words: list[str]):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.first = np.cumsum(self.size) - self.size
        self.word = np.repeat(np.arange(len(words)), self.size)
        self.place = (np.arange(len(self.code)) - self.first[self.word]).astype(np.uint64)
        self.own = self.at(self.code)
        self.hash = np.add.reduceat(self.own, self.first) if len(words) else np.zeros(0, np.uint64)
        self.rest = self.hash[self.word] - self.own

    def at(self, code: np.ndarray, before: int = 0) -> np.ndarray:
        """The part that letters ``code`` have in the hash, at their places or so many places before them."""
        return mix((self.place - np.uint64(before)) * np.uint64(1 << 32) + code)

    def all_replaced(self, code: np.uint64) -> np.ndarray:
        """For every letter the hash of its word with ``code`` in its place."""
        by_place = mix(np.arange(self.size.max(initial=0), dtype=np.uint64) * np.uint64(1 << 32) + code)
        return self.rest + by_place[self.place.astype(np.int64)]

    def without(self) -> np.ndarray:
        """For every letter the hash of its word without it."""
        total, moved = np.cumsum(self.own), np.cumsum(self.at(self.code, 1))
        last = (self.first + self.size - 1)[self.word]
        begin = (total - self.own)[self.first][self.word]
        return total - self.own - begin + moved[last] - moved


class Filter:
    """A Bloom filter in one part for every word length; a word sets four bits of one 64-bit block."""

    def __init__(self, words_by_length: dict[int, int]):
        sizes = np.zeros(LONGEST + 2, np.int64)
        for length, n in words_by_length.items():
            sizes[length] = 1 + int(n * BLOCKS_PER_WORD)
        self.size, self.start = sizes.astype(np.uint64), (np.cumsum(sizes) - sizes).astype(np.uint64)
        self.blocks = np.zeros(int(sizes.sum()) + 1, np.uint64)

    def place(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits of words, by their hashes and lengths."""
        length = np.minimum(length, LONGEST)
        high = hashes >> np.uint64(32)
        bits = np.uint64(1) << (hashes & np.uint64(63))
        for shift in (6, 12, 18):
            bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return self.start[length] + (high * self.size[length] >> np.uint64(32)), bits

    def may_hold(self, hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
        block, bits = self.place(hashes, length)
        return (self.blocks[block] & bits) == bits


def build_filter(words: DataFrame) -> Filter:
    """The filter of all rows of ``words (word)``; tasks set bits, and only whole blocks reach the driver."""
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()
    built = Filter({r.length: r["count"] for r in lengths})
    shared = words.sparkSession.sparkContext.broadcast((built.size, built.start))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Filter({})
        own.size, own.start = shared.value
        for batch in batches:
            letters = Letters(batch["word"].to_pylist())
            block, bits = own.place(letters.hash, letters.size)
            yield pa.record_batch([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = words.select("word").mapInArrow(place, "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    built.blocks[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return built


def possible_edits(words: list[str], known: Filter) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Numbers of words, and edits of them that the filter may hold.

    Letters are deleted or replaced by a later one of the alphabet: every near pair is met once that way,
    an insertion being a deletion from the other word.
    """
    letters = Letters(words)
    size = letters.size[letters.word]
    # Without one of several equal letters in a row a word is the same.
    row_ends = np.append((letters.code[1:] != letters.code[:-1]) | (letters.word[1:] != letters.word[:-1]), True)[: len(size)]
    hit = np.flatnonzero(row_ends & known.may_hold(letters.without(), size - 1))
    place = letters.place.astype(np.int64)
    yield letters.word[hit], [words[w][:p] + words[w][p + 1 :] for w, p in zip(letters.word[hit].tolist(), place[hit].tolist(), strict=True)]
    for code in ALPHABET:
        earlier = np.flatnonzero(letters.code < code)
        hit = earlier[known.may_hold(letters.all_replaced(code)[earlier], size[earlier])]
        sign = chr(code)
        yield letters.word[hit], [words[w][:p] + sign + words[w][p + 1 :]
                                  for w, p in zip(letters.word[hit].tolist(), place[hit].tolist(), strict=True)]


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``(word, n, other, other_n)``: every near pair of ``words (word, n)`` once."""
    parts = -(-words.count() // filter_words)
    pairs = words.sparkSession.createDataFrame([], "word string, n bigint, other string, other_n bigint")
    for part in range(parts):
        some = words.filter(F.pmod(F.xxhash64("word"), F.lit(parts)) == part) if parts > 1 else words
        shared = words.sparkSession.sparkContext.broadcast(build_filter(some))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = np.cumsum(batch["letters"].to_numpy()) // LETTERS_AT_ONCE
                cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    rows = batch.slice(start, end - start)
                    for number, other in possible_edits(rows["word"].to_pylist(), shared.value):
                        if len(other):
                            of = rows.take(pa.array(number))
                            yield pa.record_batch([of["word"], of["n"], pa.array(other, pa.string())], ["word", "n", "other"])

        # The list of words is short for what is done with it, so it is spread over all cores.
        spread = words.select("word", "n", F.length("word").alias("letters")).repartition("word")
        maybe = spread.mapInArrow(probe, "word string, n bigint, other string")
        met = maybe.join(some.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
        pairs = pairs.unionByName(materialize(met.select("word", "n", "other", "other_n"), "spelling"))
    return pairs


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to ``(word, form, ...)``: where the forms lead from a word, itself if it has none.

    Each round doubles the number of forms that are followed.  Words that have reached their root take no
    further part, so a root with very many words is no key of a later join.
    """
    steps = forms.filter("form IS NOT NULL").select("word", "form")
    ahead = steps.select(F.col("word").alias("form"), F.col("form").alias("next"))
    steps = materialize(steps.join(ahead, "form", "left").select(
        "word", F.coalesce("next", "form").alias("root"), F.col("next").isNull().alias("done")), "spelling")
    while steps.filter("NOT done").limit(1).count():
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("done").alias("ends"))
        going = steps.filter("NOT done").select("word", "root").join(ahead, "root", "left")
        steps = materialize(steps.filter("done").unionByName(going.select(
            "word", F.coalesce("next", "root").alias("root"), F.coalesce("ends", F.lit(True)).alias("done"))), "spelling")
    return forms.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, more_often: int = MORE_OFTEN, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words (word, n)``, whose words differ.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it occurs at least
    ``more_often`` times as often as the word, else null.  ``root`` is where forms lead from the word.
    """
    words = materialize(words.select("word", "n"), "spelling")
    pairs = near_words(words, filter_words)
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    enough = -F.col("best.less") >= more_often * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "spelling")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of all documents with the more frequent spellings that they may stand for."""
    return spelling_variants(vocabulary(read_table(spark, sf_dir, "documents")))
