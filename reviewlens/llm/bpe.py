"""Byte-pair encoding and decoding of whole texts, many words at a time.

A tokenizer file of the ``tokenizers`` library (JSON, byte-level BPE with word
ends, lower case) gives the vocabulary and the merges.  Texts are cut at white
space, and a Python worker remembers the ids of every distinct chunk.  The words of
new chunks are merged together: the symbols of all distinct words lie in one flat
numpy array, each round looks up the ranks of all new neighbouring pairs by their
hashed keys, and every word merges its lowest-ranked pair.

Each merge of such a file makes a token that no other merge makes, so a pair
containing a token always ranks after the pair that made the token.  Merging all
occurrences of a word's best pair in one round therefore equals merging them one
by one.

The library has Unicode tables of its own.  Where they differ from Python's, on code
points that only newer versions assign, it is asked once when a tokenizer is read.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from reviewlens.sources.tables import read_table

WORD_END = "</w>"
# What a character is to the words of a chunk.
LETTER, DIGIT, SIGN = range(3)
# Control characters that Python and Arrow take for white space and Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
NO_RANK = np.iinfo(np.int64).max
# Pairs that merge are looked up by a hash of so many bits.
PAIR_SLOT_BITS = 18
# Bytes of chunks that a worker remembers; beyond them it starts anew, so its memory stays bounded.
REMEMBERED_BYTES = 48 << 20
BYTES_PER_CHUNK = 120  # that Python needs besides the characters
# Rows of an Arrow array that are turned into Python strings together.
ROWS_AT_ONCE = 64


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each of the 256 bytes.

    Printable Latin-1 characters stand for themselves, all others for the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def newer_signs() -> dict:
    """How the library sees code points that are not assigned in Python's Unicode tables.

    ``others`` are those that the ``regex`` package takes for letters or digits and the library does not;
    ``lower`` has the lower case of those that the library knows one for.
    """
    maybe = regex.compile(r"[\p{L}\p{N}]")
    signs = [c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) == "Cn" and maybe.match(c)]
    known = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]+"), "removed")
    letters = {c for i in range(0, len(signs), 4096) for part, _ in known.pre_tokenize_str("".join(signs[i : i + 4096])) for c in part}
    lower = normalizers.Lowercase()
    return {"others": "".join(c for c in signs if c not in letters),
            "lower": {c: low for c in signs if (low := lower.normalize_str(c)) != c}}


def class_of(signs: str) -> str:
    """A character class of a regular expression with exactly these signs, in ascending order."""
    codes = np.fromiter(map(ord, signs), np.int64, len(signs))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
    return "[" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs if len(run)) + "]"


@lru_cache(maxsize=1)
def kind_of_code(others: str) -> np.ndarray:
    """For every code point LETTER, DIGIT or SIGN; ``others`` are signs whatever the ``regex`` package says."""
    signs = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.findall(pattern, signs):
            kinds[np.frombuffer(run.encode("utf-32-le"), np.uint32)] = kind
    kinds[[ord(c) for c in others]] = SIGN
    return kinds


class PairRanks:
    """Ranks of the pairs that merge, by hashed key."""

    def __init__(self, keys: np.ndarray):
        slots = self._slots(keys)
        order = np.argsort(slots, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.first = np.searchsorted(slots[order], np.arange((1 << PAIR_SLOT_BITS) + 1))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_SLOT_BITS)).view(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The rank of every key, NO_RANK for those that are no pair."""
        ranks, slots = np.full(len(keys), NO_RANK), self._slots(keys)
        at, end = self.first[slots], self.first[slots + 1]
        left = np.flatnonzero(at < end)
        at, end, keys = at[left], end[left], keys[left]
        while len(left):
            hit = self.keys[at] == keys
            ranks[left[hit]] = self.ranks[at[hit]]
            at += 1
            more = ~hit & (at < end)
            left, at, end, keys = left[more], at[more], end[more], keys[more]
        return ranks


def gathered(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values``, one after the other, and where each starts; run i lies from starts[i] to starts[i + 1]."""
    first = starts[which]
    before = np.append(0, np.cumsum(starts[which + 1] - first))
    return values[np.repeat(first - before[:-1], np.diff(before)) + np.arange(before[-1])], before


class BpeCodec:
    """Encodes texts to token ids and decodes ids, from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_BYTES):
        spec = json.loads(tokenizer_json)
        newer = spec["newer_signs"]
        self.kinds, self.lower = kind_of_code(newer["others"]), str.maketrans(newer["lower"])
        self.newer = regex.compile(class_of("".join(sorted(newer["lower"])))) if newer["lower"] else None
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        tokens = np.full(self.size, "", dtype=object)
        for token, i in [*vocab.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.string())
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + WORD_END] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = PairRanks(np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.held = 0
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _has_special(self, text: str) -> bool:
        return self.special_split is not None and "<" in text and self.special_split.search(text) is not None

    def _has_newer(self, text: str) -> bool:
        """Whether a text has signs whose lower case only the library knows; texts in Latin-1 are soon told to have none."""
        try:
            text.encode("latin-1")
            return False
        except UnicodeEncodeError:
            return self.newer is not None and self.newer.search(text) is not None

    def _lowered(self, text: str) -> str:
        """The text in composed form and lower case."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() would pick a final sigma by context
            if self._has_newer(text):
                text = text.translate(self.lower)
        return text.lower()

    def _odd_chunks(self, text: str) -> list[str]:
        """The chunks of a text with special tokens or separators; special tokens stand alone after a line break."""
        if self._has_special(text):
            parts = self.special_split.split(text)
            return [c for i, p in enumerate(parts) for c in (["\n" + p] if i % 2 else self._odd_chunks(p))]
        return regex.findall(r"\P{White_Space}+", self._lowered(text))

    def _chunks(self, texts: list[str | None]) -> pa.ListArray:
        """Every text in lower case and composed form, cut at white space; a chunk may be empty."""
        texts = [text or "" for text in texts]
        if any(self._has_special(text) or any(sign in text for sign in SEPARATORS) for text in texts):
            return pa.array([self._odd_chunks(text) for text in texts], pa.list_(pa.string()))
        return pc.utf8_split_whitespace(pa.array([self._lowered(text).strip() for text in texts], pa.string()))

    def merge(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one flat array, and the number of ids of each word.

        ``raw`` has the bytes of all words, ``starts`` where each begins and where the last one ends.
        """
        symbols, word = self.inner[raw], np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        ends = starts[1:] - 1
        symbols[ends] = self.last[raw[ends]]
        done_symbols, done_words = [], []
        ranks = np.full(len(symbols), NO_RANK)  # of the pair that each symbol begins
        new = np.arange(len(symbols))  # pairs that the last round made
        while len(symbols):
            new = new[new < len(symbols) - 1]
            ranks[new] = np.where(word[new] == word[new + 1], self.pairs.of(symbols[new] * self.size + symbols[new + 1]), NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            whole = best == NO_RANK  # these words have no pair left to merge
            done_symbols.append(symbols[whole])
            done_words.append(word[whole])
            hit = np.flatnonzero((ranks == best) & ~whole)
            # In a run such as "aaa" every second pair merges, from the left.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) != 1)[: len(hit)], np.arange(len(hit)), 0)) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            ranks[hit] = NO_RANK
            keep, changed = ~whole, np.zeros(len(symbols), bool)
            keep[hit + 1] = False
            changed[hit] = True
            changed[np.maximum(hit, 1) - 1] = True
            symbols, word, ranks, new = symbols[keep], word[keep], ranks[keep], np.flatnonzero(changed[keep])
        word = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(done_symbols)[order] if done_symbols else word
        return ids.astype(np.int32), np.bincount(word, minlength=len(starts) - 1)

    def _word_starts(self, raw: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Where words start in the bytes of chunks that start at ``chunks``.

        Words are English contractions, runs of letters, single digits and runs of other signs.
        """
        codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        place = np.flatnonzero((raw & 0xC0) != 0x80)  # of every character's first byte
        kinds = self.kinds[codes]
        begins = np.zeros(len(raw) + 1, bool)
        begins[chunks] = True
        chunk = np.append(begins[place], [True] * 3)
        first = chunk.copy()
        first[1 : len(codes)] |= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        # An apostrophe within a run of signs begins no contraction.
        quote = np.flatnonzero((codes == ord("'")) & first[: len(codes)])
        quote = quote[~chunk[quote + 1]]
        after = codes[quote + 1]
        further = np.where(chunk[quote + 2], 0, codes[np.minimum(quote + 2, len(codes) - 1)])
        short = np.isin(after, [ord(c) for c in "stmd"])
        long = np.any([(after == ord(a)) & (further == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
        first[quote[short | long] + 1] = False
        first[quote[short] + 2] = first[quote[long] + 3] = True
        return place[first[: len(codes)]]

    def _learn(self, new: pa.StringArray) -> None:
        """Encode chunks that were numbered since the last call."""
        special = pc.starts_with(new, "\n").to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(np.where(special, 0, pc.binary_length(new).to_numpy()), dtype=np.int64))
        plain = new.filter(pa.array(~special)) if special.any() else new
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(plain)], pa.int32()), plain), "")
        raw = np.frombuffer(joined[0].as_buffer(), np.uint8)
        self.held += len(raw) + BYTES_PER_CHUNK * len(new)
        starts = np.append(self._word_starts(raw, offsets[:-1]), len(raw))
        # Chunks share words, each of which is merged once.
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(raw)])
        words = words.dictionary_encode()
        own = np.frombuffer(words.dictionary.buffers()[1], np.int32)[: len(words.dictionary) + 1].astype(np.int64)
        ids, lengths = self.merge(np.frombuffer(words.dictionary.buffers()[2] or b"", np.uint8)[: own[-1]], own)
        ids, before = gathered(ids, np.append(0, np.cumsum(lengths)), words.indices.to_numpy())
        ends = before[np.searchsorted(starts[:-1], offsets[1:])]
        sizes = np.diff(ends, prepend=0)
        if special.any():
            ids = np.insert(ids, ends[special], [self.special[c[1:]] for c in new.filter(pa.array(special)).to_pylist()])
            sizes[special] = 1
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one more entry than texts)."""
        if self.held > self.remembered:
            self._forget()
        chunks = self._chunks(texts)
        found = chunks.flatten().dictionary_encode()  # so that every chunk is looked up once
        known = len(self.numbers)
        number = np.fromiter(map(self.numbers.__getitem__, found.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(found.dictionary))
        if len(self.numbers) > known:
            self._learn(found.dictionary.filter(pa.array(number >= known)))
        ids, before = gathered(self.ids, self.starts, number[found.indices.to_numpy()])
        return ids, before[chunks.offsets.to_numpy()]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list, joined by one space, as the library decodes without a decoder."""
        tokens = self.tokens.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), " ")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file on the machine that plans the job, with what the codec must know of the library.

    Without a path, ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return json.dumps(json.load(f) | {"newer_signs": newer_signs()})


@lru_cache(maxsize=1)
def codec_of(tokenizer_json: str) -> BpeCodec:
    """The worker's codec, which keeps the chunks it knows from one task to the next."""
    return BpeCodec(tokenizer_json)


def slices(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts of an Arrow array in lists of about so many characters, so that long texts don't add up.

    Only the texts of one list, and a few after them, are held as Python strings.
    """
    part, size = [], 0
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for text in texts.slice(start, ROWS_AT_ONCE).to_pylist():
            part.append(text)
            size += len(text or "")
            if size >= chars:
                yield part
                part, size = [], 0
    if part:
        yield part


def encoded(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """``array<int>``: the token ids of a text column; a null or blank text has none."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for batch in batches:
            done = [pa.array([], pa.list_(pa.int32()))]
            for part in slices(batch):
                ids, ends = codec.encode(part)
                done.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(done)

    return encode.asNondeterministic()(text)  # so that Spark doesn't run it again for every use of its result


def decoded(spark: SparkSession, ids: Column, tokenizer_json: str) -> Column:
    """``string``: the text that token ids stand for; null or no ids give an empty text."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for batch in batches:
            yield codec.decode(batch).cast(pa.string())

    return decode.asNondeterministic()(ids)


def round_trip(codec: BpeCodec, texts: list[str | None]) -> pa.StructArray:
    """Numbers of tokens of the texts, and digests of their ids and of what these decode to."""
    ids, ends = codec.encode(texts)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
    written = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, lists.values.cast(pa.string())), " ")
    digests = ([hashlib.sha256(t.as_buffer()).hexdigest() for t in column] for column in (written, codec.decode(lists)))
    return pa.StructArray.from_arrays([pa.array(np.diff(ends), pa.int64()), *map(pa.array, digests)], ["n_tokens", "ids_sha256", "decoded_sha256"])


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document, the number of its tokens and digests of its ids and of the decoded text.

    ``ids_sha256`` covers the decimal ids joined by one space, ``decoded_sha256`` the UTF-8 bytes of
    the decoded text.  Null and empty texts have no tokens; repeated rows give repeated results.
    Texts are encoded and decoded slice by slice in one step, so a task holds the tokens of one slice.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(shared.value)
        for batch in batches:
            yield pa.concat_arrays([round_trip(codec, part) for part in slices(batch)] or [round_trip(codec, [])])

    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", digest.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")
