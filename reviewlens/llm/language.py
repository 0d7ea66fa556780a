"""Which language, or languages, a text is written in.

The script of a word's letters narrows the languages it may belong to.  Letter
sequences learned from labelled texts then score every word for each of them, and
the best path through a text's words (Viterbi, with a penalty for every change of
language) labels its spans, so mixed texts are told apart span by span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe import slices
from reviewlens.llm.text_codes import code_points, lower
from reviewlens.sources.tables import read_table

UNKNOWN = "und"
# Unicode blocks by script: first and last code point.  Letters elsewhere count as one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Indic": [(0x900, 0xDFF)],
    "Thai and Lao": [(0xE00, 0xEFF)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Hashed letter sequences of two, three and four letters share a table of this size each.
SLOTS = 1 << 16
# About so many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 1500
# What a change of language within a text costs, in natural log units.
SWITCH_PENALTY = 12.0
# Texts are scored in slices of about so many characters, which bounds a worker's memory.
SLICE_CHARS = 250_000
# The best paths of so many words are found together: few for memory, many because texts advance side by side.
GROUP_WORDS = 200_000
# A language counts as written in a script if at least this share of its letters is.
SCRIPT_SHARE = 0.01


@lru_cache(maxsize=1)
def script_of_code() -> np.ndarray:
    """For every code point 0 if it is no letter, else the number of its script, from 1."""
    scripts = np.zeros(0x110000, np.uint8)
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    scripts[letters] = len(SCRIPTS) + 1
    for number, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1][letters[first : last + 1]] = number
    return scripts


@dataclass
class Words:
    """The words (runs of letters) of several texts."""

    slots: np.ndarray  # for every letter the table rows of its three sequences
    first: np.ndarray  # number of each word's first letter
    letters: np.ndarray  # number of letters of each word
    script: np.ndarray  # script of each word's first letter
    text: np.ndarray  # number of each word's text
    start: np.ndarray  # place of each word in its text


def words_of(texts: list[str | None]) -> Words:
    codes, starts = code_points([lower(t) for t in texts])
    script = script_of_code()[codes]
    at = np.flatnonzero(script)
    c = np.where(script > 0, codes, 0).astype(np.uint32)
    before, here, after = c[at - 1], c[at], c[at + 1]
    further = np.where(after > 0, c[np.minimum(at + 2, len(c) - 1)], 0)
    pair = here * np.uint32(0x9E3779B1) + after * np.uint32(0x85EBCA6B)
    triple = (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE35) + before * np.uint32(0x27D4EB2F)
    four = (triple ^ (triple >> np.uint32(13))) * np.uint32(0x165667B1) + further * np.uint32(0x9E3779B1)
    slots = np.stack([(h >> np.uint32(16)).astype(np.int32) + i * SLOTS for i, h in enumerate((pair, triple, four))])
    first = np.flatnonzero(before == 0)
    place = at[first]
    text = np.searchsorted(starts, place, side="right") - 1
    return Words(slots, first, np.diff(np.append(first, len(at))), script[place], text, place - starts[text])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of each sequence in each language
    may_use: np.ndarray  # scripts by languages: whether the language is written in the script

    def score(self, words: Words) -> np.ndarray:
        """Log likelihood of every word in every language; languages of other scripts are ruled out."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        by_letter = self.weights[words.slots[0]]
        for slots in words.slots[1:]:
            by_letter += self.weights[slots]
        scores = np.add.reduceat(by_letter, words.first, axis=0)
        return np.where(self.may_use[words.script], scores, np.float32(-1e4))


def learn(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn letter sequences and scripts of each language from labelled texts."""
    names = sorted(set(languages))
    weights, may_use = np.zeros((3 * SLOTS, len(names)), np.float32), np.zeros((len(SCRIPTS) + 2, len(names)), bool)
    for k, name in enumerate(names):
        counts, scripts = np.zeros(3 * SLOTS), np.zeros(len(SCRIPTS) + 2)
        for part in slices(pa.array([t for t, lang in zip(texts, languages, strict=True) if lang == name])):
            words = words_of(part)
            counts += np.bincount(words.slots.ravel(), minlength=3 * SLOTS)
            scripts += np.bincount(words.script, weights=words.letters, minlength=len(scripts))
        by_order = counts.reshape(3, SLOTS) + 0.05
        weights[:, k] = np.log(by_order / by_order.sum(axis=1, keepdims=True)).ravel()
        may_use[:, k] = scripts >= SCRIPT_SHARE * max(1, scripts.sum())
    may_use[~may_use.any(axis=1)] = True  # a script that no language was seen in rules none out
    return LanguageModel(names, weights, may_use)


def best_path(scores: np.ndarray, first: np.ndarray, length: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on the best path through its text.

    ``first`` and ``length`` tell where each text's words lie.  All texts advance together, word by word.
    """
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")  # texts longer than t words
    stay = np.zeros(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int16)
    total = np.zeros((len(first), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        now, at = total[:n], first[:n] + t
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        best_before[at] = best
        stay[at] = now >= switched
        np.maximum(now, switched, out=now)
        now += scores[at]
    label, state = np.zeros(len(scores), np.int16), total.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], best_before[at])
    return label


def scored_groups(model: LanguageModel, batch: pa.Array) -> Iterator[tuple[int, np.ndarray, Words]]:
    """Number of texts, word scores and words of successive groups of texts, each of at least GROUP_WORDS words but the last."""
    scores, words, texts = [], [], 0
    for part in slices(batch, SLICE_CHARS):
        some = words_of(part)
        scores.append(model.score(some))
        # The letters' sequences have served for the scores and take most of the memory.
        words.append(replace(some, slots=None, first=None, script=None, text=some.text + texts))
        texts += len(part)
        if sum(map(len, scores)) >= GROUP_WORDS:
            yield texts, np.concatenate(scores), joined(words)
            scores, words, texts = [], [], 0
    if texts:
        yield texts, np.concatenate(scores), joined(words)


def joined(parts: list[Words]) -> Words:
    return replace(parts[0], **{name: np.concatenate([getattr(w, name) for w in parts]) for name in ("letters", "text", "start")})


def label_group(model: LanguageModel, texts: int, scores: np.ndarray, words: Words, penalty: float) -> pa.StructArray:
    """Language, score and spans of the texts of one group."""
    letters, text, start = words.letters, words.text, words.start
    count = np.bincount(text, minlength=texts)
    label = best_path(scores, np.cumsum(count) - count, count, penalty)
    size = len(model.languages)
    shares = np.bincount(text * size + label, weights=letters, minlength=texts * size).reshape(texts, size)
    known = count > 0
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    score = np.where(known, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1), 0.0)
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(label) != 0))[: len(text)])
    last = np.append(new[1:], len(text))[: len(new)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(start[new], pa.int64()), pa.array(start[last] + letters[last], pa.int64()), pa.array(names[label[new]], pa.string())],
        ["start", "end", "lang"])
    offsets = np.append(0, np.cumsum(np.bincount(text[new], minlength=texts)))
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(known, shares.argmax(axis=1), size)], pa.string()), pa.array(score),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["lang", "score", "spans"])


def label_texts(model: LanguageModel, batch: pa.Array, penalty: float) -> pa.Array:
    """Language, score and spans of every text of an Arrow array, group by group, so that only one group's word scores are held."""
    if not model.languages or not len(batch):  # nothing was learned, or there is nothing to label
        return pa.array([{"lang": UNKNOWN, "score": 0.0, "spans": []}] * len(batch), pa.struct([
            ("lang", pa.string()), ("score", pa.float64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))]))
    return pa.concat_arrays([label_group(model, *group, penalty) for group in scored_groups(model, batch)])


def language_of(spark: SparkSession, text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """``struct<lang, score, spans>`` of a text column.

    ``lang`` is the language of most letters and ``score`` their share; ``spans`` lists the stretches of one
    language as (start, end, lang) in characters.  A text that is null or has no letter is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<start:bigint,end:bigint,lang:string>>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield label_texts(shared.value, batch, penalty)

    return label.asNondeterministic()(text)


def learn_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` random texts of each language in ``docs`` (text, lang)."""
    rows = docs.select("text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in docs.filter("lang IS NOT NULL").groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed=7).collect()
    return learn([r.text for r in sample], [r.lang for r in sample])


def identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` of which one known language makes up at least the share ``least``.

    Rows whose text is null, empty or without letters are left out; repeated rows are kept or left out together.
    All columns of ``docs``, whatever their names, are returned as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), language_of(docs.sparkSession, F.col("text"), learn_languages(docs)).alias("found"))
    return rows.filter((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least)).select("row.*")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the data that is kept out of learning."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = learn_languages(docs.filter("NOT held_out"))
    found = docs.select("doc_id", "held_out", language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
