"""A quality classifier that learns which passages matter.

Only whole documents carry labels, and a poor document may hold good passages.
Each document is therefore a bag of passages.  A passage is described by the signs
it is made of, by which letters follow one another and by how often its words repeat,
and encoded by a small network.
Gated attention, learned from the document labels alone, weighs the passages, and
the weighted sum of their encodings gives the document's score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe import slices
from reviewlens.llm.language import held_out
from reviewlens.llm.text_codes import code_points
from reviewlens.sources.tables import read_table

PASSAGE_CHARS = 400
# About so many labelled documents are learned from.
LABELLED_DOCUMENTS = 4000
# Documents that score at least this are good.
GOOD = 0.3
# Kinds of signs; every sign not listed is of the last kind.
KINDS = [" \t", "\n\r", string.ascii_lowercase, string.ascii_uppercase, string.digits, ".", ",;:", "!?", "'\"-", "()[]{}<>",
         "|", "#$%&*", "/\\@=+_~^`"]


@lru_cache(maxsize=1)
def kind_of_code() -> np.ndarray:
    kinds = np.full(0x110000, len(KINDS) + 2, np.uint8)
    for code in range(0x80, 0x3000):
        kinds[code] = len(KINDS) + chr(code).isupper() if chr(code).isalpha() else len(KINDS) + 2
    for kind, signs in enumerate(KINDS):
        kinds[[ord(c) for c in signs]] = kind
    return kinds


N_KINDS = len(KINDS) + 3
# Pairs of letters, upper and lower case alike, are counted in so many hashed slots.
LETTER_SLOTS = 128


def letter_pairs(codes: np.ndarray, kinds: np.ndarray, passage: np.ndarray, total: int) -> np.ndarray:
    """How often each slot of letter pairs occurs in every passage, as the square root of its share."""
    letter = ((kinds >= 2) & (kinds <= 3)) | ((kinds >= len(KINDS)) & (kinds < N_KINDS - 1))
    first = np.flatnonzero(letter[:-1] & letter[1:])
    low = codes | np.uint32(32)
    slot = ((low[first] * np.uint32(0x9E3779B1) + low[first + 1]) * np.uint32(0x85EBCA6B) >> np.uint32(25)).astype(np.int64)
    counts = np.bincount(passage[first] * LETTER_SLOTS + slot, minlength=total * LETTER_SLOTS).reshape(total, LETTER_SLOTS).astype(np.float32)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def describe(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all passages, and the number of passages of each text (one at least)."""
    codes, starts = code_points(texts)
    lengths = np.diff(np.append(starts, len(codes) - 1)) - 1
    passages = np.maximum(1, -(-lengths // PASSAGE_CHARS))
    before = np.cumsum(passages) - passages
    kinds = kind_of_code()[codes[1:-1]].astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    place = np.arange(len(text)) - (starts[text] - 1)
    passage = before[text] + np.minimum(place // PASSAGE_CHARS, passages[text] - 1)
    total = int(passages.sum())
    pairs = np.bincount(passage[:-1] * N_KINDS**2 + kinds[:-1] * N_KINDS + kinds[1:], minlength=total * N_KINDS**2)
    pairs = pairs.reshape(total, N_KINDS**2).astype(np.float32)
    pairs /= np.maximum(1, pairs.sum(axis=1, keepdims=True))
    # Words are what white space separates; a word is told by a hash of its signs.
    inside = kinds > 1
    first = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    repeats = np.zeros((total, 2), np.float32)
    if len(first):
        begun = np.zeros(len(inside), np.int64)
        begun[first] = first
        place = (np.arange(len(inside)) - np.maximum.accumulate(begun)).astype(np.uint64)  # of a sign in its word
        mixed = (codes[1:-1].astype(np.uint64) + np.uint64(7)) * (np.uint64(2) * place + np.uint64(0x9E3779B97F4A7C15)) * inside
        word = np.add.reduceat(mixed, first)
        of = passage[first]
        count = np.maximum(1, np.bincount(of, minlength=total))
        again = np.append(False, (word[1:] == word[:-1]) & (of[1:] == of[:-1]))
        order = np.lexsort((word, of))
        same = (word[order][1:] == word[order][:-1]) & (of[order][1:] == of[order][:-1])
        repeats[:, 0] = np.bincount(of, weights=again, minlength=total) / count
        repeats[:, 1] = np.bincount(of[order][1:], weights=same, minlength=total) / count
    return np.hstack([np.sqrt(pairs), letter_pairs(codes[1:-1], kinds, passage, total), repeats]), passages


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``W``, attention ``V`` gated by ``U`` and weighed by ``w``, and document weights ``c``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def forward(self, features: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Scores ``p`` of documents with ``sizes`` passages each, and what led to them."""
        q = self.weights
        first, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ q["W"] + q["b"])
        t, g = np.tanh(h @ q["V"]), sigmoid(h @ q["U"])
        e = (t * g) @ q["w"]
        a = np.exp(e - np.maximum.reduceat(e, first)[bag])
        a /= np.add.reduceat(a, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first, axis=0)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": sigmoid(z @ q["c"] + q["d"]), "bag": bag, "first": first}

    def gradients(self, s: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, by every weight."""
        q, bag = self.weights, s["bag"]
        miss = (s["p"] - labels) / len(labels)
        dz = (miss[:, None] * q["c"])[bag]
        da = (s["h"] * dz).sum(axis=1)
        de = s["a"] * (da - np.add.reduceat(s["a"] * da, s["first"])[bag])
        dt = de[:, None] * q["w"] * s["g"] * (1 - s["t"] ** 2)
        dg = de[:, None] * q["w"] * s["t"] * s["g"] * (1 - s["g"])
        dh = (s["a"][:, None] * dz + dt @ q["V"].T + dg @ q["U"].T) * (1 - s["h"] ** 2)
        return {"W": s["x"].T @ dh, "b": dh.sum(axis=0), "V": s["h"].T @ dt, "U": s["h"].T @ dg,
                "w": (s["t"] * s["g"]).T @ de, "c": s["z"].T @ miss, "d": miss.sum(keepdims=True)}


def learn(texts: list[str | None], labels: list[int], hidden: int = 24, rounds: int = 40, batch: int = 128,
          rate: float = 0.004, decay: float = 1e-4, seed: int = 3) -> AttentionModel:
    """Fit the network to document labels (1 good, 0 poor) by stochastic gradient descent (Adam).

    Without any document, every text scores one half.
    """
    if not texts:
        rounds, texts, labels = 0, [""], [1]
    parts = [describe(part) for part in slices(pa.array(texts, pa.string()))]
    features, sizes = np.vstack([f for f, _ in parts]), np.concatenate([n for _, n in parts])
    first, truth, random = np.cumsum(sizes) - sizes, np.array(labels, float), np.random.default_rng(seed)
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.01)
    shapes = {"W": (features.shape[1], hidden), "b": (hidden,), "V": (hidden, hidden), "U": (hidden, hidden), "w": (hidden,),
              "c": (hidden,), "d": (1,)}
    model.weights = {k: random.normal(0, 0.5 / np.sqrt(shape[0]), shape) * (rounds > 0) for k, shape in shapes.items()}
    mean, square = ({k: np.zeros(shape) for k, shape in shapes.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        for chosen in np.array_split(random.permutation(len(sizes)), max(1, len(sizes) // batch)):
            rows = np.concatenate([np.arange(first[i], first[i] + sizes[i]) for i in chosen])
            step += 1
            for k, g in model.gradients(model.forward(features[rows], sizes[chosen]), truth[chosen]).items():
                g = g + decay * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                model.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def quality_of(spark: SparkSession, text: Column, model: AttentionModel) -> Column:
    """``double`` from 0 to 1 for a text column, higher for better texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [shared.value.forward(*describe(part))["p"] for part in slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return score.asNondeterministic()(text)


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = LABELLED_DOCUMENTS) -> AttentionModel:
    """Learn from about ``documents`` random labelled rows of ``labels`` (doc_id, quality) and their texts."""
    rows = labels.select("doc_id", "quality").filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    sample = rows.sample(fraction=min(1.0, documents / max(1, rows.count())), seed=5)
    # The sample is bounded, so it can go to every task and the texts stay where they are.
    # A doc_id may repeat in both tables; one text of each is collected.
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).orderBy("doc_id", "quality").collect())
    return learn([r.text for r in found], [r.quality for r in found])


def good_documents(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``.

    A null text is scored as an empty one, and repeated rows are kept or left out together.  All columns of
    ``docs``, whatever their names, are returned as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), quality_of(docs.sparkSession, F.col("text"), learn_quality(docs, labels)).alias("score"))
    return rows.filter(F.col("score") >= least).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id"), 5, 0))
    docs = read_table(spark, sf_dir, "documents")
    model = learn_quality(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                         quality_of(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
