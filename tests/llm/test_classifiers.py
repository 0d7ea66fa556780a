"""Language and quality on held-out documents, and on odd texts made up for the test."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import quality
from reviewlens.llm.language import best_path, document_languages, identified, label_texts, language_of, learn
from reviewlens.llm.quality import document_quality, good_documents, quality_of, learn_quality
from tests.conftest import data_dir

import numpy as np

ODD = [None, "", " \n", "123 !?", "x", "word " * 30_000, "\U0001f642 ዐ"]


def test_held_out_languages(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, data_dir("sf0.01"))
    right = found.filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert found.count() == docs.count()


def test_spans_and_scripts(spark):
    model = learn(["the house and the garden are there"] * 9 + ["das haus und der garten sind dort"] * 9 + ["это дом и сад"] * 9,
                  ["en"] * 9 + ["de"] * 9 + ["ru"] * 9)
    text = "the garden and the house are there. und der garten und das haus sind dort! сад и дом"
    rows = spark.createDataFrame([(text,), *[(t,) for t in ODD]], "text string")
    first, *odd = [r.f for r in rows.coalesce(1).select(language_of(spark, F.col("text"), model, 3.0).alias("f")).collect()]
    assert [(s.lang, text[s.start:s.end]) for s in first.spans] == [
        ("en", "the garden and the house are there"), ("de", "und der garten und das haus sind dort"), ("ru", "сад и дом")]
    assert [r.lang for r in odd[:4]] == ["und"] * 4 and [r.score for r in odd[:4]] == [0.0] * 4
    assert all(r.lang != "und" for r in odd[4:])


def test_memory_does_not_grow_with_the_batch():
    """Twenty million characters in one batch are labelled in less memory than their words' scores would take."""
    model = learn(["the house and the garden"] * 9 + ["das haus und der garten"] * 9, ["en"] * 9 + ["de"] * 9)
    batch = pa.array(["the house and the garden are there " * 100, "das haus und der garten sind dort " * 100] * 2900)
    label_texts(model, batch[:2], 12.0)  # what is made once
    tracemalloc.start()
    try:
        found = label_texts(model, batch, 12.0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.field("lang").to_pylist() == ["en", "de"] * 2900
    assert peak < 60e6


def test_best_path_equals_all_paths():
    random = np.random.default_rng(3)
    scores = random.normal(0, 3, (9, 3)).astype(np.float32)
    first, length = np.array([0, 4, 4]), np.array([4, 0, 5])
    found = best_path(scores, first, length, 2.0)
    for start, n in zip(first, length):
        def value(path):
            return sum(scores[start + t, s] for t, s in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        paths = [tuple(np.unravel_index(i, (3,) * n)) for i in range(3**n)] if n else [()]
        assert value(tuple(found[start:start + n])) == pytest.approx(max(map(value, paths)))


def test_held_out_quality(spark):
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    found = document_quality(spark, data_dir("sf0.01")).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "en", 1.0) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(5, 1), (3, 0), (None, 1), (4, None), (5, 1)], "doc_id long, quality int")
    scores = docs.select(quality_of(spark, F.col("text"), learn_quality(docs, labels)).alias("s")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.s <= 1 for r in scores)
    assert good_documents(docs, labels.limit(0)).columns == docs.columns
    assert good_documents(docs, labels.limit(0)).count() == len(ODD)  # nothing learned, nothing rejected
    assert {r.doc_id for r in identified(docs).collect()} == {4, 5, 6}
    assert identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 0
    assert identified(docs.limit(0)).count() == good_documents(docs.limit(0), labels).count() == 0


def test_a_repeated_document_is_collected_once(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality, "learn", lambda texts, labels: learned.extend(zip(texts, labels, strict=True)))
    docs = spark.createDataFrame([(1, "one")] * 500 + [(2, "two"), (3, "three")], "doc_id long, text string")
    quality.learn_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert learned == [("one", 1), ("two", 0)]


def test_fluent_text_differs_from_scrambled_text():
    """Scrambled text has the same words' lengths and signs; only its letters follow one another otherwise."""
    rng = np.random.default_rng(6)
    words = "the of and that with from their which there would about could other these water after where people through".split()

    def fluent():
        return ". ".join(" ".join(rng.choice(words, 12)).capitalize() for _ in range(rng.integers(3, 12)))

    def scrambled():
        return "".join(chr(rng.integers(97, 123)) if c.islower() else c for c in fluent())

    model = quality.learn([make() for _ in range(150) for make in (fluent, scrambled)], [1, 0] * 150)
    texts = [make() for _ in range(50) for make in (fluent, scrambled)]
    scores = model.forward(*quality.describe(texts))["p"]
    assert ((scores > 0.5) == np.tile([True, False], 50)).mean() > 0.95


def test_gradients_equal_finite_differences():
    texts, labels = ["one two three " * 90, "ABC 123", "", "other words here " * 40], np.array([1.0, 0.0, 0.0, 1.0])
    model = quality.learn(texts, labels.tolist(), hidden=4, rounds=2)
    features, sizes = quality.describe(texts)

    def loss():
        p = model.forward(features, sizes)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = model.gradients(model.forward(features, sizes), labels)
    for name, weight in model.weights.items():
        for at in {tuple(int(i) for i in np.unravel_index(k, weight.shape)) for k in (0, weight.size // 2, weight.size - 1)}:
            kept, around = weight[at], []
            for step in (1e-5, -1e-5):
                weight[at] = kept + step
                around.append(loss())
            weight[at] = kept
            assert found[name][at] == pytest.approx((around[0] - around[1]) / 2e-5, abs=1e-7, rel=1e-3), name
