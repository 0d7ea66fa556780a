"""Ranked search against a plain version, on texts made up for the test."""

import math
import random
import re

from reviewlens.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, best=10):
    split = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, own in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in split) + 1))) for t in own}
        scored = []
        for doc_id, d in split:
            if d:
                m = 100 - 90 + 90 * len(d) * n_docs // n_terms
                score = sum(w * (1_000_000_000 * d.count(t) // (1000 * d.count(t) + 8 * m)) for t, w in weight.items())
                if score > 0:
                    scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, null, doc_id) in enumerate(sorted(scored)[:best], 1):
            out.append((item_id, rank, None if null else doc_id, -score))
    return sorted(out, key=str)


def test_equals_plain_version(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ab", "É", "日本", "x9", "Z") for b in ("", "a", "é", "7")]
    docs = [(i, rng.choice([" ", ", ", "--", "\n"]).join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(300 + i, "the same words ab aba") for i in range(20)]  # ties
    docs += [(7, "ab ab Z"), (7, "ab ab Z"), (None, "Za Za7 ab"), (900, None), (901, ""), (902, " ._ "), (903, "ab," * 100_000)]
    items = [(0, "ab aba, AB"), (1, "日本é É Z7 z"), (2, None), (3, ""), (4, "same words of nobody"), (4, "x97"), (None, "x9 Z"), (5, "a b"), (6, "É")]
    spark_docs = spark.createDataFrame([(i, t, "s") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    spark_items = spark.createDataFrame([(i, t, "r") for i, t in items], "item_id long, text string, rank string")
    for block_bytes in (100_000, 20):  # the second takes several automata
        found = best_documents(spark_docs, spark_items, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, found), key=str) == expected(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(none, items).count() == 0
    assert best_documents(none.union(spark.createDataFrame([(1, "a")])), items.limit(0)).count() == 0
