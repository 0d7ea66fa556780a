"""Spelling variants against a plain version, on texts made up for the test."""

import random
import re
import zlib
from collections import Counter

from reviewlens.llm.spelling import spelling_variants, vocabulary


def expected_words(rows):
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 97 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            found[word] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_forms(words):
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())


def made_rows():
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcdeéÀz") for _ in range(rng.randint(4, 9))) for _ in range(40)]
    words = []
    for stem in stems:
        for _ in range(6):
            at, kind = rng.randrange(len(stem)), rng.randrange(3)
            words.append(stem[:at] + ["", rng.choice("abcÿ"), stem[at] * 2][kind] + stem[at + 1 :])
    texts = [" ".join(rng.choices(stems + words, weights=[20] * len(stems) + [2] * len(words), k=400)) for _ in range(30)]
    texts += [None, "", "12 .,", "x" * 30_000 + " " + "x" * 30_000, ("x" * 30_000 + "\n") * 3, "Straße-STRASSE_strasse ×÷×÷×Āstrasse " * 9,
              "aaaaaa aaaaaaa aaaaaaaa " * 300_000]
    return list(enumerate(texts)) + [(3, "again again again"), (3, "again again again"), (None, "nobody nobody nobody")]


def test_equals_plain_version(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, word int").repartition(4)
    words = vocabulary(docs)
    assert {r.word: r.n for r in words.collect()} == expected_words(rows)
    want = expected_forms(expected_words(rows))
    for filter_words in (1_000_000, 60):  # the second takes several filters
        found = spelling_variants(words, filter_words=filter_words).collect()
        assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(vocabulary(docs)).count() == 0
