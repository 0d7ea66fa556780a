"""Near duplicates against all pairs, on texts made up for the test."""

import numpy as np

from reviewlens.llm.near_duplicates import first_linked, near_duplicates, one_of_each, prefix_length, stand_ins

WORDS = [f"w{i}" for i in range(500)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets, links, root = [shingles(t) for _, t in rows], [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                old, new = root[j], root[i]
                root = [new if r == old else r for r in root]
    first = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], first[root[i]], links[i]) for i in range(len(rows)))


def made_rows():
    random, texts = np.random.default_rng(0), []
    for length in [3, 30, 60, 120, 400]:
        for _ in range(6):
            words = random.choice(WORDS, length)
            texts.append(" ".join(words))
            for changes in [0, 1, 1, 2, 6]:
                copy = words.copy()
                copy[random.integers(0, length, changes)] = "other"
                texts.append(" ".join(copy))
    texts += [None, "", " \n ", " ", "Same Text Here", "same text  here", "long " * 20_000]
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string").repartition(5)
    want = expected(rows)
    for block in (1000, 2):  # the second compares every class across blocks
        found = near_duplicates(docs, block=block).collect()
        assert sorted(tuple(r) for r in found) == want
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, first, _ in want if i == first)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "d"), (None, None)], "doc_id long, text string")
    found = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 2), (1, 1, 2), (None, 1, 2), (2, 2, 0), (None, None, 0)], key=str)
    assert one_of_each(docs).count() == 3
    assert near_duplicates(docs.limit(0)).count() == 0


def test_many_close_copies(spark):
    words = WORDS[:200]
    texts = [" ".join([*words[:i], "new", *words[i + 1:]]) for i in range(200)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)).collect()
    assert {r.class_id for r in found} == {0}
    assert sorted(tuple(r) for r in found) == expected(list(enumerate(texts)))


def test_prefix_length():
    assert prefix_length(0.8, 16, 0.995) == 5
    assert prefix_length(0.8, 1, 0.995) == 1


def test_near_copies_without_doc_id(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(["less", *words])]
    docs = spark.createDataFrame([(None, texts[0], 1), (5, texts[1], 2), (None, texts[2], 3), (9, "else", 4)],
                                 "doc_id long, text string, _key long")
    found = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 5, 2), (5, 5, 2), (None, 5, 2), (9, 9, 0)], key=str)
    assert sorted(r._key for r in one_of_each(docs).collect()) == [2, 4]


def test_texts_at_the_edge_of_many_copies(spark):
    """Some texts are similar to few members of a large group only; none of these links may be lost."""
    random = np.random.default_rng(5)
    base, texts = [f"b{i}" for i in range(300)], []
    for _ in range(150):
        words = base.copy()
        words[random.integers(0, 300)] = "other"
        texts.append(" ".join(words))
    for i in range(20):  # further and further away
        words = texts[i].split()
        words[:20 + i] = [f"e{i}x{j}" for j in range(20 + i)]
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(tuple(r) for r in found) == expected(rows)


def test_stand_ins_are_close_and_stay():
    marks = np.random.default_rng(1).integers(0, 255, (3, 128), np.uint8)[np.arange(60) % 3]
    stays = np.arange(60) == 50
    place = stand_ins(marks, stays)
    assert place[50] == 50
    assert (place[place] == place).all()
    assert (marks[place] == marks).all()
    assert len(set(place)) <= 8


def test_first_linked():
    a, b = np.array([5, 3, 1, 7]), np.array([3, 1, 6, 7])
    assert first_linked(8, a, b).tolist() == [0, 1, 2, 1, 4, 1, 1, 7]
    chain = np.random.default_rng(3).permutation(500)
    assert set(first_linked(500, chain[1:], chain[:-1])) == {0}
