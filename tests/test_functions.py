"""Column functions on small hand-made rows, including odd text."""

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import lexicon, text
from reviewlens.functions.numeric import round_half_even
from reviewlens.functions.temporal import parse_instant


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


FLAG_CASES = [
    ("address", True),        # Add* is a stem, so "address" counts
    ("prefix", False),        # fix inside a word
    ("a_fix", False),         # underscore is a word character
    ("cleanups", False),      # Cleanup must end the word
    ("cleanup.", True),
    ("Cleaning \t up", True),  # Clean* up with any white space
    ("Clean it up", False),  # no word may come between
    ("REFACTOR this", True),
    ("éfix", False),          # accented letters are word characters
    ("ça fixe", True),
    ("Жadd", False),          # so are non-Latin letters
    ("code review", True),  # no-break space is white space
    ("nothing here", False),
    ("", False),
    (None, False),
]


def test_flag_cases(spark):
    df = one_col(spark, [v for v, _ in FLAG_CASES])
    assert column(df, text.is_refactoring("v")) == [want for _, want in FLAG_CASES]


def test_matched_labels_in_lexicon_order(spark):
    df = one_col(spark, [
        "Rename this variable for code clarity.",
        "Remove redundant code here.",
        "SIMPLIFY\tthis;\nthen split it.",
        "Looks good to me.",
        None,
    ])
    got = column(df, text.matched_labels("v"))
    assert got == [
        ["Code clarity", "Renam*"],
        ["Remov*", "Remov* redundant code"],
        ["Simplif*", "Split*"],
        [],
        [],
    ]


def test_flag_equals_nonempty_labels(spark):
    df = one_col(spark, [v for v, _ in FLAG_CASES])
    rows = df.select(text.is_refactoring("v").alias("f"), F.size(text.matched_labels("v")).alias("n")).collect()
    assert all(r.f == (r.n > 0) for r in rows)


def test_first_match_category(spark):
    df = one_col(spark, [
        "code organization", "Please migrate it", "Fix the duplicated branch.",
        "Add a null check.", "Replace the loop", "remove unused dependencies now",
    ])
    assert column(df, text.first_match_category("v")) == [
        "Nommage / lisibilité", "Changements structurels", "Duplication", "Autre",
        "Remplacement / migration", "Code mort / nettoyage",
    ]


URLS = [
    ("https://github.com/o/r/pull/12/", "o/r", "12"),
    ("https://github.com/o/r/pull/12/files", "o/r", "12"),
    ("https://github.com/o/r/pull/12#d3", "o/r", "12#d3"),
    ("https://api.github.com/repos/o/r/pulls/12", "repos/o", ""),
    ("github.com/o/r/pull/12", "", "12"),
    ("  https://github.com/o/r/pull/7  ", "o/r", "7"),
    ("", "", ""),
]


def test_url_parts(spark):
    df = one_col(spark, [u for u, _, _ in URLS])
    repo = column(df, text.repo_from_url("v"))
    number = column(df, text.pr_number_from_url("v"))
    assert repo == [r for _, r, _ in URLS]
    assert number == [n for _, _, n in URLS]


def test_keyword_split_and_categories(spark):
    df = one_col(spark, [" Add* ;; Split*;fix* ", ";", "", "Code review"])
    labels = text.split_keywords("v")
    got = df.select(labels.alias("l"), text.labels_to_categories(labels).alias("c"),
                    text.labels_to_types(labels).alias("t")).collect()
    assert got[0].l == ["Add*", "Split*", "fix*"]
    assert got[0].c == "Changement structurel | Autre"
    assert got[0].t == "Ajout / extension | Decoupage / split | Autre / a verifier"
    assert got[1].l == [] and got[1].c == lexicon.NO_CATEGORY and got[1].t == lexicon.NO_TYPE
    assert got[2].c == lexicon.NO_CATEGORY
    assert got[3].c == "Autre" and got[3].t == "Autre / a verifier"


def test_strip_removes_unicode_space(spark):
    df = one_col(spark, ["　 x y \t", " ", None])
    assert column(df, text.strip("v")) == ["x y", "", None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(1 / 16 * 100,), (6.25,), (1.015,), (0.125,)], "v double")
    got = column(df, round_half_even(F.col("v"), 1))
    assert got[:2] == [6.2, 6.2]
    assert column(df, round_half_even(F.col("v"), 2))[2:] == [1.01, 0.12]


def test_sanitize_cell(spark):
    # One control character before exactly the cell limit of letters.
    long = "\x01" + "a" * text.CELL_MAX_CHARS
    df = one_col(spark, [long, "tab\tand\nnew\rline", "bell\x07", None, "x" * 40000])
    got = column(df, text.sanitize_cell("v"))
    assert got[0] == "a" * text.CELL_MAX_CHARS
    assert got[1] == "tab\tand\nnew\rline"
    assert got[2] == "bell"
    assert got[3] is None
    assert len(got[4]) == text.CELL_MAX_CHARS


@pytest.mark.parametrize("value,ok", [
    ("2025-01-02T03:04:05Z", True), ("2025-01-02T03:04:05.000Z", True),
    ("2025-01-02T05:04:05+02:00", True), ("not-a-date", False), ("", False),
    ("2025-02-30T01:00:00Z", False), ("2025-01-02T03:04:05", False), (None, False),
])
def test_parse_instant(spark, value, ok):
    got = column(one_col(spark, [value]), parse_instant("v"))[0]
    assert (got is not None) == ok


def test_offsets_are_the_same_instant(spark):
    df = one_col(spark, ["2025-01-02T03:04:05Z", "2025-01-02T05:04:05+02:00"])
    a, b = column(df, parse_instant("v"))
    assert a == b


def test_bot_login(spark):
    df = one_col(spark, ["helper[bot]", "github-actions", "dev1", None, "GitHub-Actions"])
    assert column(df, text.is_bot_login("v")) == [True, True, False, False, False]


def test_result_file_names(spark):
    df = spark.createDataFrame([("my.org/re_po", 12, "0123456789abcdef0123")], "n string, k bigint, s string")
    row = df.select(text.detector_result_file("n", "k"), text.commit_result_file("s"), text.clone_url("n")).first()
    assert tuple(row) == ("pr_my.org_re_po_12.json", "commit_0123456789ab.json", "https://github.com/my.org/re_po.git")


def test_special_case_letters_match_like_the_regex(spark):
    # Letters a case-insensitive regex equates with ASCII letters.
    df = one_col(spark, ["İMPROVE it", "ıMPROVE it", "ſplit it", "KEEP", "MOVE"])
    labels = column(df, text.matched_labels("v"))
    assert labels == [["Improv*"], ["Improv*"], ["Split*"], [], ["Mov*"]]
    assert column(df, text.is_refactoring("v")) == [True, True, True, False, True]
