"""The comment report on a small sheet made up for the test, with expected values written out."""

import pytest

from reviewlens.operators import report as rp

SHEET = ("pr_id string, id_inline string, agent string, html_url string, user_inline string, user_type_inline string, "
         "path string, body_inline string, matched_keywords string")
ROWS = [
    ("10", "1", "Devin", "https://github.com/o/r/pull/5/files", "ann", "User", "a.py", "Split  this\nplease", "Split*; Simplif*"),
    ("10", "2", "Devin", "https://github.com/o/r/pull/5", "helper[bot]", " bot ", "a.py", "ok", ""),
    ("10", "3", "Devin", "https://github.com/o/r/pull/5", "ann", "user", "b.py", "again", ";; rework* ; Split*"),
    ("2", "4", "", "", "cy", "NA", "c.py", "", ";"),
]


@pytest.fixture(scope="module")
def enriched(spark):
    return rp.enrich_comments(spark.createDataFrame(ROWS, SHEET))


def test_enriched(enriched):
    found = {r.id_inline: tuple(r)[9:] for r in enriched.collect()}
    assert found == {
        "1": ("o/r", "5", True, False, "Split*", "Changement structurel | Duplication / simplification", "Decoupage / split | Simplification"),
        "2": ("o/r", "5", False, True, "", "Aucune", "Aucun type detecte"),
        "3": ("o/r", "5", True, False, "rework*", "Autre | Changement structurel", "Autre / a verifier | Decoupage / split"),
        "4": ("", "", False, False, "", "Aucune", "Aucun type detecte"),
    }


def test_pr_and_agent_rollup(enriched):
    rollup = rp.pr_rollup(enriched)
    assert {r.pr_id: tuple(r)[1:] for r in rollup.collect()} == {
        "10": ("Devin", "o/r", "5", "https://github.com/o/r/pull/5/files", 3, 2, 1, 66.7, 33.3, 2, True,
               2, "ann\nhelper[bot]", "User\nbot\nuser", 2, "a.py\nb.py", "Split*; Simplif*\n;; rework* ; Split*",
               "Changement structurel | Duplication / simplification\nAucune\nAutre | Changement structurel",
               "Decoupage / split | Simplification\nAucun type detecte\nAutre / a verifier | Decoupage / split",
               "[ann] a.py: Split this please\n[helper[bot]] a.py: ok\n[ann] b.py: again"),
        "2": ("", "", "", "", 1, 0, 0, 0.0, 0.0, 1, True, 1, "cy", "NA", 1, "c.py", ";", "Aucune", "Aucun type detecte", "[cy] c.py:"),
    }
    assert {tuple(r) for r in rp.agent_rollup(rollup).collect()} == {
        ("Devin", 1, 3, 2, 1, 2, 3.0, 66.7, 33.3), ("", 1, 1, 0, 0, 1, 1.0, 0.0, 0.0)}
    assert [(r.position, r.pr_id) for r in rp.pr_types_view(rollup).orderBy("position").collect()] == [(1, "2"), (2, "10")]


def test_labels_and_categories(spark, enriched):
    labels = rp.exploded_labels(spark.createDataFrame(ROWS, SHEET)).collect()
    assert {(r.id_inline, r.label, r.position) for r in labels} == {
        ("1", "Split*", 1), ("1", "Simplif*", 2), ("3", "rework*", 1), ("3", "Split*", 2)}
    crosstab = {(r.refactoring_category, r.agent): r.comments for r in rp.category_agent_crosstab(enriched).collect()}
    assert crosstab == {("Changement structurel", "Devin"): 2, ("Duplication / simplification", "Devin"): 1, ("Autre", "Devin"): 1}
    assert {(r.refactoring_category, r.comments) for r in rp.label_category_counts(enriched).collect()} == {
        ("Changement structurel", 2), ("Duplication / simplification", 1), ("Autre", 1)}


def test_keyword_counts(spark):
    sheet = spark.createDataFrame(ROWS, SHEET)
    assert sorted((r["rank"], r.label, r.occurrences) for r in rp.top_keywords(sheet).collect()) == [(1, "Split*", 2), (2, "Simplif*", 1), (3, "rework*", 1)]
    assert [r.label for r in rp.top_keywords(sheet, 1).collect()] == ["Split*"]
    assert {(r.agent, r.label, r.occurrences, r.share) for r in rp.keyword_labels_by_agent(sheet).collect()} == {
        ("Devin", "Split*", 2, 50.0), ("Devin", "Simplif*", 1, 25.0), ("Devin", "rework*", 1, 25.0)}


def test_summary_metrics(spark, enriched):
    found = rp.summary_metrics(spark.createDataFrame(ROWS, SHEET), rp.pr_rollup(enriched)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(i, *row) for i, row in enumerate([
        ("Global", "Nombre de PR uniques", 2), ("Global", "Nombre de commentaires", 4), ("Global", "Commentaires avec mot-cle detecte", 3),
        ("Auteurs", "Commentaires humains", 2), ("Auteurs", "Commentaires bots", 1),
        ("Par agent", " - PR", 1), ("Par agent", " - commentaires", 1), ("Par agent", "Devin - PR", 1), ("Par agent", "Devin - commentaires", 3),
        ("Top mots-cles", "Split*", 2), ("Top mots-cles", "Simplif*", 1), ("Top mots-cles", "rework*", 1)], 1)]


def test_analysis_indicators(enriched):
    rollup = rp.pr_rollup(enriched)
    found = rp.analysis_indicators(enriched, rollup, rp.agent_rollup(rollup)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(i, *row) for i, row in enumerate([
        ("Vue globale", "PR uniques", 2.0), ("Vue globale", "Commentaires", 4.0), ("Vue globale", "Commentaires humains (%)", 50.0),
        ("Vue globale", "Commentaires bots (%)", 25.0), ("Vue globale", "PR avec au moins un mot-cle (%)", 100.0),
        ("Par agent", " - PR", 1.0), ("Par agent", " - commentaires", 1.0), ("Par agent", " - % humains", 0.0), ("Par agent", " - moyenne comm./PR", 1.0),
        ("Par agent", "Devin - PR", 1.0), ("Par agent", "Devin - commentaires", 3.0), ("Par agent", "Devin - % humains", 66.7),
        ("Par agent", "Devin - moyenne comm./PR", 3.0),
        ("Categories", "Changement structurel", 2.0), ("Categories", "Autre", 1.0), ("Categories", "Duplication / simplification", 1.0)], 1)]


def test_rows_that_share_an_id_keep_their_order(spark):
    """The second and third row differ only in their texts."""
    rows = [("1", "7", "B", "", "zoe", "User", "p", "later", ""), ("1", "7", "A", "", "bob", "User", "q", "b", ""), ("1", "7", "A", "", "ann", "User", "q", "c", ""),
            ("1", "10", "A", "", "cid", "User", "q", "x", "")]
    found = rp.pr_rollup(rp.enrich_comments(spark.createDataFrame(rows, SHEET))).first()
    assert (found.agent, found.authors) == ("A", "cid\nbob\nann\nzoe")
