"""Refactoring-keyword lexicon and the two taxonomies built on it.

A review comment "suggests a refactoring" when its text holds one of 43 keyword
labels.  A label is written in stem notation:

* each space stands for one or more white-space characters,
* a trailing ``*`` means "this word may continue" (``Renam*`` matches
  ``rename``, ``renaming`` ...),
* every label must start a word; only ``Cleanup`` must also end one.

Words are runs of Unicode letters, digits and underscores, and matching ignores
case.  The same stem notation drives the first-match taxonomy, so every rule of
the project is expressed once, as data, and turned into a JVM regular
expression by :func:`stem_regex`.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 43 keyword labels, in lexicon order, each with its report category and
# its refactoring type (labels, categories and types are the published values
# of the study and must not be reworded).
KEYWORD_LEXICON: tuple[tuple[str, str, str], ...] = (
    ("Add*", "Changement structurel", "Ajout / extension"),
    ("Chang*", "Changement structurel", "Modification / restructuration"),
    ("Chang* the name", "Nommage / lisibilite", "Renommage"),
    ("Cleanup", "Code mort / nettoyage", "Nettoyage de code"),
    ("Clean* up", "Code mort / nettoyage", "Nettoyage de code"),
    ("Code clarity", "Nommage / lisibilite", "Amelioration de lisibilite"),
    ("Code clean*", "Code mort / nettoyage", "Nettoyage de code"),
    ("Code organization", "Organisation du code", "Reorganisation du code"),
    ("Code review", "Autre", "Autre / a verifier"),
    ("Clean code", "Code mort / nettoyage", "Nettoyage de code"),
    ("Creat*", "Changement structurel", "Creation / extraction"),
    ("Customiz*", "Remplacement / migration", "Remplacement / adaptation"),
    ("Easier to maintain", "Nommage / lisibilite", "Amelioration de maintenabilite"),
    ("Encapsulat*", "Organisation du code", "Encapsulation"),
    ("Enhanc*", "Autre", "Amelioration"),
    ("Extend*", "Changement structurel", "Extension"),
    ("Extract*", "Changement structurel", "Extraction"),
    ("Fix*", "Autre", "Correction"),
    ("Inlin*", "Changement structurel", "Inline"),
    ("Improv*", "Autre", "Amelioration"),
    ("Improv* code quality", "Code mort / nettoyage", "Amelioration de qualite"),
    ("Introduc*", "Changement structurel", "Introduction de structure"),
    ("Merg*", "Organisation du code", "Fusion"),
    ("Modif*", "Autre", "Modification"),
    ("Modulariz*", "Organisation du code", "Modularisation"),
    ("Migrat*", "Remplacement / migration", "Migration"),
    ("Mov*", "Organisation du code", "Deplacement"),
    ("Organiz*", "Organisation du code", "Organisation"),
    ("Polish*", "Nommage / lisibilite", "Polissage / finition"),
    ("Reduc*", "Duplication / simplification", "Reduction / simplification"),
    ("Refactor*", "Changement structurel", "Refactorisation"),
    ("Refin*", "Nommage / lisibilite", "Raffinement"),
    ("Remov*", "Code mort / nettoyage", "Suppression"),
    ("Remov* redundant code", "Duplication / simplification", "Suppression de duplication"),
    ("Renam*", "Nommage / lisibilite", "Renommage"),
    ("Remov* unused dependencies", "Code mort / nettoyage", "Suppression de dependances inutiles"),
    ("Reorganiz*", "Organisation du code", "Reorganisation"),
    ("Replac*", "Remplacement / migration", "Remplacement"),
    ("Restructur*", "Organisation du code", "Restructuration"),
    ("Rework*", "Changement structurel", "Reecriture / rework"),
    ("Rewrit*", "Changement structurel", "Reecriture"),
    ("Simplif*", "Duplication / simplification", "Simplification"),
    ("Split*", "Changement structurel", "Decoupage / split"),
)

# Labels whose matching stem differs from the label text: "Cleanup" must be a
# whole word, and the last word of "Remov* unused dependencies" is a stem.
LABEL_STEM_OVERRIDES: dict[str, str] = {
    "Cleanup": "cleanup!",
    "Remov* unused dependencies": "remov* unused dependenc*",
}

# Fallback values of the label-based taxonomy.
UNKNOWN_CATEGORY = "Autre"
NO_CATEGORY = "Aucune"
UNKNOWN_TYPE = "Autre / a verifier"
NO_TYPE = "Aucun type detecte"

# First-match taxonomy of comment text: the first category, in this order, whose
# stem list matches the text wins; ``!`` marks a stem that must end the word.
FIRST_MATCH_TAXONOMY: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Changements structurels", (
        "extract*", "inlin*", "split*", "merg*", "restructur*", "rework*",
        "rewrit*", "refactor*", "mov*", "migrat*", "modulariz*",
    )),
    ("Nommage / lisibilité", (
        "renam*", "code clarity", "clean code", "code clean*", "easier to maintain",
        "simplif*", "refin*", "polish*", "organiz*",
    )),
    ("Code mort / nettoyage", (
        "remov* unused dependenc*", "remov* redundant code", "cleanup!",
        "clean* up", "remov*", "reduc*",
    )),
    ("Organisation du code", (
        "code organization", "reorganiz*", "code review", "modif*", "organiz*",
    )),
    ("Duplication", (
        "duplic*", "repeat*", "redundant*", "reuse*", "common*", "share*", "consolid*",
    )),
    ("Remplacement / migration", (
        "replac*", "migrat*", "upgrad*", "switch*", "convert*", "transform*", "port*",
    )),
)
FIRST_MATCH_DEFAULT = "Autre"

# Character classes shared by both regex dialects.  WORD is a word character
# (Unicode letter, number or underscore); SPACE is any Unicode white space.
WORD = r"[\p{L}\p{N}_]"
NOT_WORD = r"[^\p{L}\p{N}_]"
SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"


@dataclass(frozen=True)
class Dialect:
    """How a regex engine spells word boundaries and case folding."""

    name: str
    case_flag: str
    word_start: str
    word_end: str


# The JVM (Spark) supports look-around; RE2 (DuckDB) does not, so there the
# boundary consumes the neighbouring character, which is harmless for "find".
JVM = Dialect("jvm", "(?iu)", rf"(?<!{WORD})", rf"(?!{WORD})")
RE2 = Dialect("re2", "(?i)", rf"(?:^|{NOT_WORD})", rf"(?:{NOT_WORD}|$)")


def stem_regex(stem: str, dialect: Dialect = JVM) -> str:
    """Regex body (no flags, no leading boundary) for one stem-notation term."""
    whole = stem.endswith("!")
    words = stem.rstrip("!").lower().split()
    parts = []
    for i, word in enumerate(words):
        last = i == len(words) - 1
        if word.endswith("*"):
            # A trailing "may continue" adds nothing to a search, except when
            # more words follow.
            parts.append(word[:-1] if last else word[:-1] + WORD + "*")
        else:
            parts.append(word)
    body = (SPACE + "+").join(parts)
    if whole:
        body += dialect.word_end
    return body


def label_stem(label: str) -> str:
    return LABEL_STEM_OVERRIDES.get(label, label)


def label_regex(label: str, dialect: Dialect = JVM) -> str:
    """Full case-insensitive pattern that finds one lexicon label."""
    return dialect.case_flag + dialect.word_start + stem_regex(label_stem(label), dialect)


def any_of_regex(stems: list[str] | tuple[str, ...], dialect: Dialect = JVM) -> str:
    """One pattern finding any of several stems (boundary factored out)."""
    alternatives = "|".join(stem_regex(s, dialect) for s in stems)
    return f"{dialect.case_flag}{dialect.word_start}(?:{alternatives})"


def longest_literal(stem: str) -> str:
    """The longest word of a stem, lower case, without its ``*`` or ``!`` mark.

    Every text the stem matches contains this word, once case is folded.
    """
    words = [w.rstrip("*!") for w in stem.lower().split()]
    return max(words, key=len)


def lexicon_labels() -> list[str]:
    return [label for label, _, _ in KEYWORD_LEXICON]


def any_label_regex(dialect: Dialect = JVM) -> str:
    """Pattern that finds any of the 43 labels: the refactoring flag."""
    return any_of_regex([label_stem(label) for label in lexicon_labels()], dialect)


def category_regexes(dialect: Dialect = JVM) -> list[tuple[str, str]]:
    """(category, pattern) pairs of the first-match taxonomy, in order."""
    return [(name, any_of_regex(stems, dialect)) for name, stems in FIRST_MATCH_TAXONOMY]


def label_to_category() -> dict[str, str]:
    return {label: category for label, category, _ in KEYWORD_LEXICON}


def label_to_type() -> dict[str, str]:
    return {label: kind for label, _, kind in KEYWORD_LEXICON}
