"""Column expressions for text: flags, labels, stripping, links and cleaning.

Every function returns a ``Column`` built from Spark's native functions, so the
work stays inside whole-stage code generation; none of them needs Python on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions import lexicon

# Characters that Unicode (and Python's str.strip) treat as white space: the
# ASCII controls TAB..CR and FS..US, space, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE/PARAGRAPH SEPARATOR, NNBSP, MMSP, IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Control characters a spreadsheet cell rejects: U+0000..U+001F except TAB, LF, CR.
CELL_CONTROL_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f]"
# Longest text a spreadsheet cell holds, in code points.
CELL_MAX_CHARS = 32767

# Logins that mark an automated author.
BOT_LOGIN_MARKERS = ("[bot]", "github-actions")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (Spark's trim only drops spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def casefold(c: str | Column) -> Column:
    """Case-fold for comparisons; upper first so that e.g. the long s folds to s."""
    return F.lower(F.upper(_col(c)))


def text_or_empty(c: str | Column) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(""))


# Characters that a case-insensitive JVM regex matches to an ASCII letter other
# than their own lower case: dotted capital I, dotless i, long s, Kelvin sign.
CASE_FOLD_SPECIALS = ("\u0130\u0131\u017f\u212a", "iisk")


def folded(c: str | Column) -> Column:
    """Lower-cased text in which every letter that matches an ASCII letter
    case-insensitively has become that letter (a cheap pre-filter for regexes)."""
    return F.lower(F.translate(_col(c), *CASE_FOLD_SPECIALS))


def is_refactoring(body: str | Column) -> Column:
    """True when the text holds any lexicon label; null text is not flagged."""
    return F.coalesce(_col(body).rlike(lexicon.any_label_regex()), F.lit(False))


def matched_labels(body: str | Column, flagged: Column | None = None, folded_body: Column | None = None) -> Column:
    """Array of every lexicon label the text matches, in lexicon order.

    Each label's regex runs only when the text contains the label's longest
    word (after case folding), and only for flagged text: passing the already
    computed flag saves its search.  Pass ``folded_body`` (a column holding
    :func:`folded` of the text) so the folding is computed once per row; see
    :func:`with_matched_labels`.
    """
    body = _col(body)
    low = folded(body) if folded_body is None else folded_body
    hits = F.array_compact(F.array(*[
        F.when(
            low.contains(lexicon.longest_literal(lexicon.label_stem(label)))
            & body.rlike(lexicon.label_regex(label)),
            F.lit(label))
        for label in lexicon.lexicon_labels()
    ]))
    empty = F.array().cast("array<string>")
    guard = is_refactoring(body) if flagged is None else flagged
    return F.when(guard, hits).otherwise(empty)


def with_matched_labels(df, body: str = "body", flagged: str | None = None, name: str = "labels"):
    """Add the label array; the folded text is projected once, then reused."""
    flag = is_refactoring(body) if flagged is None else F.col(flagged)
    staged = df.withColumn("_folded", F.when(flag, folded(body)))
    return staged.withColumn(name, matched_labels(body, flag, F.col("_folded"))).drop("_folded")


def first_match_category(body: str | Column) -> Column:
    """First taxonomy category whose stems the text matches, else ``Autre``."""
    body = _col(body)
    expr = None
    for name, pattern in lexicon.category_regexes():
        cond = F.coalesce(body.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(lexicon.FIRST_MATCH_DEFAULT))


def is_bot_login(user: str | Column) -> Column:
    """Bot when the login holds ``[bot]`` or ``github-actions`` (case-sensitive)."""
    user = _col(user)
    cond = None
    for marker in BOT_LOGIN_MARKERS:
        part = F.coalesce(user.contains(marker), F.lit(False))
        cond = part if cond is None else cond | part
    return cond


def author_kind(user: str | Column) -> Column:
    return F.when(is_bot_login(user), F.lit("bot")).otherwise(F.lit("human"))


def split_keywords(cell: str | Column) -> Column:
    """Split a ``;``-separated keyword cell into stripped, non-empty labels."""
    parts = F.transform(F.split(text_or_empty(cell), ";", -1), lambda p: strip(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def _map_labels(labels: Column, mapping: dict[str, str], unknown: str, none: str) -> Column:
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    mapped = F.array_distinct(F.transform(labels, lambda lab: F.coalesce(table[lab], F.lit(unknown))))
    return F.when(F.size(labels) == 0, F.lit(none)).otherwise(F.array_join(mapped, " | "))


def labels_to_categories(labels: Column) -> Column:
    """Distinct report categories of the labels in first-seen order, or ``Aucune``."""
    return _map_labels(labels, lexicon.label_to_category(), lexicon.UNKNOWN_CATEGORY, lexicon.NO_CATEGORY)


def labels_to_types(labels: Column) -> Column:
    """Distinct refactoring types of the labels in first-seen order."""
    return _map_labels(labels, lexicon.label_to_type(), lexicon.UNKNOWN_TYPE, lexicon.NO_TYPE)


def split_categories(cell: str | Column) -> Column:
    """Split a ``' | '``-joined category cell on ``|`` and its surrounding space."""
    parts = F.transform(F.split(text_or_empty(cell), r"\|", -1), lambda p: strip(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def repo_from_url(url: str | Column) -> Column:
    """``owner/repo`` from a GitHub link, or ``''`` when the link is not one."""
    parts = F.split(strip(text_or_empty(url)), "/", -1)
    ok = (F.size(parts) >= 5) & F.get(parts, 2).contains("github.com")
    return F.when(ok, F.concat_ws("/", F.get(parts, 3), F.get(parts, 4))).otherwise(F.lit(""))


def pr_number_from_url(url: str | Column) -> Column:
    """PR number text from a GitHub link: the part after ``pull``, else ``''``."""
    trimmed = F.regexp_replace(strip(text_or_empty(url)), "/+$", "")
    parts = F.split(trimmed, "/", -1)
    n = F.size(parts)
    pull_at = F.array_position(parts, F.lit("pull"))
    return (
        F.when((n >= 2) & (F.element_at(parts, -2) == F.lit("pull")), F.element_at(parts, -1))
        .when((pull_at > 0) & (pull_at < n), F.get(parts, pull_at.cast("int")))
        .otherwise(F.lit(""))
    )


def collapse_whitespace(c: str | Column) -> Column:
    return F.regexp_replace(text_or_empty(c), lexicon.SPACE + "+", " ")


def comment_preview(user: str | Column, path: str | Column, body: str | Column) -> Column:
    """``[user] path: body`` with each part stripped and body spacing collapsed."""
    return strip(F.concat(
        F.lit("["), strip(text_or_empty(user)), F.lit("] "),
        strip(text_or_empty(path)), F.lit(": "),
        strip(collapse_whitespace(body)),
    ))


def sanitize_cell(c: str | Column) -> Column:
    """Drop control characters a cell rejects, then cut to the cell limit."""
    cleaned = F.regexp_replace(_col(c), CELL_CONTROL_CHARS, "")
    return F.substring(cleaned, 1, CELL_MAX_CHARS)


def detector_result_file(full_name: str | Column, number: str | Column) -> Column:
    """Result file the detector writes for a PR: ``pr_<owner>_<repo>_<number>.json``."""
    return F.concat(
        F.lit("pr_"), F.translate(_col(full_name), "/", "_"), F.lit("_"),
        _col(number).cast("string"), F.lit(".json"),
    )


def commit_result_file(sha: str | Column) -> Column:
    """Result file the detector writes for one commit: ``commit_<sha[:12]>.json``."""
    return F.concat(F.lit("commit_"), F.substring(_col(sha), 1, 12), F.lit(".json"))


def clone_url(full_name: str | Column) -> Column:
    return F.concat(F.lit("https://github.com/"), _col(full_name), F.lit(".git"))
