"""The comment report: tagged comment sheet -> per-comment, per-PR and per-agent tables.

The sheet is all text.  Its rows are read in a fixed order (agent, pr_id,
id_inline as text, then body, user and path), which decides each PR's "first"
values and the order of its distinct lists.  Rows that share an id are numbered
first, so the order is carried as a short struct without any text of a comment,
and used through ``min_by``/``min``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import lexicon, text
from reviewlens.functions.numeric import ratio, round_half_even
from reviewlens.operators.ordering import global_position
from reviewlens.operators.summaries import complete_grid, ranked, union_all
from reviewlens.sources.sheet import SHEET_COLUMNS, as_text_sheet

# What orders the rows of one PR that share an id.
TIE_ORDER = ("agent", "body_inline", "user_inline", "path")

# Per-PR distinct lists of the rollup: (output column, value expression).
_DISTINCT_LISTS = (
    ("authors", lambda: text.strip("user_inline")),
    ("user_types", lambda: text.strip("user_type_inline")),
    ("files", lambda: text.strip("path")),
    ("matched_keywords", lambda: text.strip("matched_keywords")),
    ("categories", lambda: text.strip("refactoring_category")),
    ("type_refactoring", lambda: text.strip("refactoring_type")),
    ("comment_previews", lambda: text.comment_preview("user_inline", "path", "body_inline")),
)

ROLLUP_COLUMNS = (
    "pr_id", "agent", "repo_full_name", "pr_number", "html_url", "total_comments",
    "human_comments", "bot_comments", "pct_human_comments", "pct_bot_comments",
    "comments_with_keywords", "has_keyword_match", "unique_authors", "authors", "user_types",
    "unique_files", "files", "matched_keywords", "categories", "type_refactoring",
    "comment_previews",
)

PR_TYPES_COLUMNS = (
    "pr_id", "agent", "repo_full_name", "pr_number", "html_url", "has_keyword_match",
    "matched_keywords", "categories", "type_refactoring", "comment_previews",
)

AGENT_COLUMNS = (
    "agent", "pr_count", "total_comments", "human_comments", "bot_comments",
    "comments_with_keywords", "avg_comments_per_pr", "pct_human_comments", "pct_bot_comments",
)


def parse_pr_urls(sheet: DataFrame) -> DataFrame:
    return sheet.select(
        "id_inline", "html_url",
        text.repo_from_url("html_url").alias("repo_full_name"),
        text.pr_number_from_url("html_url").alias("pr_number"),
    )


def _author_type(c: str = "user_type_inline"):
    return text.casefold(text.strip(text.text_or_empty(c)))


def enrich_comments(sheet: DataFrame) -> DataFrame:
    """The sheet's nine columns plus the seven derived report fields."""
    labels = text.split_keywords("matched_keywords")
    return as_text_sheet(sheet).select(
        *SHEET_COLUMNS,
        text.repo_from_url("html_url").alias("repo_full_name"),
        text.pr_number_from_url("html_url").alias("pr_number"),
        (_author_type() == F.lit("user")).alias("is_human_comment"),
        (_author_type() == F.lit("bot")).alias("is_bot_comment"),
        F.coalesce(F.get(labels, 0), F.lit("")).alias("primary_keyword"),
        text.labels_to_categories(labels).alias("refactoring_category"),
        text.labels_to_types(labels).alias("refactoring_type"),
    )


def exploded_labels(sheet: DataFrame) -> DataFrame:
    """One row per keyword-label occurrence of each sheet row, with its place."""
    s = as_text_sheet(sheet)
    return s.select(
        "id_inline", "pr_id", "agent",
        F.posexplode(text.split_keywords("matched_keywords")).alias("_pos", "label"),
    ).select("id_inline", "pr_id", "agent", "label", (F.col("_pos") + 1).cast("bigint").alias("position"))


def _has_keywords():
    return text.strip(text.text_or_empty("matched_keywords")) != F.lit("")


def pr_rollup(enriched: DataFrame) -> DataFrame:
    """One report row per pr_id: first values, counts, shares and distinct lists."""
    tie = F.row_number().over(Window.partitionBy("pr_id", "id_inline").orderBy(*TIE_ORDER))
    e = enriched.withColumn("_o", F.struct("agent", "id_inline", tie.alias("tie")))

    totals = e.groupBy("pr_id").agg(
        F.min_by(F.struct("agent", "repo_full_name", "pr_number", "html_url"), F.col("_o")).alias("_first"),
        F.count(F.lit(1)).alias("total_comments"),
        F.count_if(F.col("is_human_comment")).alias("human_comments"),
        F.count_if(F.col("is_bot_comment")).alias("bot_comments"),
        F.count_if(_has_keywords()).alias("comments_with_keywords"),
    )

    # Distinct lists: first deduplicate (pr, list, value) keeping the earliest
    # row, which spreads a PR with many rows over many tasks, then gather the
    # (few) distinct values of each PR in row order.
    values = e.select(
        "pr_id", "_o",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("list"), expr().alias("value")) for name, expr in _DISTINCT_LISTS
        ])).alias("_kv"),
    ).select("pr_id", "_o", "_kv.list", "_kv.value").where(F.col("value") != F.lit(""))
    firsts = values.groupBy("pr_id", "list", "value").agg(F.min("_o").alias("_o"))
    lists = firsts.groupBy("pr_id").agg(
        *[
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(
                        F.when(F.col("list") == F.lit(name), F.struct("_o", "value")))),
                    lambda x: x["value"]),
                "\n",
            ).alias(name)
            for name, _ in _DISTINCT_LISTS
        ],
        F.count_if(F.col("list") == F.lit("authors")).alias("unique_authors"),
        F.count_if(F.col("list") == F.lit("files")).alias("unique_files"),
    )

    out = totals.join(lists, "pr_id", "left")
    total = F.col("total_comments")
    return out.select(
        "pr_id",
        F.col("_first.agent").alias("agent"),
        F.col("_first.repo_full_name").alias("repo_full_name"),
        F.col("_first.pr_number").alias("pr_number"),
        F.col("_first.html_url").alias("html_url"),
        "total_comments", "human_comments", "bot_comments",
        round_half_even(ratio(F.col("human_comments"), total) * 100, 1).alias("pct_human_comments"),
        round_half_even(ratio(F.col("bot_comments"), total) * 100, 1).alias("pct_bot_comments"),
        "comments_with_keywords",
        (F.col("comments_with_keywords") > 0).alias("has_keyword_match"),
        F.coalesce("unique_authors", F.lit(0)).cast("bigint").alias("unique_authors"),
        *[F.coalesce(F.col(n), F.lit("")).alias(n) for n in ("authors", "user_types")],
        F.coalesce("unique_files", F.lit(0)).cast("bigint").alias("unique_files"),
        *[F.coalesce(F.col(n), F.lit("")).alias(n)
          for n in ("files", "matched_keywords", "categories", "type_refactoring", "comment_previews")],
    )


def agent_rollup(rollup: DataFrame) -> DataFrame:
    """Per agent value ('' included): PR and comment totals, mean and shares."""
    g = rollup.groupBy("agent").agg(
        F.count(F.lit(1)).alias("pr_count"),
        F.sum("total_comments").alias("total_comments"),
        F.sum("human_comments").alias("human_comments"),
        F.sum("bot_comments").alias("bot_comments"),
        F.sum("comments_with_keywords").alias("comments_with_keywords"),
    )
    total = F.col("total_comments")
    return g.select(
        "agent", "pr_count", "total_comments", "human_comments", "bot_comments", "comments_with_keywords",
        round_half_even(ratio(total, F.col("pr_count")), 2).alias("avg_comments_per_pr"),
        round_half_even(ratio(F.col("human_comments"), total) * 100, 1).alias("pct_human_comments"),
        round_half_even(ratio(F.col("bot_comments"), total) * 100, 1).alias("pct_bot_comments"),
    )


def pr_types_view(rollup: DataFrame) -> DataFrame:
    """The PR-types table: keyword, category and type columns, numbered by agent, pr_id."""
    view = rollup.select(*PR_TYPES_COLUMNS)
    return global_position(view, [F.col("agent").asc(), F.col("pr_id").asc()])


def category_parts(enriched: DataFrame) -> DataFrame:
    """One row per category of each comment, ``Aucune`` dropped."""
    return (
        enriched.select("agent", F.explode(text.split_categories("refactoring_category")).alias("refactoring_category"))
        .where(F.col("refactoring_category") != F.lit(lexicon.NO_CATEGORY))
    )


def label_category_counts(enriched: DataFrame) -> DataFrame:
    return category_parts(enriched).groupBy("refactoring_category").agg(F.count(F.lit(1)).alias("comments"))


def category_agent_crosstab(enriched: DataFrame) -> DataFrame:
    """Category x agent comment counts, zero for pairs that do not occur."""
    counts = category_parts(enriched).groupBy("refactoring_category", "agent").agg(
        F.count(F.lit(1)).alias("comments"))
    categories = sorted(set(lexicon.label_to_category().values()) | {lexicon.UNKNOWN_CATEGORY})
    grid = complete_grid(counts, "agent", "refactoring_category", "comments", categories)
    return grid.select("refactoring_category", "agent", "comments")


def top_keywords(sheet: DataFrame, n: int = 10) -> DataFrame:
    counts = exploded_labels(sheet).groupBy("label").agg(F.count(F.lit(1)).alias("occurrences"))
    return ranked(counts, [F.col("occurrences").desc(), F.col("label").asc()], "rank", n)


def keyword_labels_by_agent(sheet: DataFrame) -> DataFrame:
    counts = exploded_labels(sheet).groupBy("agent", "label").agg(F.count(F.lit(1)).alias("occurrences"))
    per_agent = F.sum("occurrences").over(Window.partitionBy("agent"))
    return counts.withColumn("share", ratio(F.col("occurrences"), per_agent) * 100)


def _rows(section: str, sec: int, items: list[tuple[str, object]], value_type: str, start: int = 0) -> list:
    return [
        F.struct(F.lit(sec).alias("_sec"), F.lit(start + i).cast("bigint").alias("_k1"), F.lit("").alias("_k2"),
                 F.lit(0).alias("_k3"), F.lit(section).alias("section"), F.lit(name).alias("_name"),
                 F.col(col).cast(value_type).alias("value") if isinstance(col, str) else col.cast(value_type).alias("value"))
        for i, (name, col) in enumerate(items)
    ]


def _number(parts: DataFrame, name_col: str, value_type: str) -> DataFrame:
    order = [F.col("_sec"), F.col("_k1"), F.col("_k2"), F.col("_k3")]
    return ranked(parts, order, "position").select(
        "position", "section", F.col("_name").alias(name_col), F.col("value").cast(value_type))


def summary_metrics(sheet: DataFrame, rollup: DataFrame, n_top: int = 10) -> DataFrame:
    """The summary table: global, author, per-agent and top-keyword counts."""
    s = as_text_sheet(sheet)
    prs = rollup.agg(F.count(F.lit(1)).alias("prs")).select(F.inline(F.array(
        *_rows("Global", 1, [("Nombre de PR uniques", "prs")], "bigint"))))
    counts = s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_has_keywords()).alias("with_kw"),
        F.count_if(_author_type() == F.lit("user")).alias("humans"),
        F.count_if(_author_type() == F.lit("bot")).alias("bots"),
    )
    rest = counts.select(F.inline(F.array(
        *_rows("Global", 1, [("Nombre de commentaires", "rows"),
                             ("Commentaires avec mot-cle detecte", "with_kw")], "bigint", start=1),
        *_rows("Auteurs", 2, [("Commentaires humains", "humans"), ("Commentaires bots", "bots")], "bigint"),
    )))
    head = prs.unionByName(rest)
    agents = rollup.groupBy("agent").agg(
        F.count(F.lit(1)).alias("prs"), F.sum("total_comments").alias("comments"))
    agent_rows = agents.select(F.inline(F.array(
        F.struct(F.lit(3).alias("_sec"), F.lit(0).cast("bigint").alias("_k1"), F.col("agent").alias("_k2"),
                 F.lit(0).alias("_k3"), F.lit("Par agent").alias("section"),
                 F.concat(F.col("agent"), F.lit(" - PR")).alias("_name"), F.col("prs").cast("bigint").alias("value")),
        F.struct(F.lit(3).alias("_sec"), F.lit(0).cast("bigint").alias("_k1"), F.col("agent").alias("_k2"),
                 F.lit(1).alias("_k3"), F.lit("Par agent").alias("section"),
                 F.concat(F.col("agent"), F.lit(" - commentaires")).alias("_name"),
                 F.col("comments").cast("bigint").alias("value")),
    )))
    top = top_keywords(sheet, n_top).select(
        F.lit(4).alias("_sec"), F.col("rank").alias("_k1"), F.lit("").alias("_k2"), F.lit(0).alias("_k3"),
        F.lit("Top mots-cles").alias("section"), F.col("label").alias("_name"),
        F.col("occurrences").cast("bigint").alias("value"))
    return _number(union_all([head, agent_rows, top]), "metric", "bigint")


def analysis_indicators(enriched: DataFrame, rollup: DataFrame, agents: DataFrame) -> DataFrame:
    """The part-one analysis table: global shares, agent indicators, categories."""
    def pct(a: str, b: str):
        return round_half_even(ratio(F.col(a), F.col(b)) * 100, 1)

    comment_rows = enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_human_comment")).alias("humans"),
        F.count_if(F.col("is_bot_comment")).alias("bots"),
    ).select(F.inline(F.array(*_rows("Vue globale", 1, [
        ("Commentaires", F.col("rows")),
        ("Commentaires humains (%)", pct("humans", "rows")),
        ("Commentaires bots (%)", pct("bots", "rows")),
    ], "double", start=1))))
    pr_rows = rollup.agg(
        F.count(F.lit(1)).alias("prs"), F.count_if(F.col("has_keyword_match")).alias("prs_kw"),
    ).select(F.inline(F.array(
        *_rows("Vue globale", 1, [("PR uniques", F.col("prs"))], "double"),
        *_rows("Vue globale", 1, [("PR avec au moins un mot-cle (%)", pct("prs_kw", "prs"))], "double", start=4),
    )))
    head = pr_rows.unionByName(comment_rows)
    agent_order = ranked(agents, [F.col("pr_count").desc(), F.col("agent").asc()], "_k1")
    agent_rows = agent_order.select(F.inline(F.array(*[
        F.struct(F.lit(2).alias("_sec"), F.col("_k1").cast("bigint").alias("_k1"), F.lit("").alias("_k2"),
                 F.lit(i).alias("_k3"), F.lit("Par agent").alias("section"),
                 F.concat(F.col("agent"), F.lit(suffix)).alias("_name"), F.col(col).cast("double").alias("value"))
        for i, (suffix, col) in enumerate([
            (" - PR", "pr_count"), (" - commentaires", "total_comments"),
            (" - % humains", "pct_human_comments"), (" - moyenne comm./PR", "avg_comments_per_pr")])
    ])))
    cats = ranked(label_category_counts(enriched),
                  [F.col("comments").desc(), F.col("refactoring_category").asc()], "_k1")
    cat_rows = cats.select(
        F.lit(3).alias("_sec"), F.col("_k1").cast("bigint").alias("_k1"), F.lit("").alias("_k2"),
        F.lit(0).alias("_k3"), F.lit("Categories").alias("section"),
        F.col("refactoring_category").alias("_name"), F.col("comments").cast("double").alias("value"))
    return _number(union_all([head, agent_rows, cat_rows]), "dimension", "double")
