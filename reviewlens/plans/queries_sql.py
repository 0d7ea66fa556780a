"""Reference SQL (DuckDB dialect) stating what several named queries return.

Each constant is an independent, single-machine statement of a query's result
over the source tables registered as views under their names.  Tests compare
the Spark queries with them.  The lexicon patterns come from the same stem
notation, rendered for RE2, which has no look-around.
"""

from __future__ import annotations

from reviewlens.functions import lexicon

_FLAG = lexicon.any_label_regex(lexicon.RE2).replace("'", "''")
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_AGENTS = "('OpenAI_Codex', 'Copilot', 'Devin', 'Cursor', 'Claude_Code')"


def _instant(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{_ISO}') THEN try_cast({col} AS TIMESTAMPTZ) END)"


def _flag(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '{_FLAG}'), false)"


_CURRENT = f"""
current_comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY {_instant('updated_at')} DESC NULLS LAST, updated_at DESC) AS rn
    FROM pr_review_comments_v2)
  WHERE rn = 1
)"""

_AGENT_COMMENTS = f"""{_CURRENT},
agent_comments AS (
  SELECT c.id AS comment_id, r.id AS review_id, r.pr_id, r.submitted_at, p.agent, p.number,
         p.repo_id, p.merged_at, p.html_url, c."user", c.user_type, c.path, c.body
  FROM current_comments c
  JOIN pr_reviews r ON c.pull_request_review_id = r.id
  JOIN pull_request p ON p.id = r.pr_id
  WHERE p.agent IN {_AGENTS}
)"""

FLAG_REFACTORING_COMMENTS_SQL = f"""
WITH {_CURRENT}
SELECT id AS comment_id, {_flag('body')} AS is_refactoring FROM current_comments
"""

KEYWORD_PREVALENCE_SQL = f"""
WITH {_CURRENT}
SELECT count(*) AS total_comments,
       CAST(sum(CASE WHEN {_flag('body')} THEN 1 ELSE 0 END) AS BIGINT) AS flagged_comments,
       sum(CASE WHEN {_flag('body')} THEN 1 ELSE 0 END) / count(*) * 100 AS pct_flagged
FROM current_comments
"""

REFACTORING_PREVALENCE_SQL = f"""
WITH {_AGENT_COMMENTS}
SELECT agent, count(*) AS comments,
       CAST(sum(CASE WHEN {_flag('body')} THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
       sum(CASE WHEN {_flag('body')} THEN 1 ELSE 0 END) / count(*) * 100 AS pct_flagged
FROM agent_comments GROUP BY agent
"""

AGENT_PR_COMMENTS_SQL = f"""
WITH {_AGENT_COMMENTS}
SELECT * FROM agent_comments
"""

BOT_SHARE_BY_AGENT_SQL = f"""
WITH {_AGENT_COMMENTS}
SELECT agent, count(*) AS comments,
       CAST(sum(CASE WHEN contains("user", '[bot]') OR contains("user", 'github-actions') THEN 1 ELSE 0 END)
            AS BIGINT) AS bot_comments,
       sum(CASE WHEN contains("user", '[bot]') OR contains("user", 'github-actions') THEN 1 ELSE 0 END)
         / count(*) * 100 AS pct_bot
FROM agent_comments GROUP BY agent
"""

PREVALENCE_BY_LANGUAGE_SQL = f"""
WITH {_AGENT_COMMENTS}
SELECT r.language, count(*) AS comments,
       CAST(sum(CASE WHEN {_flag('a.body')} THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
       sum(CASE WHEN {_flag('a.body')} THEN 1 ELSE 0 END) / count(*) * 100 AS pct_flagged
FROM agent_comments a LEFT JOIN repository r ON r.id = a.repo_id
GROUP BY r.language
"""

_JP_PRS = f"""
jp_prs AS (
  SELECT p.id AS pr_id, p.number, p.agent, p.merged_at, p.html_url, p.repo_id, r.full_name, r.language
  FROM pull_request p JOIN repository r ON r.id = p.repo_id
  WHERE p.agent IN {_AGENTS} AND r.language IN ('Java', 'Python')
)"""

JAVA_PYTHON_AGENT_PRS_SQL = f"WITH {_JP_PRS} SELECT * FROM jp_prs"

_SELECTED = f"""{_CURRENT}, {_JP_PRS},
flagged_jp AS (
  SELECT c.id AS comment_id, r.pr_id, c.path, r.submitted_at
  FROM current_comments c JOIN pr_reviews r ON c.pull_request_review_id = r.id
  WHERE {_flag('c.body')} AND r.pr_id IN (SELECT pr_id FROM jp_prs)
),
selected AS (SELECT * FROM jp_prs WHERE pr_id IN (SELECT pr_id FROM flagged_jp))"""

PRS_WITH_SUGGESTIONS_SQL = f"WITH {_SELECTED} SELECT * FROM selected"

TIMED_SUGGESTIONS_SQL = f"""
WITH {_SELECTED}
SELECT comment_id, pr_id, path, {_instant('submitted_at')} AS submitted_at
FROM flagged_jp WHERE {_instant('submitted_at')} IS NOT NULL
"""

# Forward-then-backward fill by plain per-PR windows over the whole PR.
FILLED_EVENT_TIMES_SQL = f"""
WITH events AS (
  SELECT DISTINCT ON (seq) pr_id, seq, event, commit_id, {_instant('created_at')} AS parsed_at
  FROM pr_timeline
)
SELECT pr_id, seq, event, commit_id, parsed_at,
  CASE WHEN pr_id IS NULL THEN parsed_at ELSE coalesce(
    parsed_at,
    last_value(parsed_at IGNORE NULLS) OVER (PARTITION BY pr_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(parsed_at IGNORE NULLS) OVER (PARTITION BY pr_id ORDER BY seq
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS filled_at
FROM events
"""

FOLLOWUP_STATS_SQL = f"""
WITH {_SELECTED},
filled AS ({FILLED_EVENT_TIMES_SQL}),
suggestions AS (
  SELECT comment_id, pr_id, path, {_instant('submitted_at')} AS t FROM flagged_jp
  WHERE {_instant('submitted_at')} IS NOT NULL
),
pairs AS (
  SELECT s.comment_id, s.pr_id, s.path, f.seq, f.commit_id
  FROM suggestions s JOIN filled f ON f.pr_id = s.pr_id
  WHERE f.event = 'committed' AND f.filled_at > s.t
),
per AS (
  SELECT pr_id, comment_id, path, count(DISTINCT commit_id) AS n
  FROM pairs WHERE path IS NOT NULL GROUP BY pr_id, comment_id, path
)
SELECT count(*) AS "rows", avg(n) AS mean_followups, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_followups
FROM per
"""

TIMESTAMP_COVERAGE_SQL = f"""
WITH filled AS ({FILLED_EVENT_TIMES_SQL})
SELECT count(*) AS commit_events, count(filled_at) AS with_time,
       count(filled_at) / count(*) * 100 AS pct_with_time
FROM filled WHERE event = 'committed'
"""

QUARANTINED_DETECTOR_FILES_SQL = """
WITH v AS (
  SELECT file_name, written_at, document,
         json_valid(document) AND regexp_matches(document, '^[ \t\n\r]*\\{') AS is_object
  FROM detector_results
),
w AS (SELECT *, bool_or(is_object) OVER (PARTITION BY file_name) AS repaired FROM v)
SELECT DISTINCT file_name, written_at,
  CASE WHEN trim(document) = '' THEN 'empty'
       WHEN json_valid(document) THEN 'not_object' ELSE 'unparsable' END AS reason,
  repaired
FROM w WHERE NOT is_object
"""

TOP_LANGUAGES_SQL = """
SELECT language, count(*) AS repositories,
       row_number() OVER (ORDER BY count(*) DESC, language ASC NULLS LAST) AS rank
FROM repository GROUP BY language
ORDER BY rank LIMIT 10
"""

PRS_PER_AGENT_SQL = """
SELECT agent, count(*) AS pr_count,
       row_number() OVER (ORDER BY count(*) DESC, agent ASC NULLS LAST) AS rank
FROM pull_request GROUP BY agent
"""

AGENT_PRS_SQL = f"SELECT * FROM pull_request WHERE agent IN {_AGENTS}"

KEYWORD_VALIDATION_SQL = f"""
WITH {_CURRENT},
a AS (
  SELECT {_flag('c.body')} AS predicted, n.consensus_final = 'OUI' AS actual
  FROM annotations n JOIN current_comments c ON c.id = n.comment_id
  WHERE n.consensus_final IN ('OUI', 'NON')
),
k AS (
  SELECT count(*) FILTER (WHERE predicted AND actual) AS tp,
         count(*) FILTER (WHERE predicted AND NOT actual) AS fp,
         count(*) FILTER (WHERE NOT predicted AND actual) AS fn,
         count(*) FILTER (WHERE NOT predicted AND NOT actual) AS tn
  FROM a
),
m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
            coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM k
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m
"""

MERGE_RATE_BY_SUGGESTION_SQL = f"""
WITH {_AGENT_COMMENTS},
suggested AS (SELECT DISTINCT pr_id FROM agent_comments WHERE {_flag('body')})
SELECT p.agent, p.id IN (SELECT pr_id FROM suggested) AS has_suggestion,
       count(*) AS prs, count(p.merged_at) AS merged, count(p.merged_at) / count(*) * 100 AS pct_merged
FROM pull_request p WHERE p.agent IN {_AGENTS}
GROUP BY 1, 2
"""

JAVA_PYTHON_REPOSITORIES_SQL = "SELECT id, full_name, language FROM repository WHERE language IN ('Java', 'Python')"

DISTINCT_AGENTS_SQL = """
SELECT agent, row_number() OVER (ORDER BY agent) AS position
FROM (SELECT DISTINCT agent FROM pull_request WHERE agent IS NOT NULL)
"""

COMMENTS_WITH_REVIEWS_SQL = f"""
WITH {_CURRENT}
SELECT c.id AS comment_id, c.pull_request_review_id, r.id AS review_id, r.pr_id, r.submitted_at,
       r.body AS review_body, c."user", c.user_type, c.path, c.body
FROM current_comments c LEFT JOIN pr_reviews r ON c.pull_request_review_id = r.id
"""

AUTHOR_TYPE_DISTRIBUTION_SQL = f"""
WITH {_AGENT_COMMENTS}
SELECT user_type, count(*) AS comments,
       row_number() OVER (ORDER BY count(*) DESC, user_type ASC NULLS LAST) AS rank
FROM agent_comments GROUP BY user_type
ORDER BY rank LIMIT 20
"""

BOT_COMMENT_COUNTS_SQL = f"""
WITH {_AGENT_COMMENTS},
k AS (SELECT CASE WHEN contains("user", '[bot]') OR contains("user", 'github-actions') THEN 'bot'
                  ELSE 'human' END AS author_kind FROM agent_comments),
kinds AS (SELECT * FROM (VALUES ('bot'), ('human')) AS t(author_kind))
SELECT kinds.author_kind, count(k.author_kind) AS comments
FROM kinds LEFT JOIN k ON k.author_kind = kinds.author_kind GROUP BY kinds.author_kind
"""

PREVALENCE_BY_AGENT_AND_AUTHOR_SQL = f"""
WITH {_AGENT_COMMENTS}
SELECT agent,
       CASE WHEN contains("user", '[bot]') OR contains("user", 'github-actions') THEN 'bot' ELSE 'human' END
         AS author_kind,
       count(*) AS comments,
       CAST(sum(CASE WHEN {_flag('body')} THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
       sum(CASE WHEN {_flag('body')} THEN 1 ELSE 0 END) / count(*) * 100 AS pct_flagged
FROM agent_comments GROUP BY 1, 2
"""

SUGGESTIONS_WITH_LANGUAGE_SQL = f"""
WITH {_AGENT_COMMENTS}
SELECT a.comment_id, a.pr_id, a.agent, a.repo_id, r.language
FROM agent_comments a LEFT JOIN repository r ON r.id = a.repo_id
WHERE {_flag('a.body')}
"""

ANNOTATED_COMMENTS_SQL = f"""
WITH {_CURRENT}
SELECT n.comment_id, n.pr_id, n.consensus_final, {_flag('c.body')} AS predicted, n.consensus_final = 'OUI' AS actual
FROM annotations n JOIN current_comments c ON c.id = n.comment_id
WHERE n.consensus_final IN ('OUI', 'NON')
"""

COMMENTS_WITH_PULL_REQUESTS_SQL = """
WITH c AS (
  SELECT * FROM pr_review_comments_v2
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT c.id AS comment_id, r.id AS review_id, r.pr_id, r.submitted_at, p.agent, p.number, p.repo_id,
       p.merged_at, p.html_url, c."user", c.user_type, c.path, c.body
FROM c LEFT JOIN pr_reviews r ON c.pull_request_review_id = r.id LEFT JOIN pull_request p ON r.pr_id = p.id
"""
