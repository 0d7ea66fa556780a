"""Operators on small hand-made tables with odd rows (nulls, copies, ties)."""

import json
import random

from pyspark.sql import functions as F

from reviewlens.operators import comments as cm
from reviewlens.operators import detections as det
from reviewlens.operators import followups as fu
from reviewlens.operators import report as rp
from reviewlens.operators import summaries as su
from reviewlens.operators import timeline as tl
from reviewlens.operators import validation as va
from reviewlens.operators.export import column_width_profile
from reviewlens.operators.ordering import global_position
from reviewlens.sources import detector

TIMELINE = "seq bigint, pr_id bigint, event string, commit_id string, created_at string"


def timeline(spark, rows):
    return spark.createDataFrame(rows, TIMELINE)


def hours(df, col="filled_at"):
    return [None if r[col] is None else r[col].hour for r in df.orderBy("seq").collect()]


def test_fill_forward_then_backward(spark):
    rows = [(1, 7, "x", None, None), (2, 7, "x", None, "2025-01-01T10:00:00Z"), (3, 7, "x", None, None),
            (4, 7, "x", None, "2025-01-01T12:00:00Z"), (5, 7, "x", None, None)]
    for chunk in (1 << 16, 2, 1):
        assert hours(tl.fill_event_times(timeline(spark, rows), chunk_seqs=chunk)) == [10, 10, 10, 12, 12]
        assert hours(tl.fill_event_times(timeline(spark, rows), "backward", chunk)) == [10, 10, 12, 12, 12]


def test_fill_keeps_known_times_and_isolates_prs(spark):
    rows = [(1, 1, "x", None, None), (2, 2, "x", None, "2025-01-01T08:00:00Z"), (3, 1, "x", None, None),
            (4, None, "x", None, None), (5, None, "x", None, "2025-01-01T09:00:00Z"),
            (6, 2, "x", None, "bad"), (6, 2, "x", None, "bad")]  # a copied row
    got = {r.seq: r for r in tl.fill_event_times(timeline(spark, rows), chunk_seqs=2).collect()}
    assert len(got) == 6
    assert got[1].filled_at is None and got[3].filled_at is None  # PR 1 has no time at all
    assert got[4].filled_at is None                                # no PR: own time
    assert got[5].filled_at.hour == 9
    assert got[6].filled_at.hour == 8 and got[6].parsed_at is None


def test_fill_matches_brute_force_on_random_timelines(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 400):
        pr = rng.choice([1, 2, 3, None])
        t = None if rng.random() < 0.6 else f"2025-01-01T{rng.randrange(24):02d}:00:00Z"
        rows.append((seq, pr, "committed", None, t))
    df = timeline(spark, rows)
    got = {r.seq: r.filled_at for r in tl.fill_event_times(df, chunk_seqs=5).collect()}
    base = {r.seq: r.filled_at for r in tl.fill_event_times(df, chunk_seqs=1 << 20).collect()}
    # Brute force: per PR, last earlier known time, else first later one.
    parsed = {r.seq: r.parsed_at for r in tl.fill_event_times(df).collect()}
    for seq, pr, _, _, _ in rows:
        if pr is None:
            want = parsed[seq]
        else:
            same = [s for s, p, *_ in rows if p == pr]
            earlier = [parsed[s] for s in same if s <= seq and parsed[s] is not None]
            later = [parsed[s] for s in same if s >= seq and parsed[s] is not None]
            want = earlier[-1] if earlier else (later[0] if later else None)
        assert got[seq] == want == base[seq]


def test_later_commits_are_strictly_later(spark):
    s = spark.createDataFrame([(1, 7, "a.py", "2025-01-01T10:00:00Z")],
                              "comment_id bigint, pr_id bigint, path string, submitted_at string")
    s = s.withColumn("submitted_at", F.to_timestamp("submitted_at"))
    c = spark.createDataFrame([(7, i, f"s{i}", f"2025-01-01T{h}:00:00Z") for i, h in enumerate([9, 10, 11, 12])],
                              "pr_id bigint, seq bigint, commit_id string, created_at string")
    c = c.withColumn("created_at", F.to_timestamp("created_at"))
    pairs = tl.later_commit_pairs(s, c)
    assert sorted(r.commit_id for r in pairs.collect()) == ["s2", "s3"]


def test_followups_null_path_and_null_shas(spark):
    pairs = spark.createDataFrame(
        [(1, 7, None, 1, "a"), (2, 7, "f.py", 2, None), (2, 7, "f.py", 3, None),
         (3, 7, "g.py", 5, "b"), (3, 7, "g.py", 4, "a"), (3, 7, "g.py", 6, "b")],
        "comment_id bigint, pr_id bigint, comment_path string, seq bigint, commit_id string")
    got = {r.comment_id: r for r in tl.followup_commits(pairs).collect()}
    assert set(got) == {2, 3}
    assert got[2].followup_shas == [] and got[2].n_followups == 0
    assert got[3].followup_shas == ["a", "b"] and got[3].n_followups == 2


def test_latest_versions(spark):
    rows = [(1, "2025-01-01T00:00:00Z", "old"), (1, "2025-02-01T00:00:00Z", "new"), (1, "not-a-date", "bad"),
            (2, "not-a-date", "only"), (3, "2025-01-01T00:00:00Z", "copy"), (3, "2025-01-01T00:00:00Z", "copy")]
    df = spark.createDataFrame(rows, "id bigint, updated_at string, body string")
    got = {r.id: r.body for r in cm.latest_versions(df).collect()}
    assert got == {1: "new", 2: "only", 3: "copy"}


SHEET = "pr_id string, id_inline string, agent string, html_url string, user_inline string, " \
        "user_type_inline string, path string, body_inline string, matched_keywords string"


def test_rollup_order_and_lists(spark):
    url = "https://github.com/o/r/pull/5"
    rows = [
        ("5", "9", "Devin", url, "x", "User", " b", "first  body", "Fix*"),
        ("5", "10", "Devin", url, "y", " bot ", "", "second", ";"),
        ("5", "11", "Devin", url, "x", "User", "a", "third", "Fix*"),
        ("5", "12", "Devin", url, "", "NA", "b", "", "Fix*; Add*"),
        ("6", "1", "Copilot", url + "/", "z", "user", "c", "x", ""),
    ]
    sheet = spark.createDataFrame(rows, SHEET)
    got = {r.pr_id: r for r in rp.pr_rollup(rp.enrich_comments(sheet)).collect()}
    five = got["5"]
    # id_inline is text, so "10" comes before "9".
    assert five.authors == "y\nx"
    assert five.files == "a\nb"
    assert five.total_comments == 4 and five.human_comments == 2 and five.bot_comments == 1
    assert five.pct_human_comments == 50.0 and five.pct_bot_comments == 25.0
    assert five.comments_with_keywords == 4 and five.has_keyword_match
    assert five.matched_keywords == ";\nFix*\nFix*; Add*"
    assert five.categories == "Aucune\nAutre\nAutre | Changement structurel"
    assert five.unique_authors == 2 and five.unique_files == 2
    assert five.comment_previews.split("\n")[0] == "[y] : second"
    assert "[x] b: first body" in five.comment_previews
    assert five.repo_full_name == "o/r" and five.pr_number == "5"
    six = got["6"]
    assert six.has_keyword_match is False and six.categories == "Aucune"


def test_category_crosstab_empty_and_zeros(spark):
    rows = [("1", "1", "A", "", "", "", "", "", ""), ("2", "2", "B", "", "", "", "", "", "")]
    enriched = rp.enrich_comments(spark.createDataFrame(rows, SHEET))
    assert rp.category_agent_crosstab(enriched).count() == 0
    rows = [("1", "1", "A", "", "", "", "", "", "Fix*"), ("2", "2", "", "", "", "", "", "", "Mov*")]
    got = {(r.refactoring_category, r.agent): r.comments
           for r in rp.category_agent_crosstab(rp.enrich_comments(spark.createDataFrame(rows, SHEET))).collect()}
    assert got == {("Autre", "A"): 1, ("Autre", ""): 0, ("Organisation du code", "A"): 0,
                   ("Organisation du code", ""): 1}


def test_global_position_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    got = [r.k for r in global_position(df, [F.col("k")]).orderBy("position").collect()]
    pos = [r.position for r in global_position(df, [F.col("k")]).orderBy("position").collect()]
    assert got == sorted(got) and pos == list(range(1, 5001))


def test_global_position_on_a_million_wide_rows(spark):
    df = spark.range(0, 1_000_000, 1, 23).select((F.col("id") * 7919 % 1_000_000).alias("k"), F.repeat(F.lit("wide "), 20).alias("pad"))
    placed = global_position(df, [F.col("k")])
    assert placed.where("position = k + 1").count() == placed.count() == 1_000_000


def test_backward_fill_of_many_undated_events(spark):
    rows = spark.range(60_000).select(
        F.col("id").alias("seq"), F.lit(7).cast("bigint").alias("pr_id"), F.lit("committed").alias("event"), F.lit("s").alias("commit_id"),
        F.when(F.col("id") == 59_999, "2025-01-01T10:00:00Z").alias("created_at"))
    assert tl.fill_event_times(rows, "backward").where("hour(filled_at) = 10").count() == 60_000


def test_odd_detector_documents(spark):
    documents = {
        "after": "{} x", "two": "{}{}", "closed": '{"commits":[]}]', "list": "[1]", "cut": '{"commits":', "twice": '{"a":1,"a":2}',
        "odd": '{"commits":[{"sha1":"s","refactorings":[{"type":"T","leftSideLocations":[{"filePath":"a"},7]}]},5]}'}
    rows = spark.createDataFrame([(name, doc) for name, doc in documents.items()], "file_name string, document string")
    valid = rows.where(detector.is_json_object("document"))
    assert {r.file_name for r in valid.collect()} == {"twice", "odd"}
    assert [tuple(r) for r in detector.flatten_refactorings(valid).collect()] == [("odd", "s", "T", "", ["a", ""], [])]


def test_complete_grid(spark):
    counts = spark.createDataFrame([("Java", "A", 2), ("Python", "B", 1)], "l string, a string, n bigint")
    got = {(r.l, r.a): r.n for r in su.complete_grid(counts, "l", "a", "n", ["A", "B", "C"]).collect()}
    assert got == {("Java", "A"): 2, ("Java", "B"): 0, ("Python", "A"): 0, ("Python", "B"): 1}


DOCS = "file_name string, written_at timestamp, document string"


def docs(spark, rows):
    from datetime import datetime
    return spark.createDataFrame([(f, datetime(2025, 1, d), doc) for f, d, doc in rows], DOCS)


def test_flatten_documents(spark):
    good = json.dumps({"commits": [{"sha1": "s1", "refactorings": [
        {"type": "Extract Method", "description": "d", "leftSideLocations": [{"filePath": "a.py"}, {}],
         "rightSideLocations": [{"filePath": "b.py"}]},
        {"type": "Extract Method", "description": "d", "leftSideLocations": [{"filePath": "a.py"}, {}],
         "rightSideLocations": [{"filePath": "b.py"}]}]}]})
    odd = json.dumps({"commits": [{"refactorings": [{}]}]})
    rows = [("f1", 1, good), ("f2", 1, "{}"), ("f3", 1, odd), ("f4", 1, '{"commits": "no"}')]
    got = sorted(tuple(r) for r in detector.flatten_refactorings(docs(spark, rows)).collect())
    assert got == [
        ("f1", "s1", "Extract Method", "d", ["a.py", ""], ["b.py"]),
        ("f1", "s1", "Extract Method", "d", ["a.py", ""], ["b.py"]),
        ("f3", "", "", "", [], []),
    ]


def test_stored_documents_and_quarantine(spark):
    rows = [("a", 3, '{"commits": []}'), ("a", 1, '{"commits": [{"sha1": "x"'), ("a", 2, '{"late": 1}'),
            ("b", 1, ""), ("b", 2, "  "), ("c", 1, "[1, 2]"), ("c", 2, "{}")]
    stored = {r.file_name: r.written_at.day for r in detector.stored_documents(docs(spark, rows)).collect()}
    assert stored == {"a": 2, "c": 2}
    q = {(r.file_name, r.written_at.day): (r.reason, r.repaired)
         for r in detector.quarantined_versions(docs(spark, rows)).collect()}
    assert q == {("a", 1): ("unparsable", True), ("b", 1): ("empty", False), ("b", 2): ("empty", False),
                 ("c", 1): ("not_object", True)}


def test_failed_analysis_stays_pending(spark):
    selected = spark.createDataFrame([(1, 5, "o/r"), (2, 6, "o/r")], "pr_id bigint, number bigint, full_name string")
    rows = [("pr_o_r_5.json", 1, '{"commits": ['), ("pr_o_r_6.json", 1, '{"commits": []}')]
    stored = detector.stored_documents(docs(spark, rows))
    assert [r.pr_id for r in det.pending_prs(selected, stored).collect()] == [1]


def test_merge_is_the_same_for_every_cutoff(spark):
    rows = [("a", 1, "{}"), ("a", 5, '{"x": 1}'), ("b", 3, "bad"), ("b", 6, "{}"), ("c", 7, "{}")]
    results = docs(spark, rows)
    outs = []
    for cutoff in ("2024-01-01", "2025-01-02", "2025-01-04", "2026-01-01"):
        outs.append(sorted((r.file_name, r.written_at.day) for r in det.merge_results(results, cutoff).collect()))
    assert all(o == outs[0] for o in outs)
    assert outs[0] == [("a", 1), ("b", 6), ("c", 7)]


def test_outcomes(spark):
    from datetime import datetime
    s = spark.createDataFrame([
        (1, 7, "a.py", datetime(2025, 1, 1, 10), None),             # no follow-up, not merged
        (2, 7, "a.py", datetime(2025, 1, 1, 13), datetime(2025, 2, 1)),  # no follow-up, merged
        (3, 7, "a.py", datetime(2025, 1, 1, 8), None),               # refactoring on a.py
        (4, 8, "b.py", datetime(2025, 1, 1, 8), None),               # commit touched b.py
        (5, 8, "z.py", datetime(2025, 1, 1, 8), None),               # nothing matches
        (6, 8, None, datetime(2025, 1, 1, 8), None),                 # null path
    ], "comment_id bigint, pr_id bigint, path string, submitted_at timestamp, merged_at timestamp")
    commits = spark.createDataFrame([
        (7, "s1", datetime(2025, 1, 1, 11)), (7, None, datetime(2025, 1, 1, 14)),
        (8, "s2", datetime(2025, 1, 1, 9)),
    ], "pr_id bigint, commit_id string, created_at timestamp")
    refs = spark.createDataFrame([("s1", "Rename Variable", ["x.py"], ["a.py"])],
                                 "sha string, type string, left_files array<string>, right_files array<string>")
    details = spark.createDataFrame([("s2", "b.py")], "sha string, filename string")
    got = {r.comment_id: r.outcome for r in det.suggestion_outcomes(s, fu.commit_summary(commits), refs, details).collect()}
    assert got == {1: det.APPLIED_CONFIRMED, 2: det.NOT_APPLIED, 3: det.APPLIED_CONFIRMED,
                   4: det.APPLIED_UNCONFIRMED, 5: det.NOT_APPLIED, 6: det.NOT_APPLIED}


def test_no_followup_outcomes(spark):
    from datetime import datetime
    s = spark.createDataFrame([(1, 7, "a.py", datetime(2025, 1, 1, 10), None),
                               (2, 7, "a.py", datetime(2025, 1, 1, 10), datetime(2025, 2, 1))],
                              "comment_id bigint, pr_id bigint, path string, submitted_at timestamp, "
                              "merged_at timestamp")
    commits = spark.createDataFrame([], "pr_id bigint, commit_id string, created_at timestamp")
    refs = spark.createDataFrame([], "sha string, type string, left_files array<string>, right_files array<string>")
    details = spark.createDataFrame([], "sha string, filename string")
    got = {r.comment_id: r.outcome for r in det.suggestion_outcomes(s, fu.commit_summary(commits), refs, details).collect()}
    assert got == {1: det.PR_ABANDONED, 2: det.NOT_APPLIED}


def test_scores_with_zero_denominators(spark):
    a = spark.createDataFrame([(False, True), (False, False)], "predicted boolean, actual boolean")
    r = va.confusion_metrics(a).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (0, 0, 1, 1)
    assert r.precision == 0.0 and r.recall == 0.0 and r.f1 == 0.0


def test_validation_sample_is_reproducible(spark):
    df = spark.range(0, 300).select(F.col("id").alias("comment_id"), (F.col("id") % 3 == 0).alias("is_refactoring"),
                                    F.lit("b").alias("body"))
    a = sorted(tuple(r) for r in va.validation_sample(df).collect())
    b = sorted(tuple(r) for r in va.validation_sample(df.repartition(5)).collect())
    assert a == b and len(a) == 100
    import hashlib
    flagged = sorted(range(0, 300, 3), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:50]
    assert sorted(r[0] for r in a if r[1]) == sorted(flagged)


def test_column_widths(spark):
    from datetime import datetime
    df = spark.createDataFrame([("abc", 12345, datetime(2025, 1, 1, 1, 2, 3)), (None, None, None)],
                               "name string, n bigint, t timestamp")
    got = {r.column_name: (r.position, r.width) for r in column_width_profile(df).collect()}
    assert got == {"name": (1, 6), "n": (2, 7), "t": (3, 27)}
    wide = spark.createDataFrame([("x" * 200,)], "c string")
    assert column_width_profile(wide).first().width == 80


def test_bucketed_counts_match_brute_force(spark):
    from datetime import datetime, timedelta

    from reviewlens.operators import followups as fu
    rng = random.Random(11)
    start = datetime(2025, 1, 1)
    at = [start + timedelta(minutes=rng.randrange(600)) for _ in range(300)]
    commits = [(rng.choice([1, 2]), rng.choice(["a", "b", "c", "d", None]), rng.choice(at + [None])) for _ in range(200)]
    sugg = [(i, rng.choice([1, 2, 3]), rng.choice(at)) for i in range(80)]
    c = spark.createDataFrame(commits, "pr_id bigint, commit_id string, created_at timestamp")
    s = spark.createDataFrame(sugg, "comment_id bigint, pr_id bigint, submitted_at timestamp")
    latest = {}
    for pr, sha, t in commits:
        if sha is not None and t is not None:
            latest[(pr, sha)] = max(latest.get((pr, sha), t), t)
    want = {cid: sum(1 for (p, _), T in latest.items() if p == pr and T > t) for cid, pr, t in sugg}
    for seconds in (1, 60, 3600, 86400):
        counts = fu.later_sha_counts(s, fu.sha_times(fu.commit_summary(c)), seconds)
        got = {r.comment_id: r.n_followups for r in counts.collect()}
        assert got == want, seconds
