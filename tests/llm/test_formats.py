"""Chat texts and web archives, read back; all turns and pages are made up for the test."""

import hashlib
import io

from reviewlens.llm import web_archive
from reviewlens.llm.chat import format_conversations, read_turns
from reviewlens.plans.workspace import run_dir

TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "[INST] a [/INST]"), (1, 2, "assistant", "</s><\\/s> [\\\\INST] é🙂["),
    (2, 0, "assistant", "<"), (2, 0, "assistant", "<"), (2, None, "user", None), (3, 5, None, ""), (3, 6, "odd] role\n", "[/ROLE] x [ROLE"),
    (4, 1, "assistant", ""), (None, 1, "user", "no id"), (5, 0, "user", "long " * 50_000), (5, 1, "assistant", "b" * 100_000),
]


def test_turns_can_be_read_back(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, loss string").repartition(3)
    want = {}
    for conv, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    found = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert {k: list(read_turns(r.formatted)) for k, r in found.items()} == want
    assert found[1].formatted.startswith("[ROLE system] be kind [/ROLE][INST] [\\INST] a [\\/INST] [/INST]")
    for conv, row in found.items():
        learned = [row.formatted[s.start:s.end] + "</s>" for s in row.loss]
        assert [t for part in learned for _, t in read_turns(part)] == [t for r, t in want[conv] if r == "assistant"]
    assert format_conversations(turns.limit(0)).count() == 0


def test_pages_can_be_read_back(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 40_000)
    long, other = "<p>é</p>" * 40, "<p>other</p>" * 40
    pages = [(3, "http://a/é\r\nX: y", long), (1, None, long), (2, "http://b", long), (4, "", "short"), (5, "http://c", "short"),
             (6, "http://d", None), (None, "http://e", other), (7, "http://f", other), (7, "http://f", other)]
    pages += [(i, f"http://g/{i}", f"<html><body>page {i} {long}</body></html>") for i in range(100, 400)]
    folder = run_dir(spark, "web-archive-test")
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(2)
    archives = web_archive.write_archives(table, folder)
    assert archives.count() > 2
    found = sorted(map(tuple, web_archive.read_archives(archives, folder).collect()), key=str)
    first = {long: 1, other: 7}
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        again = html in first and page != first[html]
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert found == sorted(want, key=str)
    assert web_archive.read_archives(web_archive.write_archives(table.limit(0), folder), folder).count() == 0


def test_archive_starts_with_its_dictionary():
    records = [web_archive.record(i, "http://a", b"<html>same words again %d</html>" % i * 9, 9, "d", None, "now") for i in range(500)]
    out = io.BytesIO()
    web_archive.write_archive(out, records)
    assert out.getvalue()[:4] == b"\x5d\x2a\x4d\x18"
    assert len(list(web_archive.read_archive(io.BytesIO(out.getvalue())))) == 500
