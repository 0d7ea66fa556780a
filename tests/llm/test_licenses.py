"""Licence lookup on texts made up for the test."""

import textwrap
from pathlib import Path

import pytest

from reviewlens.llm import licenses
from reviewlens.llm.licenses import KNOWN, find_licenses


def test_licenses(spark):
    isc = dict(KNOWN)["ISC"]
    texts = ["Some words.\nreleased under the MIT licence\nMore words.", "Copyright (c) 2020 Ann\n\n" + isc.replace("\n", " ").lower(),
             "not Released under the MIT License.", None, "", "Copyright 2020", "Released under the MIT License."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = sorted(map(tuple, find_licenses(docs.unionByName(docs)).collect()))
    assert found == [(0, "MIT", False), (1, "ISC", True), (6, "MIT", True)]
    assert find_licenses(docs.limit(0)).count() == 0


def test_full_texts_are_found_however_they_are_wrapped(spark):
    rows = []
    for number, (name, text) in enumerate(KNOWN):
        for width in (30, 61, 79, 1000):
            owner = "/* Copyright © 2001-2019 The Example Authors.\r\n   All rights reserved. */\r\n"
            rows.append((100 * number + width % 90, name, owner + "\r\n * ".join(textwrap.wrap(text.upper(), width, break_long_words=False))))
    docs = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(docs).filter("whole_text").collect()}
    assert found == {(i, name) for i, name, _ in rows}


def test_each_full_text_is_found_as_a_whole(spark):
    rows = []
    for file in sorted(Path(licenses.__file__).with_name("license_texts").iterdir()):
        text, name = file.read_text(encoding="utf-8"), file.stem.split("~")[0]
        paragraphs = "\n\n".join(" ".join(p.split()) for p in text.split("\n\n"))
        for copy in (text, "Copyright (c) 2021 The Example Authors\n\n" + text.replace("\n", "\r\n"), paragraphs, " ".join(text.split())):
            rows.append((len(rows), name, copy))
    docs = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(docs).filter("whole_text").collect()}
    assert found == {(i, name) for i, name, _ in rows}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"} <= {name for _, name, _ in rows}


@pytest.mark.parametrize("width", [50, 72, 100])
def test_items_are_no_owner_lines(spark, width):
    text = dict(licenses.full_texts())["Apache-2.0"]
    docs = spark.createDataFrame([(1, "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n")))], "doc_id long, text string")
    assert [tuple(r) for r in find_licenses(docs).filter("whole_text").collect()] == [(1, "Apache-2.0", True)]
