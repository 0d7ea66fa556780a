"""Finding licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and
spelling.  The canonical form drops these differences, so equal digests mean the same
licence, and texts are looked up by a hash join with the digests of known ones.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table

# Usual notices that stand for a licence, and short texts, by SPDX identifier.  The folder license_texts holds full texts.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""),
]
# Spellings that mean the same: the first is replaced by the second.
SPELLINGS = [("licence", "license"), ("acknowledgement", "acknowledgment"), ("non-commercial", "noncommercial"), ("https:", "http:")]
# Lines that name the owner or reserve rights.  A wrapped line of a licence may begin with "copyright" too, but has no year or sign.
OWNER_LINE = r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright\b.*(?:\(c\)|©|\d{4}|yyyy|<year>).*|(?:\(c\)|©).*|all rights reserved\W*)$"
# In a text with an item (b), a line that begins with (c) is an item too, unless it has a year.
OWNER_LINE_BESIDE_ITEMS = OWNER_LINE.replace(r"(?:\(c\)|©).*|all", r"(?:\(c\).*\d{4}|©).*|all")


def full_texts() -> list[tuple[str, str]]:
    """``(license, text)`` of the full texts in ``license_texts``, named by SPDX identifier and, after ``~``, number of the wording.

    Owner lines are dropped by line, so each text is listed as it is wrapped, with one line per paragraph, and as one line.
    """
    texts = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        paragraphs = re.sub(r"(?<!\n)\n(?![ \t]*\n)", " ", text)
        texts += [(file.name.removesuffix(".txt").split("~")[0], t) for t in (text, paragraphs, " ".join(text.split()))]
    return texts


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without those of which nothing is left."""
    text = F.lower(text)
    text = F.when(F.contains(text, F.lit("(b)")), F.regexp_replace(text, OWNER_LINE_BESIDE_ITEMS, "")).otherwise(
        F.regexp_replace(text, OWNER_LINE, ""))
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def digests(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (with a column ``text``) by the digest of the whole text, and of each of its lines."""
    others = [c for c in texts.columns if c != "text"]
    lines = texts.select(*others, canonical_lines(F.col("text")).alias("lines")).filter("size(lines) > 0")
    whole = F.array(F.struct(F.lit(True).alias("whole_text"), F.array_join("lines", " ").alias("canonical")))
    each = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole_text"), line.alias("canonical")))
    return lines.select(*others, F.inline(F.concat(whole, each))).select(*others, "whole_text", F.sha2("canonical", 256).alias("digest"))


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(doc_id, license, whole_text)``: the known licences that a document is, or holds as a line of its own.

    ``known`` is ``(license, text)``, by default ``KNOWN`` and :func:`full_texts`.  ``whole_text`` tells whether the
    whole text is the licence.  Documents without one, null and empty texts give no row; a licence that occurs again in
    rows of one doc_id gives one row.
    """
    listed = digests(docs.sparkSession.createDataFrame(KNOWN + full_texts() if known is None else known, "license string, text string"))
    # The list of known licences is an argument, so it is small enough for every task.
    listed = F.broadcast(listed.filter("whole_text").select("license", "digest").distinct())
    found = digests(docs.select("doc_id", "text")).join(listed, "digest")
    return found.groupBy("doc_id", "license").agg(F.max("whole_text").alias("whole_text"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licences in all documents."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
