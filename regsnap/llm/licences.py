"""Licence texts and notices found by canonical digests, as DataFrame operations.

A text and the known licences are brought to one canonical form: lower case,
without copyright lines, punctuation and white space, equivalent spellings
made equal.  Entire texts are then hash-joined with the known ones, and so is
each line, which finds one-line notices in longer texts.

The long licences are in the folder ``licence_texts``, named by identifier.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm.common import broadcast_below

#: Spellings that licences use for the same word.
SPELLINGS = {
    "licence": "license",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "noninfringment": "noninfringement",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "https": "http",
    "copyrightowner": "copyrightholder",
}
#: A line with a year or a place for it, or with "Copyright (c)"; of it only "all rights reserved" at its end stays.
COPYRIGHT_LINE = (
    r"(?m)^[^a-z0-9\n]*(?:copyright\s?\(c\)|(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|yyyy|19yy|[<\[{]year))"
    r"[^\n]*?(all rights reserved)?[^a-z0-9\n]*$"
)
ALL_RIGHTS = "All-Rights-Reserved"
#: That notice as a canonical line.
ALL_RIGHTS_LINE = r"(?m)^allrightsreserved$"

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""

ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."

#: Short licences: identifier, text and usual titles.
SHORT = [
    ("MIT", f"{MIT_GRANT}\n{AS_IS}", ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    ("ISC", f"{ISC_GRANT}{ISC_CONDITION}\n{ISC_WARRANTY}", ["ISC License", "The ISC License", "ISC License (ISC)"]),
    ("0BSD", f"{ISC_GRANT}.\n{ISC_WARRANTY}", ["BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"]),
    (
        "BSD-2-Clause",
        f"{BSD_START}\n{BSD_WARRANTY}",
        ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The 2-Clause BSD License", "Simplified BSD License", "BSD License"],
    ),
    (
        "BSD-3-Clause",
        f"{BSD_START}\n{BSD_THIRD}\n{BSD_WARRANTY}",
        ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The 3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD License"],
    ),
]
#: Passages that differ between editions of one long licence.
EDITIONS = [
    (r"51\s+Franklin\s+Street,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
    (r"GNU\s+Lesser\s+General\s+Public\s+License\s+instead", "GNU Library General Public License instead"),
    (r"philosophy/why-not-lgpl", "licenses/why-not-lgpl"),
]
#: Where the terms of a long licence end; directions for its use may follow.
TERMS_END = re.compile(r"\n\s*END OF TERMS AND CONDITIONS\s*\n")


def _short_licences() -> list[tuple[str, str]]:
    """Each short licence with and without its titles, its conditions with and without numbers."""
    texts = [(name, text, ["", *titles]) for name, text, titles in SHORT]
    texts += [(name, re.sub(r"(?m)^\d\. ", "", text), titles) for name, text, titles in texts if "BSD-" in name]
    return [(name, f"{title}\n{text}".strip()) for name, text, titles in texts for title in titles]


def _long_licences() -> list[tuple[str, str]]:
    """Each long licence in all its editions, with and without the directions for its use."""
    found = []
    for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")):
        texts = [path.read_text(encoding="utf-8")]
        for passage, other in EDITIONS:
            texts += [new for text in texts if (new := re.sub(passage, other, text)) != text]
        for text in texts:
            end = TERMS_END.search(text)
            forms = [text, text[: end.end()], text[: end.start()]] if end else [text]
            found += [(path.stem, form) for form in forms]
    return found


#: Known licences and notices: identifier and text.
LICENCES = [
    *_short_licences(),
    *_long_licences(),
    (ALL_RIGHTS, "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences of this module as ``(licence, text)``."""
    return spark.createDataFrame(LICENCES, "licence string, text string")


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form; they still end where the text's did."""
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    plain = F.regexp_replace(F.regexp_replace(lowered, COPYRIGHT_LINE, "$1"), r"[^\p{L}\p{N}\n]+", "")
    for other, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return plain


def joined(lines: Column) -> Column:
    """Canonical lines as one text, however it was broken into lines."""
    return F.replace(lines, F.lit("\n"), F.lit(""))


def entire_text(lines: Column) -> Column:
    """Canonical lines as one text, without "all rights reserved" unless they say nothing else."""
    rest = joined(F.regexp_replace(lines, ALL_RIGHTS_LINE, ""))
    return F.when(rest == "", joined(lines)).otherwise(rest)


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licence that a whole text is, and those that its lines name.

    Returns ``(doc_id, licence, notices, digest)`` for every row of ``docs``:
    ``licence`` is null unless the entire text is a known one, ``notices`` are
    the sorted identifiers of its lines that are, and ``digest`` is the hash of
    the canonical text, equal for texts that differ only in form.  Null,
    empty and punctuation-only texts have the canonical text '' and match
    nothing.  "All rights reserved" is a notice, but inside a licence it
    belongs to the copyright lines.  Rows with equal ids share their notices.  ``known`` holds
    ``(licence, text)``, by default this module's; of equal texts the first
    identifier counts.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    known = (
        known.select("licence", entire_text(canonical_lines(F.col("text"))).alias("known_text"))
        .where("known_text != ''")
        .groupBy("known_text")
        .agg(F.min("licence").alias("licence"))
        .withColumn("known_digest", F.xxhash64("known_text"))
    )
    known = broadcast_below(known, 100_000)
    texts = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    lines = texts.select("doc_id", F.explode(F.split("lines", "\n")).alias("line"))
    same = (F.xxhash64("line") == F.col("known_digest")) & (F.col("line") == F.col("known_text"))
    notices = lines.join(known, same).groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.array_sort(F.collect_set("licence")).alias("notices")
    )
    entire = texts.select("doc_id", entire_text(F.col("lines")).alias("entire")).withColumn("digest", F.xxhash64("entire"))
    notices_or_none = F.coalesce("notices", F.array().cast("array<string>"))
    inside = F.col("licence").isNotNull() & (F.col("licence") != ALL_RIGHTS)
    return (
        entire.join(known, (F.col("digest") == F.col("known_digest")) & (F.col("entire") == F.col("known_text")), "left")
        .select("doc_id", "licence", "digest")
        .join(notices, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
        .select(
            "doc_id",
            "licence",
            F.when(inside, F.array_remove(notices_or_none, ALL_RIGHTS)).otherwise(notices_or_none).alias("notices"),
            "digest",
        )
    )
