"""Finding licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, the copyright holder and the spelling of some
words.  Once these are made alike, equal texts have equal digests, and a hash join with the digests
of known licences finds them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import staged

#: Spellings that mean the same in a licence, and the one that stands for both.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization",
    "copyright holder": "copyright owner", "fulfil": "fulfill", "https": "http", "judgement": "judgment", "noncommercial": "non commercial",
    "organisation": "organization", "per cent": "percent", "whilst": "while", "wilful": "willful",
}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

#: Full texts by SPDX identifier: these, and the files of ``licence_texts``, which are named after theirs.
TEXTS = {"MIT": MIT, "ISC": ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER, "0BSD": ISC_GRANT + ISC_DISCLAIMER} | {
    path.name.removesuffix(".txt"): path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
}

#: Lines that may stand above a text that has no heading of its own.
HEADINGS = {
    "MIT": ["MIT", "MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"],
    "ISC": ["ISC", "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["0BSD", "BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": [
        "BSD License", "The BSD License", "BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License",
        'BSD 2-Clause "Simplified" License', "The 2-Clause BSD License",
    ],
    "BSD-3-Clause": [
        "BSD License", "The BSD License", "BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License",
        'BSD 3-Clause "New" or "Revised" License', "The 3-Clause BSD License",
    ],
    "CC-BY-SA-4.0": ["Creative Commons"],
    "CC0-1.0": ["Creative Commons"],
}

#: What notices call the licences, besides their identifiers.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
} | {
    f"{short}-{number}-only": [
        f"{name} {version}" for name in (full, f"GNU {short}", short) for version in (f"version {said}", f"v{said}", said)
    ] + [f"{short}v{said}"]
    for full, short, number, said in [
        ("GNU General Public License", "GPL", "2.0", "2"), ("GNU General Public License", "GPL", "3.0", "3"),
        ("GNU Lesser General Public License", "LGPL", "2.1", "2.1"), ("GNU Lesser General Public License", "LGPL", "3.0", "3"),
        ("GNU Affero General Public License", "AGPL", "3.0", "3"),
    ]
} | {
    f"CC-{short}-4.0": [f"CC {short} 4.0", f"Creative Commons {full} 4.0 International License", f"Creative Commons {full} 4.0 International"]
    for short, full in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ]
}

#: Words after "copyright" where a licence's own sentence goes on in a new line; others begin a holder's name.
SENTENCE_WORDS = (
    "act also and are as claims? disclaimers? doctrines holders? if in including infringement interests? is laws? licen[cs]es? like line "
    "more notices? of on or owners? ownership patent permission protection resulting statements? status that then those to treaty under"
).replace(" ", "|")
NOT_TEXT = r"[^\p{L}\p{N}\n]*"
COPYRIGHT_LINE = (
    rf"(?m)^{NOT_TEXT}(?:(?:copyright\b|\(c\)|©)[^\n]*(?:\d{{4}}|\(c\)|©)[^\n]*"
    rf"|(?:copyright[ \t:]+|©)(?!{NOT_TEXT}(?:{SENTENCE_WORDS})\b)[^\s.,;][^\n]*|all rights reserved{NOT_TEXT})$"
)

#: Places of the canonical form in which texts name their own holder, and what stands there instead.
HOLDERS = {
    r"neither the name .{1,200}? nor the names of": "neither the name of the owner nor the names of",
    r"provided by .{1,200}? as is and any express": "provided by the owner as is and any express",
    r"disclaimed in no event shall .{1,200}? be liable": "disclaimed in no event shall the owner be liable",
}


def versions(licence: str, text: str) -> set[str]:
    """The forms in which a licence's full text is usually copied."""
    bodies = {text}
    if licence.startswith("BSD"):  # its conditions are numbered or not
        bodies.add(re.sub(r"(?m)^\s*\d\.", "", text))
    end = "END OF TERMS AND CONDITIONS"
    if end in text:  # what follows tells how to apply the licence
        terms = text[: text.index(end)]
        bodies |= {terms, terms + end}
    parts = re.split(r"(?m)^={50,}$", text)
    if len(parts) > 2:  # the terms stand between remarks about them
        bodies.add(max(parts, key=len))
    return bodies | {f"{heading}\n{body}" for heading in HEADINGS.get(licence, []) for body in bodies}


def notices_of(licence: str, names: list[str]) -> set[str]:
    """Lines that put a work under a licence."""
    subjects = ["", *(f"This {kind} is " for kind in ("work", "project", "software", "program", "code", "file", "document"))]
    under = [f"{subject}{verb} under {the}" for subject in subjects for verb in ("licensed", "released", "distributed") for the in ("", "the ")]
    return {f"SPDX-License-Identifier: {licence}"} | {start + name for start in under for name in [licence, *names]}


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of all full texts, with their usual headings, and of all notices."""
    full = [(licence, version) for licence, text in TEXTS.items() for version in sorted(versions(licence, text))]
    return full + [(licence, notice) for licence, names in NAMES.items() for notice in sorted(notices_of(licence, names))]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, holders and punctuation, in one spelling, with single spaces."""
    often = "|".join(sorted(SPELLINGS, key=len, reverse=True))

    def respell(out: Column) -> Column:
        spelled = out
        for spelling, common in SPELLINGS.items():
            spelled = F.regexp_replace(spelled, rf"\b{spelling}\b", common)
        return F.when(out.rlike(rf"\b({often})\b"), spelled).otherwise(out)

    def rename(out: Column) -> Column:
        named = out
        for place, common in HOLDERS.items():
            named = F.regexp_replace(named, place, common)
        return F.when(out.contains("disclaimed in no event shall"), named).otherwise(out)

    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    return once(once(F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")), respell), rename)


def digest(text: Column) -> Column:
    """The digest of the canonical form; null for texts without letters or numbers."""
    return once(canonical(text), lambda form: F.when(form != "", F.sha2(form, 256)))


def known_digests(spark: SparkSession, more: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of the known texts, one row per digest.

    ``more`` adds texts or notices, each after the name of its licence.
    """
    texts = spark.createDataFrame(known_texts() + (more or []), "licence string, text string")
    return staged(texts.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence")), "known-licences")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the whole text, ``licence`` that it is, and ``notices``.

    ``notices`` lists the licences that single lines of the text name, a line being a text of its own.  Each row
    of ``docs`` gives one row; null texts and texts without letters or numbers match nothing.
    """
    rows = docs.select("doc_id", "text")
    whole = rows.select("doc_id", digest(F.col("text")).alias("digest"))
    lines = F.transform(F.array_distinct(F.split("text", "\n")), digest)
    named = rows.select("doc_id", F.explode(lines).alias("digest")).join(known, "digest")
    notices = staged(named.groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("notices")), "licence-notices")
    return whole.join(known, "digest", "left").join(notices, "doc_id", "left").select("doc_id", "digest", "licence", "notices")
