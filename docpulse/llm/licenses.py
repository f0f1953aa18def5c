"""Known licence texts among documents, by the digest of a canonical form.

Copies of a licence differ in case, line breaks, punctuation, spelling and the
copyright holder's name.  The canonical form removes these differences, so a copy
has the same digest as the known text, and one hash join identifies whole texts.
The same look-up finds licence notices that fill one line, or a few lines in a row.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.common import stored

#: Spellings that mean the same in licences, with the one kept.
SAME_SPELLING = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling",
    "labour": "labor", "licence": "license", "licenced": "licensed", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "offence": "offense", "optimise": "optimize", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization", "whilst": "while",
    "wilful": "willful", "noncommercial": "non commercial", "sublicence": "sublicense", "https": "http",
}

#: A notice may be wrapped over so many lines.
MOST_LINES = 6

#: The line after which some licences explain how to apply them; many copies end here.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _gnu(name: str, version: str) -> list[str]:
    """The notices that the GNU licences give for source files."""
    return [f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation; either version {version}, or (at your option) any later version."
            for work in ("program", "library")]


#: Short notices by which a text names its licence.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3 of the License"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License");',
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License.",
                   "The ASF licenses this file to You under the Apache License, Version 2.0",
                   'to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU GPL v2",
                *_gnu("General Public License", "2 of the License")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU GPL v3",
                *_gnu("General Public License", "3 of the License")],
    "LGPL-2.0": _gnu("Library General Public License", "2 of the License"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1 of the License"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3 of the License"),
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-1.1": ['The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
                "use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}


#: A line that names the copyright holder, in lower case.
HOLDER = r"^[^\p{L}©(]*(copyright\s*(\(c\)|©|<|\[|\d{4})|\(c\)|©|all rights reserved).*$"


#: A paragraph's copyright statement, in lower case: it ends where the licence's own words begin.
STATEMENT = (r"(?s)\A[^\p{L}©(]*((copyright\s*(\(c\)|©|<|\[|\d{4})|\(c\)\s*(copyright|<|\[|\d{4})|©).*?"
             r"(?=\b(permission|redistribution|everyone\s+is|licensed\s+under|this\s+(software|program|library|work|license|file))\b|\z)"
             r"|all\s+rights\s+reserved[^\p{L}]*\z)")


def _plain(text: Column) -> Column:
    """The words of a text in lower case, with single spaces between them."""
    return F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def _respelled(words: Column) -> Column:
    spelling = F.create_map(*(F.lit(x) for pair in SAME_SPELLING.items() for x in pair))
    each = F.transform(F.split(words, " "), lambda w: F.coalesce(F.element_at(spelling, w), w))
    return F.when(words.rlike(rf"\b({'|'.join(SAME_SPELLING)})\b"), F.array_join(each, " ")).otherwise(words)


def canonical_text(text: Column) -> Column:
    """The words of a whole text without what copies of a licence may change.

    Copyright statements are removed where a paragraph begins with one, so the
    result does not depend on where lines break within paragraphs, and a clause
    that begins with "(c)" stays.
    """
    paragraphs = F.split(F.lower(text), r"\n[^\p{L}\p{N}\n]*\n", -1)
    kept = F.transform(paragraphs, lambda p: F.regexp_replace(p, STATEMENT, ""))
    # as the variable of a function, the words are made once and not at each of their uses
    return F.transform(F.array(_plain(F.array_join(kept, " "))), _respelled)[0]


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` without what copies of a licence may change: copyright lines, case,
    punctuation, spacing and spelling.  Lines without a word are left out."""
    lines = F.transform(F.split(F.lower(text), "\n", -1), lambda raw: _plain(F.regexp_replace(raw, HOLDER, "")))
    return F.transform(F.filter(lines, lambda x: x != ""), _respelled)


def _digest(words: Column) -> Column:
    return F.sha2(words, 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences and notices that come with the library.

    Licences that end with advice on applying them are also listed without it.
    """
    folder = files("docpulse.llm") / "license_texts"
    rows = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    rows += [(name, text.split(END_OF_TERMS)[0] + end) for name, text in rows if END_OF_TERMS in text for end in ("", END_OF_TERMS)]
    rows += [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(sorted(rows), "license_id string, text string")


def _opening(words: Column) -> Column:
    return F.substring_index(words, " ", 3)


def _passages(lines: Column, openings: list[str]) -> Column:
    """Every line, and where one begins like a known text, also the line joined with the next ones."""

    def joined(line: Column, i: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.lit(MOST_LINES), F.size(lines) - i))
        longer = F.transform(lengths, lambda n: F.array_join(F.slice(lines, i + 1, n), " "))
        return F.when(_opening(line).isin(openings), longer).otherwise(F.array(line))

    return F.flatten(F.transform(lines, joined))


def scan_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``digest``, ``license_id`` and ``notices`` of every document.

    ``digest`` is the SHA-256 of the whole text's canonical form, ``license_id`` the
    known text it equals (null: none), and ``notices`` the known texts that a
    line, or up to ``MOST_LINES`` lines in a row, equal, sorted.  ``known`` has ``license_id`` and ``text``; of
    equal texts the first id counts.  Texts without a word, null ones among them,
    match nothing.  Rows that repeat an id, or have none, are scanned one by one.
    """
    by_lines, whole = F.array_join(canonical_lines(F.col("text")), " "), canonical_text(F.col("text"))
    texts = known.select("license_id", F.explode(F.array_distinct(F.array(by_lines, whole))).alias("words"))
    digests = texts.where("words != ''").groupBy(_digest(F.col("words")).alias("digest")).agg(
        F.min("license_id").alias("license_id"))
    openings = [r[0] for r in texts.where("words != ''").select(_opening(F.col("words"))).distinct().collect()]
    lines = docs.select(F.col(id_column).alias("doc_id"),
                        canonical_text(F.coalesce(F.col(text_column), F.lit(""))).alias("words"),
                        canonical_lines(F.coalesce(F.col(text_column), F.lit(""))).alias("lines"))
    scanned = stored(lines.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _digest(F.col("words")).alias("digest"),
        F.array_distinct(F.transform(_passages(F.col("lines"), openings), _digest)).alias("line_digests")), "license-digests")
    notices = scanned.select("row", F.explode("line_digests").alias("digest")).join(digests, "digest").groupBy("row").agg(
        F.array_sort(F.collect_set("license_id")).alias("notices"))
    return scanned.drop("line_digests").join(notices, "row", "left").join(digests, "digest", "left").select(
        "doc_id", "digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
