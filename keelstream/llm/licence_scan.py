"""Licence scan: texts that are a known licence or notice once both are in canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices of one line by licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU GPL v3", "SPDX-License-Identifier: GPL-3.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT"],
}
#: Equivalent spellings, after punctuation is gone: a pattern and what it becomes.
SPELLINGS = {
    r"\blicenc(e|es|ed|ing)\b": "licens$1",
    r"\bsub licens": "sublicens",
    r"\bnon (infringement|commercial)\b": "non$1",
    r"\backnowledgement": "acknowledgment",
}
#: Many copies of a licence end here, without the advice on how to apply it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Lines that name the holder. Within a licence, "copyright" may start a line too, but no name follows it.
COPYRIGHT_LINE = r"(?im)^[\s#*/;-]*(?:copyright\b.*(?:\d{4}|\(c\)|©)|(?-i:Copyright:?\s+[\p{Lu}<\[{])|(?:\(c\)|©)\s*\d{4}|all rights reserved).*$"
#: Titles that short licences are published under.
TITLE_LINE = (r"(?im)^[\s#*/;-]*(?:the\s+)?(?:mit|isc|zlib|(?:(?:new|modified|revised|simplified|\d-clause)\s+)?bsd(?:[\s-]+\d-clause)?"
              r"(?:\s+\"(?:new|simplified)\"(?:\s+or\s+\"(?:revised|freebsd)\")?)?)\s+licen[cs]e(?:\s*\([\w\s-]+\))?[\s#*/;:.-]*$")


def canonical(text: Column) -> Column:
    """Words in lower case, one space apart, without punctuation, title and copyright lines, in one spelling."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), TITLE_LINE, "")), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        words = F.regexp_replace(words, spelling, usual)
    return words


def known_licences(spark: SparkSession) -> DataFrame:
    """(digest, licence_id) of each licence text in this package, with and without its appendix, and each notice."""
    texts = [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
    texts += [(name, text.partition(END_OF_TERMS)[0] + END_OF_TERMS) for name, text in texts if END_OF_TERMS in text]
    texts += [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    known = spark.createDataFrame(texts, "licence_id string, text string")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence_id")


def scan_licences(docs: DataFrame, licences: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Known licences in documents: (doc_id, licence_id, line), one row for each find.

    The whole text of a document is looked up (``line`` is null; a text of one line is its line 1), and so is
    each of its lines. Both sides are
    reduced to the digest of their canonical form, so a licence matches in full or not at all. Null and empty
    texts match nothing; a licence listed twice in ``licences(digest, licence_id)`` is found twice.
    """
    licences = known_licences(docs.sparkSession) if licences is None else licences
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    lines = source.select("doc_id", F.posexplode(F.split("text", "\r?\n")).alias("line", "text"))
    parts = source.select("doc_id", F.lit(None).cast("int").alias("line"), "text").where("text like '%\n%'").unionByName(lines.withColumn("line", F.col("line") + 1))
    digests = parts.select("doc_id", "line", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return digests.join(licences, "digest").select("doc_id", "licence_id", "line")
