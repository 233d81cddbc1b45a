"""Licences recognised by the digest of their canonical text."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.common import whole_text

# Spellings that licence texts use for the same word.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sub licensed": "sublicensed", "sub license": "sublicense",
              "organisation": "organization", "authorisation": "authorization", "authorised": "authorized",
              "favour": "favor", "fulfil": "fulfill", "judgement": "judgment", "noncommercial": "non commercial",
              "per cent": "percent", "whilst": "while", "wilful": "willful", "copyright holder": "copyright owner",
              "copyright holders": "copyright owners", "https": "http"}
# Parts of canonical texts that differ between copies of a licence: the names of holders
# and the addresses of the Free Software Foundation.
REPLACEABLE = {
    " neither the names? of .{1,200}? nor the names of (?:its|the|their|other|any) ": " neither name nor ",
    " software is provided by .{1,200}? as is and any express ": " software is provided as is and any express ",
    " in no event shall .{1,200}? be liable for any direct ": " in no event shall be liable for any direct ",
    " (?:51 franklin st(?:reet)?|59 temple place|675 mass ave) .{1,40}? usa | http fsf org ": " "}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Short licence texts and the one-line notices that stand for a licence, by SPDX id.
KNOWN = [
    ("MIT", MIT_GRANT), ("MIT", f"MIT License\n{MIT_GRANT}"), ("MIT", f"The MIT License (MIT)\n{MIT_GRANT}"),
    ("ISC", f"{ISC_GRANT}\n{ISC_TERMS}"), ("ISC", f"ISC License\n{ISC_GRANT}\n{ISC_TERMS}"),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
]
# Titles that often precede the texts in the folder licenses, which have none of their own.
TITLES = {"BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
          "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
          "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"], "Zlib": ["zlib License", "The zlib/libpng License"],
          "Unlicense": ["The Unlicense"]}
# What follows the word copyright in licence terms; elsewhere it names a holder. A line of
# terms can start with the word, wherever its text is wrapped.
AFTER_COPYRIGHT = ("holders?|owners?|ownership|notices?|laws?|lines?|licen[cs]es?|interests?|disclaimers?|statements?|permissions?|"
                   "treaty|treaties|doctrines|patents?|trademarks?|protection|rights?|claims?|act|acts|infringement|information|"
                   "status|works?|and|or|in|on|of|to|is|are|as|at|if|for|from|with|under|that|which|also|like|those|resulting|"
                   "may|shall|will|can|has|have|does|not|the (?:software|library|program|work|document)")
NOTICE = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*+(?:copyright[^\p{{L}}\p{{N}}\n]++(?!(?:{AFTER_COPYRIGHT})(?![\p{{L}}\p{{N}}]))[^\n]+|"
          r"(?<=\()c\) *[0-9]{4}[^\n]*|(?<=© {0,9})[^\n]+|all rights reserved[^\p{L}\p{N}\n]*)$")
TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """The text in lower case without copyright notices, punctuation and extra space, with
    one spelling for equivalent words."""
    text = F.regexp_replace(F.lower(text), NOTICE, " ")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for word, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {word} "), F.lit(f" {usual} "))
    for part, usual in REPLACEABLE.items():
        text = F.regexp_replace(text, part, usual)
    return F.trim(F.regexp_replace(text, " +", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def license_texts() -> list[tuple[str, str]]:
    """``KNOWN`` and every text of the folder licenses by SPDX id: as it is, without the
    appendix on how to apply it, without numbers before its clauses, and with its titles."""
    found = list(KNOWN)
    for file in resources.files(__package__).joinpath("licenses").iterdir():
        name, whole = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms = whole.partition(TERMS_END)[0]
        texts = [whole, terms, f"{terms}\n{TERMS_END}"]
        texts += [re.sub(r"(?m)^ *[0-9]+\. ", "", text) for text in texts]
        found += [(name, f"{title}\n{text}") for title in ["", *TITLES.get(name, [])] for text in texts]
    return found


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license, digest`` of the given (id, text) pairs, by default of ``license_texts()``."""
    table = spark.createDataFrame(texts or license_texts(), "license string, known string")
    return table.groupBy(digest(F.col("known")).alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, license, notices`` for every row: the licence whose text the whole
    document is, else null, and the sorted licences named by lines of it that are a whole
    known text themselves.

    Null, empty and blank texts match nothing; repeated rows are judged each; an id may
    be null; other columns are ignored.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                      whole_text(text).alias("text"))
    # A line can only be a notice if it speaks of a licence; the rest is not digested.
    lines = F.filter(F.split("text", "\n"), lambda x: F.lower(x).rlike("licen[cs]e"))
    parts = own.select("doc_id", "row", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))),
        F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part"))))).alias("part"))
    found = (parts.select("doc_id", "row", "part.whole", digest(F.col("part.part")).alias("digest"))
             .join(known, "digest", "left"))
    return (found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices")).drop("row"))
