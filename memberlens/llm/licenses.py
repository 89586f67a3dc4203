"""Licence texts by canonical digest.

A licence is recognised whatever its letter case, punctuation, white space,
copyright holder and spelling: these are normalised away, and the digest of the
rest is looked up in a table of known licences.  Whole documents are looked up,
and each of their lines, which finds one-line notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.keys import document_key
from memberlens.llm.license_digests import TEXT_DIGESTS

# Applied in this order, to known and to examined texts alike.  Patterns begin with what is rare, as they try every position.
CANONICAL_FORM = (
    # Copyright lines name a holder, not a licence; a licence's own sentences may have a line break before "copyright" or "(c)".
    (r"(?m)^[ \t*#/;-]*(copyright(?!,|[ \t]*$|[ \t]+(holders?|owners?|notices?|laws?|licen[cs]es?|statements?|interests?|disclaimers?"
     r"|treaty|rights?|permission|and|or|in|on|to|for|is|as)\b)|\(c\)(?![ \t]+(you|if|in|to|for|any|each|all)\b)|©)[^\n]*$", " "),
    (r"all rights reserved", " "),
    (r"neither the names? of [^;]{1,1000}? nor the names? of [^;]{0,200}?contributors", "neither the name of the holder nor of contributors"),
    (r"\(c\)|©", " copyright "),
    (r"https?://", " "),
    # Equivalent spellings: licence/license, authorise/authorize, favour/favor, fulfil/fulfill, sub-license, non-infringement.
    (r"licenc", "licens"),
    (r"[- ](?<=\b(sub|non|re|co)[- ])(?=[a-z])", ""),
    (r"is(?<=[a-z]{3}is)(e[sd]?|ing|ations?)\b", "iz$1"),
    (r"our(?<=[a-z]{2}our)(s|ed|able)?\b", "or$1"),
    (r"fulfil(?!l)", "fulfill"),
    (r"\bcentre", "center"),
    (r"&", " and "),
    # Whatever is no letter, digit or line break, but for single spaces, which are right already.
    (r"([^\p{L}\p{N}\n ]| [^\p{L}\p{N}\n])[^\p{L}\p{N}\n]*", " "),
)
# A table of known licences of at most this many rows (of about 100 bytes) is sent to every task.
SENT_ROWS = 100_000

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
# Names in notices by licence identifier.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPLv2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
WORDINGS = tuple(f"{who}{how} under {article}{{}}" for who in ("", "This work is ", "This project is ", "This software is ", "This file is ")
                 for how in ("licensed", "released", "distributed") for article in ("", "the ", "a ", "the terms of the "))
# Licence identifier and text: short full licences and one-line notices.
KNOWN = (
    ("MIT", MIT),
    *(("MIT", f"{heading}\n{MIT}") for heading in ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)")),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    *((license_id, wording.format(name)) for license_id, names in NAMES.items() for name in names for wording in WORDINGS),
    *((license_id, f"SPDX-License-Identifier: {license_id}{suffix}") for license_id in NAMES
      for suffix in (("", "-only", "-or-later", "+") if "GPL" in license_id else ("",))),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
)


def canonical_lines(text: Column) -> Column:
    """A text's lines without letter case, punctuation, copyright lines and variant spellings; null counts as empty."""
    form = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\r"), F.lit("\n"))
    for pattern, replacement in CANONICAL_FORM:
        form = F.regexp_replace(form, pattern, replacement)
    return F.filter(F.transform(F.split(form, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical(text: Column) -> Column:
    """The canonical lines as one."""
    return F.array_join(canonical_lines(text), " ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in table: license_id, and text or (for long licences) the digest of the text."""
    rows = [(license_id, text, None) for license_id, text in KNOWN]
    rows += [(license_id, None, known) for license_id, digests in TEXT_DIGESTS.items() for known in digests]
    return spark.createDataFrame(rows, "license_id string, text string, digest string")


def scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, text_digest, license_id (of the whole text) and notices (licences named by single lines, sorted).

    ``known`` has license_id and text, and may have the digest of texts that it does
    not hold; if two licences share a canonical text the smaller identifier is used.
    A text that is empty in canonical form matches nothing.
    """
    stated = F.col("digest") if "digest" in known.columns else F.lit(None).cast("string")
    table = (known.select(F.coalesce(stated, F.sha2(canonical(F.col("text")), 256)).alias("digest"), "license_id")
             .where((F.col("digest") != F.sha2(F.lit(""), 256)) & F.col("license_id").isNotNull())
             .groupBy("digest").agg(F.min("license_id").alias("license_id")))
    if known.count() <= SENT_ROWS:
        table = F.broadcast(table)
    # Each text is normalised once; of its lines only those that name a licence leave the task.
    texts = documents.select("doc_id", document_key().alias("key"), canonical_lines(F.col("text")).alias("lines"))
    parts = texts.select("doc_id", "key", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("form"))),
        F.transform(F.array_distinct("lines"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("form"))))).alias("part"))
    named = (parts.select("doc_id", "key", "part.whole", F.sha2("part.form", 256).alias("digest")).join(table, "digest", "left")
             .where("whole or license_id is not null"))
    found = named.groupBy("doc_id", "key").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
        F.max(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"),
        F.count_if("whole").cast("int").alias("copies"))
    # Rows that repeat as a whole were counted as one.
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "text_digest", "license_id", "notices"))
