"""Recognise licences by the digest of their canonical text.

Canonical text is in lower case, without copyright lines and punctuation, with one
spelling for words that licences spell in several ways and single blanks between words.
The digest of an entire text is joined to the digests of known licences. Single lines
that name a licence ("Released under the MIT License.") are recognised by digest too.

NULL and empty texts have no licence. Repeated rows each get their result. Whole texts are
read, however long they or their lines are.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.license_texts import FULL_TEXT_DIGESTS, LICENSE_NAMES, LICENSE_TEXTS, NOTICE_OPENINGS

#: What follows "copyright" where a line goes on as licence wording instead of naming a holder.
WORDING = (r"notices?|holders?|holder's|owners?|owner's|ownership|laws?|licen[cs]\w*|statements?|disclaimers?|interests?|permissions?|protection|"
           r"treat(?:y|ies)|rights?|status|conditions?|terms?|claims?|infringements?|information|management|material|works?|doctrines?|"
           r"the[ \t]+(?:software|library)(?=,)|and|or|on|in|of|to|for|as|is|are|also|means|under|resulting|applies|that|which|with|if|may|must|shall|will")
#: A part of a holder's name, or a year or address beside it.
NAME = r"(?:\p{Lu}|[\d<\[(&-])\S*|(?i:and|of|the|by|for|de|van|von|der|et|al\.?|contributors|authors|others)[,.]?"
#: A line that opens with a copyright word or sign and names a holder or year; and the rights line. "(c)" may also number a clause.
#: The repeat over names is possessive (``++``): others take stack for every word and overflow on a very long line.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:(?i:portions[ \t]+(?:are[ \t]+)?)?(?:©[^\n]*"
    rf"|(?i:copyright)(?![\p{{L}}-])(?![ \t]*(?:$|[,;.)\"'”’](?![ \t]*(?:\d{{4}}|\(c\)))|(?i:{WORDING})\b))[^\n]*"
    r"|(?i:\(c\))[ \t]*(?:(?i:copyright|\(c\))|©|\d{4}|<|\[)[^\n]*"
    rf"|(?i:\(c\))(?:[ \t]+(?:{NAME}))++[ \t]*|(?i:\(c\))(?:[ \t]+\S+){{1,6}}[ \t]+(?:19|20)\d\d[^\p{{L}}\n]*)"
    r"|(?i:all rights reserved)[^\p{L}\p{N}\n]*)$")
#: Spellings that count as equal, after punctuation has become blanks.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "acknowledgement": "acknowledgment", "non infringement": "noninfringement", "https": "http",
    "merchantibility": "merchantability", "organisation": "organization", "authorised": "authorized", "and or": "or",
    "v2": "version 2", "v3": "version 3",
}


def canonical(text: Column) -> Column:
    """Canonical lines of a text, separated by single line feeds."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    plain = F.regexp_replace(plain, r" ?\n[ \n]*", "\n")
    respelled = reduce(lambda c, pair: F.regexp_replace(c, rf"\b{pair[0].replace(' ', '[ ]')}\b", pair[1]), SPELLINGS.items(), plain)
    return F.trim(F.when(plain.rlike(r"licen[cs]|warrant|spdx|copyright"), respelled).otherwise(plain), F.lit(" \n"))


def digest(text: Column) -> Column:
    """Digest of canonical text, whatever its line breaks."""
    return F.md5(F.translate(text, "\n", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, digest, notice`` of the built-in whole texts and one-line notices."""
    texts = [{"license": name, "text": text, "notice": False} for name, text in LICENSE_TEXTS]
    lines = [{"license": name, "text": f"{opening} {article}{spelled}", "notice": True} for name, names in LICENSE_NAMES.items()
             for spelled in names for opening in NOTICE_OPENINGS for article in ("", "the ")]
    rows = F.from_json(F.lit(json.dumps(texts + lines)), "array<struct<license string, text string, notice boolean>>")
    built_in = spark.range(1).select(F.inline(rows)).select("license", digest(canonical(F.col("text"))).alias("digest"), "notice")
    long = [{"license": name, "digest": known, "notice": False} for name, digests in FULL_TEXT_DIGESTS.items() for known in digests]
    digests = F.from_json(F.lit(json.dumps(long)), "array<struct<license string, digest string, notice boolean>>")
    return built_in.union(spark.range(1).select(F.inline(digests))).distinct()


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, license, notices`` for every row of ``documents``.

    ``license`` is the licence whose text the document is as a whole, NULL for none;
    ``notices`` lists the licences that single lines name. The known digests are a few
    hundred built-in rows, so they are broadcast.
    """
    known = known_licenses(documents.sparkSession)
    notices = json.dumps({r["digest"]: r["license"] for r in known.filter("notice").collect()})
    whole = known.groupBy(F.col("digest").alias("known_digest")).agg(F.min("license").alias("license"))
    text = F.coalesce("text", F.lit(""))
    lines = documents.select("doc_id", canonical(text).alias("canonical"))
    by_digest = F.from_json(F.lit(notices), "map<string, string>")
    # Only lines that speak of a licence are looked up.
    speaking = F.filter(F.split("canonical", "\n"), lambda line: line.rlike(r"\b(license|licensed|released|distributed|available|spdx)\b"))
    named = F.filter(F.transform(speaking, lambda line: F.element_at(by_digest, F.md5(line))), lambda name: name.isNotNull())
    return (lines.select("doc_id", digest(F.col("canonical")).alias("digest"), F.array_sort(F.array_distinct(named)).alias("notices"))
            .join(F.broadcast(whole), F.col("digest") == F.col("known_digest"), "left")
            .select("doc_id", "digest", "license", "notices"))
