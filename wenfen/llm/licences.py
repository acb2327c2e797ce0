"""Recognise licences by their sentences.

A text is cut into sentences, the known licence phrases of each are named in
order, and the sequence of these names is read by ordered rules, the more
specific first. A rule uses up the names it matches, so a text can carry several
licences. Only column expressions are used; texts without any known phrase are
left out before their sentences are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands between sentences; `.` in a pattern never matches it.
END = "\u2029"


def version(number: str) -> str:
    """A version right after a licence's name, or later in the sentence but before the word licence."""
    return rf"(?: |(?>.*?(?=\b(?:version |v ?)\d|licen[sc]))(?:version |v ?)){number}(?:\.\d)?(?!\d)"


#: What stands before an id in an SPDX expression, and before "or later" that belongs to a GPL version.
SPDX = r"spdx-license-identifier " + r"(?:[a-z0-9.+-]{1,40} (?:or|and) )?" * 9
GPL = r"(?:gpl|general public license)[ -]?(?:either )?(?:version )?v? ?\d(?:\.\d)?[ -]?"

#: Licence phrases: name, a pattern over lower-case words with single spaces and no punctuation but . - +, and
#: what must stand before it. Each begins at a word's edge; of those that begin at one place, the first counts.
SENTENCES = (
    ("spdx", r"spdx-license-identifier", ""),
    ("apache2", r"apache license (?:version |v ?)?2(?:\.0)?|apache-2\.0|apache 2\.0 license", ""),
    ("agpl3", r"(?:gnu )?affero general public license|agpl[ -]?v?3(?:\.0)?", ""),
    ("lgpl2", rf"(?:gnu )?(?:lesser|library) general public license{version('2')}|lgpl[ -]?(?:version )?v?2(?:\.\d)?", ""),
    ("lgpl3", rf"(?:gnu )?lesser general public license{version('3')}|lgpl[ -]?(?:version )?v?3(?:\.\d)?", ""),
    ("gpl2", rf"(?:gnu )?general public license{version('2')}|gpl[ -]?(?:version )?v?2(?:\.\d)?", ""),
    ("gpl3", rf"(?:gnu )?general public license{version('3')}|gpl[ -]?(?:version )?v?3(?:\.\d)?", ""),
    ("later", r"(?:at your option )?any later version", ""),
    ("later", r"or[ -]later|\+", GPL),
    ("mpl2", rf"mozilla public license{version('2')}|mpl[ -]2\.0", ""),
    ("epl2", rf"eclipse public license{version('2')}|epl[ -]2\.0", ""),
    ("ccbyncnd", r"cc.by.nc.nd|(?:creative commons )?attribution.noncommercial.noderiv", ""),
    ("ccbyncsa", r"cc.by.nc.sa|(?:creative commons )?attribution.noncommercial.sharealike", ""),
    ("ccbync", r"cc.by.nc|(?:creative commons )?attribution.noncommercial", ""),
    ("ccbysa", r"cc.by.sa|(?:creative commons )?attribution.sharealike", ""),
    ("ccbynd", r"cc.by.nd|(?:creative commons )?attribution.noderiv", ""),
    ("ccby", r"cc-by\b|cc by(?= \d| licen[sc]e|$)|creative commons attribution", ""),
    ("cc0", r"cc0\b|cc zero", ""),
    ("mit", r"mit license|license mit\b|licensed under mit\b", ""),
    ("mit", r"mit\b", SPDX),
    ("bsd3", r"(?:3|three).clause bsd|bsd.3.clause|new bsd license", ""),
    ("bsd2", r"(?:2|two).clause bsd|bsd.2.clause|simplified bsd license", ""),
    ("isc", r"isc license", ""),
    ("isc", r"isc\b", SPDX),
    ("unlicense", r"unlicense\b|free and unencumbered software released into the public domain", ""),
    ("grant", r"permission is hereby granted free of charge to any person", ""),
    ("notice", r"above copyright notice and this permission notice shall be included", ""),
    ("iscgrant", r"permission to use copy modify and.or distribute this software for any purpose", ""),
    ("redistribute", r"redistribution and use in source and binary forms", ""),
    ("source", r"redistributions of source code must retain", ""),
    ("binary", r"redistributions in binary form must reproduce", ""),
    ("endorse", r"neither the name of .*?(?:may|nor)\b", ""),
    ("licence", r"licen[sc]ed? (?:under|by)\b|under the terms of (?=.*?licen[sc]e)", ""),
)
KNOWN = r"\b(?:" + "|".join(f"(?={p})(?<={before})(?:{p})" if before else p for _, p, before in SENTENCES) + ")"
#: A sentence that denies a licence.
DENIED = r"\b(?:not|never|no longer) (?:\w+ )?(?:released|licen[sc]ed|distributed|published|available|offered|covered) (?:under|by)\b"
#: Names that say nothing in a sentence that also names a licence.
GENERAL = ("spdx", "licence")

#: Rules in order: licence, and a pattern over the sequence of names, each followed by a comma.
RULES = (
    ("BSD-3-Clause", r"redistribute,(source,)?(binary,)?endorse,|bsd3,"),
    ("BSD-2-Clause", r"redistribute,(source,)?(binary,)?|bsd2,"),
    ("MIT", r"(mit,)?grant,(notice,)?|mit,"),
    ("ISC", r"(isc,)?iscgrant,|isc,"),
    ("Apache-2.0", r"(apache2,)+"),
    ("AGPL-3.0", r"agpl3,(later,)?"),
    ("LGPL-2.1-or-later", r"lgpl2,later,"),
    ("LGPL-2.1-only", r"lgpl2,"),
    ("LGPL-3.0", r"lgpl3,(later,)?"),
    ("GPL-2.0-or-later", r"gpl2,later,"),
    ("GPL-2.0-only", r"gpl2,"),
    ("GPL-3.0-or-later", r"gpl3,later,"),
    ("GPL-3.0-only", r"gpl3,"),
    ("MPL-2.0", r"mpl2,"),
    ("EPL-2.0", r"epl2,"),
    ("CC-BY-NC-ND", r"ccbyncnd,"),
    ("CC-BY-NC-SA", r"ccbyncsa,"),
    ("CC-BY-NC", r"ccbync,"),
    ("CC-BY-SA", r"ccbysa,"),
    ("CC-BY-ND", r"ccbynd,"),
    ("CC-BY", r"ccby,"),
    ("CC0-1.0", r"cc0,"),
    ("Unlicense", r"unlicense,"),
    ("unknown", r"(licence|spdx|redistribute|grant|iscgrant),"),
)


def plain_words(text: Column) -> Column:
    """Lower-case words with single spaces, and `END` between sentences."""
    # a sentence ends at a mark before white space, but not after "v.", or at an empty line
    cut = F.regexp_replace(F.lower(text), r"(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n", END)
    return F.regexp_replace(F.regexp_replace(cut, rf"[^\p{{L}}\p{{N}}.+{END}-]+", " "), rf"\.(?=[ {END}]|$)", "")


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) for each row of `docs` (doc_id, text) with a licence sentence.

    licences holds each licence once, in the order of `RULES`; "unknown" stands
    for a grant that no rule knows. sentences names the known phrases in text
    order. Null and empty texts have no row; rows that repeat an id are read one
    by one. Other columns are not read.
    """
    def name(phrase: Column) -> Column:
        named = F
        for known, pattern, _ in SENTENCES:
            named = named.when(phrase.rlike(f"^(?:{pattern})$"), known)
        return named

    def names(sentence: Column) -> Column:
        told = F.when(sentence.rlike(DENIED), "").otherwise(sentence)
        found = F.transform(F.regexp_extract_all(told, F.lit(KNOWN), F.lit(0)), name)
        # bound to a variable, so that the names are found once
        return F.flatten(F.transform(F.array(found), lambda x: F.when(F.size(special(x)) > 0, special(x)).otherwise(x)))

    def special(found: Column) -> Column:
        return F.filter(found, lambda x: ~x.isin(*GENERAL))

    def read(state: Column, rule: Column) -> Column:
        found = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(
            F.when(found, F.regexp_replace(state["left"], rule["pattern"], F.lit(""))).otherwise(state["left"]).alias("left"),
            F.when(found, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"),
        )

    sentences = F.flatten(F.transform(F.split("words", END), names))
    rules = F.array(*(F.struct(F.lit(rf"\b(?:{p})").alias("pattern"), F.lit(n).alias("licence")) for n, p in RULES))
    start = F.struct(F.concat(F.array_join("sentences", ","), F.lit(",")).alias("left"), F.array().cast("array<string>").alias("found"))
    return (
        docs.select("doc_id", plain_words(F.col("text")).alias("words"))
        .filter(F.col("words").rlike(KNOWN))
        .select("doc_id", sentences.alias("sentences"))
        .filter(F.size("sentences") > 0)
        .select("doc_id", F.aggregate(rules, start, read)["found"].alias("licences"), "sentences")
        .filter(F.size("licences") > 0)
    )


def document_licences(spark, folder: str) -> DataFrame:
    """Licences named or granted in the documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
