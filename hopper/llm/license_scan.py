"""License detection by ordered signature rules, in SQL functions only.

A text's words (ASCII letters and digits in lower case, and all non-ASCII
characters) are joined by single blanks. Signatures are regular expressions
over that form, built from license names and the phrases that grant them. A
keyword search decides which texts, and then which signatures, are tried at
all. Of detections that lie inside another one only the outer stays; of equal
ones, the first signature's.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopper.llm.text import let, whole, works_with

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are always reported, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: What may stand between a short name and its version.
V = "(?: version| v|v)? ?"
FSF = "as published by the free software foundation(?: either)? version"

#: Label and name as a pattern over words. A name starts with words that every match contains.
LICENSES = [
    ("0bsd", "0bsd"),
    ("0bsd", "bsd zero clause"),
    ("0bsd", "zero clause bsd"),
    ("apache-2", "apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-2-clause", "2 clause bsd"),
    ("bsd-2-clause", "simplified bsd"),
    ("bsd-2-clause", "freebsd"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-3-clause", "3 clause bsd"),
    ("bsd-3-clause", "new bsd"),
    ("bsd-3-clause", "modified bsd"),
    ("bsd-3-clause", "revised bsd"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("bsd-4-clause", "4 clause bsd"),
    ("bsd-4-clause", "original bsd"),
    ("cc-by", "cc (?:by|attribution)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by", "creative commons (?:by|attribution)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", "cc (?:by nc|attribution non ?commercial)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", "creative commons (?:by nc|attribution non ?commercial)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-nd", "cc (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-nd", "creative commons (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-sa", "cc (?:by nc sa|attribution non ?commercial share ?alike)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-sa", "creative commons (?:by nc sa|attribution non ?commercial share ?alike)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nd", "cc (?:by nd|attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nd", "creative commons (?:by nd|attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-sa", "cc (?:by sa|attribution share ?alike)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-sa", "creative commons (?:by sa|attribution share ?alike)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc0-1", "cc0(?: 1 0)?(?: universal)?"),
    ("cecill-2", "cecill(?: version| v)?(?: ?2(?: [01])?)?"),
    ("isc", "isc"),
    ("mit", "mit"),
    ("mit", "expat"),
    ("postgresql", "postgresql"),
    ("public-domain", "public domain"),
    ("unlicense", "unlicense"),
    ("unlicense", "the unlicense"),
    ("zlib", "zlib(?: libpng)?"),
    # SPDX identifiers and short names that mean a license only next to one of the phrases below.
    ("afl-3", f"afl{V}3(?: 0)?"),
    ("apache-1.1", f"apache{V}1 1"),
    ("apache-2", f"apache{V}2(?: 0)?"),
    ("apache-2", f"asl{V}2(?: 0)?"),
    ("artistic", "artistic 1 0"),
    ("artistic-2", "artistic 2 0"),
    ("bsl-1", f"bsl{V}1 0"),
    ("cc0-1", "cc zero(?: 1 0)?"),
    ("cc0-1", "creative commons zero(?: v?1 0)?(?: universal)?"),
    ("cpl-1", f"cpl{V}1(?: 0)?"),
    ("ecl-2", f"ecl{V}2(?: 0)?"),
    ("epl-1", f"epl{V}1"),
    ("epl-2", f"epl{V}2"),
    ("mpl-2", f"mpl{V}2"),
    ("ms-pl", "ms pl"),
    ("ofl-1.1", f"ofl(?:{V}1 1)?"),
    ("osl-3", f"osl{V}3(?: 0)?"),
    ("psf-2", f"psf{V}2(?: 0)?"),
    ("psf-2", "python 2 0"),
    ("upl-1", f"upl{V}1(?: 0)?"),
]

#: Names that mean a license wherever they stand.
IDENTIFIERS = [
    ("afl-3", "academic free licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero general public licen[cs]e"),
    ("apache-1.1", "apache(?: software)? licen[cs]e(?: version| v)? ?1 1"),
    ("artistic-2", "artistic licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("artistic", "artistic licen[cs]e"),
    ("bsl-1", "boost software licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?"),
    ("busl-1.1", "business source licen[cs]e(?: version| v)?(?: ?1 1)?"),
    ("cddl-1", "common development and distribution licen[cs]e(?: version| v)?(?: ?1 [01])?"),
    ("cpl-1", "common public licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?"),
    ("ecl-2", "educational community licen[cs]e(?: version| v)?(?: ?2(?: 0)?)?"),
    ("epl-1", "eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("eupl-1.2", "european union public licen[cs]e(?: version| v)?(?: ?1 2)?"),
    ("gfdl-1.3", "free documentation licen[cs]e(?: version| v)?(?: ?1 [123])?"),
    ("gpl-1", "general public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("gpl-2", "general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gpl", "general public licen[cs]e"),
    ("lgpl-2.1", "lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("lgpl-3", "lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lesser general public licen[cs]e"),
    ("mpl-1.1", "mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("ms-pl", "microsoft public licen[cs]e"),
    ("odbl-1", "open database licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?"),
    ("ofl-1.1", "open font licen[cs]e(?: version| v)?(?: ?1 1)?"),
    ("osl-3", "open software licen[cs]e(?: version| v)?(?: ?3(?: 0)?)?"),
    ("psf-2", "python software foundation licen[cs]e(?: version| v)?(?: ?2)?"),
    ("upl-1", "universal permissive licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?"),
    ("wtfpl", "do what the fuck you want to public licen[cs]e"),
    ("lgpl-2", "library general public licen[cs]e(?: version| v)?(?: ?2(?: 0)?)?"),
    ("apache-2", "apache(?: software)? licen[cs]e(?: version| v)? ?2(?: 0)?"),
    # Versions named apart from the license, as in the notices that the GNU licenses suggest.
    ("agpl-3", f"affero general public licen[cs]e {FSF} 3"),
    ("gpl-2", f"general public licen[cs]e {FSF} 2"),
    ("gpl-2", "version 2 of the (?:gnu )?(?:general public licen[cs]e|gpl)"),
    ("gpl-3", f"general public licen[cs]e {FSF} 3"),
    ("gpl-3", "version 3 of the (?:gnu )?(?:general public licen[cs]e|gpl)"),
    ("lgpl-2", f"lesser general public licen[cs]e {FSF} 2"),
    ("lgpl-2.1", f"lesser general public licen[cs]e {FSF} 2 1"),
    ("lgpl-3", f"lesser general public licen[cs]e {FSF} 3"),
    # SPDX identifiers and short names.
    ("agpl-3", f"agpl{V}3(?: 0)?"),
    ("agpl", "agpl"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("busl-1.1", f"busl{V}1 1"),
    ("cc-by", "cc by [1-4] [05]"),
    ("cc-by-nc", "cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc by sa [1-4] [05]"),
    ("cc0-1", "cc0 1 0"),
    ("cddl-1", f"cddl(?:{V}1 [01])?"),
    ("epl-1", f"epl{V}1 0"),
    ("epl-2", f"epl{V}2 0"),
    ("eupl-1.2", f"eupl(?:{V}1 2)?"),
    ("gfdl-1.3", f"gfdl(?:{V}1 [123])?"),
    ("gpl-1", f"gpl{V}1(?: 0)?"),
    ("gpl-2", f"gpl{V}2(?: 0)?"),
    ("gpl-3", f"gpl{V}3(?: 0)?"),
    ("gpl", "gpl"),
    ("lgpl-2", f"lgpl{V}2(?: 0)?"),
    ("lgpl-2.1", f"lgpl{V}2 1"),
    ("lgpl-3", f"lgpl{V}3(?: 0)?"),
    ("lgpl", "lgpl"),
    ("mpl-1.1", f"mpl{V}1 1"),
    ("mpl-2", f"mpl{V}2 0"),
    ("odbl-1", f"odbl(?:{V}1(?: 0)?)?"),
    ("wtfpl", "wtfpl"),
]
#: Confidence of such a name without a phrase around it.
ALONE = 0.7

#: Words that the text must contain, a phrase around a license name ({}), first the surest, and the confidence of a match.
GRANTS = [
    (" spdx ", "spdx license identifier {}(?: only| or later)?", 1.0),
    (" spdx ", "(?:and|or) {}(?: only| or later)?", 0.95),
    (" under ", "(?:licen[cs]ed|released|distributed|published|available) under (?:the |an |a )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.95),
    (" subject to ", "subject to (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.9),
    (" by ", "(?:permitted|governed|covered|granted) by (?:the )?{}(?: licen[cs]e)?", 0.9),
    (" under ", "(?:permitted|governed|covered|granted) under (?:the )?{}(?: licen[cs]e)?", 0.9),
    (" terms of ", "under (?:the )?terms of (?:the )?{}(?: licen[cs]e)?", 0.85),
    (" licen", "under (?:the )?{} licen[cs]e", 0.85),
    (" dedicated to ", "dedicated to (?:the )?{}", 0.8),
    (" licen", "{} licen[cs]e", 0.75),
    (" licen", "licen[cs]e {}", 0.75),
]


def keyword(name: str) -> str:
    """The words that a name's pattern starts with, after a blank; a last word that can't go on has one behind it too."""
    start = re.match(r"[a-z0-9 ]+(?!\?)", name)[0]
    return f" {start} " if start == name else f" {start}"


def signatures() -> list[tuple[str, str, str, str, float]]:
    """All rules in order of priority: keywords of name and phrase, pattern, label, confidence."""
    granted = [
        (keyword(name), near, " " + grant.format(f"(?:gnu |sil )?{name}"), label, sure)
        for near, grant, sure in GRANTS
        for label, name in LICENSES + IDENTIFIERS
    ]
    return granted + [(keyword(name), keyword(name), f" {name}", label, ALONE) for label, name in IDENTIFIERS]


def gate(keywords: list[str]) -> str:
    """A pattern that finds every text whose joined words contain one of ``keywords``.

    Each keyword starts with a blank, and may end with one.
    """
    rests: dict[str, list[str]] = {}
    for k in sorted(set(keywords)):
        end = f"(?:{SEPARATORS}|$)" if k.endswith(" ") else ""
        rests.setdefault(k[1], []).append(k[2:].rstrip().replace(" ", SEPARATORS) + end)
    # Grouped by first letter, so that most words are passed over after a few comparisons.
    return f"(?i)(?:^|{SEPARATORS})(?:" + "|".join(f"{c}(?:{'|'.join(r)})" for c, r in rests.items()) + ")"


def may_match(text: Column) -> Column:
    """False only for texts that neither a signature nor a fixed phrase matches."""
    phrases = [f" {p} " for p in PHRASES]
    return text.rlike(gate([s[0] for s in signatures()] + phrases)) & text.rlike(gate([s[1] for s in signatures()] + phrases))


def joined_words(text: Column) -> Column:
    """The words in lower case, a blank before and after each."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, SEPARATORS, " ")), F.lit(" "))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """Struct (first word, last word) of every match of ``pattern``, words counted from 0."""

    def spans(hits: Column) -> Column:
        gaps = F.split(words, F.concat(pattern, F.lit("(?= )")), -1)

        def fold(gap: Column) -> Column:
            start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
            step = lambda acc, k: let(
                acc["at"] + _blanks(F.get(gap, k)),
                lambda first: let(
                    first + _blanks(F.get(hits, k)),
                    lambda after: F.struct(
                        after.alias("at"), F.concat(acc["found"], F.array(F.struct(first.alias("start"), (after - 1).alias("end")))).alias("found")
                    ),
                ),
            )
            return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, step)["found"]

        return F.when(F.size(hits) > 0, let(gaps, fold)).otherwise(F.array().cast("array<struct<start:int,end:int>>"))

    return let(F.regexp_extract_all(words, F.concat(pattern, F.lit("(?= )")), F.lit(0)), spans)


RULES = "array<struct<word:string,rules:array<struct<near:string,pattern:string,rule:int,label:string,sure:double>>>>"
DETECTION = "struct<start:int,back:int,rule:int,label:string,sure:double>"


def detections(words: Column) -> Column:
    """Detections left after suppression: start and end word, label, confidence."""
    groups: dict[str, list[dict]] = {}
    for i, (word, near, pattern, label, sure) in enumerate(signatures()):
        groups.setdefault(word, []).append({"near": near, "pattern": pattern, "rule": i, "label": label, "sure": sure})
    rules = F.from_json(F.lit(json.dumps([{"word": w, "rules": r} for w, r in groups.items()])), RULES)
    named = F.flatten(F.transform(F.filter(rules, lambda g: F.contains(words, g["word"])), lambda g: g["rules"]))
    tried = F.filter(named, lambda r: F.contains(words, r["near"]))
    # Sorted by start, then the longest first, then priority.
    each = lambda r: F.transform(
        _places(words, r["pattern"]),
        lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), r["rule"].alias("rule"), r["label"].alias("label"), r["sure"].alias("sure")),
    )
    found = F.sort_array(F.flatten(F.transform(tried, each)))
    start = F.struct(F.lit(-1).alias("end"), F.array().cast(f"array<{DETECTION}>").alias("kept"))
    # In this order a detection lies inside an earlier one if it ends no later than any before it.
    step = lambda acc, d: F.struct(
        F.greatest(acc["end"], -d["back"]).alias("end"),
        F.when(-d["back"] > acc["end"], F.concat(acc["kept"], F.array(d))).otherwise(acc["kept"]).alias("kept"),
    )
    kept = F.aggregate(found, start, step)["kept"]
    return F.transform(
        kept, lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), d["sure"].alias("sure"))
    )


def _phrase_places(words: Column) -> Column:
    """Per phrase a struct of label, count, first and last start; linear in the text."""

    def one(phrase: str, label: str) -> Column:
        width = phrase.count(" ") + 1
        return let(
            F.split(words, f" {phrase}(?= )", -1),
            lambda parts: F.struct(
                F.lit(label).alias("label"),
                (F.size(parts) - 1).alias("n"),
                F.when(F.size(parts) > 1, _blanks(F.get(parts, F.lit(0)))).alias("first"),
                F.when(F.size(parts) > 1, _blanks(words) - _blanks(F.get(parts, F.size(parts) - 1)) - width).alias("last"),
            ),
        )

    return F.array(*(one(p, la) for p, la in PHRASES.items()))


@works_with("_scan")
def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add license phrases, detections, labels and a score to each row.

    Added: ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the
    number of places of the fixed phrases and their smallest and greatest
    start (NULL without any); ``base_labels`` and ``labels``, distinct, sorted
    and comma-joined, the latter with the signatures' labels; ``detections``
    (start and end word, label, confidence); ``score``, the greatest
    confidence, 0 without a detection. A NULL or empty text has no words and
    empty labels. Rows are judged one by one; columns with the added names
    are replaced.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "detections", "score"]
    body = whole(text)
    empty = F.struct(
        F.array().cast("array<struct<label:string,n:int,first:int,last:int>>").alias("base"),
        F.array().cast("array<struct<start:int,end:int,label:string,sure:double>>").alias("found"),
    )
    scan = let(joined_words(body), lambda w: F.struct(_phrase_places(w).alias("base"), detections(w).alias("found")))
    rows = documents.drop(*(set(added) - {text})).withColumns(
        {"n_words": F.regexp_count(body, F.lit(WORD)).cast("long"), "_scan": F.when(may_match(body), scan).otherwise(empty)}
    )
    base = F.filter("_scan.base", lambda b: b["n"] > 0)
    label = lambda a: F.transform(a, lambda x: x["label"])
    join = lambda *a: F.array_join(F.sort_array(F.array_distinct(reduce(F.concat, a))), ",")
    rows = rows.withColumns(
        {
            "n_base": F.aggregate(base, F.lit(0), lambda n, b: n + b["n"]).cast("long"),
            "first_word": F.array_min(F.transform(base, lambda b: b["first"])).cast("long"),
            "last_word": F.array_max(F.transform(base, lambda b: b["last"])).cast("long"),
            "base_labels": join(label(base)),
            "labels": join(label(base), label(F.col("_scan.found"))),
            "detections": F.col("_scan.found"),
        }
    )
    sure = F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0))
    return rows.withColumn("score", F.greatest(sure, F.when(F.col("n_base") > 0, 0.9).otherwise(0.0))).drop("_scan")
