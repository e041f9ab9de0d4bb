"""Fixed phrases against a word-by-word search; signatures and their suppression."""

import re

import pytest

from hopper.llm.license_scan import ALONE, GRANTS, IDENTIFIERS, LICENSES, PHRASES, scan_licenses, signatures
from tests.conftest import data_dir


def plain(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        hits = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += hits
        labels |= {label} if hits else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def check(rows):
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(r.text), r.text
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text")
    rows = scan_licenses(docs).collect()
    assert len(rows) == docs.count() and any(r.n_base for r in rows)
    check(rows)


def test_signatures(spark):
    assert len(signatures()) > 300
    texts = {
        "Licensed under the Apache License, Version 2.0.": "apache-2",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "SPDX-License-Identifier: (EPL-2.0 OR Apache-2.0)": "apache-2,epl-2",
        "LGPL-2.1": "lgpl-2.1",
        "MPL-2.0": "mpl-2",
        "licensed under the GPLv3": "gpl-3",
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl-2",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": "lgpl-2.1",
        "License: ISC": "isc",
        "SPDX-License-Identifier: MIT": "mit",
        "Licensed under CC BY-NC-SA 4.0, see licence": "cc-by-nc,cc-by-nc-sa",
        "released under the terms of the GNU General Public License, version 3": "gpl-3",
        "This work is dedicated to the public domain.": "public-domain",
        "A driver's licence is needed to drive.": "",
        "Mozilla Public License 2.0 license": "mpl-2",
        "Released under CC0 1.0.": "cc0-1",
        "Distributed under the BSD 3-Clause.": "bsd-3-clause",
        "Available under Apache 2.0.": "apache-2",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Expat license": "mit",
        "Released under 0BSD": "0bsd",
        "FreeBSD license": "bsd-2-clause",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.labels for r in scan_licenses(df).collect()}
    assert got == texts


def spellings(pattern):
    """All texts that a pattern of letters, (?:a|b), [ab] and ? matches."""

    def choice(at):
        out = []
        while True:
            found, at = sequence(at)
            out += found
            if pattern[at : at + 1] != "|":
                return out, at
            at += 1

    def sequence(at):
        out = [""]
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern.startswith("(?:", at):
                part, at = choice(at + 3)
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                inside = pattern[at + 1 : end]
                part, at = list("1234" if inside == "1-4" else inside), end + 1
            else:
                part, at = [pattern[at]], at + 1
            if pattern[at : at + 1] == "?":
                part, at = ["", *part], at + 1
            out = [a + b for a in out for b in part]
        return out, at

    return choice(0)[0]


def test_each_signature_alone(spark):
    """Every name in all its spellings, and every phrase in all its forms, is found without other text."""
    names = [n for _, name in LICENSES + IDENTIFIERS for n in spellings(name)]
    texts = {n: ALONE for _, name in IDENTIFIERS for n in spellings(name)}
    for near, grant, sure in GRANTS:
        forms = [f if near.strip() in f else f"{near}: {f}" for f in spellings(grant.replace("{}", "@"))]
        for k, name in enumerate(names):
            texts[forms[k % len(forms)].replace("@", name)] = sure
        for form in forms:
            texts[form.replace("@", "zlib")] = sure
    df = spark.createDataFrame(list(texts.items()), "text string, sure double").repartition(16)
    missed = scan_licenses(df).where("labels = '' or score < sure").select("text").limit(20).collect()
    assert not missed


def test_odd_rows(spark):
    many = "under the MIT license under the mit-license, " * 3_000
    rows = [(None, None, 1), (1, "", 1), (2, many, 1), (3, "under the MİT license; cc\nby\tnc", 1), (3, "CC--BY, nc cc by ncx", 1), (3, "under the mit licenseé", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Score int")
    out = scan_licenses(df).collect()
    assert len(out) == 6
    check(out)
    assert out[2].n_base == 6_000 and len(out[2].detections) == 6_000
    assert scan_licenses(df.limit(0)).count() == 0


def test_products_and_institutions_are_no_licenses(spark):
    texts = [
        "The site runs under Apache 2.4 on Linux.",
        "The tool was tested under FreeBSD and Solaris.",
        "Queries run faster under PostgreSQL.",
        "She studied physics under MIT professor Jane Doe.",
    ]
    found = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).select("text", "labels").collect()
    assert [(r.text, r.labels) for r in found if r.labels] == []
