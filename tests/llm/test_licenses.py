"""Phrases against a plain search, and licenses told apart where their names overlap."""

import re

import pytest

from factorlab.llm.licenses import LicenseScanner, outermost, scan_licenses, signature_rules

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_search(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


TEXTS = [None, "", "MIT License, mit-license MIT", "the MIT\nLicense é CC BY CC BY-SA", "éMIT license", "submit license", "GNU General Public License" * 2, "x" * 100_000 + " Apache License"]


def test_phrases_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string")
    found = sorted((r.doc_id, r.n_words, sorted((p.word, p.label) for p in r.phrases)) for r in scan_licenses(docs).collect())
    assert found == sorted((i % 7, *plain_search(t)) for i, t in enumerate(TEXTS))
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text, labels",
    [
        ("GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
        ("under the GNU General Public License, version 3.", {"gpl", "gpl-3.0"}),
        ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("Licensed under CC BY-NC-SA 4.0", {"cc-by", "cc-by-nc-sa-4.0"}),
        ("Creative Commons Attribution-ShareAlike 3.0", {"cc-by-sa-3.0"}),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to sublicense it", {"mit"}),
        ("He sat under an open window with a common public of two.", set()),
        ("the two apache 2 helicopters", set()),
    ],
)
def test_licenses(text, labels):
    assert LicenseScanner().scan(text.encode())[2] == labels


def test_covered_findings_give_way():
    assert outermost([(0, -9, 2, "long"), (2, -5, 2, "inside"), (2, -5, 1, "ranked"), (8, -12, 2, "beside")]) == [(2, "long"), (1, "ranked"), (2, "beside")]
    assert len(signature_rules()) > 300
