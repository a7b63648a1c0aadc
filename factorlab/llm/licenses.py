"""Licenses named in texts, found by ordered signature rules.

Each rule is a pattern over a text's words: a license's tag, a notice that grants it, its bare name
or a sentence of its wording. A rule only runs on texts that hold its keyword. Where findings
overlap, one that lies inside another of the same or a higher rank gives way, so that "GNU Lesser
General Public License, version 3" is one license and not three.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Plain phrases and their labels. Each place of one counts, whatever the rules find around it.
PHRASES = {b"gnu general public license": "gpl", b"apache license": "apache", b"cc by": "cc-by", b"mit license": "mit"}

# Names of licenses by label: a keyword that each text with the name holds, and the name as a
# pattern over lower-case words parted by single spaces. # stands for "version", "v" or nothing.
NAMES = [
    ("gpl-1.0", "gnu", r"gnu (?:general public licen[sc]e|gpl)#1(?: 0)?"),
    ("gpl-2.0", "gnu", r"gnu (?:general public licen[sc]e|gpl)#2(?: 0)?"),
    ("gpl-3.0", "gnu", r"gnu (?:general public licen[sc]e|gpl)#3(?: 0)?"),
    ("gpl-2.0", "gpl", r"gpl#2(?: 0)?"),
    ("gpl-3.0", "gpl", r"gpl#3(?: 0)?"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("lgpl-2.0", "library", r"gnu library general public licen[sc]e(?:#2(?: 0)?)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e#2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e#3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.1", "lgpl", r"lgpl#2 1"),
    ("lgpl-3.0", "lgpl", r"lgpl#3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", r"lgplv3"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?:#3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"agpl#3(?: 0)?"),
    ("agpl-3.0", "agplv3", r"agplv3"),
    ("gfdl-1.2", "documentation", r"gnu free documentation licen[sc]e#1 2"),
    ("gfdl-1.3", "documentation", r"gnu free documentation licen[sc]e#1 3"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e"),
    ("apache-1.0", "apache", r"apache(?: software)? licen[sc]e#1 0"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e#1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e#2(?: 0)?"),
    ("apache-2.0", "apache", r"apache#2 0(?: licen[sc]e)?"),
    ("mit", "mit", r"mit(?: x11| expat)? licen[sc]e"),
    ("mit-0", "mit", r"mit(?: no attribution| 0) licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("0bsd", "0bsd", r"0bsd(?: licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:zero|0) clause bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:(?:2|two) clause bsd|simplified bsd|freebsd|bsd (?:2|two) clause)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:3|three) clause bsd|(?:new|revised|modified) bsd|bsd (?:3|three) clause)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:(?:4|four) clause bsd|original bsd|bsd (?:4|four) clause)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd (?:style )?licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-1.0", "mozilla", r"mozilla public licen[sc]e#1 0"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e#1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e#2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-2.0", "mpl", r"mpl#2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e#1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e#2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("eupl-1.1", "european", r"european union public licen[sc]e#1 1"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?:#1 2)?"),
    ("eupl-1.2", "eupl", r"eupl(?:#1 2)?"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[sc]e(?:#1 0)?"),
    ("cddl-1.1", "distribution", r"common development and distribution licen[sc]e#1 1"),
    ("cpl-1.0", "common", r"common public licen[sc]e(?:#1 0)?"),
    ("ipl-1.0", "ibm", r"ibm public licen[sc]e(?:#1 0)?"),
    ("osl-3.0", "open", r"open software licen[sc]e(?:#3(?: 0)?)?"),
    ("afl-3.0", "academic", r"academic free licen[sc]e(?:#3(?: 0)?)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e#1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e#2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?:#1 0)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?:#1 1)?"),
    ("sspl-1.0", "server", r"server side public licen[sc]e(?:#1(?: 0)?)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?:#2(?: 0)?)?"),
    ("psf-2.0", "python", r"(?:python software foundation|psf|python) licen[sc]e(?:#2(?: 0)?)?"),
    ("php-3.01", "php", r"php licen[sc]e(?:#3 01)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("curl", "curl", r"curl licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e"),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e(?:#1 1)?"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e(?:#1 3c?)?"),
    ("upl-1.0", "universal", r"universal permissive licen[sc]e(?:#1 0)?"),
    ("mulanpsl-2.0", "mulan", r"mulan (?:psl|permissive software licen[sc]e)(?:#2)?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)?(?: licen[sc]e)?(?:#2 1)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e(?:#1 0)?"),
    ("odbl-1.0", "odbl", r"odbl(?:#1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[sc]e(?:#1 0)?"),
    ("pddl-1.0", "dedication", r"public domain dedication and licen[sc]e(?:#1 0)?"),
    ("cdla-permissive-2.0", "community", r"community data licen[sc]e agreement permissive(?:#2 0)?"),
    ("ogl-uk-3.0", "government", r"open government licen[sc]e(?:#3 0)?"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?"),
    ("cc0-1.0", "cc0", r"cc0(?:#1 0)?(?: universal)?"),
    ("cc-sampling-plus-1.0", "sampling", r"creative commons sampling plus(?:#1 0)?"),
]

# Attribution licenses by their terms, in short and in full; each comes in several versions.
TERMS = {
    "cc-by": (r"by", r"attribution"),
    "cc-by-sa": (r"by sa", r"attribution share ?alike"),
    "cc-by-nd": (r"by nd", r"attribution no ?deriv(?:ative)?s?"),
    "cc-by-nc": (r"by nc", r"attribution non ?commercial"),
    "cc-by-nc-sa": (r"by nc sa", r"attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": (r"by nc nd", r"attribution non ?commercial no ?deriv(?:ative)?s?"),
}
TERM_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Sentences that only a license's own wording holds.
WORDING = [
    ("mit", "sublicense", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistributions", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:\S+ ){1,12}nor the names of (?:its|their|the) contributors may be used to endorse"),
    ("isc", "modify", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", "asf", r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("proprietary", "reserved", r"all rights reserved (?:unauthori[sz]ed (?:copying|use|distribution)|no part of this)"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary) (?:unauthori[sz]ed|do not)"),
]

VERSION = r" ?(?:version |version|v |v)? ?"
GRANT = r"(?:licen[sc]ed|released|distributed|published|provided|available|used|shared) under (?:an? |the )?(?:terms of (?:an? |the )?)?"
# Ranks, highest first, and how sure a finding of each makes one that the text has that license.
TAG, NOTICE, NAME, PHRASE = range(4)
SURE = {TAG: 1.0, NOTICE: 0.95, NAME: 0.8, PHRASE: 0.7}

WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256)).lower()


@dataclass(frozen=True)
class Rule:
    """A pattern over words, the license it shows, its rank, and a word without which it cannot match."""

    label: str
    rank: int
    keyword: bytes
    pattern: re.Pattern[bytes]


def _rule(label: str, rank: int, keyword: str, pattern: str) -> Rule:
    return Rule(label, rank, keyword.encode(), re.compile(rf"(?<= )(?:{pattern.replace('#', VERSION)})(?= )".encode()))


def signature_rules() -> list[Rule]:
    """All rules: names, notices around them, tags made of labels, and wording."""
    names = list(NAMES)
    for label, (short, full) in TERMS.items():
        for version in TERM_VERSIONS:
            number = version.replace(".", " ")
            names.append((f"{label}-{version}", "cc", rf"cc {short} {number}"))
            names.append((f"{label}-{version}", "creative", rf"creative commons {full}(?: (?:international|unported|generic))?(?: public)?(?: licen[sc]e)?#{number}"))
        names += [(label, "cc", rf"cc {short}"), (label, "creative", rf"creative commons {full}")]
    rules = [_rule(label, NAME, keyword, name) for label, keyword, name in names]
    rules += [_rule(label, NOTICE, "under", GRANT + name) for label, _, name in names]
    for label in sorted({label for label, _, _ in names}):
        tag = re.sub(r"[^a-z0-9]", " ", label)
        rules.append(_rule(label, TAG, "spdx", rf"spdx license identifier {tag}(?: only| or later)?"))
    return rules + [_rule(label, NOTICE, keyword, wording) for label, keyword, wording in WORDING]


class LicenseScanner:
    """Rules by keyword, ready to run on one text after another."""

    def __init__(self, rules: list[Rule] | None = None):
        self.rules = defaultdict(list)
        for rule in signature_rules() if rules is None else rules:
            self.rules[rule.keyword].append(rule)
        self.keywords = frozenset(self.rules)
        self.phrase = re.compile(rb"(?<= )(?:" + b"|".join(PHRASES) + rb")(?= )")
        self.phrase_words = frozenset(p.split()[0] for p in PHRASES)

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[int, str]], set[str], float]:
        """Word count, phrases as (first word, label), labels of all licenses found, and certainty.

        Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z are lower-cased.
        """
        words = (text or b"").translate(WORD_BYTES).split()
        present = self.keywords.intersection(words)
        if not present and self.phrase_words.isdisjoint(words):
            return len(words), [], set(), 0.0
        joined = b" " + b" ".join(words) + b" "
        places, found, at, word = [], [], 0, -1
        for m in self.phrase.finditer(joined):
            word += joined.count(b" ", at, m.start())
            at = m.start()
            places.append((word, PHRASES[m[0]]))
            found.append((m.start(), -m.end(), PHRASE, PHRASES[m[0]]))
        for keyword in present:
            for rule in self.rules[keyword]:
                found += [(m.start(), -m.end(), rule.rank, rule.label) for m in rule.pattern.finditer(joined)]
        kept = outermost(found)
        labels = {label for _, label in places} | {label for _, label in kept}
        return len(words), places, labels, max((SURE[rank] for rank, _ in kept), default=0.0)


def outermost(found: list[tuple[int, int, int, str]]) -> list[tuple[int, str]]:
    """Rank and label of the findings, (start, -end, rank, label), that no other one covers.

    One covers another if it spans it and its rank is as high or higher; of equals the first stays.
    """
    reach = [0] * len(SURE)
    kept = []
    for start, end, rank, label in sorted(found):
        if max(reach[: rank + 1]) < -end:
            kept.append((rank, label))
        reach[rank] = max(reach[rank], -end)
    return kept


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses of every whole text, one row per row of ``docs``.

    Returns the id, ``n_words``, ``phrases`` (word, label) in order, ``labels`` sorted, and ``score``
    from 0 to 1. Null and empty texts have no words and score 0. Other columns are not read.
    """
    phrase = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            found = [scanner.scan(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([f[0] for f in found], pa.int64()),
                    pa.array([[{"word": w, "label": label} for w, label in f[1]] for f in found], phrase),
                    pa.array([sorted(f[2]) for f in found], pa.list_(pa.string())),
                    pa.array([f[3] for f in found], pa.float64()),
                ],
                ["id", "n_words", "phrases", "labels", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_words long, phrases array<struct<word:long,label:string>>, labels array<string>, score double"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of all ``documents``: where the plain phrases stand, and what all rules find."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
