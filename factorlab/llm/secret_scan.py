"""Secrets in texts: known key shapes, and literals assigned to names that call for a secret.

Three fixed patterns find passwords next to their names, access key ids and long hex strings. The
lexer goes further: it reads source code and configuration as pairs of a name and a literal,
follows names that stand for an earlier literal, and scores each literal by the names it reaches
and by how random it looks. So in ``x = "k9$Tq!2vLz8"`` and later ``db_password = x``, the
literal is found although neither line alone gives it away.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# A declared type such as str, String?, &'static str, Map<String, List<String>> or string | null.
ARGUMENTS = r"[\[<](?:[^\[\]<>\n=]|[\[<][^\[\]<>\n=]{0,99}+[\]>]){0,99}+[\]>]"
ONE_TYPE = rf"[A-Za-z_][\w.]{{0,99}}+(?:::\w{{1,99}}+){{0,9}}+(?:{ARGUMENTS})?(?:\[\])?[?!]?"
TYPE = rf"(?:&(?:'\w{{1,99}}\x20)?(?:mut\x20)?)?{ONE_TYPE}(?:[\x20\t]*\|[\x20\t]*{ONE_TYPE}){{0,9}}"

# A string: plain, raw, in bytes or formatted, in triple quotes or backticks.
QUOTED = r"""(?:[bBrRuUfF]{0,2}(?:"{3}(?:[^"\\]|\\[\s\S]|"(?!""))*+"{3}|'{3}(?:[^'\\]|\\[\s\S]|'(?!''))*+'{3}|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`))"""
WORD = r"[\w$./+=~!@%^&*-]+"
# A string that is itself the name of what follows is no value.
ITEM = rf"{QUOTED}(?![\x20\t]*[:=])"
# What may be assigned: strings in brackets; a string on the next line; an indented block of single
# words or key armour after | or >; else strings and names joined by +, up to the end of the line.
VALUE = (
    rf"(?:[(\[]\s*+{ITEM}(?:\s*+[,+]?\s*+{ITEM})*+"
    rf"|\\?\r?\n[\x20\t]*+{ITEM}"
    r"|[|>][+-]?[\x20\t]*+\r?\n(?:[\x20\t]++(?:-----[A-Z\x20]++-----|[^\s:]++)[\x20\t\r]*+(?:\n|\Z))++"
    rf"|(?:{QUOTED}|{WORD})(?:[\x20\t]*\+[\x20\t]*(?:{QUOTED}|[\w$.]+))*)"
)

# One assignment: a name, plain, quoted or in a subscript, then = or : or := or =>, or a colon, a type
# and =, then the value. An = right after a word and not before a quote is no sign of a type, as it
# may end a literal in base 64.
PAIR = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]*+)["']?\]?[\x20\t]*"""
    rf"""(?:=>|:=|=(?!=)|[?!]?:[\x20\t]*(?P<type>{TYPE})(?:[\x20\t]+=(?![=>])|=(?=[\x20\t]*["'`]))|:(?![:/]))[\x20\t]*"""
    rf"(?P<value>{VALUE})",
    re.A,
)
# The same in other syntax: a macro, an XML element, and a setting named by an attribute.
MACRO = re.compile(rf"\#[\x20\t]*define[\x20\t]+(?P<name>[A-Za-z_]\w*+)[\x20\t]+(?P<value>{QUOTED}|{WORD})", re.A)
ELEMENT = re.compile(r"<(?:\w++:)?(?P<name>[A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?>\s*+(?P<value>[^<>\s]++)\s*+</", re.A)
SETTING = re.compile(r"""<(?:(?!\b(?:key|name)=)[^<>])*+(?:key|name)=["'](?P<name>[\w.:-]++)["'](?:\s++value=|[^<>]*+>\s*+)(?P<value>"[^"\n]*+"|'[^'\n]*+'|[^<>\s"']++)""", re.A)
SYNTAX = ((PAIR, ("=", ":")), (MACRO, ("define",)), (ELEMENT, ("</",)), (SETTING, ("key=", "name=")))
PART = re.compile(rf"""(?P<quoted>{QUOTED})|(?P<word>[^\s"'`]+)""")
INSIDE = re.compile(r"""[bBrRuUfF]{0,2}("{3}|'{3}|["'`])([\s\S]*)\1""")

# Words in names that call for a secret, and how strongly.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.6, "signing": 0.6, "encryption": 0.6, "access": 0.4, "key": 0.5, "pass": 0.7}
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
STRONG = 0.9
PLACEHOLDER = re.compile(r"\[secret\]|example|changeme|change_me|placeholder|your[_-]|dummy|xxxx|\*\*\*|<[^>]*>|\$\{|\{\{|%\(", re.I)


def name_score(name: str) -> float:
    """How strongly a name such as ``dbPassword`` or ``API_KEY`` calls for a secret, from 0 to 1."""
    words = [w.lower() for w in NAME_WORDS.findall(name)]
    return min(1.0, sum(SENSITIVE.get(w, SENSITIVE.get(w.removesuffix("s"), 0.0)) for w in words))


def literal_score(literal: str, phrases: bool = False) -> float:
    """How much a literal looks like a secret, from 0 to 1: bits of entropy over its characters.

    One with spaces or line breaks only counts with ``phrases``, as most are plain prose.
    """
    if len(literal) < 8 or (not phrases and (" " in literal or "\n" in literal)) or PLACEHOLDER.search(literal):
        return 0.0
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(any(f(c) for c in literal) for f in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    return min(1.0, entropy / 4) * min(1.0, (1 + kinds) / 3)


def assigned_literals(text: str) -> Iterator[tuple[float, int, int]]:
    """Each assigned literal's place, with the best score among all names that it reaches.

    A name reaches the literals assigned to it, and those of every name used in its value.
    """
    latest: dict[str, int] = {}
    pairs: list[tuple[list[int], list[tuple[int, int]]]] = []
    scores: list[float] = []
    found = [pair for rule, signs in SYNTAX if any(sign in text for sign in signs) for pair in rule.finditer(text)]
    for pair in sorted(found, key=lambda m: m.start("value")):
        used, literals = [], []
        for part in PART.finditer(text, *pair.span("value")):
            if part["quoted"]:
                literals.append(INSIDE.fullmatch(text, *part.span()).span(2))
            elif part["word"] in latest:
                used.append(latest[part["word"]])
            elif part["word"] != "+":
                literals.append(part.span())
        latest[pair["name"]] = len(pairs)
        pairs.append((used, literals))
        # In "config: db_password = ..." the name stands where a type would.
        scores.append(max(name_score(pair["name"]), name_score(pair.groupdict().get("type") or "")))
    # A value only uses earlier pairs, so one pass from the end carries every score all the way.
    for (used, literals), score in zip(reversed(pairs), _from_the_end(scores)):
        for i in used:
            scores[i] = max(scores[i], score)
        yield from ((score, *span) for span in literals)


def _from_the_end(scores: list[float]) -> Iterator[float]:
    """The scores as they stand when their turn comes."""
    return (scores[i] for i in range(len(scores) - 1, -1, -1))


def find_secrets(text: str, threshold: float = 0.6) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in characters, by start and then kind.

    The three patterns are matched from the left without overlap, each on its own; matches that are
    too short are dropped. Literals whose name and shape together score at least ``threshold`` are
    added unless a pattern has found all of them. Those with spaces need a strongly sensitive name.
    """
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(found, key=lambda f: f[1])
    starts, ends = [f[1] for f in known], list(accumulate((f[2] for f in known), max))
    literals = set()
    for score, a, b in assigned_literals(text):
        before = bisect_right(starts, a)
        if score >= threshold and score * literal_score(text[a:b], score >= STRONG) >= threshold and not (before and ends[before - 1] >= b):
            literals.add(("literal", a, b))
    found += literals
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret, overlapping ones together, replaced by ``[secret]``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every whole text: its id and ``spans``, an array of (kind, start, end).

    Positions count characters from 0, ends exclusive. A null or empty text has no spans. There is
    one row per row of ``docs``; its other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced; null texts and all other columns stay."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, find_secrets(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in all ``documents``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the three patterns' matches and ``base_sha256``
    is a digest of them; ``spans`` lists all secrets, those of the lexer included.
    """
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
