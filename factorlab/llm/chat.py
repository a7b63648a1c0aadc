"""Conversations as training text in one template that can always be read back.

A turn is its text between an opening and a closing marker, which depend on the role. A text may
hold such markers itself. Each conversation is therefore rendered, parsed again and compared with
its turns; only where they differ is it rendered with its conflicting markers escaped. Everything
is made of Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The markers around each role's text. Any other role stands in front of its text.
OPENING = {"system": "[SYS]", "user": "[INST]", "assistant": "<s>"}
CLOSING = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}
OTHER, OTHER_TEXT, OTHER_END = "[ROLE]", "[TEXT]", "[/TEXT]"

# A marker is escaped by a backslash after its first character; one that has some gets another.
# No marker holds its own first character again, so markers never arise where two texts meet.
NAMES = r"(/?(?:SYS|INST|TEXT|ROLE)\]|/?s>)"
MARKER = r"([\[<])(\\*)" + NAMES
ESCAPED = r"([\[<])\\(\\*)" + NAMES
TURN_END = r"(?<=\[/SYS\]|\[/INST\]|\[/TEXT\]|</s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKER, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _by_role(role: Column, marks: dict[str, str], other: Column) -> Column:
    return reduce(lambda rest, r: F.when(role == r, marks[r]).otherwise(rest), marks, other)


def render(turns: Column, escaped: bool) -> Column:
    """The turns, an array of (role, text), as one string."""
    as_is = escape if escaped else (lambda text: text)

    def one(turn: Column) -> Column:
        role = turn["role"]
        opening = _by_role(role, OPENING, F.concat(F.lit(OTHER), as_is(role), F.lit(OTHER_TEXT)))
        return F.concat(opening, as_is(turn["text"]), _by_role(role, CLOSING, F.lit(OTHER_END)))

    return F.array_join(F.transform(turns, one), "")


def segments(formatted: Column) -> Column:
    """The rendered turns of a formatted conversation, markers included, one string each."""
    return F.filter(F.split(formatted, TURN_END), lambda s: s != "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def one(segment: Column) -> Column:
        named = segment.startswith(OTHER)
        inner = F.regexp_replace(segment, r"^(?:\[SYS\]|\[INST\]|\[ROLE\]|<s>)|(?:\[/SYS\]|\[/INST\]|\[/TEXT\]|</s>)$", "")
        role = reduce(lambda rest, r: F.when(segment.startswith(OPENING[r]), r).otherwise(rest), OPENING, F.substring_index(inner, OTHER_TEXT, 1))
        text = F.when(named, F.regexp_replace(inner, r"^(?s:.*?)\[TEXT\]", "")).otherwise(inner)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(segments(formatted), one)


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where a formatted conversation counts for the loss: ``start`` and ``length`` in characters.

    The spans cover exactly the texts of ``role``, without their markers.
    """
    opening, closing = len(OPENING[role]), len(CLOSING[role])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, segment: Column) -> Column:
        size = F.length(segment)
        span = F.struct((state["at"] + opening).alias("start"), (size - opening - closing).alias("length"))
        spans = F.when(segment.startswith(OPENING[role]), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + size).alias("at"), spans.alias("spans"))

    return F.aggregate(segments(formatted), start, add, lambda state: state["spans"])


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``rows`` has conv_id, turn, role and text; turns are ordered by turn, then role, then text.
    Null roles and texts count as empty, null turns come first, and repeated rows are repeated
    turns. Rows with a null conv_id form one conversation. Other columns are not read.

    A conversation whose text parses back to its own turns is left as it is. All others are
    escaped, which always parses back; the job fails rather than return one that does not.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    # Spark sorts nulls last here, so the turn's absence is put first.
    keyed = rows.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"), "role", "text")
    found = keyed.groupBy("conv_id").agg(turns.alias("turns"))
    for escaped in (False, True):
        held = F.lit(None).cast("string") if not escaped else F.col("formatted")
        found = found.withColumn("trial", F.when(held.isNull(), render(F.col("turns"), escaped)))
        found = found.withColumn("formatted", F.coalesce(held, F.when(parse(F.col("trial")) == F.col("turns"), F.col("trial"))))
    checked = F.coalesce("formatted", F.raise_error(F.lit("a conversation cannot be read back from its template")))
    return found.select("conv_id", checked.alias("formatted")).withColumn("loss_spans", loss_spans(F.col("formatted")))
