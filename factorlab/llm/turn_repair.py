"""Conversations with lost, repeated, empty or cut turns, repaired by the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in turns. Every row can
be kept, given the other role or deleted, and empty turns can be inserted; each edit has a price.
The edits of a conversation, one letter each, are its audit.

The costs are worked out from the last row to the first, for many conversations at once. Where
several repairs cost the same, the one whose audit comes first in the alphabet is taken: the places
between the rows are ranked by the best audits of 1, 2, 4, ... letters that start there, and
pointers that double their reach the same way lead along the chosen path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

# Where a conversation stands: nothing yet, or after a turn of one of the three roles.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The one role that may be given or inserted next, and where keeping a row of each role leads.
NEXT = np.array([USER, USER, ASSISTANT, USER])
NOWHERE = -1
KEPT = np.full((4, 4), NOWHERE)
KEPT[START, [SYSTEM, USER]] = SYSTEM, USER
KEPT[SYSTEM, USER] = KEPT[ASSISTANT, USER] = USER
KEPT[USER, ASSISTANT] = ASSISTANT

# Edits by letter, in alphabetical order, and their prices. A cut turn that stays costs more.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
PRICE = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_PRICE = 5
FAR = 2**40

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)


def faults(rows: list[tuple[str, str]]) -> list[int]:
    """The first fault of each (role, text) of one conversation, in order."""
    seen, found = set(), []
    for row in rows:
        end = row[1].rstrip(SPACE)[-1:]
        found.append(BLANK if not end else DUPLICATE if row in seen else FINE if end in ".!?" else TRUNCATED)
        seen.add(row)
    return found


def edit_costs(role: np.ndarray, fault: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least cost from each place to its conversation's end, and that of each edit there.

    ``role`` and ``fault`` hold all rows of conversations with ``sizes`` rows each. A conversation of
    n rows has n + 1 places, each in 4 states. Returns arrays (places, 4) and (places, 4, 4 edits).
    """
    first_row = np.cumsum(sizes) - sizes
    by_size = np.argsort(-sizes, kind="stable")
    least = np.full((len(role) + len(sizes), 4), FAR)
    edits = np.full((*least.shape, 4), FAR)
    last = first_row + np.arange(len(sizes)) + sizes

    def settle(places: np.ndarray, now: np.ndarray) -> None:
        """Let inserted turns lead from each state to cheaper ones at the same place."""
        for _ in range(3):
            inserted = now[:, NEXT] + PRICE[INSERT]
            now = np.minimum(now, inserted)
        least[places], edits[places, :, INSERT] = now, now[:, NEXT] + PRICE[INSERT]

    settle(last, np.tile([0, FAR, FAR, 0], (len(sizes), 1)))
    for back in range(1, int(sizes.max(initial=0)) + 1):
        convs = by_size[: np.searchsorted(-sizes[by_size], -back, side="right")]
        places, rows = last[convs] - back, first_row[convs] + sizes[convs] - back
        after = least[places + 1]
        stays = np.where((fault[rows] == BLANK) | (fault[rows] == DUPLICATE), FAR, np.where(fault[rows] == TRUNCATED, CUT_PRICE, 0))[:, None]
        to = KEPT[:, role[rows]].T
        keep = np.where(to == NOWHERE, FAR, np.take_along_axis(after, np.maximum(to, 0), axis=1)) + stays
        options = {DELETE: after + PRICE[DELETE], KEEP: keep, REROLE: after[:, NEXT] + stays + PRICE[REROLE]}
        for edit, cost in options.items():
            edits[places, :, edit] = cost
        settle(places, np.minimum.reduce(list(options.values())))
    return least, edits


def least_audits(role: np.ndarray, sizes: np.ndarray, least: np.ndarray, edits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest edits of each conversation whose letters come first in the alphabet.

    Returns the conversation, the edit and the state it leads to, by conversation and in order.
    """
    places = len(least)
    conv_of = np.repeat(np.arange(len(sizes)), sizes + 1)
    # The last place of a conversation has no row; it borrows one, as only inserts are possible there.
    row = np.minimum(np.arange(places) - conv_of, max(len(role) - 1, 0))
    kept = KEPT[:, role[row]].T if len(role) else np.full((places, 4), NOWHERE)
    state = np.tile(np.arange(4), (places, 1))
    to_state = np.stack([state, NEXT[state], kept, NEXT[state]], axis=2)
    to_place = np.arange(places)[:, None, None] + np.array([1, 0, 1, 1])
    target = (to_place * 4 + to_state).reshape(-1, 4)
    optimal = ((edits == least[:, :, None]) & (least < FAR)[:, :, None]).reshape(-1, 4)
    # Each letter leads to one node only, so the first optimal letter settles where a path goes on.
    letter = np.where(optimal.any(axis=1), optimal.argmax(axis=1), -1)
    ends = np.cumsum(sizes + 1) - 1
    letter[(ends[:, None] * 4 + [START, ASSISTANT]).ravel()] = -1
    nodes = np.arange(places * 4)
    pointers = [np.where(letter < 0, nodes, target[nodes, letter])]
    rank = letter + 1
    reach, longest = 1, int(sizes.max(initial=0)) * 2 + 2
    while reach < longest:
        ahead = pointers[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[ahead], return_inverse=True)[1]
        pointers.append(ahead[ahead])
        reach *= 2
    # Among the optimal edits of a node, the letter and then the rank of what follows decide.
    order = np.where(optimal, np.arange(4) * (int(rank.max(initial=0)) + 1) + rank[np.clip(target, 0, len(nodes) - 1)], 2**62)
    letter = np.where(letter < 0, -1, order.argmin(axis=1))
    # Steps 0 to 2^k - 1 of all paths are known; the pointer of reach 2^k gives as many again.
    path = (ends - sizes) * 4 + START
    conv, step = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    for k, pointer in enumerate(pointers):
        going = letter[pointer[path]] >= 0
        path, conv, step = (np.concatenate([old, new[going]]) for old, new in ((path, pointer[path]), (conv, conv), (step, step + 2**k)))
    real = letter[path] >= 0
    path, conv, step = path[real], conv[real], step[real]
    order = np.lexsort((step, conv))
    path, conv = path[order], conv[order]
    return conv, letter[path], target[path, letter[path]] % 4


def repair(conversations: list[list[tuple[str, str]]]) -> list[dict]:
    """Faults, cost, audit and repaired turns of conversations given as lists of (role, text)."""
    sizes = np.array([len(c) for c in conversations], np.int64)
    found = [faults(c) for c in conversations]
    role = np.array([INITIALS.get(r[:1], START) for c in conversations for r, _ in c], np.int64)
    fault = np.array([f for fs in found for f in fs], np.int64)
    conv_of = np.repeat(np.arange(len(sizes)), sizes)
    pairs = (role[:-1] * 4 + role[1:])[conv_of[:-1] == conv_of[1:]]
    legal = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    illegal = np.bincount(conv_of[1:][conv_of[:-1] == conv_of[1:]][~legal], minlength=len(sizes))
    least, edits = edit_costs(role, fault, sizes)
    conv, letters, states = least_audits(role, sizes, least, edits)
    cuts = np.searchsorted(conv, np.arange(len(sizes) + 1))
    starts = np.cumsum(sizes + 1) - sizes - 1
    results = []
    for i, rows in enumerate(conversations):
        turns, at = [], 0
        own = letters[cuts[i] : cuts[i + 1]].tolist()
        for edit, state in zip(own, states[cuts[i] : cuts[i + 1]].tolist()):
            given = "user" if state == USER else "assistant"
            if edit == INSERT:
                turns.append((given, ""))
                continue
            if edit != DELETE:
                turns.append(rows[at] if edit == KEEP else (given, rows[at][1]))
            at += 1
        counts = {name: found[i].count(f) for name, f in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
        results.append(counts | {"illegal": int(illegal[i]), "cost": int(least[starts[i], START]), "audit": "".join(LETTERS[e] for e in own), "turns": turns})
    return results


def _gaps(turns: list[int | None]) -> int:
    known = {t for t in turns if t is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def repair_conversations(rows: DataFrame, conv_ids: DataFrame | None = None, block_rows: int = 20_000) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``rows`` has conv_id, turn, role and text; other columns are not read. Turns are ordered by turn,
    null first, then role and text. Null roles and texts count as empty; repeated rows are repeated
    turns. Rows with a null conv_id form one conversation. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other. ``repaired_sha256`` is the digest
    of the repaired turns as ``role:text`` lines. ``conv_ids`` may name conversations that have lost
    all their rows; these have zeros, an empty audit and the digest of an empty text.

    Spark sorts the rows by conversation, and each task repairs about ``block_rows`` of them at a
    time, but always whole conversations.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_conversations(batches, block_rows):
            results = repair([[(r, t) for _, r, t in turns] for _, turns in block])
            for (conv_id, turns), result in zip(block, results):
                lines = "\n".join(f"{r}:{t}" for r, t in result.pop("turns"))
                result |= {"conv_id": conv_id, "gaps": _gaps([t for t, _, _ in turns]), "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest()}
            names = [field.split()[0] for field in RESULT.split(", ")]
            kinds = [pa.string() if field.endswith("string") else pa.int64() for field in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in results], k) for n, k in zip(names, kinds)], names)

    empty = F.lit("")
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    found = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, RESULT)
    if conv_ids is None:
        return found
    lost = conv_ids.select(F.col("conv_id").cast("long")).distinct().join(found.select(F.col("conv_id").alias("known")), F.col("conv_id").eqNullSafe(F.col("known")), "left_anti")
    zeros = [F.lit(0).cast("long").alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.unionByName(lost.select("conv_id", *zeros, empty.alias("audit"), F.sha2(empty, 256).alias("repaired_sha256")))


def _whole_conversations(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[list[tuple]]:
    """Blocks of (conv_id, [(turn, role, text)]) from sorted rows; a conversation is never split."""
    block: list[tuple] = []
    held = 0
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if not block or block[-1][0] != conv_id:
                if held >= block_rows:
                    yield block
                    block, held = [], 0
                block.append((conv_id, []))
            block[-1][1].append(tuple(turn))
            held += 1
    if block:
        yield block
