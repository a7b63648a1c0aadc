"""Repairs against a search over all edits, on made-up conversations."""

import hashlib
import random
import re
from heapq import heappop, heappush

from factorlab.llm.turn_repair import repair, repair_conversations

SPACE = " \t\n\v\f\r"


def cheapest(rows):
    """The least (cost, audit) whose roles are sound, and its turns, by trying edits in that order."""
    seen, bad, cut = set(), [], []
    for row in rows:
        text = row[1].strip(SPACE)
        bad.append(not text or row in seen)
        cut.append(5 * (not text.endswith((".", "!", "?"))))
        seen.add(row)
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, i, turns = heappop(queue)
        roles = "".join(r[:1] or " " for r, _ in turns)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(turns)
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 5, audit + "I", i, (*turns, (role, ""))))
        if i < len(rows):
            heappush(queue, (cost + 2, audit + "D", i + 1, turns))
            if not bad[i]:
                heappush(queue, (cost + cut[i], audit + "K", i + 1, (*turns, rows[i])))
                for role in ("user", "assistant"):
                    heappush(queue, (cost + cut[i] + 1, audit + "R", i + 1, (*turns, (role, rows[i][1]))))


def test_repairs_equal_a_search_over_all_edits():
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["a.", "b!", "c", "", " \n", "d? ", "e."]
    # Made-up turns with every kind of fault.
    made = [[(draw.choices(roles, [5, 5, 2, 1, 1])[0], draw.choice(texts)) for _ in range(draw.randrange(9))] for _ in range(600)]
    for rows, found in zip(made, repair(made)):
        assert (found["cost"], found["audit"], found["turns"]) == cheapest(rows), rows


def test_a_long_conversation_beside_short_ones():
    # Made-up turns.
    long = [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3001)]
    first, second, third = repair([[("user", "a.")], long, []])
    assert (second["cost"], second["audit"], second["turns"]) == (2, "K" * 3000 + "D", long[:3000])
    assert first["audit"] == "D" and third["audit"] == ""


def test_odd_rows_and_lost_conversations(spark):
    # Made-up turns with nulls, a repeated row and an extra column.
    rows = [(1, None, "user", "Hi.", 0), (1, 2, "assistant", "Yes.", 0), (1, 5, None, None, 0), (2, 0, "user", "a", 0), (2, 0, "user", "a", 0), (None, 1, "user", "b.", 0)]
    rows = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(rows, ids).collect()}
    assert set(found) == {1, 2, 3, None}
    assert (found[1].gaps, found[1].blank, found[1].illegal, found[1].cost, found[1].audit) == (2, 1, 1, 2, "KKD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert (found[2].truncated, found[2].duplicate, found[2].audit) == (1, 1, "DD")
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest() and found[3].cost == 0
    assert repair_conversations(rows.limit(0)).count() == 0
