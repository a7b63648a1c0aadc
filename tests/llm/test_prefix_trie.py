"""The trie against a plain dictionary of all beginnings, on made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from factorlab.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string,depth:int>>, depth int"


def by_dictionary(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
        ends[path].append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        listed = ",".join(map(str, sorted(ends[node])))
        found.add((min(ids), len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(listed.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_equals_a_dictionary_of_beginnings(spark, monkeypatch, crowded):
    monkeypatch.setattr(trie, "MANY_CHILDREN", crowded)
    monkeypatch.setattr(trie, "IDS_PER_PART", 7)
    draw = random.Random(3)
    turns = [("user", "a b"), ("user", "a\x1cb\x85 c"), ("assistant", ""), (None, None), ("us", "era b"), ("user", "é  \n x")]
    made = [(i, [draw.choice(turns[: 1 + i % 6]) for _ in range(draw.randrange(6))]) for i in range(-3, 150)] + [(900, None), (901, [])]
    rows = spark.createDataFrame([(i, t and [(*turn, 1) for turn in t], 5) for i, t in made] + [(None, [], 0)], SCHEMA)
    found = [tuple(r) for r in trie.prefix_trie(rows.repartition(5)).collect()]
    assert len(found) == len(set(found)) and set(found) == by_dictionary(made)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_perfect_and_checked():
    digests = np.random.default_rng(0).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = trie.SlotTable(digests)
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(digests + np.uint64(1))
