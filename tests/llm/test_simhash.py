"""SimHash groups equal a brute-force comparison of all fingerprints."""

import random

from factorlab.llm.components import connected_components
from factorlab.llm.simhash import fingerprint, near_links, simhash_groups


def reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(25)]
    texts = [*base, *(t + " end" for t in base[:10]), base[0], base[0].upper(), None, "", " \n", "one two", "one two"]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits int, fingerprint string")
    bits = {i: fingerprint((t or "").encode(), 4) % 2**64 for i, t in enumerate(texts)}
    want = reachable(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    found = simhash_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{bits[i]:016x}", want[i]) for i in bits}
    assert simhash_groups(docs.limit(0)).collect() == []


def test_large_blocks_are_split_without_losing_links(spark):
    rng = random.Random(2)
    bits = {i: rng.getrandbits(8) << 20 | i % 7 for i in range(120)}
    bits = {i: b for i, b in bits.items() if b not in [bits[j] for j in range(i)]}
    classes = spark.createDataFrame(list(bits.items()), "id long, bits long")
    want = reachable(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 1)
    found = {r.id: r.component for r in connected_components(near_links(classes, 1, tile_rows=16)).collect()}
    assert {i: found.get(i, i) for i in bits} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("id + 1 AS a", "id AS b").union(spark.sql("SELECT 5L, NULL UNION ALL SELECT 9L, 9L"))
    assert {(r.id, r.component) for r in connected_components(chain).collect()} == {(i, 1) for i in range(2, 61)}
