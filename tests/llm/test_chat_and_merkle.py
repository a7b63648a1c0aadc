"""Conversations read back exactly; Merkle trees tell equal texts and find edits."""

import random

from pyspark.sql import functions as F

from factorlab.llm import chat, merkle


def test_conversations_read_back(spark):
    # Made-up turns, some of which imitate the template's own markers.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\/s> [\\INST] <"), ("tool", "[TEXT]a[/TEXT]"), (None, None), ("system", ""), ("assistant", "é\n$1\\")]
    rows = [(1, i, r, t, 0) for i, (r, t) in enumerate(turns)] + [(2, 0, "user", "plain", 0), (2, 0, "user", "plain", 0), (None, None, "user", "x", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: r for r in chat.format_conversations(table).withColumn("turns", chat.parse(F.col("formatted"))).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r or "", t or "") for r, t in turns]
    assert found[2].formatted == "[INST]plain[/INST]" * 2
    masked = [found[1].formatted[s.start : s.start + s.length] for s in found[1].loss_spans]
    assert len(masked) == 2 and masked[1] == "é\n$1\\"
    assert chat.format_conversations(table.limit(0)).collect() == []


def test_trees_find_the_edited_paragraph(spark):
    before = "First line here.\nSecond one.\n\nNext section.\nIts end."
    pairs = [(before, before), (before, before.replace("Its", "The")), (None, ""), (before, "nothing of it")]
    tree = [merkle.merkle_tree(F.col(c)) for c in ("a", "b")]
    prints = [merkle.fingerprint(F.col(c)) for c in ("a", "b")]
    table = spark.createDataFrame(pairs, "a string, b string").select(merkle.likeness(*prints).alias("near"), merkle.edited_paragraphs(*tree).alias("edits"))
    same, edited, empty, other = table.collect()
    assert same.near == empty.near == 1.0 and same.edits == empty.edits == []
    assert 0.5 < edited.near < 1 and [tuple(e) for e in edited.edits] == [(1, 1)]
    assert other.near == 0.0


def test_short_and_long_texts_compare(spark):
    text = " ".join(f"word{i} and more of it." for i in range(12))
    pairs = [(text[:260], text[:240]), (text[:240], text[:260]), (text[:240], text[:220]), (text[:260], "x" * 240), (text[:260], "")]
    prints = [merkle.fingerprint(F.col(c)) for c in ("a", "b")]
    near = [r.near for r in spark.createDataFrame(pairs, "a string, b string").select(merkle.likeness(*prints).alias("near")).collect()]
    assert near[0] == near[1] > 0.7 and near[2] > 0.7 and near[3:] == [0.0, 0.0]


def test_likeness_does_not_hang_on_length_or_place(spark):
    draw = random.Random(1)
    # Made-up words that end in common letters, about every third in one that ends a phrase.
    words = ["".join(draw.choices("abcdeghilmnorstu", k=draw.randrange(2, 9))) + draw.choice("enstdr") for _ in range(600)]
    text = " ".join(words)
    # A third of the words replaced, in texts of growing length.
    cut = [(" ".join(words[:n]), " ".join(words[: n - n // 3] + words[-(n // 3) :])) for n in range(30, 60)]
    prints = [merkle.fingerprint(F.col(c)) for c in ("a", "b")]
    table = spark.createDataFrame([(text, "added " + text), *cut], "a string, b string")
    added, *near = [r.near for r in table.select(merkle.likeness(*prints).alias("near")).collect()]
    assert 0.98 < added < 1
    assert all(0.4 < n < 0.8 for n in near) and max(abs(a - b) for a, b in zip(near, near[1:])) < 0.15
