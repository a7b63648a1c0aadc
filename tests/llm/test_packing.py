"""Packed pieces hold every token once, in sequences that need no padding."""

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorlab.llm.packing import hilbert_key, pack


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_hilbert_curve_steps_to_neighbours():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_rebuild_every_document(spark, spec):
    texts = [None, "", "Don't STOP, été 42!", "ΟΔΥΣΣΕΥΣ <|endoftext|> a\x1cb", "word " * 700, "same text", "same text", "日本 🙂\r\n\tx_y"] + [f"text number {i} and more" for i in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    rows = pack(docs, spec, end_id=2, length=64, part_tokens=100).collect()
    library = Tokenizer.from_str(spec)
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
    for _, part in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        part = list(part)
        size = sum(r.length for r in part)
        assert [r.offset for r in part] == [0, *np.cumsum([r.length for r in part])[:-1].tolist()]
        assert size <= 64 and size & (size - 1) == 0
    assert pack(docs.limit(0), spec, end_id=2).collect() == []
