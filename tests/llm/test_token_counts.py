"""Token counts equal the SentencePiece library's, whatever the text."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from factorlab.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_counts_equal_the_library_on_odd_texts(spark, model):
    texts = ["", None, " ", "   ", "\n\n", "  a  b ", "a\tb\r\nc\0", "</s> <s> <unk> <0x0A>", "▁a ▁", "日本語 漢字", "🙂🙂 ﬁ Ⅷ", "a" * 50_000, "ab " * 9_000, "x", "x"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, id int")
    found = {r.doc_id: r for r in count_tokens(docs, model, limit=4096).collect()}
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        n = len(sp.encode(t or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((t or "").encode()), n, n > 4096)


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, model, limit=10).collect() == []


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=80), st.text(alphabet="abcdehinorst .,'=_-ABCéß▁\n01", max_size=80)))
def test_transducer_equals_the_library(model, text):
    counter = COUNTERS.setdefault("one", TokenCounter(model))
    sp = COUNTERS.setdefault("sp", sentencepiece.SentencePieceProcessor(model_proto=model))
    assert counter([text])[0] == len(sp.encode(text))


COUNTERS = {}
