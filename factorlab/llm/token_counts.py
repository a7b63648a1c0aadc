"""Exact token counts from a finite-state transducer compiled out of a SentencePiece BPE model.

A BPE encoding is the one split of a text in which every two neighbouring pieces stay apart when
they are encoded on their own. So the last piece of every prefix can be found from left to right,
and all that later characters can depend on is a small state: the pieces that may still grow, with
the piece before each. ``CountTransducer`` builds those states as texts need them; each transition
carries the change in the number of emitted tokens.

No piece holds a space after another character, so the transducer forgets its past at each word.
A chunk that starts there maps every entry state to the same exit state and count. Composing such
maps is addition, and one prefix sum over the chunks of a whole batch gives every text's count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
UNKNOWN = "\0unknown"
MODEL = "piece_bpe_32k.model"
OUT = "n_bytes long, n_tokens long, over_limit boolean"


class CountTransducer:
    """Counts the tokens of one chunk at a time; states and transitions are compiled on first use."""

    def __init__(self, scores: dict[str, float], max_states: int = 400_000):
        self.scores = scores
        self.max_states = max_states
        self.prefixes = {p[:i] for p in scores for i in range(1, len(p))}
        self.apart: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.start = (("", "", 0),)
        self.arcs: dict[tuple, dict[str, tuple[tuple, dict, int]]] = {self.start: {}}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the neighbours with the best score, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            score, i = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` as a piece of its own."""
        key = (left, right)
        if key not in self.apart:
            known = left not in ("", UNKNOWN)
            self.apart[key] = self.merge(left + right if known else right) == ([left, right] if known else [right])
        return self.apart[key]

    def compile_arc(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The next state and the change in the token count when ``char`` is read in ``state``.

        A state lists, for each place where a piece may have begun, the text since then, the piece
        before it, and how many tokens lie before it compared with all tokens so far.
        """
        last, emitted = UNKNOWN, len(char.encode("utf-8", "surrogatepass"))
        grown = []
        for text, before, offset in state:
            text += char
            if text in self.scores and self.stays_apart(before, text):
                last, emitted = text, offset + 1
            if text in self.prefixes:
                grown.append((text, before, offset))
        return (*((t, b, o - emitted) for t, b, o in grown), ("", last, 0)), emitted

    def count(self, chunk: str) -> int:
        """The number of tokens of a chunk that starts at a word boundary."""
        if len(self.arcs) > self.max_states:
            self.reset()
        total, state, arcs = 0, self.start, self.arcs[self.start]
        for char in chunk:
            arc = arcs.get(char)
            if arc is None:
                after, emitted = self.compile_arc(state, char)
                arc = arcs[char] = (after, self.arcs.setdefault(after, {}), emitted)
            state, arcs, emitted = arc
            total += emitted
        return total


class ChunkCounts(dict):
    """Token counts of the chunks seen so far; long chunks are counted anew each time."""

    def __init__(self, transducer: CountTransducer, max_chunks: int = 1_000_000):
        self.transducer, self.max_chunks = transducer, max_chunks

    def __missing__(self, chunk: str) -> int:
        n = self.transducer.count(chunk.replace(" ", SPACE))
        if len(chunk) <= 40:
            if len(self) >= self.max_chunks:
                self.clear()
            self[chunk] = n
        return n


class TokenCounter:
    """Counts the tokens of whole texts as the SentencePiece library gives them."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))]
        scores = {sp.id_to_piece(i): sp.get_score(i) for i in ids}
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("pieces that run across words are not supported")
        self.chunks = ChunkCounts(CountTransducer(scores))
        # Characters that no longer piece holds end a chunk as well, which makes chunks repeat more.
        alone = "".join(c for c in "\n\t\r" if not any(c in p and p != c for p in scores))
        self.split = re.compile(f" *[^ {alone}]+| +|[{alone}]" if alone else " *[^ ]+| +").findall

    def __call__(self, texts: list[str]) -> np.ndarray:
        counts, ends = [], []
        get = self.chunks.__getitem__
        for text in texts:
            counts.extend(map(get, self.split(" " + text.replace(SPACE, " ")) if text else ()))
            ends.append(len(counts))
        running = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return np.diff(running[np.array([0, *ends], dtype=np.int64)])


def count_tokens(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every whole text, one row per row of ``docs``.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` (without begin, end or added special tokens)
    and ``over_limit`` (more than ``limit`` tokens). A null text counts as empty, with 0 tokens.
    Repeated rows are counted each; other columns of ``docs``, whatever their names, are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n = counter(texts)
            size = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(n), pa.array(n > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, {OUT}").withColumnRenamed("id", id_col)


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(model: bytes) -> TokenCounter:
    """One counter per model and Python worker, so that later tasks find its states compiled."""
    key = hash(model)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(model)
    return _COUNTERS[key]


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of all ``documents``, and whether each is longer than a context of ``limit`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    with open(path, "rb") as f:
        model = f.read()
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model, limit)
