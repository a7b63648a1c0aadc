"""Packing of tokenized documents into full training sequences, neighbours in content side by side.

Every document's token counts are hashed to a few random dimensions. The place of that point on a
Hilbert curve gives the order: documents near each other on the curve are near each other in
content. In that order the documents form one long row of tokens, which is cut every
``length`` tokens, so only its very end can leave a sequence short.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.word_tokens import WordTokenizer
from factorlab.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
DIMENSIONS = 3
BITS = 16
TIE_BITS = 15


def content_points(ids: list[bytes], kind: np.dtype, vocabulary: int) -> np.ndarray:
    """Each document's mean over its tokens, every token being a fixed random direction."""
    directions = _directions(vocabulary)
    starts = np.cumsum([0, *(len(i) // kind.itemsize for i in ids)])
    sums = np.add.reduceat(directions[np.frombuffer(b"".join(ids), kind)], starts[:-1], axis=0)
    return sums / np.diff(starts)[:, None]


@cache
def _directions(vocabulary: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whole numbers of ``bits`` bits.

    After J. Skilling, "Programming the Hilbert curve" (2004): undo the rotations from the coarsest
    bit down, take the Gray code, and interleave the bits.
    """
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for at in range(bits - 1, 0, -1):
        low = (1 << at) - 1
        for i in range(len(x)):
            set_here = (x[i] >> at & 1).astype(bool)
            swap = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_here, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for at in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> at & 1, (1 << at) - 1, 0)
    key = np.zeros_like(x[0])
    for at in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | (column ^ turn) >> at & 1
    return key


def cut_points(total: int, length: int) -> tuple[int, list[int]]:
    """Where the last full sequence ends, and the starts of the shorter ones after it.

    The rest is cut into sequences whose lengths are powers of two, longest first, so that none
    needs padding.
    """
    at, starts = total - total % length, []
    full = at
    while at < total:
        starts.append(at)
        at += 1 << (total - at).bit_length() - 1
    return full, starts


def tokenized(docs: DataFrame, spec: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``place`` on the curve, ``n`` tokens and packed ``ids`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        end = np.array([end_id], tokenizer.kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [t + end for t in tokenizer([t or "" for t in part.column(1).to_pylist()])]
                points = content_points(ids, tokenizer.kind, len(tokenizer.ends_word))
                grid = np.clip((points + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
                n = pa.array([len(i) // tokenizer.kind.itemsize for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(hilbert_key(grid, BITS)), n, pa.array(ids, pa.binary())], ["id", "place", "n", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, place long, n long, ids binary")


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks find its words known."""
    if hash(spec) not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[hash(spec)] = WordTokenizer(spec)
    return _TOKENIZERS[hash(spec)]


def pack(docs: DataFrame, spec: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text", part_tokens: int = 2_000_000) -> DataFrame:
    """Cut all documents into sequences of at most ``length`` tokens, in Hilbert order of content.

    ``spec`` is the tokenizer's JSON; ``end_id`` follows each document. Returns one row per piece:
    the document's id, ``start`` (its tokens before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian unsigned 32-bit).
    Sequences are full except for the last tokens of the table, which form sequences with
    lengths of powers of two, so nothing is padded.

    A null or empty text is its end token alone. Copies of a text are neighbours, and repeated rows
    are packed each. An empty table gives no pieces.

    The tokens are written once to the shared work folder. Ranges of the curve with about
    ``part_tokens`` tokens each are then packed in parallel: the tokens before each range follow
    from one sum per range. The id's hash breaks ties, so even a text that a third of the rows share
    spreads over many ranges.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "packing")
    tokenized(docs, spec, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    # The id's hash goes below the place, so that the order has almost no ties.
    rows = spark.read.parquet(path).withColumn("place", F.shiftleft("place", TIE_BITS) + F.pmod(F.xxhash64("id"), F.lit(1 << TIE_BITS)))
    total = rows.agg(F.sum("n")).first()[0] or 0
    parts = min(50_000, total // part_tokens + 1)
    bounds = rows.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 20 * parts)).first()[0] if parts > 1 else []

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place).astype(np.int32))

    rows = rows.withColumn("part", part_of("place"))
    sums = dict(rows.groupBy("part").agg(F.sum("n")).collect())
    before, at = {}, 0
    for p in sorted(sums):
        before[p], at = at, at + sums[p]
    full, tail = cut_points(total, length)
    wide = np.dtype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = dict(before)
        for batch in batches:
            out = []
            for doc, part, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(ids, f"<u{len(ids) // n}").astype(wide)
                start, at = 0, here[part]
                here[part] += n
                while start < n:
                    if at < full:
                        sequence, offset = divmod(at, length)
                        room = length - offset
                    else:
                        k = bisect_right(tail, at)
                        sequence, offset = full // length + k - 1, at - tail[k - 1]
                        room = (tail[k] if k < len(tail) else total) - at
                    size = min(room, n - start)
                    out.append((doc, start, size, n, sequence, offset, tokens[start : start + size].tobytes()))
                    start, at = start + size, at + size
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [pa.int64() if rows.schema["id"].dataType.simpleString() == "bigint" else None, *[pa.int64()] * 5, pa.binary()]
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ordered = rows.repartition("part").sortWithinPartitions("part", "place", "id").select("id", "part", "n", "ids")
    return ordered.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each of the ``documents`` lies, with a checksum of its token ids."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path)


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``pack`` with the word tokenizer and sequences of 4096 tokens, ids given by their CRC-32."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        pieces = pack(docs, f.read(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
