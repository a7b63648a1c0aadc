"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two fingerprints that differ in at most ``radius`` bits agree on at least one of ``radius + 1``
blocks of their bits. So only fingerprints with an equal block are compared: numpy takes the
exclusive or of two tiles at a time and counts bits, and skips tiles whose population counts
already differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.components import connected_components
from factorlab.session import ensure_checkpoint_dir

SEED = 42
TILE = 1024


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: each bit's majority over the hashes of its word shingles.

    A-Z are lower-cased; words end at ASCII white space; a text with fewer words than a shingle
    counts as one shingle, and a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    shingles = [joined[a:b] for a, b in zip(starts, ends[shingle_words - 1 :])] or [joined]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the signed 64-bit ``bits`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t, shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, bits long")


def join_groups(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the groups of linked rows; ``root`` holds each row's smallest known group member."""
    while (apart := root[left] != root[right]).any():
        left, right = left[apart], right[apart]
        a, b = root[left], root[right]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
    return root


def link_tiles(bits: np.ndarray, radius: int) -> np.ndarray:
    """Groups of fingerprints connected by steps of at most ``radius`` bits, as smallest row numbers."""
    order = np.argsort(ones := np.bitwise_count(bits), kind="stable")
    bits, ones, root = bits[order], ones[order].astype(int), np.arange(len(bits))
    for i in range(0, len(bits), TILE):
        tile = bits[i : i + TILE, None]
        for j in range(i, len(bits), TILE):
            if ones[j] - ones[min(i + TILE, len(bits)) - 1] > radius:
                break
            left, right = np.nonzero(np.bitwise_count(tile ^ bits[None, j : j + TILE]) <= radius)
            root = join_groups(root, left + i, right + j)
    back = np.empty_like(order)
    back[order] = order[root]
    return back


def near_links(classes: DataFrame, radius: int, tile_rows: int = 16_384) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``classes`` has one ``id`` per distinct ``bits``. Only links that connect groups are returned,
    not every pair. A block value that very many fingerprints share is cut into several parts, and
    every pair of parts becomes a task of its own, so no task grows with the table.
    """
    spark = classes.sparkSession
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    # As numbers over all blocks: at most (radius + 1) * 2^13 values for four bits.
    values = [F.shiftrightunsigned("bits", a).bitwiseAND((1 << b - a) - 1) * (radius + 1) + i for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    rows = classes.select("id", "bits", F.explode(F.array(*values)).alias("block"))
    large = {r.block: -(-r.n // tile_rows) for r in rows.groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") > tile_rows).collect()}
    if large:
        parts = spark.createDataFrame(list(large.items()), "block long, parts long")
        rows = rows.join(F.broadcast(parts), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        part = F.pmod(F.xxhash64("bits"), "parts")
        other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        rows = rows.select("id", "bits", "block", part.alias("part"), other.alias("other"))
        rows = rows.select("id", "bits", "block", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    else:
        rows = rows.select("id", "bits", "block", F.lit(0).alias("p"), F.lit(0).alias("q"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bits in _groups(batches):
            root = link_tiles(bits, radius)
            linked = root != np.arange(len(ids))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return rows.repartition("block", "p", "q").sortWithinPartitions("block", "p", "q").mapInArrow(run, "a long, b long").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and fingerprints of each run of equal (block, p, q), which may span several batches."""
    held: list[np.ndarray] = []
    for batch in batches:
        table = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)])
        if held and (table[2:, 0] != held[-1][2:, -1]).any():
            yield _group(held)
            held = []
        cuts = np.nonzero((table[2:, 1:] != table[2:, :-1]).any(axis=0))[0] + 1
        for run in np.split(table, cuts, axis=1)[:-1]:
            yield _group([*held, run])
            held = []
        held.append(table[:, cuts[-1] if len(cuts) else 0 :])
    if held:
        yield _group(held)


def _group(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.concatenate(parts, axis=1) if len(parts) > 1 else parts[0]
    return rows[0], rows[1].view(np.uint64)


def simhash_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns, for each row of ``docs``, its id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in its group, which is its own if it has no near copy. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Repeated ids give a row each; a null
    id gets a row but never names a group. An empty table gives an empty result.

    Equal fingerprints are folded into one row before any comparison, however many there are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("id").alias("first"))
    named = classes.where("first IS NOT NULL").select(F.col("first").alias("id"), "bits")
    components = connected_components(near_links(named, radius)).withColumnRenamed("id", "first")
    groups = classes.join(components, "first", "left").select("bits", F.coalesce("component", "first").alias("component_id"))
    return marked.join(groups, "bits").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: four-word shingles, at most four differing bits."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
