"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Vectors that point the same way lie close to each other on every random line. So each vector is
projected onto many lines. Those that fall on the same side of the middle on all lines of a set
are compared: they are sorted along further lines, and for each pair it is counted on how many of
them one lies in the window centred on the other. Only pairs that reach a count which true pairs
almost never miss are checked by their exact cosine.

Both steps are calibrated to a recall at the cosine limit itself; closer pairs are found more
surely still. The lines per set grow with the table, so the groups stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.blocks import groups_of, pair_parts
from factorlab.llm.components import connected_components
from factorlab.llm.simhash import join_groups
from factorlab.session import ensure_checkpoint_dir

LINES = 32
WIDTH = 2.0
TILE = 512


def calibrate(rows: int, cosine: float, recall: float, group_rows: int = 64) -> tuple[int, int]:
    """Lines per set, and sets needed so that a pair at ``cosine`` shares one with chance ``recall``."""
    lines = min(30, max(4, round(log2(max(1, rows) / group_rows))))
    return lines, ceil(log(1 - recall) / log(1 - (1 - acos(cosine) / pi) ** lines))


def least_count(recall: float) -> int:
    """The collisions on ``LINES`` lines that a pair at the cosine limit reaches with chance ``recall``."""
    hit = erf(WIDTH / sqrt(2))
    tail, count = 0.0, LINES + 1
    while tail < recall:
        count -= 1
        tail += comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)
    return count


@cache
def directions(size: int, lines: int) -> np.ndarray:
    """Fixed random lines for vectors with ``size`` components."""
    return np.random.default_rng(size).standard_normal((size, lines))


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``digest`` and packed double ``vector``; both null if it cannot be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for v in batch.column(1):
                x = np.array(v.values.to_numpy(zero_copy_only=False) if v.is_valid else [], np.float64) + 0.0
                packed.append(x.tobytes() if x.any() and np.isfinite(x).all() else None)
            digests = [p and blake2b(p, digest_size=16).digest() for p in packed]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(packed, pa.binary())], ["id", "digest", "vector"])

    return vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(run, "id long, digest binary, vector binary")


def side_keys(classes: DataFrame, lines: int, sets: int) -> DataFrame:
    """``classes`` with ``keys``: for each set of lines, on which side of the middle the vector lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(lines, dtype=np.int64)
        for batch in batches:
            keys = []
            for v in batch.column("vector").to_pylist():
                x = np.frombuffer(v)
                keys.append(((x @ directions(len(x), lines * sets + LINES)[:, LINES:] > 0).reshape(sets, lines) @ powers).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    return classes.mapInArrow(run, "id long, copies long, vector binary, keys array<long>")


def windows(at: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's place in the sorted order of every line, and the window of places centred on it.

    ``at`` has one line per row. A window is given by its first place and its width; it holds all
    places whose projections are within ``reach``.
    """
    kind = np.uint16 if at.shape[1] < 1 << 16 else np.uint32
    order = np.argsort(at, axis=1)
    rank = np.empty(at.shape, kind)
    np.put_along_axis(rank, order, np.arange(at.shape[1], dtype=kind)[None], axis=1)
    placed = np.take_along_axis(at, order, axis=1)
    first = np.stack([np.searchsorted(p, a - reach, "left") for p, a in zip(placed, at)])
    end = np.stack([np.searchsorted(p, a + reach, "right") for p, a in zip(placed, at)])
    return rank, first.astype(kind), (end - first).astype(kind)


def linked(group: pa.Table, cosine: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows in a group that are linked and first meet in this group's set of lines."""
    this_set, _, p, q = (group.column(i)[0].as_py() for i in range(4))
    part = group.column("part").to_numpy()
    packed = group.column("vector").to_pylist()
    sizes = np.array([len(v) for v in packed])
    keys = np.array(group.column("keys").to_pylist()).reshape(len(packed), -1)
    left, right = [], []
    for size in set(sizes.tolist()):
        rows = np.nonzero(sizes == size)[0]
        x = unit(np.frombuffer(b"".join(packed[i] for i in rows)).reshape(len(rows), -1))
        rank, first, width = windows((x @ directions(x.shape[1], LINES)).T, WIDTH * sqrt(2 - 2 * cosine))
        for i in range(0, len(rows), TILE):
            for j in range(i, len(rows), TILE):
                hits = np.zeros((len(rows[i : i + TILE]), len(rows[j : j + TILE])), np.uint8)
                for line in range(LINES):
                    # Unsigned, so a place before the window's first one wraps round to a large number.
                    hits += rank[line, None, j : j + TILE] - first[line, i : i + TILE, None] < width[line, i : i + TILE, None]
                a, b = np.nonzero(hits >= least)
                a, b = a + i, b + j
                near = (a < b) & ((p == q) | (part[rows[a]] != part[rows[b]]))
                a, b = a[near], b[near]
                near = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
                a, b = rows[a[near]], rows[b[near]]
                new = ~(keys[a, :this_set] == keys[b, :this_set]).any(axis=1)
                left.append(a[new])
                right.append(b[new])
    return np.concatenate(left), np.concatenate(right)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.995, id_col: str = "vec_id", vector_col: str = "embedding", group_rows: int = 4096) -> DataFrame:
    """Vectors linked by a cosine of at least ``cosine``, and the groups that the links form.

    Returns, for each row, its id, ``n_links`` (other rows linked with it directly), ``component_id``
    (the smallest id reachable) and ``kept`` (whether that is its own). Vectors that are null, empty
    or zero, or hold a null or non-finite component, link with nothing. Vectors of different lengths
    do not link. Repeated vectors are linked with each other and are compared with others only once.
    An empty table gives an empty result.

    ``recall`` is the chance, in each of the two steps, of finding a pair exactly at the limit. Each
    pair is counted where it first meets, so no list of pairs is ever written.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    points = usable_vectors(vectors, id_col, vector_col).checkpoint()
    classes = points.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint()
    lines, sets = calibrate(classes.count(), cosine, recall)
    least = least_count(recall)
    keyed = side_keys(classes.where("first IS NOT NULL").select(F.col("first").alias("id"), "copies", "vector"), lines, sets)
    rows = keyed.select("*", F.posexplode("keys").alias("set", "side")).withColumn("block", F.struct("set", "side"))
    dealt = pair_parts(rows, "block", "id", group_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, 4):
            if group.num_rows > 1:
                a, b = linked(group, cosine, least)
                if len(a):
                    ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
                    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                    root = join_groups(np.arange(len(ids)), a, b)
                    some = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[root[some]])], ["a", "links", "b"])

    order = ["set", "side", "p", "q"]
    ordered = dealt.select(*order, "part", "id", "copies", "vector", "keys").repartition(*order).sortWithinPartitions(*order)
    found = ordered.mapInArrow(run, "a long, links long, b long").checkpoint()
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found).withColumnRenamed("id", "first")
    groups = classes.select("digest", "first", "copies").join(links, "first", "left").join(components, "first", "left")
    groups = groups.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    result = points.select("id", "digest").join(groups, "digest", "left")
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(id_col) == F.col("component_id"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``, linked at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
