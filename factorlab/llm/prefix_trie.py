"""The trie of all conversation beginnings: which turns are shared, by how many, and what that saves.

A node stands for one distinct sequence of first turns and is known by a 128-bit digest of them.
Tasks count nodes in flat numpy arrays. A minimal perfect hash gives each distinct digest of a shard
its slot there, and an array of parent slots carries sums from the deepest nodes up to the root.
Spark then adds up the shards' partial counts by digest, so that a beginning shared by most
conversations costs one row per shard and not one per conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.joins import bounded_broadcast
from factorlab.session import ensure_checkpoint_dir

DIGEST = 16
ROOT = hashlib.blake2b(digest_size=DIGEST).digest()
MANY_CHILDREN = 10_000
IDS_PER_PART = 50_000


class SlotTable:
    """A minimal perfect hash: n distinct digests to the slots 0 to n - 1, each checked on lookup.

    Digests are rows of two unsigned 64-bit numbers. On each level, those that share their position
    with another move on to the next level, where the hash differs.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        left, placed = digests, 0
        while len(left):
            size = 2 * len(left) + 1
            at = self._position(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append((size, np.where(alone, placed + np.cumsum(alone) - 1, -1)))
            placed += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros_like(digests)
        self.keys[self._slots(digests)] = digests
        self.slots(digests)

    @staticmethod
    def _position(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(2 * level + 1) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        found = np.full(len(digests), -1)
        for level, (size, slots) in enumerate(self.levels):
            open_ = np.nonzero(found < 0)[0]
            found[open_] = slots[self._position(digests[open_], level, size)]
        return found

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot; one that the table was not built from is an error."""
        found = self._slots(digests)
        if not np.array_equal(self.keys[found], digests):
            raise KeyError("a digest is not in the table, or two share a slot")
        return found


class Shard:
    """The nodes on the paths of some conversations, one slot for each distinct node."""

    def __init__(self, paths: list[bytes]):
        self.sizes = np.array([len(p) // DIGEST for p in paths], np.int64)
        digests = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.depths = np.arange(len(digests)) - np.repeat(self.first, self.sizes)
        self.table = SlotTable(np.unique(digests, axis=0))
        self.at = self.table.slots(digests)
        self.depth = self.scatter(self.depths)
        self.parent = self.scatter(np.where(self.depths > 0, np.roll(self.at, 1), self.at))

    def scatter(self, values: np.ndarray) -> np.ndarray:
        """One value per slot from values per place on the paths, equal wherever a node recurs."""
        slots = np.zeros(len(self.table.keys), np.int64)
        slots[self.at] = values
        return slots

    def digests(self, slots: np.ndarray | slice = slice(None)) -> pa.Array:
        keys = np.ascontiguousarray(self.table.keys[slots])
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(keys), [None, pa.py_buffer(keys)]).cast(pa.binary())

    def sum_up(self, values: np.ndarray) -> np.ndarray:
        """Each slot's value plus those of all slots below it, added level by level from the deepest."""
        total = values.copy()
        order = np.argsort(-self.depth, kind="stable")
        cuts = np.nonzero(np.diff(self.depth[order]))[0] + 1
        for level in np.split(order, cuts)[:-1]:
            np.add.at(total, self.parent[level], total[level])
        return total


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the joined digests of all its beginnings, root first, and the words of each last turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, words = [], []
            for turns in batch.column(1).to_pylist():
                state, path, counts = hashlib.blake2b(digest_size=DIGEST), [ROOT], [0]
                for turn in turns or []:
                    role, text = ((turn[k] or "").encode() for k in ("role", "text"))
                    state.update(b"%d %d " % (len(role), len(text)) + role + text)
                    path.append(state.digest())
                    counts.append(len(text.split()))
                paths.append(b"".join(path))
                words.append(np.array(counts, "<i8").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), pa.array(words, pa.binary())], ["conv_id", "path", "words"])

    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turns.alias("turns"))
    return named.mapInArrow(run, "conv_id long, path binary, words binary")


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct node of a shard with its members' number and smallest id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = Shard(batch.column(1).to_pylist())
        members = np.bincount(shard.at, minlength=len(shard.depth))
        smallest = np.full(len(members), np.iinfo(np.int64).max)
        np.minimum.at(smallest, shard.at, np.repeat(batch.column(0).to_numpy(), shard.sizes))
        words = shard.scatter(np.frombuffer(b"".join(batch.column(2).to_pylist()), "<i8"))
        numbers = [pa.array(a, pa.int64()) for a in (shard.depth, words, members, smallest)]
        yield pa.RecordBatch.from_arrays([shard.digests(), shard.digests(shard.parent), *numbers], ["node", "parent", "depth", "words", "n_convs", "conv_id"])


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes of a shard's conversations add to each node on their paths.

    Every node comes with one conversation only, its smallest member, so it is added once.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = Shard(batch.column(0).to_pylist())
        owned = batch.column(1).to_pylist()
        places = np.array([first + n["depth"] for first, nodes in zip(shard.first.tolist(), owned) for n in nodes], np.int64)
        sums = []
        for name in ("leaf", "saved"):
            values = np.zeros(len(shard.depth), np.int64)
            values[shard.at[places]] = [n[name] for nodes in owned for n in nodes]
            sums.append(pa.array(shard.sum_up(values), pa.int64()))
        yield pa.RecordBatch.from_arrays([shard.digests(), *sums], ["node", "n_leaves", "saved_tokens"])


def _ends(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in ascending order.

    Ids are first joined in ranges, so that no group holds one row per conversation.
    """
    last = F.expr(f"substring(path, length(path) - {DIGEST - 1}, {DIGEST})")
    parts = paths.groupBy(last.alias("node"), F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    whole = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return parts.groupBy("node").agg(F.sha2(F.array_join(F.transform(whole, lambda p: p["ids"]), ","), 256).alias("ends_sha256"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has one row each: ``conv_id``, unique, and ``turns``, an array of structs with
    role and text. Null roles and texts count as empty, null turns as none; rows with a null conv_id
    are left out, and other columns are not read. No conversations give no rows.

    A node is named by ``conv_id``, the smallest of its ``n_convs`` members, and ``depth``, its number
    of turns. ``saved_tokens`` are the words that need not be read again, in its whole subtree, if each
    turn is read once for all members. ``ends_sha256`` covers the ids of members that end there.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    paths = turn_paths(conversations).checkpoint()
    counted = paths.mapInArrow(_count_nodes, "node binary, parent binary, depth long, words long, n_convs long, conv_id long")
    # A node's depth, parent and words are the same in every shard.
    same = [F.max(c).alias(c) for c in ("parent", "depth", "words")]
    nodes = counted.groupBy("node").agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = nodes.checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()

    owned = F.struct("depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    by_owner = nodes.groupBy("conv_id").agg(F.collect_list(owned).alias("nodes"))
    partial = paths.join(by_owner, "conv_id").select("path", "nodes").mapInArrow(_sum_subtrees, "node binary, n_leaves long, saved_tokens long")
    sums = partial.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    found = _with_parents(nodes).join(sums, "node").join(_ends(paths), "node", "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, null for the root.

    Parents with many children are few, at most one in ``MANY_CHILDREN`` nodes, and are looked up
    apart, so that their children need not meet in one task.
    """
    many = F.col("n_children") > MANY_CHILDREN
    crowded = nodes.where(many).select(F.col("node").alias("parent"), F.col("conv_id").alias("crowded_id"))
    others = nodes.where(~many & (F.col("n_children") > 0)).select(F.col("node").alias("key"), F.col("conv_id").alias("other_id"))
    # A digest that no node has keeps rows that need no further lookup spread out.
    key = F.when(F.col("crowded_id").isNull() & (F.col("depth") > 0), F.col("parent")).otherwise(F.encode(F.md5("node"), "utf-8"))
    found = nodes.join(bounded_broadcast(crowded), "parent", "left").withColumn("key", key).join(others, "key", "left")
    return found.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("crowded_id", "other_id")))
