"""Comparing the rows of each block with each other, however many rows a block has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.joins import bounded_broadcast


def pair_parts(rows: DataFrame, key: str, spread_by: str, max_rows: int) -> DataFrame:
    """Deal ``rows`` out so that every two rows with the same ``key`` meet in one group.

    Adds ``part``, ``p`` and ``q``; the groups are (``key``, ``p``, ``q``) with ``p <= q``. A key with
    at most ``max_rows`` rows is one group with p = q = 0. A larger one is cut into parts by the
    hash of ``spread_by``, and each two parts form a group. There, rows of different parts are to
    be compared if p < q, and all rows if p = q, so that each pair is compared once.
    """
    large = rows.groupBy(key).agg(F.count("*").alias("parts")).where(F.col("parts") > max_rows)
    large = large.select(key, F.ceil(F.col("parts") / max_rows).cast("int").alias("parts"))
    sized = rows.join(bounded_broadcast(large), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = sized.withColumn("part", F.pmod(F.xxhash64(spread_by), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumn("p", F.least("part", "other")).withColumn("q", F.greatest("part", "other")).drop("parts", "other")


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each run of equal values in the first ``keys`` columns; runs may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(keys)])
        cuts = [0, *(np.nonzero((values[:, 1:] != values[:, :-1]).any(axis=0))[0] + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(values[:, a].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
