"""Connected components of a link table, as a loop of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats, self-links and rows with a
    null do not matter. Returns ``id`` and ``component``, one row for each id that reaches a smaller
    one; an empty table gives none.

    Each pass points every id at the smallest id among its neighbours, first from the larger side
    and then from the smaller one, so long chains shrink by a constant factor each time and the
    table never grows. Hubs are pre-aggregated before the shuffle. Each pass ends in a reliable
    checkpoint, so a lost executor costs no more than one pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        links = _from_smaller(_from_larger(links)).checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _from_larger(links: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest id around it."""
    around = links.select(F.col("b").alias("id"), F.col("a").alias("other")).union(links.select("a", "b"))
    smallest = around.groupBy("id").agg(F.min("other").alias("least"))
    return around.where("other > id").join(smallest, "id").select(F.col("other").alias("a"), F.least("id", "least").alias("b")).distinct()


def _from_smaller(links: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("a", "least")).distinct()
