"""Splits of labelled tables by id, and bounded samples of them for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for testing: the CRC-32 of its id as text is a multiple of five."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def balanced_sample(rows: DataFrame, class_col: str, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """About ``max_rows`` rows in all, as many of each class as possible, chosen by the id's hash.

    The choice depends only on the ids, so every run and every retry makes the same one.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect()}
    each = max_rows / max(1, len(sizes))
    steps = 1 << 30
    share = F.coalesce(*[F.when(F.col(class_col) == c, F.lit(int(steps * min(1.0, each / n)))) for c, n in sizes.items()], F.lit(0))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(steps)) < share).limit(2 * max_rows)
