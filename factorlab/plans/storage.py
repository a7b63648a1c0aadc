"""Keyed tables as plain Parquet on shared storage, and new batches added to them.

Tables are partitioned by year of ``trade_date``: a year of daily bars for every listed fund is a
few hundred megabytes, so a partition is large enough to keep files few and small enough to prune.
A batch is only ever appended, and a reader takes the latest row of each key. So a job that dies
midway takes no stored row away, and a batch that is written again adds nothing to what is read.
Once many batches have piled up, write what the reader returns into a new folder with ``write_keyed``
and use that one from then on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

PARTITION = "year"


def guard_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fail the job that consumes ``df`` if any key occurs twice.

    The check rides along with the write: a window over the key (which reuses a partitioning on
    its first column) raises inside the task, so the write aborts before anything is committed.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    ok = F.when(n > 1, F.raise_error(F.concat(F.lit("duplicate key in keyed table: "), F.concat_ws("/", *[F.col(k).cast("string") for k in key]))))
    return df.withColumn("_dup", ok).where(F.col("_dup").isNull()).drop("_dup")


def with_year(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    return df.withColumn(PARTITION, F.year(date_col))


def write_keyed(df: DataFrame, path: str, key: Sequence[str], by_year: bool = True) -> None:
    """Write ``df`` as Parquet, failing if a key repeats; partitioned by year when asked."""
    checked = guard_unique(df, key)
    if by_year:
        # Rebalancing keeps a year's rows together, so files per year do not grow with the tasks.
        rows = checked.transform(with_year).hint("rebalance", F.col(PARTITION))
        rows.write.mode("overwrite").partitionBy(PARTITION).parquet(path)
    else:
        checked.write.mode("overwrite").parquet(path)


def read_keyed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a table written by ``write_keyed`` with its own columns only."""
    return spark.read.parquet(path).select(*columns)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_rows(rows: DataFrame, path: str, in_order: bool = False) -> None:
    """Add ``rows`` to the year-partitioned table at ``path``; what is stored stays as it is.

    Rows that lie roughly ``in_order`` of time are written by the tasks that have them: each has few
    years, so files stay few without a shuffle. All others are brought together by year first.
    """
    dated = rows.transform(with_year)
    dated = dated if in_order else dated.hint("rebalance", F.col(PARTITION))
    dated.write.mode("append").partitionBy(PARTITION).parquet(path)


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows, older ones of a key included; none if only empty batches were written.

    Filters on ``trade_date`` only prune files if they are also given for ``year``.
    """
    return spark.read.schema(StructType([*schema.fields, StructField(PARTITION, IntegerType())])).parquet(path)


def latest_rows(rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per ``key`` the row with the greatest ``order`` tuple; an aggregation, so it combines before the shuffle."""
    row = F.struct(*order, *[c for c in columns if c not in (*key, *order)])
    return rows.groupBy(*key).agg(F.max(row).alias("_row")).select(*key, "_row.*").select(*columns)
