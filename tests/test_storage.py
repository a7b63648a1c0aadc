"""Batches added to stored tables: nothing stored is lost, nothing counts twice, and files stay few."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from compare import data_dir
from factorlab.plans import storage
from factorlab.sources.tables import read_bar_feed, read_trade_calendar


def feed_and_calendar(spark):
    return tuple(read(spark, data_dir("sf0.001")) for read in (read_bar_feed, read_trade_calendar))


def test_files_per_year_do_not_grow_with_the_tasks(spark, tmp_path):
    path = str(tmp_path / "bars")
    rows = spark.range(0, 300, 1, 16).select(F.col("id").cast("string").alias("symbol"), F.make_date(2010 + F.col("id") % 3, F.lit(1), F.lit(4)).alias("trade_date"))
    storage.write_keyed(rows, path, ["symbol", "trade_date"])
    assert len(glob.glob(f"{path}/year=*/*.parquet")) == 3
    storage.append_rows(rows, path)
    assert len(glob.glob(f"{path}/year=*/*.parquet")) == 6


def test_rows_in_order_of_time_are_written_where_they_are(spark, tmp_path):
    """Four tasks with half a year each write four files: rows of a year need not be brought together."""
    path = str(tmp_path / "bars")
    rows = spark.range(0, 24, 1, 4).select(F.col("id").cast("string").alias("symbol"), F.add_months(F.lit("2010-01-04").cast("date"), F.col("id").cast("int")).alias("trade_date"))
    storage.append_rows(rows, path, in_order=True)
    assert [len(glob.glob(f"{path}/year={y}/*.parquet")) for y in (2010, 2011)] == [2, 2]
    assert spark.read.parquet(path).count() == 24
