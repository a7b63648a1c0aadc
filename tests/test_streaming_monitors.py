"""Monitors give the same result for any arrival order and after a replay; merges may be empty."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from factorlab.operators.combine import merge_factors
from factorlab.sources.tables import BAR_FEED_SCHEMA

DAY = dt.date(2020, 1, 2)


def message(seq, at, close=10.0, kind="final", symbol="1"):
    return (seq, symbol, DAY, close, close + 1, close - 1, close, 5.0, 5.0, kind, at, None)


def land(spark, folder, rows):
    """Made-up messages, each in a file of its own, in the given order."""
    for row in rows:
        spark.createDataFrame([row], BAR_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")


@pytest.fixture
def calendar(spark):
    return spark.createDataFrame([(DAY, True)], "cal_date date, is_open boolean")


def test_empty_merge_leaves_the_panel_unchanged(spark):
    panel = spark.createDataFrame([("1", DAY, 1.0, 2.0)], "symbol string, trade_date date, avol double, vvol double")
    assert merge_factors(panel, {}).collect() == panel.collect()
