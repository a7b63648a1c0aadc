"""Feed validation, effective bars and upserts on hand-built messages.

All feed rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlab.operators.cleaning import bar_candidates, clean_bars, effective_bars, quarantine, validate_feed
from factorlab.plans.storage import append_rows, guard_unique, latest_rows
from factorlab.session import fresh_dir
from factorlab.sources.tables import BAR_FEED_SCHEMA

NAN = float("nan")
D1, D2, SAT = dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 6)


def ts(h, m=0):
    return dt.datetime(2024, 1, 5, h, m)


# feed_seq, symbol, trade_date, open, high, low, close, volume, amount, kind, published_at, note
FEED = [
    (1, " 100001", D1, 1.0, 1.2, 0.9, 1.1, 10.0, 11.0, "final", ts(7), None),
    (1, " 100001", D1, 1.0, 1.2, 0.9, 1.1, 10.0, 11.0, "final", ts(7), None),        # redelivered copy
    (2, "100001", D1, 1.0, 1.2, 0.9, 1.15, 12.0, 13.0, "correction", ts(9), None),   # later correction wins
    (3, "100001", D2, 1.0, 1.3, 0.9, 1.2, 10.0, 11.0, "snapshot", ts(3), None),      # never a bar
    (4, "100001 ", D2, 1.0, 1.3, 0.9, 1.2, 20.0, 21.0, "final", ts(8), None),
    (5, "100001", D2, 1.0, 1.3, 0.9, 1.25, 20.0, 21.0, "correction", ts(8), None),   # same time, higher seq
    (6, "100002", SAT, 1.0, 1.2, 0.9, 1.1, 10.0, 11.0, "final", ts(7), None),        # closed day
    (7, "100002", D1, NAN, 1.2, 0.9, 1.1, 10.0, 11.0, "final", ts(7), None),         # NaN price
    (8, "100002", D1, 1.0, 0.9, 1.2, 1.1, 10.0, 11.0, "final", ts(7), None),         # high and low swapped
    (9, "100002", D1, 1.0, 1.2, 0.9, 1.1, -1.0, 11.0, "final", ts(7), None),         # negative volume
    (10, "100002", D1, 1.0, 1.2, 0.9, 1.1, 10.0, None, "final", ts(7), None),        # missing amount
    (11, "100002", D2, 1.0, 1.2, 0.9, 1.1, 10.0, 11.0, "final", ts(7), "x" * 5000),  # long note, valid
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, BAR_FEED_SCHEMA)


@pytest.fixture(scope="module")
def calendar(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(10)]
    cal = spark.createDataFrame(days, "cal_date date")
    return cal.withColumn("is_open", F.dayofweek("cal_date").between(2, 6))


def test_effective_bars(feed, calendar):
    rows = {(r["symbol"], r["trade_date"]): r for r in clean_bars(feed, calendar).collect()}
    assert set(rows) == {("100001", D1), ("100001", D2), ("100002", D2)}
    assert rows[("100001", D1)]["feed_seq"] == 2 and rows[("100001", D1)]["close"] == 1.15
    assert rows[("100001", D2)]["feed_seq"] == 5


def test_quarantine_reasons(feed, calendar):
    got = {r["feed_seq"]: r["reason"] for r in quarantine(validate_feed(feed, calendar)).collect()}
    assert got == {6: "closed_day", 7: "bad_price", 8: "bad_range", 9: "bad_volume", 10: "bad_amount"}


def test_quarantine_and_candidates_are_disjoint(feed, calendar):
    v = validate_feed(feed, calendar)
    bad = {r["feed_seq"] for r in quarantine(v).collect()}
    good = {r["feed_seq"] for r in bar_candidates(v).collect()}
    assert not bad & good


def test_row_order_and_partitioning_do_not_matter(feed, calendar):
    a = sorted(map(tuple, clean_bars(feed, calendar).collect()))
    b = sorted(map(tuple, clean_bars(feed.repartition(7).orderBy(F.rand(3)), calendar).collect()))
    assert a == b


def test_later_message_never_changes_other_keys(spark, feed, calendar):
    extra = spark.createDataFrame([(12, "100003", D2, 1.0, 1.2, 0.9, 1.1, 1.0, 1.0, "final", ts(10), None)], BAR_FEED_SCHEMA)
    before = {(r["symbol"], r["trade_date"]): tuple(r) for r in clean_bars(feed, calendar).collect()}
    after = {(r["symbol"], r["trade_date"]): tuple(r) for r in clean_bars(feed.unionByName(extra), calendar).collect()}
    assert all(after[k] == v for k, v in before.items())


def test_guard_unique_fails_on_repeated_key(spark):
    df = spark.createDataFrame([("A", D1), ("A", D1)], "symbol string, trade_date date")
    with pytest.raises(Exception, match="duplicate key"):
        guard_unique(df, ["symbol", "trade_date"]).collect()


def test_only_newer_rows_count_and_batches_may_repeat(spark, feed, calendar):
    path = fresh_dir(spark, "test-upsert") + "/bars"
    cols = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "amount", "feed_seq", "published_at"]
    v = validate_feed(feed, calendar)
    first = effective_bars(bar_candidates(v.where(F.col("feed_seq") != 2)))
    append_rows(first, path)
    late = effective_bars(bar_candidates(v.where(F.col("feed_seq") == 2)))
    for _ in range(2):
        append_rows(late, path)
    older = late.withColumn("published_at", F.lit(dt.datetime(2020, 1, 1)).cast("timestamp")).withColumn("close", F.lit(9.0))
    append_rows(older, path)
    got = sorted(map(tuple, latest_rows(spark.read.parquet(path), ["symbol", "trade_date"], ["published_at", "feed_seq"], cols).collect()))
    want = sorted(map(tuple, clean_bars(feed, calendar).collect()))
    assert got == want
