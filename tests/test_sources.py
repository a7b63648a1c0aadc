"""Plain daily-bar tables, the study universe and the fixed-universe filter."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from factorlab.operators.factors import factor_panel
from factorlab.plans.common import bars_with_shares, clean_bars_from
from factorlab.sources import STUDY_UNIVERSE, keep_funds, load_bars, load_universe


def test_load_bars_maps_casts_and_cleans_csv(spark, tmp_path):
    # Made-up bars in a vendor's own column names, with a padded code, a NaN close and text numbers.
    rows = [
        (" 510630", "2024-01-02", "1.0", "1.2", "0.9", "1.1", "1000", "1100", "x"),
        ("510630", "2024-01-03", "1.1", "1.3", "1.0", "NaN", "900", "990", "y"),
    ]
    header = "Code,Date,Open,High,Low,Close,Vol,Amt,extra"
    path = tmp_path / "bars.csv"
    path.write_text(header + "\n" + "\n".join(",".join(r) for r in rows) + "\n")
    mapping = {"Code": "symbol", "Date": "trade_date", "Open": "open", "High": "high", "Low": "low",
               "Close": "close", "Vol": "volume", "Amt": "amount"}
    bars = load_bars(spark, str(path), fmt="csv", columns=mapping)
    types = dict(bars.dtypes)
    assert types["trade_date"] == "date" and types["close"] == "double" and types["extra"] == "string"
    got = {r["trade_date"]: r for r in bars.collect()}
    assert {r["symbol"] for r in got.values()} == {"510630"}
    assert got[dt.date(2024, 1, 3)]["close"] is None
    assert math.isclose(got[dt.date(2024, 1, 2)]["amount"], 1100.0)


def test_load_bars_requires_the_bar_columns(spark, tmp_path):
    # Made-up table without volume or amount.
    df = spark.createDataFrame([("159507", dt.date(2024, 1, 2), 1.0, 0.9, 1.0)], "symbol string, trade_date date, high double, low double, close double")
    df.write.parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="volume"):
        load_bars(spark, str(tmp_path / "t"))


def test_load_bars_check_unique_fails_on_repeated_key(spark, tmp_path):
    # Made-up bars with one (symbol, trade_date) twice.
    schema = "symbol string, trade_date date, high double, low double, close double, volume double, amount double"
    row = ("159507", dt.date(2024, 1, 2), 1.2, 0.9, 1.0, 10.0, 10.0)
    spark.createDataFrame([row, row], schema).write.parquet(str(tmp_path / "dup"))
    with pytest.raises(Exception, match="repeated bar"):
        load_bars(spark, str(tmp_path / "dup"), check_unique=True).collect()
    assert load_bars(spark, str(tmp_path / "dup")).count() == 2


def test_clean_bars_round_trip_gives_the_same_panel(spark, tmp_path):
    tables = data_dir("sf0.001")
    bars = bars_with_shares(spark, tables)
    bars.write.parquet(str(tmp_path / "bars"))
    loaded = load_bars(spark, str(tmp_path / "bars"), check_unique=True)
    cols = ["symbol", "trade_date", "mom_diff", "mom_term", "avol", "vvol", "turnover", "ls_amount", "ls_change", "fwd_return"]
    a = sorted(map(tuple, factor_panel(bars).select(*cols).collect()))
    b = sorted(map(tuple, factor_panel(loaded).select(*cols).collect()))
    assert a == b


def test_study_universe(spark):
    u = load_universe(spark)
    assert u.count() == len(STUDY_UNIVERSE) == 23
    assert u.select("symbol").distinct().count() == 23
    shared = u.groupBy("fund_name").count().where(F.col("count") > 1).collect()
    assert len(shared) == 1


def test_keep_funds_never_duplicates(spark):
    tables = data_dir("sf0.001")
    bars = clean_bars_from(spark, tables)
    some = bars.select("symbol").distinct().orderBy("symbol").limit(3)
    twice = some.unionAll(some)
    kept = keep_funds(bars, twice)
    expected = bars.join(some, "symbol", "left_semi")
    assert kept.count() == expected.count() > 0
    assert kept.select("symbol", "trade_date").distinct().count() == kept.count()
