"""Factor formulas on six hand-checkable bars, and the EWMA against a plain recursion."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from factorlab.functions.exprs import bull_bear_ratio, net_pressure
from factorlab.operators import factors as fx
from factorlab.operators import timeseries as ts

# Six consecutive bars of one fund: (high, low, close, volume, amount).
SIX_BARS = [
    (11.0, 9.0, 10.0, 100.0, 1000.0),   # bulls equal bears
    (13.0, 10.0, 12.0, 300.0, 3500.0),  # ordinary
    (12.0, 10.0, 12.0, 200.0, 2300.0),  # close at the high
    (12.0, 12.0, 12.0, 100.0, 1200.0),  # no range
    (16.0, 12.0, 15.0, 400.0, 5800.0),  # ordinary
    (14.0, 12.0, 12.0, 200.0, 2500.0),  # close at the low
]

N = None
EXPECTED = {
    "ratio": [1, 2, N, N, 3, 0],
    "net_pressure": [0, 100, 200, 0, 200, -200],
    "mom_diff": [N, N, -0.2, -0.066667, 0.114286, -0.186667],
    "mom_term": [N, N, N, 0.2, 0.0, 0.2],
    "avol": [N, N, 1250.333289, 1150.362262, 2402.082430, 2371.356855],
    "vvol": [N, N, 100, 100, 152.752523, 152.752523],
    "turnover": [N, N, 0.2, 0.2, 0.233333, 0.233333],
    "ls_amount": [N, N, 3, N, N, 3],
    "ls_change": [0, -9.523810, -23.938224, 8.761905, -19.222667, 54.997855],
}


@pytest.fixture(scope="module")
def six(spark):
    start = dt.date(2024, 1, 2)
    rows = [("A", start + dt.timedelta(days=i), *b, 1000.0) for i, b in enumerate(SIX_BARS)]
    schema = "symbol string, trade_date date, high double, low double, close double, volume double, amount double, shares_outstanding double"
    return spark.createDataFrame(rows, schema)


def assert_column(rows, name, expected, tol=1e-6):
    got = [r[name] for r in rows]
    for g, e in zip(got, expected):
        if e is None:
            assert g is None, (name, got)
        else:
            assert g is not None and math.isclose(g, e, abs_tol=tol), (name, got)


def test_six_bars_panel(six):
    panel = fx.factor_panel(
        six, mom_window=1, mom_lag=1, mom_span=3, term_long=3, term_short=1, vol_window=3,
        ls_window=3, ls_min_valid=2, change_long_span=7, change_short_span=3, turnover_window=3,
    )
    rows = panel.orderBy("trade_date").collect()
    for name in ("mom_diff", "mom_term", "avol", "vvol", "turnover", "ls_amount", "ls_change"):
        assert_column(rows, name, EXPECTED[name])


def test_six_bars_single_factors(six):
    by_date = lambda df: df.orderBy("trade_date").collect()
    assert_column(by_date(fx.mom_diff(six, window=1, lag=1, span=3)), "mom_diff", EXPECTED["mom_diff"])
    assert_column(by_date(fx.mom_term(six, long=3, short=1)), "mom_term", EXPECTED["mom_term"])
    assert_column(by_date(fx.avol(six, window=3)), "avol", EXPECTED["avol"])
    assert_column(by_date(fx.vvol(six, window=3)), "vvol", EXPECTED["vvol"])
    assert_column(by_date(fx.ls_amount(six, window=3, min_valid=2)), "ls_amount", EXPECTED["ls_amount"])
    assert_column(by_date(fx.ls_change(six, long_span=7, short_span=3)), "ls_change", EXPECTED["ls_change"])
    assert_column(by_date(fx.turnover(six, window=3)), "turnover", EXPECTED["turnover"])
    daily = six.select("trade_date", bull_bear_ratio().alias("ratio"), net_pressure().alias("net_pressure"))
    rows = by_date(daily)
    assert_column(rows, "ratio", EXPECTED["ratio"])
    assert_column(rows, "net_pressure", EXPECTED["net_pressure"])


def test_turnover_needs_shares(six):
    with pytest.raises(ValueError, match="shares_outstanding"):
        fx.turnover(six.drop("shares_outstanding"))


def test_panel_without_shares_keeps_other_factors(six):
    rows = fx.factor_panel(six.drop("shares_outstanding"), vol_window=3).orderBy("trade_date").collect()
    assert all(r["turnover"] is None for r in rows)
    assert rows[-1]["avol"] is not None


def test_short_history_has_no_term_spread(spark):
    rows = [("B", dt.date(2020, 1, 1) + dt.timedelta(days=i), 10.0 + i, 9.0, 9.5 + i, 1.0, 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, high double, low double, close double, volume double, amount double")
    assert fx.mom_term(df).where(F.col("mom_term").isNotNull()).count() == 0


def test_ewma_with_gap(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, i + 1), x) for i, x in enumerate([None, 1.0, None, 3.0])],
        "symbol string, trade_date date, x double",
    )
    got = [r["ewma"] for r in ts.ewma(df, "x", 3).orderBy("trade_date").collect()]
    assert got[0] is None and got[2] is None
    assert math.isclose(got[1], 1.0) and math.isclose(got[3], 2.6)


def recursive_ewma(xs, span):
    r = 1.0 - 2.0 / (span + 1.0)
    num = den = 0.0
    out = []
    for x in xs:
        num *= r
        den *= r
        if x is not None:
            num += x
            den += 1.0
        out.append(None if x is None else num / den)
    return out


@pytest.mark.parametrize("spans", [(3,), (10,), (40,), (10, 20, 40)])
def test_ewma_matches_recursion_across_blocks(spark, spans):
    rnd = random.Random(11)
    rows = []
    series = {}
    for sym, n in (("A", 2600), ("B", 700), ("C", 1)):
        xs = [None if rnd.random() < 0.1 else rnd.gauss(0, 1e6) for _ in range(n)]
        series[sym] = xs
        rows += [(sym, dt.date(2000, 1, 1) + dt.timedelta(days=i), x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, x double").repartition(5)
    out = ts.ewma_many(df, [("x", s, f"e{s}") for s in spans]).orderBy("symbol", "trade_date").collect()
    for s in spans:
        expected = [v for sym in ("A", "B", "C") for v in recursive_ewma(series[sym], s)]
        for got, exp in zip((r[f"e{s}"] for r in out), expected):
            if exp is None:
                assert got is None
            else:
                assert math.isclose(got, exp, rel_tol=1e-9, abs_tol=1e-6)


def test_ewma_rejects_span_one():
    with pytest.raises(ValueError):
        ts.ewma_decay(1)


def test_scaling_prices_leaves_momentum_and_ratios(six):
    scaled = six.withColumns({c: F.col(c) * 3.0 for c in ("high", "low", "close")})
    a = fx.factor_panel(six, vol_window=3, ls_window=3, ls_min_valid=2, term_long=3, term_short=1, mom_window=1, mom_span=3)
    b = fx.factor_panel(scaled, vol_window=3, ls_window=3, ls_min_valid=2, term_long=3, term_short=1, mom_window=1, mom_span=3)
    ra, rb = a.orderBy("trade_date").collect(), b.orderBy("trade_date").collect()
    for x, y in zip(ra, rb):
        for c in ("mom_diff", "mom_term", "ls_amount"):
            assert (x[c] is None and y[c] is None) or math.isclose(x[c], y[c], rel_tol=1e-9, abs_tol=1e-12)


def test_future_bars_do_not_change_the_past(six):
    params = dict(vol_window=3, ls_window=3, ls_min_valid=2, term_long=3, term_short=1, mom_window=1, mom_span=3)
    full = fx.factor_panel(six, **params).orderBy("trade_date").collect()
    cut = fx.factor_panel(six.where(F.col("trade_date") < dt.date(2024, 1, 6)), **params).orderBy("trade_date").collect()
    for x, y in zip(cut, full):
        for c in ("mom_diff", "mom_term", "avol", "vvol", "turnover", "ls_amount", "ls_change"):
            assert (x[c] is None and y[c] is None) or math.isclose(x[c], y[c], rel_tol=1e-12, abs_tol=1e-12)


def test_windows_built_from_halves_equal_whole_frames(spark):
    values = [None if i % 17 == 5 else 0.1 if 30 < i < 60 else math.sin(i) * 1e6 for i in range(90)]
    rows = spark.createDataFrame([("1", dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)], "symbol string, trade_date date, x double")
    lengths = (2, 5, 7, 10, 16)
    got = ts.rolling_many(rows, [("x", n, f"d{n}") for n in lengths], [("x", n, n // 2, f"s{n}") for n in lengths])
    frames = {f"_d{n}": ts.rolling_std_expr("x", n) for n in lengths} | {f"_s{n}": ts.rolling_sum_expr("x", n, n // 2) for n in lengths}
    for row in got.withColumns(frames).collect():
        for name in (f"{kind}{n}" for kind in "ds" for n in lengths):
            assert row[name] == (None if row[f"_{name}"] is None else pytest.approx(row[f"_{name}"], rel=1e-9, abs=1e-6)), (row.trade_date, name)
        if row.trade_date == dt.date(2020, 2, 24):
            assert row.d2 == row.d5 == 0.0
