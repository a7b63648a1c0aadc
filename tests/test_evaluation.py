"""Cross-sectional evaluation on one hand-checkable date, and edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from factorlab.operators import combine, evaluation, portfolio

DAY = dt.date(2024, 3, 1)
# One date, five funds: factor value and next-bar return.
CROSS_SECTION = [("A", 1.0, -0.02), ("B", 2.0, 0.01), ("C", 2.0, 0.0), ("D", 4.0, -0.01), ("E", 6.0, 0.03)]


@pytest.fixture(scope="module")
def one_date(spark):
    rows = [(s, DAY, v, r) for s, v, r in CROSS_SECTION]
    return spark.createDataFrame(rows, "symbol string, trade_date date, f double, fwd_return double")


def test_pearson_and_spearman(one_date):
    p = evaluation.daily_ic(one_date, ["f"]).collect()
    s = evaluation.daily_rank_ic(one_date, ["f"]).collect()
    assert math.isclose(p[0]["ic"], 0.714828, abs_tol=1e-6) and p[0]["n_symbols"] == 5
    assert math.isclose(s[0]["ic"], 0.666886, abs_tol=1e-6) and s[0]["n_symbols"] == 5


def test_rank_ic_ranks_only_the_complete_pairs_of_each_factor(spark):
    """With missing and NaN values, tied and missing returns, a fund that comes twice and a row without a date."""
    nan, later = float("nan"), DAY + dt.timedelta(days=1)
    rows = [("A", 1.0, None, 0.02), ("B", 2.0, 5.0, 0.02), ("C", None, 5.0, 0.01), ("D", nan, 1.0, -0.01), ("E", 0.5, 2.0, 0.03), ("E", 0.5, 2.0, 0.03), ("F", 9.0, 9.0, None), (None, 3.0, 4.0, 0.02)]
    data = [(s, day, a, b, r) for day in (DAY, None) for s, a, b, r in rows] + [("A", later, 1.0, None, 0.1)] * 5
    panel = spark.createDataFrame(data, "symbol string, trade_date date, a double, b double, fwd_return double")
    got = {(r["factor"], r["trade_date"]): (r["ic"], r["n_symbols"]) for r in evaluation.daily_rank_ic(panel, ["a", "b"]).collect()}
    # Ranks of a: 3, 4, 6, 1.5, 1.5, 5 with returns 3, 3, 1, 5.5, 5.5, 3; of b: 5.5, 5.5, 1, 2.5, 2.5, 4 with 3.5, 2, 1, 5.5, 5.5, 3.5.
    want = {"a": (-15.0 / math.sqrt(17.0 * 15.0), 6), "b": (-0.75 / 16.5, 6)}
    assert got == {**{(f, d): (pytest.approx(ic, abs=1e-12), n) for f, (ic, n) in want.items() for d in (DAY, None)}, ("a", later): (None, 5)}


def test_zscore(one_date):
    z = {r["symbol"]: r["z"] for r in combine.cross_sectional_zscore(one_date, ["f"]).collect()}
    assert z == pytest.approx({"A": -1.0, "B": -0.5, "C": -0.5, "D": 0.5, "E": 1.5})


def test_legs_and_spread(one_date):
    legs = portfolio.assign_legs(one_date, ["f"]).collect()
    assert {(r["symbol"], r["leg"]) for r in legs} == {("A", -1), ("E", 1)}
    ls = portfolio.long_short_returns(portfolio.assign_legs(one_date, ["f"])).collect()
    assert math.isclose(ls[0]["ls_return"], 0.05, abs_tol=1e-12)


def test_reversed_direction_negates_spread(spark):
    rows = [(s, DAY, v, r) for s, v, r in [("A", 1.0, 0.1), ("B", 2.0, 0.2), ("C", 3.0, -0.3), ("D", 4.0, 0.4), ("E", 5.0, 0.5)]]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, f double, fwd_return double")
    up = portfolio.long_short_returns(portfolio.assign_legs(df, ["f"], direction=1)).first()["ls_return"]
    down = portfolio.long_short_returns(portfolio.assign_legs(df, ["f"], direction=-1)).first()["ls_return"]
    assert math.isclose(up, -down)


def test_sharpe(spark):
    rets = spark.createDataFrame([("f", DAY + dt.timedelta(days=i), r) for i, r in enumerate([0.05, -0.01, 0.02])], "factor string, trade_date date, ls_return double")
    assert math.isclose(portfolio.sharpe_ratio(rets).first()["sharpe"], 10.583005, abs_tol=1e-6)
    assert math.isclose(portfolio.sharpe_ratio(rets, periods_per_year=1).first()["sharpe"], 0.666667, abs_tol=1e-6)


def test_sharpe_undefined(spark):
    one = spark.createDataFrame([("f", DAY, 0.01)], "factor string, trade_date date, ls_return double")
    flat = spark.createDataFrame([("f", DAY + dt.timedelta(days=i), 0.0) for i in range(4)], "factor string, trade_date date, ls_return double")
    assert portfolio.sharpe_ratio(one).first()["sharpe"] is None
    assert portfolio.sharpe_ratio(flat).first()["sharpe"] is None


def test_constant_factor_gives_null_not_error(spark):
    rows = [(s, DAY, 7.0, r) for s, _, r in CROSS_SECTION]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, f double, fwd_return double")
    assert evaluation.daily_ic(df, ["f"]).first()["ic"] is None
    assert evaluation.daily_rank_ic(df, ["f"]).first()["ic"] is None
    assert all(r["z"] is None for r in combine.cross_sectional_zscore(df, ["f"]).collect())


def test_four_funds_give_no_ic_and_no_legs(one_date):
    four = one_date.where(F.col("symbol") != "E")
    assert evaluation.daily_ic(four, ["f"]).count() == 0
    assert portfolio.assign_legs(four, ["f"]).count() == 0


def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark):
    rows = [(f"S{i}", DAY, float(i), float(i * i % 7), float((i * 3) % 5)) for i in range(20)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, a double, b double, c double")
    m = {(r["factor_a"], r["factor_b"]): r["corr"] for r in combine.factor_correlation(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    for (x, y), v in m.items():
        assert v == m[(y, x)]
        if x == y:
            assert v == 1.0


def test_merge_keeps_other_correlations(spark):
    rows = [(f"S{i}", DAY + dt.timedelta(days=i % 3), float(i), float(i % 7), float(i * i % 11), float((i * 5) % 13)) for i in range(60)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, a double, b double, avol double, vvol double")
    before = {(r["factor_a"], r["factor_b"]): r["corr"] for r in combine.factor_correlation(df, ["a", "b"]).collect()}
    merged = combine.merge_factors(df, {"vol": ["avol", "vvol"]})
    assert merged.columns == ["symbol", "trade_date", "a", "b", "vol"]
    assert merged.count() == df.count()
    after = {(r["factor_a"], r["factor_b"]): r["corr"] for r in combine.factor_correlation(merged, ["a", "b", "vol"]).collect()}
    for k, v in before.items():
        assert math.isclose(after[k], v, rel_tol=1e-12)
