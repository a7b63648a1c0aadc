"""Significance, orthogonal factors and walk-forward fits against plain numpy."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from factorlab import FACTORS
from factorlab.operators import inference, research
from factorlab.plans import research_jobs
from factorlab.plans.common import clean_bars_from, panel_from

DAY = datetime.date(2020, 1, 1)


def day(i):
    return DAY + datetime.timedelta(days=int(i))


def newey_west(x, lags):
    d, n = x - x.mean(), len(x)
    v = d @ d / n + 2 * sum((1 - k / (lags + 1)) * (d[k:] @ d[:-k]) / n for k in range(1, min(lags, n - 1) + 1))
    return x.mean() / np.sqrt(v / n)


def test_t_statistics_follow_the_autocovariances(spark):
    draw = np.random.default_rng(0)
    series = {(f"f{n}", h): np.convolve(draw.normal(0.1, 1, n + 4), np.ones(5) / 5, "valid") for n in (2, 9, 60) for h in (1, 3, 10)}
    series["flat", 5] = np.full(7, 0.1)
    series["one", 1] = np.array([0.3])
    rows = [(f, h, day(i), float(v)) for (f, h), x in series.items() for i, v in enumerate(x)] + [("none", 1, day(0), None), ("one", 1, day(9), None)]
    daily = spark.createDataFrame(rows, "factor string, horizon int, trade_date date, ic double")
    found = {(r.factor, r.horizon): r for r in inference.mean_ic_significance(daily).collect()}
    assert set(found) == set(series)
    for key, x in series.items():
        assert found[key].n_dates == len(x) and found[key].mean_ic == pytest.approx(x.mean())
        if key[0] in ("flat", "one"):
            assert found[key].t_stat is None
        else:
            assert found[key].t_stat == pytest.approx(newey_west(x, 2 * (key[1] - 1)), rel=1e-6)


def test_returns_span_open_days(spark):
    # Ten open days; the second fund is suspended from the third to the seventh.
    calendar = spark.createDataFrame([(day(i), i % 7 != 6) for i in range(12)], "cal_date date, is_open boolean")
    bars = [("a", day(i), 1.0 + i) for i in range(12) if i != 6] + [("b", day(i), 1.0 + i) for i in (0, 1, 9)]
    bars = spark.createDataFrame(bars, "symbol string, trade_date date, close double")
    found = {(r.symbol, r.trade_date): (r.ret_1, r.ret_5) for r in inference.open_day_returns(bars, calendar, (1, 5)).collect()}
    assert found["a", day(5)] == (8 / 6 - 1, 12 / 6 - 1)
    assert found["b", day(1)] == (0.0, 0.0) and found["b", day(9)] == (None, None)
    assert found["a", day(11)] == (None, None)


def test_orthogonal_factors(spark):
    tables = data_dir("sf0.01")
    rows = research_jobs.orthogonal_factors(spark, tables).toPandas()
    assert len(rows) == len(panel_from(spark, tables).dropna(subset=list(FACTORS)).select("symbol").toPandas())
    sound = rows.dropna(subset=list(FACTORS))
    assert len(sound) > 1000
    for _, x in list(sound.groupby("trade_date"))[::200]:
        assert np.allclose(np.cov(x[list(FACTORS)].to_numpy().T), np.eye(len(FACTORS)), atol=1e-6)
    # A repeated factor has no inverse square root.
    twice = spark.createDataFrame([(str(i), DAY, float(i % 5), float(i % 5), 0.1) for i in range(9)], "symbol string, trade_date date, a double, b double, fwd_return double")
    assert {(r.a, r.b, r.fwd_return) for r in inference.orthogonal_factors(twice, ["a", "b"]).collect()} == {(None, None, 0.1)}


def test_walk_forward_equals_a_fit_per_date(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 2))
    rows = pd.DataFrame({"i": np.arange(300) // 10, "x": x[:, 0], "y": x[:, 1], "r": x @ [0.3, -0.2] + draw.normal(size=300)})
    rows["known"] = rows["i"] + draw.integers(1, 5, 300)
    made = [(str(n), day(r.i), day(r.known) if n % 7 else None, float(r.r), float(r.x), float(r.y)) for n, r in enumerate(rows.itertuples())]
    features = spark.createDataFrame(made, "symbol string, trade_date date, known_on date, fwd_return double, x double, y double")
    found = {r.trade_date: r for r in inference.walk_forward_weights(features, ["x", "y"]).collect()}
    usable = rows[rows.index % 7 != 0]
    for i in range(30):
        train = usable[usable["known"] <= i]
        if train.empty:
            assert day(i) not in found
            continue
        z = train[["x", "y"]] - train[["x", "y"]].mean()
        w = np.linalg.solve(z.T @ z / len(z) + 0.01 * np.eye(2), z.T @ train["r"] / len(z))
        assert found[day(i)].n_train == len(train) and np.allclose(found[day(i)].weights, w)


def test_scores_use_known_returns_only(spark):
    tables = data_dir("sf0.001")
    scores = research_jobs.walk_forward_scores(spark, tables).toPandas()
    bars = clean_bars_from(spark, tables).select("symbol", "trade_date").toPandas()
    assert len(scores) and scores["score"].notna().all() and not scores.duplicated(["symbol", "trade_date"]).any()
    assert len(scores) <= len(bars) and (scores.groupby("trade_date")["n_train"].nunique() == 1).all()


def test_significance_has_a_row_for_every_factor_and_horizon(spark):
    rows = research_jobs.ic_significance(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len({(r.factor, r.horizon) for r in rows}) == 4 * len(FACTORS)


def test_equal_values_in_an_industry_carry_no_signal(spark):
    # Three times 0.1 has a mean that differs from 0.1 in its last bit.
    rows = [(str(i), DAY, "xy"[i // 3], (0.1, 0.7)[i // 3], i / 100) for i in range(6)]
    panel = spark.createDataFrame(rows, "symbol string, trade_date date, industry string, f double, fwd_return double")
    assert [r.mean_ic for r in research.industry_neutral_ic(panel, ["f"]).collect()] == [None]


def test_a_nearly_dependent_design_is_fitted(spark):
    draw = np.random.default_rng(2)
    a, noise = draw.normal(size=20), draw.normal(size=20)
    rows = [(DAY, float(x + y), float(x), float(x + 1e-6 * y)) for x, y in zip(a, noise)]
    features = spark.createDataFrame(rows, "trade_date date, fwd_return double, z_a double, z_b double")
    found = {r.term: r for r in research.cross_sectional_regression(features, ["a", "b"]).collect()}
    assert found["b"].n_dates == 1 and found["b"].coef == pytest.approx(1e6, rel=1e-3)
