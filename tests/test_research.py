"""Jobs without reference SQL, checked against brute-force numpy/pandas versions on sf0.01."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from compare import data_dir, duck
from factorlab import FACTORS, MERGED_FACTORS
from factorlab.operators import combine, portfolio, quality, research
from factorlab.plans import quality_jobs, reports, research_jobs
from factorlab.plans.common import panel_from


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def panel_pd(spark, tables):
    return panel_from(spark, tables).toPandas()


@pytest.fixture(scope="module")
def features_pd(spark, tables):
    merged = combine.merge_factors(panel_from(spark, tables), {"vol": ["avol", "vvol"]})
    return research.standardized_features(merged).toPandas()


def zcols():
    return [f"z_{f}" for f in MERGED_FACTORS]


def test_cross_sectional_regression_matches_lstsq(spark, tables, features_pd):
    got = {r["term"]: r for r in research_jobs.cross_sectional_regression(spark, tables).collect()}
    complete = features_pd.dropna(subset=[*zcols(), "fwd_return"])
    coefs = []
    for _, g in complete.groupby("trade_date"):
        if len(g) < 12:
            continue
        x = np.column_stack([np.ones(len(g)), g[zcols()].to_numpy()])
        if np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        coefs.append(np.linalg.lstsq(x, g["fwd_return"].to_numpy(), rcond=None)[0])
    coefs = np.array(coefs)
    terms = ["intercept", *MERGED_FACTORS]
    for i, t in enumerate(terms):
        mean, sd, n = coefs[:, i].mean(), coefs[:, i].std(ddof=1), len(coefs)
        assert got[t]["n_dates"] == n
        assert math.isclose(got[t]["coef"], mean, rel_tol=1e-7, abs_tol=1e-12)
        assert math.isclose(got[t]["t_stat"], mean / (sd / math.sqrt(n)), rel_tol=1e-6)


def test_learned_weights_match_closed_form(spark, tables, features_pd):
    got = {r["term"]: r["weight"] for r in research_jobs.learned_factor_weights(spark, tables).collect()}
    complete = features_pd.dropna(subset=[*zcols(), "fwd_return"])
    dates = sorted(complete["trade_date"].unique())
    train_dates = set(dates[: int(math.floor(0.7 * len(dates)))])
    train = complete[complete["trade_date"].isin(train_dates)]
    x, y = train[zcols()].to_numpy(), train["fwd_return"].to_numpy()
    n, k = x.shape
    # Augmented least squares: rows sqrt(1/N) [1 X | y] and sqrt(0.01) [0 I | 0].
    a = np.vstack([np.column_stack([np.ones(n), x]) / math.sqrt(n), np.column_stack([np.zeros(k), math.sqrt(0.01) * np.eye(k)])])
    sol = np.linalg.lstsq(a, np.concatenate([y / math.sqrt(n), np.zeros(k)]), rcond=None)[0]
    assert math.isclose(got["intercept"], sol[0], rel_tol=1e-6, abs_tol=1e-12)
    for i, f in enumerate(MERGED_FACTORS):
        assert math.isclose(got[f], sol[i + 1], rel_tol=1e-6, abs_tol=1e-12)
    test = complete[~complete["trade_date"].isin(train_dates)].copy()
    test["score"] = sol[0] + test[zcols()].to_numpy() @ sol[1:]
    ics = []
    for _, g in test.groupby("trade_date"):
        if len(g) >= 5 and g["score"].std() > 0 and g["fwd_return"].std() > 0:
            ics.append(np.corrcoef(g["score"], g["fwd_return"])[0, 1])
    assert math.isclose(got["test_mean_ic"], float(np.mean(ics)), rel_tol=1e-6)


def pandas_merge_rounds(panel: pd.DataFrame, threshold: float = 0.9):
    cur = panel[["trade_date", *FACTORS]].copy()
    names = list(FACTORS)
    out = []
    for rnd in itertools.count(1):
        best = None
        for a, b in itertools.combinations(names, 2):
            a, b = sorted((a, b))
            c = cur[[a, b]].dropna()
            if len(c) < 2 or c[a].std() == 0 or c[b].std() == 0:
                continue
            r = np.corrcoef(c[a], c[b])[0, 1]
            if r >= threshold and (best is None or (-r, a, b) < (-best[2], best[0], best[1])):
                best = (a, b, r)
        if best is None:
            return out
        a, b, r = best
        z = lambda s: (s - cur.groupby("trade_date")[s.name].transform("mean")) / cur.groupby("trade_date")[s.name].transform("std")
        cur[f"{a}+{b}"] = (z(cur[a]) + z(cur[b])) / 2
        cur = cur.drop(columns=[a, b])
        names = [n for n in names if n not in (a, b)] + [f"{a}+{b}"]
        out.append((rnd, a, b, r, f"{a}+{b}"))


def test_iterative_merge_matches_pandas(spark, tables, panel_pd):
    got = [tuple(r) for r in reports.iterative_factor_merge_job(spark, tables).orderBy("round").collect()]
    want = pandas_merge_rounds(panel_pd)
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in want]
    for g, w in zip(got, want):
        assert math.isclose(g[3], w[3], rel_tol=1e-9)


def test_iterative_merge_low_threshold_merges_down(spark, panel_pd):
    df = spark.createDataFrame(panel_pd[["symbol", "trade_date", *FACTORS]])
    rows = research.iterative_merge(df, FACTORS, threshold=-1.0).collect()
    assert [r["round"] for r in rows] == list(range(1, len(FACTORS)))


def test_bootstrap_is_deterministic_and_covers_estimate(spark, tables):
    merged = combine.merge_factors(panel_from(spark, tables), {"vol": ["avol", "vvol"]})
    rets = portfolio.long_short_returns(portfolio.assign_legs(merged)).cache()
    a = {r["factor"]: r for r in research.sharpe_bootstrap(rets, replicates=300).collect()}
    b = {r["factor"]: r for r in research.sharpe_bootstrap(rets.repartition(3), replicates=300).collect()}
    point = {r["factor"]: r["sharpe"] for r in portfolio.sharpe_ratio(rets).collect()}
    for f, r in a.items():
        for c in ("sharpe", "ci_lower", "ci_upper"):
            assert math.isclose(r[c], b[f][c], rel_tol=1e-9)
        assert math.isclose(r["sharpe"], point[f], rel_tol=1e-12)
        assert r["ci_lower"] < r["sharpe"] < r["ci_upper"]
        se = math.sqrt((1 + (r["sharpe"] / math.sqrt(252)) ** 2 / 2) / r["n_dates"]) * math.sqrt(252)
        width = (r["ci_upper"] - r["ci_lower"]) / (2 * 1.96)
        assert 0.7 * se < width < 1.3 * se


def _rank_ok(values: np.ndarray, q: float, got: float, tol: float = 0.01) -> bool:
    v = np.sort(values)
    lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
    target = q * len(v)
    return got in set(v[max(lo - 1, 0):hi + 1]) and (lo - tol * len(v) <= target <= hi + tol * len(v))


def test_approx_factor_quantiles_rank_error(spark, tables, panel_pd):
    rows = quality_jobs.approx_factor_quantiles(spark, tables).collect()
    for r in rows:
        vals = panel_pd[r["factor"]].dropna().to_numpy()
        assert r["n_values"] == len(vals)
        for q, name in [(0.01, "q01"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            assert _rank_ok(vals, q, r[name]), (r["factor"], name)


def test_publication_lag_quantiles(spark, tables):
    con = duck(tables)
    lags = con.execute(
        "SELECT kind, (epoch_us(published_at) - CAST(epoch(trade_date) AS BIGINT) * 1000000) / 3.6e9 AS lag "
        "FROM (SELECT DISTINCT ON (feed_seq) * FROM bar_feed)"
    ).df()
    for r in quality_jobs.publication_lag_quantiles(spark, tables).collect():
        vals = lags[lags["kind"] == r["kind"]]["lag"].to_numpy()
        assert r["n_messages"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, r[name]), (r["kind"], name)


def test_name_collisions_normalise_compatibility_forms(spark):
    # Made-up fund names: full-width letters and ideographic spaces must fold to one key.
    funds = spark.createDataFrame(
        [("1", "ＡＢＣ基金　"), ("2", " ABC基金"), ("3", "其他"), ("4", None)], "symbol string, fund_name string"
    )
    rows = quality.name_collisions(funds).collect()
    assert [(r["fund_name"], r["n_funds"], r["symbols"]) for r in rows] == [("ABC基金", 2, ["1", "2"])]


def test_regression_without_a_fitted_date_keeps_its_terms(spark):
    columns = ", ".join(f"z_{f} double" for f in MERGED_FACTORS)
    none = spark.createDataFrame([], f"symbol string, trade_date date, fwd_return double, {columns}")
    rows = research.cross_sectional_regression(none).collect()
    assert {(r.term, r.coef, r.t_stat, r.n_dates) for r in rows} == {(t, None, None, 0) for t in ["intercept", *MERGED_FACTORS]}
