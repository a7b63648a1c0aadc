"""The study on industry indices against pandas, from index bars on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from factorlab import FACTORS, MERGED_FACTORS
from factorlab.plans.market_jobs import build_industry_index
from factorlab.plans.reports import industry_index_study, industry_panel


@pytest.fixture(scope="module")
def index(spark):
    bars = build_industry_index(spark, data_dir("sf0.01")).toPandas()
    return bars.sort_values(["industry", "trade_date"], ignore_index=True)


def by_industry(index, change):
    return index.groupby("industry", group_keys=False).apply(change, include_groups=False).sort_index()


def test_study_matches_pandas(spark, index):
    found = {(r.result, r.factor_a, r.factor_b): r.value for r in industry_index_study(spark, data_dir("sf0.01")).collect()}
    assert len(found) == 2 * 7 - 1 + 49 + 36
    assert all(found[r, a, b] == pytest.approx(found[r, b, a]) for r, a, b in found)
    assert all(found["corr", a, b] == pytest.approx(found["merged_corr", a, b]) for a in FACTORS for b in FACTORS if {a, b} <= set(MERGED_FACTORS))

    index["mom_term"] = by_industry(index, lambda g: g.close.pct_change(40, fill_method=None) - g.close.pct_change(10, fill_method=None))
    index["avol"] = by_industry(index, lambda g: g.amount.rolling(10).std())
    index["ratio"] = ((index.close - index.low) / (index.high - index.close).where(index.high - index.close > 1e-9 * index.close)).where(lambda x: np.isfinite(x))
    index.loc[(index.close - index.low).abs() < 1e-9 * index.close, "ratio"] *= 0
    index["ls_amount"] = by_industry(index, lambda g: g.ratio.rolling(20, min_periods=10).sum().where(np.arange(len(g)) >= 19))
    index["next"] = by_industry(index, lambda g: g.close.shift(-1) / g.close - 1)
    for a, b in (("mom_term", "avol"), ("avol", "ls_amount"), ("mom_term", "ls_amount")):
        assert found["corr", a, b] == pytest.approx(index[a].corr(index[b]), rel=1e-6), (a, b)
    for name in ("mom_term", "avol", "ls_amount"):
        valid = index.dropna(subset=[name, "next"])
        daily = [g[name].corr(g["next"]) for _, g in valid.groupby("trade_date") if len(g) >= 5 and g[name].nunique() > 1 and g["next"].nunique() > 1]
        assert found["ic", name, name] == pytest.approx(np.mean(daily), rel=1e-6), name


def test_rounding_makes_no_bear_power(spark):
    days = pd.date_range("2020-01-01", periods=25).date
    # Made up: every close is at the high, but for rounding.
    rows = [("a", d, 10.0, 10.0 + 1e-12, 9.0, 10.0, 1.0, 1.0, 0.1) for d in days]
    panel = industry_panel(spark.createDataFrame(rows, "industry string, trade_date date, open double, high double, low double, close double, volume double, amount double, turnover_rate double"))
    last = panel.orderBy("trade_date").collect()[-1]
    assert last.ls_amount is None and last.turnover == pytest.approx(0.1)
