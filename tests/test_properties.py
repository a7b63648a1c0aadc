"""Property-based checks of the cross-sectional statistics against pandas on generated data."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factorlab.operators import evaluation

# Small integer values force many ties; None stands for a missing factor value or return.
VALUES = st.one_of(st.none(), st.integers(-3, 3))
DATES = st.lists(st.lists(st.tuples(VALUES, VALUES), min_size=0, max_size=12), min_size=1, max_size=4)


def expected(rows, method):
    """IC per date from pandas over the complete pairs, with the same minimum of 5 pairs."""
    out = {}
    for d, pairs in rows.items():
        df = pd.DataFrame([p for p in pairs if p[0] is not None and p[1] is not None], columns=["f", "r"], dtype=float)
        if len(df) < 5:
            continue
        if method == "spearman":
            df = df.rank(method="average")
        if df["f"].std() == 0 or df["r"].std() == 0:
            out[d] = (None, len(df))
        else:
            out[d] = (df["f"].corr(df["r"]), len(df))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(DATES)
def test_daily_ic_and_rank_ic_match_pandas(spark, dates):
    rows = {dt.date(2024, 1, 1) + dt.timedelta(days=i): pairs for i, pairs in enumerate(dates)}
    data = [
        (f"F{j:03d}", d, None if f is None else float(f), None if r is None else float(r) / 100)
        for d, pairs in rows.items()
        for j, (f, r) in enumerate(pairs)
    ]
    panel = spark.createDataFrame(data, "symbol string, trade_date date, f double, fwd_return double")
    for method, job in (("pearson", evaluation.daily_ic), ("spearman", evaluation.daily_rank_ic)):
        got = {r["trade_date"]: (r["ic"], r["n_symbols"]) for r in job(panel, ["f"]).collect()}
        want = expected({d: [(f, None if r is None else r / 100) for f, r in p] for d, p in rows.items()}, method)
        assert set(got) == set(want), method
        for d, (ic, n) in want.items():
            assert got[d][1] == n
            if ic is None:
                assert got[d][0] is None
            else:
                assert math.isclose(got[d][0], ic, rel_tol=1e-9, abs_tol=1e-12), (method, d, got[d][0], ic)
