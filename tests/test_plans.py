"""Physical plans: where the jobs shuffle, what reaches the Parquet scan, and that no Python runs.

Plans are inspected before execution, so these checks are cheap and hold at any data size.
"""

from __future__ import annotations

import re

import pytest

from compare import data_dir
from factorlab.operators import combine, evaluation, factor_state, inference, portfolio, reference, research
from factorlab.plans import common, quality_jobs
from factorlab.plans.storage import write_keyed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    """The key lists of the hash exchanges in a plan, as written there (ids removed)."""
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    return [re.sub(r"#\d+L?", "", k).replace(" ", "") for k in keys]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_factor_panel_is_all_jvm_and_shuffles_once_on_symbol(spark, tables):
    text = plan(common.panel_from(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)
    ex = exchanges(text)
    on_symbol = [k for k in ex if k.split(",")[0] == "symbol" and len(k.split(",")) == 2]
    assert len(on_symbol) == 1, ex
    assert not any(k.startswith("trade_date") for k in ex), ex


def test_calendar_lookup_is_broadcast(spark, tables):
    text = plan(common.clean_bars_from(spark, tables))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_ic_and_correlation_aggregate_partially_before_shuffling(spark, tables):
    panel = common.panel_from(spark, tables)
    ic = plan(evaluation.daily_ic(panel))
    assert re.search(r"Exchange hashpartitioning\(trade_date[^\n]*\n[^\n]*partial_", ic) or "partial_covar_samp" in ic
    corr = plan(combine.factor_correlation(panel))
    assert "partial_covar_samp" in corr
    assert any(k.startswith("factor_a,factor_b") for k in exchanges(corr)), exchanges(corr)


def test_broadcast_only_within_the_counted_bound(spark):
    from factorlab.functions.joins import bounded_broadcast, has_at_most

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(50).withColumnRenamed("id", "k")
        assert has_at_most(dim, 50) and not has_at_most(dim, 49)
        small = plan(facts.join(bounded_broadcast(dim, max_rows=50), "k"))
        large = plan(facts.join(bounded_broadcast(dim, max_rows=49), "k"))
        assert "BroadcastHashJoin" in small
        assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_ic_by_group_shuffles_bars_before_they_are_unpivoted(spark):
    panel = spark.createDataFrame([], "trade_date date, industry string, mom double, fwd_1 double, fwd_2 double")
    found = exchanges(plan(evaluation.ic_decay(panel, [1, 2], ["mom"], by=["industry"])))
    assert [k.split(",")[:2] for k in found if "trade_date" in k] == [["trade_date", "industry"]], found


def test_rank_ic_sorts_bars_only_before_they_are_unpivoted(spark):
    panel = spark.createDataFrame([], "symbol string, trade_date date, a double, b double, fwd_return double")
    text = plan(evaluation.daily_rank_ic(panel, ["a", "b"]))
    assert "Sort [" in text and "Sort [" not in text[: text.index("Generate")], text
    assert [k.split(",")[0] for k in exchanges(text)] == ["trade_date"], text


def test_orthogonal_factors_compute_the_panel_once(spark):
    panel = spark.createDataFrame([], "symbol string, trade_date date, a double, b double, fwd_return double")
    assert "Join" not in plan(inference.orthogonal_factors(panel, ["a", "b"]))


def test_stale_runs_move_only_what_they_read(spark, tables):
    text = plan(quality_jobs.stale_price_runs(spark, tables))
    moved = next(line for line in text.splitlines() if "partial_max(struct" in line)
    assert "close" in moved and "amount" not in moved and "high" not in moved


BARS = "symbol string, trade_date date, high double, low double, close double, volume double, amount double"
SHARES = "symbol string, effective_date date, shares_outstanding double, announced_at timestamp"


def test_long_windows_do_not_add_up_whole_frames(spark):
    assert "RowFrame, -59," not in plan(research.window_sweep(spark.createDataFrame([], BARS)))


def test_costs_read_the_legs_once(spark):
    legs = spark.createDataFrame([], "factor string, trade_date date, symbol string, leg int, fwd_return double")
    assert "Join" not in plan(portfolio.cost_adjusted_sharpe(legs))


def test_industry_labels_do_not_sort_the_bars(spark):
    labels = spark.createDataFrame([], "symbol string, industry string, valid_from date, valid_to date")
    text = plan(reference.attach_industry(spark.createDataFrame([], BARS), labels))
    assert "Window" not in text and "Sort " not in text


def test_new_day_reads_its_bars_once(spark):
    state = factor_state.factor_state(spark.createDataFrame([], BARS))
    day_bars = spark.createDataFrame([], BARS).where("close < 12345")
    continued = factor_state.continue_factors(state, day_bars, spark.createDataFrame([], SHARES))
    assert plan(continued).count("< 12345") == 1
