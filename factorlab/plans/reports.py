"""Evaluation jobs over the factor panel: ICs, correlations and merges, long-short portfolios.

Each job rebuilds the panel from the raw tables in the same plan, so Catalyst sees the whole
computation; the end-to-end reports that a team schedules also write their intermediate tables.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab import FACTORS, MERGED_FACTORS
from factorlab.operators import combine, evaluation, market, portfolio
from factorlab.operators.factors import daily_turnover_rate_expr, factor_panel
from factorlab.operators.reference import attach_industry
from factorlab.plans.common import bars_with_shares, panel_from
from factorlab.plans.factor_jobs import build_factor_panel
from factorlab.session import fresh_dir
from factorlab.sources.tables import read_fund_actions, read_industry_map

VOL_GROUP = {"vol": ["avol", "vvol"]}
MERGED_ORDER = ["symbol", "trade_date", *MERGED_FACTORS, "fwd_return"]


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_from(spark, tables_dir)


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine.merge_factors(_panel(spark, tables_dir), VOL_GROUP, keep_order=MERGED_ORDER)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- information coefficients --------------------------------------------------------------


def daily_ic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per factor and date, Pearson IC against the next-bar return (at least 5 funds)."""
    return evaluation.daily_ic(_panel(spark, tables_dir))


def daily_rank_ic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per factor and date, Spearman rank IC against the next-bar return (at least 5 funds)."""
    return evaluation.daily_rank_ic(_panel(spark, tables_dir))


def mean_ic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each factor's mean daily Pearson IC, dates weighing equally."""
    return evaluation.mean_ic(evaluation.daily_ic(_panel(spark, tables_dir)))


def mean_rank_ic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each factor's mean daily Spearman rank IC."""
    return evaluation.mean_ic(evaluation.daily_rank_ic(_panel(spark, tables_dir)))


def factor_ic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end mean IC study: writes the panel, the daily IC table and the seven-row summary."""
    out = fresh_dir(spark, "factor-ic-report")
    panel = build_factor_panel(spark, tables_dir, out)
    daily = _write(evaluation.daily_ic(panel), f"{out}/daily_ic")
    summary = evaluation.complete_factor_rows(evaluation.mean_ic(daily), FACTORS)
    return _write(summary, f"{out}/mean_ic")


def ic_information_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread, information ratio, t-statistic and hit rate of each factor's daily IC."""
    return evaluation.ic_information_ratio(evaluation.daily_ic(_panel(spark, tables_dir)))


IC_DECAY_HORIZONS = (1, 2, 5, 10, 20)


def ic_decay_job(spark: SparkSession, tables_dir: str, horizons=IC_DECAY_HORIZONS) -> DataFrame:
    """Mean Pearson IC of each factor at several forward horizons."""
    from factorlab.operators.timeseries import forward_return_expr

    panel = panel_from(spark, tables_dir, keep=("close",))
    panel = panel.withColumns({f"fwd_{h}": forward_return_expr(h) for h in horizons})
    return evaluation.ic_decay(panel, horizons).select(
        "factor", F.col("horizon").cast("int"), "mean_ic", "n_dates"
    )


def rolling_ic_job(spark: SparkSession, tables_dir: str, window: int = 252) -> DataFrame:
    """Trailing one-year mean of each factor's daily IC."""
    return evaluation.rolling_ic(evaluation.daily_ic(_panel(spark, tables_dir)), window)


# --- correlation and merging ---------------------------------------------------------------


def factor_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled Pearson correlation of every pair of the seven factors, 49 rows."""
    return combine.factor_correlation(_panel(spark, tables_dir))


def factor_correlation_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over dates of the cross-sectional correlation of every pair, 49 rows."""
    return combine.factor_correlation_by_date(_panel(spark, tables_dir))


def correlated_pairs_job(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Factor pairs whose pooled correlation is at or above ``threshold``."""
    return combine.correlated_pairs(combine.factor_correlation(_panel(spark, tables_dir)), threshold)


def cross_sectional_zscore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every factor of every bar as a per-date z-score, in long form."""
    return combine.cross_sectional_zscore(_panel(spark, tables_dir))


def merge_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with AVol and VVol replaced by their standardised mean, Vol."""
    return _merged(spark, tables_dir)


def merged_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled correlation matrix of the six factors after the merge, 36 rows."""
    return combine.factor_correlation(_merged(spark, tables_dir), MERGED_FACTORS)


def merged_name(a: str, b: str) -> str:
    """Name of a merged pair: the volatility pair becomes ``vol``, any other ``a_b``."""
    return "vol" if {a, b} == {"avol", "vvol"} else f"{a}_{b}"


def factor_correlation_merge_report(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Correlate the seven factors, merge every pair at or above ``threshold``, correlate again.

    Writes the raw matrix, the merged panel and the merged matrix; returns both matrices with a
    ``stage`` column. The selected pairs (at most 21 rows) are collected to name the merges.
    Pairs that share a factor are ambiguous and stop the job.
    """
    out = fresh_dir(spark, "correlation-merge-report")
    panel = build_factor_panel(spark, tables_dir, out)
    raw = _write(combine.factor_correlation(panel), f"{out}/correlation_raw")
    pairs = [(r["factor_a"], r["factor_b"]) for r in combine.correlated_pairs(raw, threshold).collect()]
    used = [f for p in pairs for f in p]
    if len(used) != len(set(used)):
        raise ValueError(f"correlated pairs share a factor, merge is ambiguous: {pairs}")
    groups = {merged_name(a, b): [a, b] for a, b in pairs}
    merged = combine.merge_factors(panel, groups)
    merged = _write(merged, f"{out}/merged_panel")
    factors = [c for c in merged.columns if c not in ("symbol", "trade_date", "fwd_return")]
    again = _write(combine.factor_correlation(merged, factors), f"{out}/correlation_merged")
    return raw.select(F.lit("raw").alias("stage"), "*").unionByName(again.select(F.lit("merged").alias("stage"), "*"))


def iterative_factor_merge_job(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Merge the most correlated pair above ``threshold`` until none is left; one row per merge."""
    from factorlab.operators.research import iterative_merge

    return iterative_merge(_panel(spark, tables_dir), FACTORS, threshold)


# --- long-short portfolios -----------------------------------------------------------------


def assign_legs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile legs per factor and date over the merged panel."""
    return portfolio.assign_legs(_merged(spark, tables_dir))


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.long_short_returns(portfolio.assign_legs(_merged(spark, tables_dir)))


def long_short_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily long-minus-short return of each factor's quintile portfolio."""
    return _returns(spark, tables_dir)


def sharpe_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of each factor's daily long-short returns."""
    return portfolio.sharpe_ratio(_returns(spark, tables_dir))


def long_short_sharpe_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end long-short study: writes legs, daily returns and the six-row Sharpe summary."""
    out = fresh_dir(spark, "long-short-report")
    panel = build_factor_panel(spark, tables_dir, out)
    merged = combine.merge_factors(panel, VOL_GROUP, keep_order=MERGED_ORDER)
    legs = _write(portfolio.assign_legs(merged), f"{out}/legs")
    rets = _write(portfolio.long_short_returns(legs), f"{out}/long_short_returns")
    summary = portfolio.sharpe_ratio(rets)
    names = spark.createDataFrame([(f,) for f in MERGED_FACTORS], "factor string")
    full = names.join(summary, "factor", "left").select(
        "factor", "sharpe", F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates")
    )
    return _write(full, f"{out}/sharpe")


def industry_panel(index: DataFrame) -> DataFrame:
    """Factors and forward return of industry index bars, each industry taken as one fund.

    An index price is a mean, so prices that ought to be equal may differ by rounding. Those within
    1e-9 of the close are set to it, as a tiny bear power would make a huge bull/bear ratio.
    """
    near = {c: F.when(F.abs(F.col(c) - F.col("close")) < 1e-9 * F.col("close"), F.col("close")).otherwise(F.col(c)) for c in ("high", "low")}
    return factor_panel(index.withColumnRenamed("industry", "symbol").withColumns(near))


def industry_index_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study on industry indices: mean ICs, correlations before and after the merge, Sharpe ratios.

    Writes the industries' factor panel and the four result tables, and returns these in long form:
    ``ic`` and ``sharpe`` name their factor twice. Every row exists, with NULL where nothing is defined.
    """
    out = out_dir or fresh_dir(spark, "industry-index-study")
    bars = bars_with_shares(spark, tables_dir).withColumn("turnover_rate", daily_turnover_rate_expr())
    bars = market.adjust_bars(bars, read_fund_actions(spark, tables_dir), keep=("turnover_rate",))
    index = market.industry_index(attach_industry(bars, read_industry_map(spark, tables_dir)), means=("turnover_rate",))
    panel = _write(industry_panel(index), f"{out}/factor_panel")
    merged = combine.merge_factors(panel, VOL_GROUP, keep_order=MERGED_ORDER)
    returns = portfolio.long_short_returns(portfolio.assign_legs(merged))
    one, two = ("factor AS factor_a", "factor AS factor_b"), ("factor_a", "factor_b")
    tables = {
        "ic": (evaluation.mean_ic(evaluation.daily_ic(panel)).selectExpr(*one, "mean_ic AS value"), [(f, f) for f in FACTORS]),
        "corr": (combine.factor_correlation(panel).selectExpr(*two, "corr AS value"), list(product(FACTORS, FACTORS))),
        "merged_corr": (combine.factor_correlation(merged, MERGED_FACTORS).selectExpr(*two, "corr AS value"), list(product(MERGED_FACTORS, MERGED_FACTORS))),
        "sharpe": (portfolio.sharpe_ratio(returns).selectExpr(*one, "sharpe AS value"), [(f, f) for f in MERGED_FACTORS]),
    }
    results = []
    for name, (found, pairs) in tables.items():
        rows = spark.createDataFrame(pairs, "factor_a string, factor_b string").join(found, ["factor_a", "factor_b"], "left")
        results.append(_write(rows, f"{out}/{name}").select(F.lit(name).alias("result"), "factor_a", "factor_b", "value"))
    return reduce(DataFrame.unionByName, results)


def quantile_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean next-bar return of each factor quintile."""
    return portfolio.quantile_returns(_merged(spark, tables_dir))


def leg_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each factor's portfolio that changes from one rebalance to the next."""
    return portfolio.leg_turnover(portfolio.assign_legs(_merged(spark, tables_dir)))


def cost_adjusted_sharpe_job(spark: SparkSession, tables_dir: str, cost: float = 0.001) -> DataFrame:
    """Long-short Sharpe ratio of each factor before and after trading costs."""
    return portfolio.cost_adjusted_sharpe(portfolio.assign_legs(_merged(spark, tables_dir)), cost)


def cumulative_long_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded wealth curve and drawdown of each factor's long-short portfolio."""
    return portfolio.cumulative_long_short(_returns(spark, tables_dir))


def strategy_performance_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One performance line per factor portfolio."""
    return portfolio.strategy_performance_summary(_returns(spark, tables_dir))


def yearly_sharpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharpe ratio of each factor's long-short returns per calendar year."""
    return portfolio.yearly_sharpe(_returns(spark, tables_dir))
