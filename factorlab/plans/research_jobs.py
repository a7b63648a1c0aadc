"""Research jobs: sweeps, industry and universe views, regressions, learned weights, bootstrap
intervals and factor stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab import FACTORS, MERGED_FACTORS
from factorlab.operators import combine, evaluation, inference, portfolio, reference, research
from factorlab.operators.timeseries import forward_return_expr, series_window
from factorlab.plans.common import FACTOR_INPUTS, clean_bars_from, panel_from
from factorlab.plans.storage import append_rows, guard_unique, read_keyed, write_keyed
from factorlab.session import fresh_dir
from factorlab.sources.tables import (
    read_industry_map,
    read_trade_calendar,
    read_universe_members,
)

VOL_GROUP = {"vol": ["avol", "vvol"]}
MERGED_ORDER = ["symbol", "trade_date", *MERGED_FACTORS, "fwd_return"]


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine.merge_factors(panel_from(spark, tables_dir), VOL_GROUP, keep_order=MERGED_ORDER)


def momentum_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean IC of momentum, AVol and VVol over a grid of window lengths."""
    out = research.window_sweep(clean_bars_from(spark, tables_dir, columns=FACTOR_INPUTS))
    return out.select("family", F.col("window").cast("int"), "mean_ic", "n_dates")


def _panel_with_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference.attach_industry(panel_from(spark, tables_dir), read_industry_map(spark, tables_dir))


def industry_neutral_ic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily IC of each factor after removing (date, industry) means."""
    return research.industry_neutral_ic(_panel_with_industry(spark, tables_dir))


def industry_factor_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry-level factor panel: mean factor values per industry and date."""
    return research.industry_factor_means(_panel_with_industry(spark, tables_dir))


def universe_ic_report(spark: SparkSession, tables_dir: str, list_name: str = "sector_core") -> DataFrame:
    """The mean-IC study restricted to a research universe.

    Factors use each fund's full history; only bars inside the universe on their date enter the
    daily IC, so windows never restart at membership changes.
    """
    panel = reference.restrict_to_universe(panel_from(spark, tables_dir), read_universe_members(spark, tables_dir), list_name)
    return evaluation.complete_factor_rows(evaluation.mean_ic(evaluation.daily_ic(panel)), FACTORS)


def _sharpe_rows(spark: SparkSession, returns: DataFrame) -> DataFrame:
    """One Sharpe row per merged factor; ``n_dates`` is 0 for a factor that never has legs."""
    summary = portfolio.sharpe_ratio(returns)
    names = spark.createDataFrame([(f,) for f in MERGED_FACTORS], "factor string")
    return names.join(summary, "factor", "left").select(
        "factor", "sharpe", F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates")
    )


def _merged_with_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference.attach_industry(_merged(spark, tables_dir), read_industry_map(spark, tables_dir))


def industry_long_short_sharpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharpe ratio of quintile long-short portfolios formed across industries, per merged factor.

    Industries play the part of the study's sector funds: each industry's factor values and
    next-bar return are the means over its funds that day (industry as attach_industry gives it,
    bars without one left out).
    """
    return _sharpe_rows(spark, research.industry_long_short(_merged_with_industry(spark, tables_dir)))


def industry_neutral_long_short_sharpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharpe ratio of quintile long-short portfolios picked on industry-demeaned factor values.

    Against the plain long-short report this separates stock selection within industries from
    industry bets. Bars without an industry are left out.
    """
    return _sharpe_rows(spark, research.industry_neutral_long_short(_merged_with_industry(spark, tables_dir)))


def factor_decay_by_industry(spark: SparkSession, tables_dir: str, horizons=(1, 2, 5, 10, 20)) -> DataFrame:
    """Mean IC of each factor among each industry's funds, at several forward horizons.

    Shows in which industries a signal works and how fast it fades. Factors and returns use each
    fund's full history; the industry is that of the factor's date, and bars without one are left out.
    """
    panel = panel_from(spark, tables_dir, keep=("close",))
    panel = panel.withColumns({f"fwd_{h}": forward_return_expr(h) for h in horizons})
    labelled = reference.attach_industry(panel, read_industry_map(spark, tables_dir)).where(F.col("industry").isNotNull())
    return evaluation.ic_decay(labelled, horizons, by=["industry"]).select(
        "factor", "industry", F.col("horizon").cast("int"), "mean_ic", "n_dates"
    )


def cross_sectional_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date OLS of the next-bar return on the six z-scored factors, averaged with t-statistics."""
    return research.cross_sectional_regression(research.standardized_features(_merged(spark, tables_dir)))


def learned_factor_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge combination weights learned on earlier dates, with the score's IC on later dates."""
    return research.learned_factor_weights(research.standardized_features(_merged(spark, tables_dir)))


def sharpe_confidence_interval(spark: SparkSession, tables_dir: str, replicates: int = 1000) -> DataFrame:
    """Bootstrap 95% interval of each merged factor's long-short Sharpe ratio."""
    returns = portfolio.long_short_returns(portfolio.assign_legs(_merged(spark, tables_dir)))
    return research.sharpe_bootstrap(returns, replicates)


def factor_rank_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank stability of each factor from one open day to the next."""
    return research.factor_rank_autocorrelation(panel_from(spark, tables_dir), read_trade_calendar(spark, tables_dir))


def ic_significance(spark: SparkSession, tables_dir: str, horizons: tuple[int, ...] = (1, 5, 10, 20)) -> DataFrame:
    """Each factor's mean IC over horizons in open days, with t-statistics for overlapping returns."""
    bars = inference.open_day_returns(clean_bars_from(spark, tables_dir), read_trade_calendar(spark, tables_dir), horizons)
    panel = panel_from(spark, tables_dir, bars, keep=tuple(f"ret_{h}" for h in horizons))
    found = inference.mean_ic_significance(inference.horizon_ic(panel, FACTORS, horizons))
    every = spark.createDataFrame([(f, h) for f in FACTORS for h in horizons], "factor string, horizon int")
    return every.join(found, ["factor", "horizon"], "left").withColumn("n_dates", F.coalesce("n_dates", F.lit(0).cast("long"))).select("factor", "horizon", "mean_ic", "n_dates", "t_stat")


def orthogonal_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the factor panel with factors made uncorrelated on every date, and return it."""
    path = f"{fresh_dir(spark, 'orthogonal')}/factor_panel"
    # The keys are checked while the panel still lies by fund, which saves a shuffle of the result.
    panel = guard_unique(panel_from(spark, tables_dir), ["symbol", "trade_date"])
    append_rows(inference.orthogonal_factors(panel, FACTORS), path)
    return read_keyed(spark, path, ["symbol", "trade_date", *FACTORS, "fwd_return"])


def walk_forward_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each date's weights, fitted on returns known by then, and the scores that they give."""
    out = fresh_dir(spark, "walk-forward")
    bars = clean_bars_from(spark, tables_dir).withColumn("known_on", F.lead("trade_date").over(series_window()))
    panel = panel_from(spark, tables_dir, bars, keep=("known_on",))
    merged = combine.merge_factors(panel, VOL_GROUP, keep_order=[*MERGED_ORDER, "known_on"])
    features = merged.withColumns(combine.zscore_exprs(MERGED_FACTORS))
    zs = [f"z_{f}" for f in MERGED_FACTORS]
    features = features.select("symbol", "trade_date", "known_on", "fwd_return", *zs).dropna(subset=zs)
    features.write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    inference.walk_forward_weights(features, zs).write.parquet(f"{out}/weights")
    scores = inference.walk_forward_scores(features, spark.read.parquet(f"{out}/weights"), zs)
    write_keyed(scores, f"{out}/scores", ["symbol", "trade_date"])
    return read_keyed(spark, f"{out}/scores", ["symbol", "trade_date", "score", "n_train"])
