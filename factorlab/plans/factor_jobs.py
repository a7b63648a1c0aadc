"""Jobs that return one factor or building block per clean bar, and the factor panel job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab import FACTORS
from factorlab.functions.exprs import bear_power, bull_bear_ratio, bull_power, net_pressure
from factorlab.operators import factors as fx
from factorlab.operators import timeseries as ts
from factorlab.plans.common import bars_with_shares, clean_bars_from, panel_from
from factorlab.plans.storage import read_keyed, write_keyed
from factorlab.session import fresh_dir

KEY = ["symbol", "trade_date"]


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_bars_from(spark, tables_dir)


def bull_bear_power_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bull power (close - low) and bear power (high - close) of every clean bar."""
    return _bars(spark, tables_dir).select(*KEY, bull_power().alias("bull"), bear_power().alias("bear"))


def bull_bear_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bull-to-bear ratio; NULL when the close is at the high."""
    return _bars(spark, tables_dir).select(*KEY, bull_bear_ratio().alias("ratio"))


def net_pressure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed, volume-weighted bull/bear balance of each day: the daily input of LSChange."""
    return _bars(spark, tables_dir).select(*KEY, net_pressure().alias("net_pressure"))


def momentum_job(spark: SparkSession, tables_dir: str, window: int = 20) -> DataFrame:
    """Cumulative simple return over the trailing ``window`` bars."""
    return _bars(spark, tables_dir).select(*KEY, ts.momentum_expr(window).alias("momentum"))


def momentum_change_job(spark: SparkSession, tables_dir: str, window: int = 20, lag: int = 1) -> DataFrame:
    """Raw second-order momentum: the ``lag``-bar change in ``window``-bar momentum."""
    m = _bars(spark, tables_dir).withColumn("_m", ts.momentum_expr(window))
    return ts.difference(m, "_m", lag, out="change").select(*KEY, "change")


def ewma_close_job(spark: SparkSession, tables_dir: str, span: float = 20) -> DataFrame:
    """Exponentially weighted average of each fund's close, normalised weights."""
    return ts.ewma(_bars(spark, tables_dir), "close", span, out="ewma").select(*KEY, "ewma")


def rolling_std_amount_job(spark: SparkSession, tables_dir: str, window: int = 10) -> DataFrame:
    """Trailing sample deviation of traded amount over a full window of bars."""
    return _bars(spark, tables_dir).select(*KEY, ts.rolling_std_expr("amount", window).alias("std"))


def rolling_sum_ratio_job(spark: SparkSession, tables_dir: str, window: int = 20, min_valid: int | None = None) -> DataFrame:
    """Trailing sum of the bull/bear ratio with a minimum count of valid ratios (default: all)."""
    staged = _bars(spark, tables_dir).withColumn("_ratio", bull_bear_ratio())
    return staged.select(*KEY, ts.rolling_sum_expr("_ratio", window, min_valid).alias("total"))


def forward_return_job(spark: SparkSession, tables_dir: str, horizon: int = 1) -> DataFrame:
    """Return from this bar's close to the ``horizon``-th next close of the same fund."""
    return _bars(spark, tables_dir).select(*KEY, ts.forward_return_expr(horizon).alias("fwd_return"))


def shares_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares outstanding in force on each clean bar's date, restatements resolved."""
    return bars_with_shares(spark, tables_dir).select(*KEY, "shares_outstanding")


def daily_turnover_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units traded over shares outstanding in force that day."""
    return bars_with_shares(spark, tables_dir).select(*KEY, fx.daily_turnover_rate_expr().alias("rate"))


def mom_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-order momentum factor."""
    return fx.mom_diff(_bars(spark, tables_dir)).select(*KEY, "mom_diff")


def mom_term_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum term spread factor: 40-bar minus 10-bar momentum."""
    return fx.mom_term(_bars(spark, tables_dir)).select(*KEY, "mom_term")


def avol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded-amount volatility factor."""
    return fx.avol(_bars(spark, tables_dir)).select(*KEY, "avol")


def vvol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume volatility factor."""
    return fx.vvol(_bars(spark, tables_dir)).select(*KEY, "vvol")


def ls_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bull/bear total factor."""
    return fx.ls_amount(_bars(spark, tables_dir)).select(*KEY, "ls_amount")


def ls_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bull/bear change factor."""
    return fx.ls_change(_bars(spark, tables_dir)).select(*KEY, "ls_change")


def turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover factor: 20-bar mean of the daily turnover rate."""
    return fx.turnover(bars_with_shares(spark, tables_dir)).select(*KEY, "turnover")


PANEL_COLUMNS = [*KEY, *FACTORS, "fwd_return"]


def build_factor_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the feed, write the clean bars, compute the panel from them and write it.

    Writing the clean bars first cuts the lineage: a lost executor while the panel is computed
    re-reads written bars instead of re-cleaning the feed. Returns the written panel.
    """
    out_dir = out_dir or fresh_dir(spark, "factor-panel")
    bars_path, panel_path = f"{out_dir}/clean_bars", f"{out_dir}/factor_panel"
    write_keyed(clean_bars_from(spark, tables_dir), bars_path, KEY)
    bars = read_keyed(spark, bars_path, ["symbol", "trade_date", "open", "high", "low", "close", "volume", "amount"])
    write_keyed(panel_from(spark, tables_dir, bars=bars), panel_path, KEY)
    return read_keyed(spark, panel_path, PANEL_COLUMNS)


def panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor panel computed in one plan, without intermediate tables."""
    return panel_from(spark, tables_dir).select(*PANEL_COLUMNS)


def factor_column(panel: DataFrame, name: str) -> DataFrame:
    return panel.select(*KEY, F.col(name))
