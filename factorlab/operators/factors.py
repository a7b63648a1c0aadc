"""The seven price/volume factors and the factor panel.

Each factor function appends one nullable double column named after the factor and keeps every
input row. Inputs are clean daily bars (``symbol, trade_date, high, low, close, volume,
amount``), one row per (symbol, trade_date); ``turnover`` also needs ``shares_outstanding``.

``factor_panel`` computes all seven plus the forward return in one pass: every window shares the
per-fund partitioning, so the panel costs one shuffle of the bars and a few sorts within each
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab import FACTORS
from factorlab.functions.exprs import bull_bear_ratio, net_pressure
from factorlab.operators.timeseries import (
    ewma_many,
    forward_return_expr,
    momentum_expr,
    rolling_many,
    rolling_mean_expr,
    rolling_std_expr,
    rolling_sum_expr,
    series_window,
)


def mom_diff(bars: DataFrame, window: int = 20, lag: int = 1, span: float = 20) -> DataFrame:
    """Second-order momentum: EWMA (span ``span``) of the ``lag``-bar change in ``window``-bar momentum."""
    w = series_window()
    staged = bars.withColumn("_m", momentum_expr(window)).withColumn("_c", F.col("_m") - F.lag("_m", lag).over(w))
    return ewma_many(staged, [("_c", span, "mom_diff")]).drop("_m", "_c")


def mom_term(bars: DataFrame, long: int = 40, short: int = 10) -> DataFrame:
    """Momentum term spread: ``long``-bar momentum minus ``short``-bar momentum."""
    return bars.withColumn("mom_term", momentum_expr(long) - momentum_expr(short))


def avol(bars: DataFrame, window: int = 10) -> DataFrame:
    """Traded-amount volatility: sample deviation of ``amount`` over the last ``window`` bars."""
    return bars.withColumn("avol", rolling_std_expr("amount", window))


def vvol(bars: DataFrame, window: int = 10) -> DataFrame:
    """Volume volatility: sample deviation of ``volume`` over the last ``window`` bars."""
    return bars.withColumn("vvol", rolling_std_expr("volume", window))


def ls_amount(bars: DataFrame, window: int = 20, min_valid: int = 10) -> DataFrame:
    """Bull/bear total: sum of the daily bull-to-bear ratios over the last ``window`` bars.

    A day whose close is at its high has no ratio and is skipped; at least ``min_valid`` ratios
    must exist. It is a sum of ratios, not a ratio of sums, and does not read ``amount``.
    """
    staged = bars.withColumn("_ratio", bull_bear_ratio())
    return staged.withColumn("ls_amount", rolling_sum_expr("_ratio", window, min_valid)).drop("_ratio")


def ls_change(bars: DataFrame, long_span: float = 40, short_span: float = 10) -> DataFrame:
    """Bull/bear change: long EWMA minus short EWMA of daily net pressure.

    High when bulls have weakened recently. Defined from a fund's first bar, where it is 0.
    """
    staged = bars.withColumn("_p", net_pressure())
    out = ewma_many(staged, [("_p", long_span, "_long"), ("_p", short_span, "_short")])
    return out.withColumn("ls_change", F.col("_long") - F.col("_short")).drop("_p", "_long", "_short")


def daily_turnover_rate_expr() -> F.Column:
    """Units traded over shares outstanding; NULL when either is NULL or shares are 0."""
    return F.try_divide(F.col("volume"), F.col("shares_outstanding"))


def turnover(bars: DataFrame, window: int = 20, by=("symbol",)) -> DataFrame:
    """Turnover: mean daily turnover rate over the last ``window`` bars, all of them valued.

    Needs a ``shares_outstanding`` column (see ``reference.shares_as_of``).
    """
    if "shares_outstanding" not in bars.columns:
        raise ValueError("turnover needs a shares_outstanding column; attach it with shares_as_of")
    staged = bars.withColumn("_rate", daily_turnover_rate_expr())
    return staged.withColumn("turnover", rolling_mean_expr("_rate", window, by=by)).drop("_rate")


def factor_panel(
    bars: DataFrame,
    mom_window: int = 20,
    mom_lag: int = 1,
    mom_span: float = 20,
    term_long: int = 40,
    term_short: int = 10,
    vol_window: int = 10,
    ls_window: int = 20,
    ls_min_valid: int = 10,
    change_long_span: float = 40,
    change_short_span: float = 10,
    turnover_window: int = 20,
    horizon: int = 1,
    keep: tuple[str, ...] = (),
    by: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """All seven factors and ``fwd_return`` for every bar.

    Output columns: ``symbol, trade_date``, the seven factors, ``fwd_return`` and any ``keep``
    columns. Turnover averages the column ``turnover_rate`` if the bars have one, else volume over
    ``shares_outstanding``; with neither it is NULL and the other factors are unaffected. ``by`` names
    the columns that tell one series of bars from another. Independent windows are built in one
    projection so Spark evaluates them in one window operator per frame, over one sort.
    """
    w = series_window(by)
    has_rate = "turnover_rate" in bars.columns
    has_shares = has_rate or "shares_outstanding" in bars.columns
    first = {
        "_m": momentum_expr(mom_window, by=by),
        "mom_term": momentum_expr(term_long, by=by) - momentum_expr(term_short, by=by),
        "_ratio": bull_bear_ratio(),
        "_p": net_pressure(),
        "fwd_return": forward_return_expr(horizon, by=by),
    }
    if has_shares:
        first["_rate"] = F.col("turnover_rate") if has_rate else daily_turnover_rate_expr()
    staged = bars.withColumns(first).withColumn("_c", F.col("_m") - F.lag("_m", mom_lag).over(w))
    sums = [("_ratio", ls_window, ls_min_valid, "ls_amount")]
    if has_shares:
        sums.append(("_rate", turnover_window, turnover_window, "_rates"))
    staged = rolling_many(staged, [("amount", vol_window, "avol"), ("volume", vol_window, "vvol")], sums, by=by)
    staged = staged.withColumn("turnover", F.col("_rates") / turnover_window if has_shares else F.lit(None).cast("double"))
    staged = ewma_many(
        staged,
        [("_c", mom_span, "mom_diff"), ("_p", change_long_span, "_pl"), ("_p", change_short_span, "_ps")],
        by=by,
    )
    staged = staged.withColumn("ls_change", F.col("_pl") - F.col("_ps"))
    return staged.select("symbol", "trade_date", *FACTORS, "fwd_return", *keep)
