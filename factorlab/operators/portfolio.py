"""Long-short quantile portfolios built from factor cross-sections, and their statistics.

Legs are picked per (factor, date) by a row number over the date's funds, so the panel is
shuffled once by date and the ranking windows and the spread aggregation reuse it. Statistics
over a factor's return series (wealth curve, drawdown) run in one partition per factor; a series
holds one row per date, so its size is bounded by the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab import MERGED_FACTORS
from factorlab.operators.evaluation import unpivot_by_date

PERIODS_PER_YEAR = 252


def _ranked(panel: DataFrame, factors: Sequence[str], direction: int, entity: str = "symbol") -> DataFrame:
    """Non-NULL factor values with their position ``_i`` (1-based) and count ``_n`` per (factor, date)."""
    long = unpivot_by_date(panel, factors, [entity, "trade_date", "fwd_return"])
    valued = long.where(F.col("value").isNotNull())
    w = Window.partitionBy("factor", "trade_date")
    order = (F.col("value") * F.lit(float(direction))).asc()
    return valued.withColumns(
        {"_i": F.row_number().over(w.orderBy(order, F.col(entity))), "_n": F.count(F.lit(1)).over(w)}
    )


def assign_legs(
    panel: DataFrame,
    factors: Sequence[str] = MERGED_FACTORS,
    quantiles: int = 5,
    direction: int = 1,
    entity: str = "symbol",
) -> DataFrame:
    """Per (factor, date): short the lowest ``floor(n/quantiles)`` entities, long as many from the top.

    Entities (funds by default, or any column such as ``industry``) are ordered by (value,
    entity); ``direction=-1`` longs the low values instead. Dates with fewer than ``quantiles``
    valued entities get no legs. ``fwd_return`` is carried and may be NULL: legs are picked
    before missing returns are dropped.
    """
    r = _ranked(panel, factors, direction, entity)
    q = F.floor(F.col("_n") / F.lit(quantiles))
    leg = F.when(F.col("_i") <= q, F.lit(-1)).when(F.col("_i") > F.col("_n") - q, F.lit(1))
    return r.withColumn("leg", leg).where(F.col("leg").isNotNull()).select(
        "factor", "trade_date", entity, F.col("leg").cast("int"), "fwd_return"
    )


def long_short_returns(legs: DataFrame) -> DataFrame:
    """Mean forward return of the long leg minus that of the short leg, per (factor, date)."""
    ret = F.col("fwd_return")
    return legs.groupBy("factor", "trade_date").agg(
        (F.avg(F.when(F.col("leg") == 1, ret)) - F.avg(F.when(F.col("leg") == -1, ret))).alias("ls_return")
    )


def sharpe_expr(r: str = "ls_return", periods_per_year: float = PERIODS_PER_YEAR, risk_free: float = 0.0):
    """``mean(r - rf) / stddev_samp(r) * sqrt(periods)``; NULL below two values or at zero spread."""
    excess = F.col(r) - F.lit(risk_free)
    return F.try_divide(F.avg(excess), F.stddev_samp(r)) * F.lit(math.sqrt(periods_per_year))


def sharpe_ratio(returns: DataFrame, periods_per_year: float = PERIODS_PER_YEAR, risk_free: float = 0.0, by: Sequence[str] = ("factor",)) -> DataFrame:
    """Annualised Sharpe ratio of each factor's non-NULL returns; ``n_dates`` counts them."""
    return returns.groupBy(*by).agg(
        sharpe_expr("ls_return", periods_per_year, risk_free).alias("sharpe"),
        F.count("ls_return").alias("n_dates"),
    )


def yearly_sharpe(returns: DataFrame, periods_per_year: float = PERIODS_PER_YEAR) -> DataFrame:
    """Sharpe ratio per factor and calendar year."""
    valid = returns.where(F.col("ls_return").isNotNull()).withColumn("year", F.year("trade_date"))
    return sharpe_ratio(valid, periods_per_year, by=("factor", "year")).select("factor", "year", "sharpe", "n_dates")


def quantile_returns(panel: DataFrame, factors: Sequence[str] = MERGED_FACTORS, quantiles: int = 5) -> DataFrame:
    """Mean forward return of each factor quantile, dates weighing equally.

    Position ``i`` of ``n`` valued funds (n >= quantiles) goes to bucket
    ``floor((i-1) * quantiles / n) + 1``.
    """
    r = _ranked(panel, factors, 1).where(F.col("_n") >= quantiles)
    bucket = (F.floor((F.col("_i") - 1) * F.lit(quantiles) / F.col("_n")) + 1).cast("int")
    daily = r.withColumn("bucket", bucket).groupBy("factor", "trade_date", "bucket").agg(
        F.avg("fwd_return").alias("_m")
    )
    return daily.where(F.col("_m").isNotNull()).groupBy("factor", "bucket").agg(
        F.avg("_m").alias("mean_return"), F.count("_m").alias("n_dates")
    )


def rebalances(legs: DataFrame) -> DataFrame:
    """Per (factor, date): ``ls_return`` and ``turnover``, which is NULL on a factor's first date.

    The legs are read once. No pairs of members are formed: a window over (factor, symbol) gives
    each member its own previous membership. Members are counted by the date of that membership,
    and the latest such date counts as kept when it is the factor's previous rebalance date.
    """
    w = Window.partitionBy("factor", "symbol").orderBy("trade_date")
    members = legs.withColumns({"_since": F.lag("trade_date").over(w), "_was": F.lag("leg").over(w)})
    ret = {side: F.when(F.col("leg") == side, F.col("fwd_return")) for side in (1, -1)}
    counted = members.groupBy("factor", "trade_date", "_since").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_was") == F.col("leg"), 1)).alias("_same"),
        F.sum(ret[1]).alias("_long"), F.count(ret[1]).alias("_n_long"), F.sum(ret[-1]).alias("_short"), F.count(ret[-1]).alias("_n_short"),
    )
    days = counted.groupBy("factor", "trade_date").agg(
        (F.try_divide(F.sum("_long"), F.sum("_n_long")) - F.try_divide(F.sum("_short"), F.sum("_n_short"))).alias("ls_return"),
        F.sum("_n").alias("_n"), F.max(F.struct("_since", "_same")).alias("_last"),
    )
    before = F.lag("trade_date").over(Window.partitionBy("factor").orderBy("trade_date"))
    kept = F.when(F.col("_last._since") == F.col("_before"), F.col("_last._same")).otherwise(0)
    turnover = F.when(F.col("_before").isNotNull(), (F.col("_n") - kept) / F.col("_n"))
    return days.withColumn("_before", before).select("factor", "trade_date", "ls_return", turnover.alias("turnover"))


def leg_turnover(legs: DataFrame) -> DataFrame:
    """Share of each factor's leg members that changed since its previous rebalance date.

    ``(|L_t - L_p| + |S_t - S_p|) / (|L_t| + |S_t|)``.
    """
    return rebalances(legs).where(F.col("turnover").isNotNull()).select("factor", "trade_date", "turnover")


def cost_adjusted_sharpe(legs: DataFrame, cost: float = 0.001, periods_per_year: float = PERIODS_PER_YEAR) -> DataFrame:
    """Sharpe ratio of each factor before and after paying ``cost`` per unit of leg turnover.

    On a factor's first date the whole portfolio is bought, a turnover of 1. A date without a
    return is left out with its cost, but the next date's turnover is still measured against it.
    """
    net = rebalances(legs).withColumn("net_return", F.col("ls_return") - F.lit(cost) * F.coalesce("turnover", F.lit(1.0)))
    return net.groupBy("factor").agg(
        sharpe_expr("ls_return", periods_per_year).alias("gross_sharpe"),
        sharpe_expr("net_return", periods_per_year).alias("net_sharpe"),
        F.count("ls_return").alias("n_dates"),
    )


def cumulative_long_short(returns: DataFrame) -> DataFrame:
    """Compounded wealth and drawdown (against the running peak, starting value 1) per factor."""
    valid = returns.where(F.col("ls_return").isNotNull())
    w = Window.partitionBy("factor").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wealth = F.product(F.lit(1.0) + F.col("ls_return")).over(w)
    staged = valid.withColumn("wealth", wealth)
    peak = F.greatest(F.max("wealth").over(w), F.lit(1.0))
    return staged.select("factor", "trade_date", "wealth", (F.col("wealth") / peak - 1.0).alias("drawdown"))


def strategy_performance_summary(returns: DataFrame, periods_per_year: float = PERIODS_PER_YEAR) -> DataFrame:
    """Total and annual return, annual volatility, Sharpe ratio and maximum drawdown per factor."""
    curve = cumulative_long_short(returns)
    valid = returns.where(F.col("ls_return").isNotNull())
    stats = valid.groupBy("factor").agg(
        F.count("ls_return").alias("n_dates"),
        (F.product(F.lit(1.0) + F.col("ls_return")) - 1.0).alias("total_return"),
        (F.stddev_samp("ls_return") * F.lit(math.sqrt(periods_per_year))).alias("annual_vol"),
        sharpe_expr("ls_return", periods_per_year).alias("sharpe"),
    )
    dd = curve.groupBy("factor").agg(F.min("drawdown").alias("max_drawdown"))
    annual = F.pow(F.lit(1.0) + F.col("total_return"), F.lit(float(periods_per_year)) / F.col("n_dates")) - 1.0
    return stats.join(dd, "factor").select(
        "factor", "n_dates", "total_return", annual.alias("annual_return"), "annual_vol", "sharpe", "max_drawdown"
    )
