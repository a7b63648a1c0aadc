"""Information coefficients: how well each factor predicts the next return across funds.

A daily IC is a correlation across the funds of one date, so every operator here groups by
``trade_date``. Pearson ICs unpivot each bar to one row per factor and group by (factor, date):
tasks fold their rows into one small buffer per group before the shuffle, so it carries partial
aggregates rather than one row per (fund, factor). Rank ICs need an order within each (factor, date); the panel is shuffled once by
date, and ranking, unpivoting and the final aggregation reuse that partitioning. A date's
cross-section is bounded by the number of listed funds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab import FACTORS
from factorlab.functions.exprs import average_rank, safe_corr

MIN_SYMBOLS = 5


def daily_ic(panel: DataFrame, factors: Sequence[str] = FACTORS, ret: str = "fwd_return", min_symbols: int = MIN_SYMBOLS) -> DataFrame:
    """Per factor and date, Pearson IC over the funds with both a value and a return.

    Columns ``factor, trade_date, ic, n_symbols``. A row exists only with at least
    ``min_symbols`` complete pairs; ``ic`` is NULL, not an error, at zero variance. Each bar is
    unpivoted to one row per factor, so the aggregation stays narrow for any number of factors.
    """
    structs = [F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors]
    long = panel.select("trade_date", F.col(ret).alias("ret"), F.inline(F.array(*structs)))
    out = signal_ic(long, ["factor"], min_symbols=min_symbols)
    return out.select("factor", "trade_date", "ic", F.col("n_symbols").cast("bigint"))


def signal_ic(long: DataFrame, keys: Sequence[str], value: str = "value", ret: str = "ret", min_symbols: int = MIN_SYMBOLS) -> DataFrame:
    """Per (keys..., trade_date), Pearson IC of ``value`` against ``ret`` over their complete pairs.

    ``long`` has one row per (fund, date, signal). Each group aggregates a handful of buffers, so
    the partial aggregation stays inside whole-stage code generation however many signals are
    evaluated (a wide row of one correlation per signal would exceed its field limit), and tasks
    combine map-side to one buffer per (signal, date) before the shuffle. Columns
    ``keys..., trade_date, ic, n_symbols``; a row exists only with ``min_symbols`` pairs.
    """
    complete = long.where(F.col(value).isNotNull() & F.col(ret).isNotNull())
    out = complete.groupBy(*keys, "trade_date").agg(
        safe_corr(value, ret).alias("ic"), F.count(F.lit(1)).alias("n_symbols")
    )
    return out.where(F.col("n_symbols") >= min_symbols)


def unpivot_by_date(panel: DataFrame, factors: Sequence[str], carry: Sequence[str], value: str = "value") -> DataFrame:
    """Rows ``(carry..., factor, value)`` with the panel shuffled once by ``trade_date``.

    Shuffling the wide rows before exploding moves each fund-date once instead of once per
    factor; windows and aggregations keyed by (factor, trade_date) reuse the partitioning. A panel
    that windows over ``trade_date`` have already brought together is not shuffled again.
    """
    structs = [F.struct(F.lit(f).alias("factor"), F.col(f).alias(value)) for f in factors]
    return panel.select(*carry, *factors).repartition("trade_date").select(*carry, F.inline(F.array(*structs)))


def daily_rank_ic(panel: DataFrame, factors: Sequence[str] = FACTORS, ret: str = "fwd_return", min_symbols: int = MIN_SYMBOLS) -> DataFrame:
    """Per factor and date, Spearman IC: Pearson correlation of average ranks of the complete pairs.

    Bars are ranked by each factor and by the return before they are unpivoted, so that a sort holds
    one row per bar instead of one per bar and factor.
    """
    day = Window.partitionBy("trade_date")
    ranked = panel.select("trade_date", ret, *factors).where(F.col(ret).isNotNull())
    for f in factors:
        # Bars without a value come last, where they shift no rank.
        ranked = ranked.withColumn(f, F.when(F.col(f).isNotNull(), average_rank(f, day.orderBy(F.asc_nulls_last(f)))))
    pairs = {f: F.struct(F.col(f).alias("_rv"), average_rank(ret, day.orderBy(ret), among=f).alias("_rr")) for f in factors}
    long = unpivot_by_date(ranked.withColumns(pairs), factors, ["trade_date"]).select("factor", "trade_date", "value.*")
    out = long.where(F.col("_rv").isNotNull()).groupBy("factor", "trade_date").agg(
        safe_corr("_rv", "_rr").alias("ic"), F.count(F.lit(1)).alias("n_symbols")
    )
    return out.where(F.col("n_symbols") >= min_symbols).select("factor", "trade_date", "ic", "n_symbols")


def mean_ic(daily: DataFrame, by: Sequence[str] = ("factor",)) -> DataFrame:
    """Each factor's mean daily IC, dates weighing equally; ``n_dates`` counts non-NULL ICs."""
    return daily.groupBy(*by).agg(F.avg("ic").alias("mean_ic"), F.count("ic").alias("n_dates"))


def complete_factor_rows(summary: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Exactly one row per named factor: a factor with no daily IC gets NULL and 0 dates."""
    names = summary.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return names.join(summary, "factor", "left").select(
        "factor", "mean_ic", F.coalesce(F.col("n_dates"), F.lit(0)).cast("bigint").alias("n_dates")
    )


def ic_information_ratio(daily: DataFrame) -> DataFrame:
    """Mean, spread, information ratio, t-statistic and hit rate of each factor's daily ICs."""
    valid = daily.where(F.col("ic").isNotNull())
    g = valid.groupBy("factor").agg(
        F.count("ic").alias("n_dates"),
        F.avg("ic").alias("mean_ic"),
        F.stddev_samp("ic").alias("std_ic"),
        F.avg(F.when(F.col("ic") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
    )
    ir = F.try_divide(F.col("mean_ic"), F.col("std_ic"))
    return g.select(
        "factor", "n_dates", "mean_ic", "std_ic", ir.alias("ir"),
        (ir * F.sqrt(F.col("n_dates"))).alias("t_stat"), "hit_rate",
    )


def rolling_ic(daily: DataFrame, window: int = 252) -> DataFrame:
    """Trailing mean of the last ``window`` non-NULL daily ICs of each factor; NULL until that many exist.

    One partition per factor holds one row per date, so its size is bounded by the calendar.
    """
    valid = daily.where(F.col("ic").isNotNull())
    w = Window.partitionBy("factor").orderBy("trade_date").rowsBetween(-(window - 1), Window.currentRow)
    full = F.count(F.lit(1)).over(w) == window
    return valid.select("factor", "trade_date", F.when(full, F.avg("ic").over(w)).alias("rolling_ic"))


def ic_decay(
    panel: DataFrame, horizons: Sequence[int], factors: Sequence[str] = FACTORS, min_symbols: int = MIN_SYMBOLS, by: Sequence[str] = ()
) -> DataFrame:
    """Mean daily Pearson IC of each factor against ``fwd_<h>`` forward returns for each horizon.

    ``panel`` carries one ``fwd_<h>`` column per horizon. Every bar is unpivoted to one row per
    (factor, horizon) and all correlations come from one aggregation keyed by them and the date.
    Columns in ``by`` split the funds into groups with an IC of their own. Such groups have few funds
    a day, so tasks could hardly combine their rows; the bars are then brought together by date and
    group before they are unpivoted, one row each instead of one per factor and horizon.
    """
    structs = [
        F.struct(F.lit(f).alias("factor"), F.lit(h).alias("horizon"), F.col(f).alias("value"), F.col(f"fwd_{h}").alias("ret"))
        for h in horizons
        for f in factors
    ]
    if by:
        panel = panel.select("trade_date", *by, *factors, *[f"fwd_{h}" for h in horizons]).repartition("trade_date", *by)
    long = panel.select("trade_date", *by, F.inline(F.array(*structs)))
    daily = signal_ic(long, ["factor", "horizon", *by], min_symbols=min_symbols)
    return daily.groupBy("factor", "horizon", *by).agg(F.avg("ic").alias("mean_ic"), F.count("ic").alias("n_dates"))
