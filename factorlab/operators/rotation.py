"""Monthly industry rotation on factor scores that only use what earlier months have shown.

All tables here have one row per industry and month, or fewer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab import FACTORS, MERGED_FACTORS
from factorlab.functions.exprs import safe_corr
from factorlab.operators.combine import zscore_exprs


def month_ends(bars: DataFrame) -> DataFrame:
    """The last ``trade_date`` of each calendar month among ``bars``, and the ``next_date`` after it."""
    last = bars.groupBy(F.trunc("trade_date", "month").alias("_m")).agg(F.max("trade_date").alias("trade_date"))
    return last.select("trade_date", F.lead("trade_date").over(Window.orderBy("trade_date")).alias("next_date"))


def next_returns(index: DataFrame, dates: DataFrame) -> DataFrame:
    """Each industry's index return from every rebalance date to the next; NULL without a close there."""
    closes = index.select("industry", "trade_date", "close").join(F.broadcast(dates), "trade_date")
    later = Window.partitionBy("industry").orderBy("trade_date")
    follows = F.lead("trade_date").over(later) == F.col("next_date")
    return closes.select("industry", "trade_date", (F.when(follows, F.lead("close").over(later)) / F.col("close") - 1).alias("next_return"))


def rotation_legs(
    means: DataFrame, returns: DataFrame, factors: Sequence[str] = MERGED_FACTORS, min_industries: int = 5, quantiles: int = 5
) -> DataFrame:
    """Score industries on each rebalance date and hold the best fifth against the worst.

    ``means`` are industry-level factors on the rebalance dates. Each factor is standardised across
    industries and weighted by the mean of its correlations with ``next_return`` on earlier dates
    (at least ``min_industries`` complete pairs each). Industries with a missing term have no row.
    """
    scaled = means.withColumns(zscore_exprs(FACTORS)).withColumn("z_vol", (F.col("z_avol") + F.col("z_vvol")) / 2)
    terms = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f"z_{f}").alias("z")) for f in factors]))
    long = scaled.join(returns, ["industry", "trade_date"], "left").select("industry", "trade_date", "next_return", terms)
    complete = F.count(F.when(F.col("z").isNotNull() & F.col("next_return").isNotNull(), 1))
    ics = long.groupBy("factor", "trade_date").agg(F.when(complete >= min_industries, safe_corr("z", "next_return")).alias("_ic"))
    earlier = Window.partitionBy("factor").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    weights = ics.select("factor", "trade_date", F.avg("_ic").over(earlier).alias("_weight"))
    term = F.col("_weight") * F.col("z")
    scores = long.join(weights, ["factor", "trade_date"]).groupBy("trade_date", "industry").agg(
        F.sum(term).alias("score"), F.count(term).alias("_n"), F.first("next_return").alias("next_return")
    )
    day = Window.partitionBy("trade_date")
    placed = scores.where(F.col("_n") == len(factors)).withColumns(
        {"_i": F.row_number().over(day.orderBy("score", "industry")), "_q": F.floor(F.count(F.lit(1)).over(day) / quantiles), "_n": F.count(F.lit(1)).over(day)}
    )
    leg = F.when(F.col("_i") <= F.col("_q"), -1).when(F.col("_i") > F.col("_n") - F.col("_q"), 1).otherwise(0)
    return placed.select("trade_date", "industry", "score", leg.cast("int").alias("leg"), "next_return")


def monthly_returns(legs: DataFrame) -> DataFrame:
    """Mean next return of the industries held minus that of those sold, per rebalance date."""
    held, sold = (F.avg(F.when(F.col("leg") == side, F.col("next_return"))) for side in (1, -1))
    return legs.groupBy("trade_date").agg((held - sold).alias("ls_return"))
