"""What each fund's factors need to know of its past, so that a new day reads no old bars.

The state of a fund holds its last bars, as many as the longest window reaches back, and for each
exponentially weighted average the weighted sum and the sum of weights. A new bar ages both sums by
one step and adds itself, so the average over the whole history goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab import FACTORS
from factorlab.operators.factors import factor_panel
from factorlab.operators.reference import shares_as_of
from factorlab.operators.timeseries import ewma_decay, series_window

BAR = ("trade_date", "high", "low", "close", "volume", "amount")
# Bars that a new one looks back on: the longest momentum spans 40.
TAIL = 41
# Input, span and name of the averages in the panel: Mom_diff's, and the long and short one of LSChange.
AVERAGES = (("_c", 20.0, "diff"), ("_p", 40.0, "long"), ("_p", 10.0, "short"))
SUMS = tuple(f"{name}_{part}" for _, _, name in AVERAGES for part in ("sum", "weight"))


def factor_state(bars: DataFrame) -> DataFrame:
    """The state of every fund after its last bar: ``symbol``, ``tail`` and the averages' sums.

    ``bars`` are clean bars with their whole history.
    """
    rows = factor_panel(bars, keep=("_c", "_p", *BAR[1:]))
    age = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("trade_date"))) - 1
    sums = []
    for x, span, name in AVERAGES:
        weight = F.when(F.col(x).isNotNull(), F.pow(F.lit(ewma_decay(span)), F.col("_age")))
        sums += [F.coalesce(F.sum(part), F.lit(0.0)).alias(f"{name}_{of}") for of, part in (("sum", F.col(x) * weight), ("weight", weight))]
    tail = F.array_sort(F.collect_list(F.when(F.col("_age") < TAIL, F.struct(*BAR)))).alias("tail")
    return rows.withColumn("_age", age).groupBy("symbol").agg(tail, *sums)


def continue_factors(state: DataFrame, day_bars: DataFrame, share_changes: DataFrame) -> DataFrame:
    """Panel rows of one new day, and of each fund's bar before it, whose forward return is now known.

    ``day_bars`` are the clean bars of a date after all bars in ``state``. Rows of the day have
    ``is_new`` and carry the bar and the averages' new sums. Of the rows before only ``fwd_return``
    holds. A fund without state starts with its first bar.
    """
    new = day_bars.select("symbol", F.col("trade_date").alias("_day"), F.array(F.struct(*BAR)).alias("_bar"))
    known = new.join(state.select("symbol", "tail"), "symbol", "left")
    bars = known.select("symbol", "_day", F.inline(_with_bar())).withColumn("is_new", F.col("trade_date") == F.col("_day")).drop("_day")
    rows = factor_panel(shares_as_of(bars, share_changes), keep=("is_new", "_c", "_p", *BAR[1:]))
    rows = rows.withColumn("_before", F.coalesce(F.lead("is_new").over(series_window()), F.lit(False))).where("is_new OR _before")
    rows = rows.join(state.select("symbol", *SUMS), "symbol", "left")
    sums = {}
    for x, span, name in AVERAGES:
        for part, added in (("sum", F.col(x)), ("weight", F.when(F.col(x).isNotNull(), 1.0))):
            aged = F.coalesce(F.col(f"{name}_{part}"), F.lit(0.0)) * ewma_decay(span)
            sums[f"{name}_{part}"] = aged + F.coalesce(added, F.lit(0.0))
    average = {name: F.when(F.col(x).isNotNull(), F.try_divide(f"{name}_sum", f"{name}_weight")) for x, _, name in AVERAGES}
    rows = rows.withColumns(sums).withColumns({"mom_diff": average["diff"], "ls_change": average["long"] - average["short"]})
    return rows.select("symbol", *BAR, *FACTORS, "fwd_return", "is_new", *SUMS)


def _with_bar() -> F.Column:
    """The bars of ``tail`` and then that of ``_bar``, either of which may be missing."""
    return F.when(F.col("_bar").isNull(), F.col("tail")).when(F.col("tail").isNull(), F.col("_bar")).otherwise(F.concat("tail", "_bar"))


def next_state(state: DataFrame, continued: DataFrame) -> DataFrame:
    """The state after the day that ``continue_factors`` has just computed; other funds keep theirs."""
    new = continued.where("is_new AND symbol IS NOT NULL").select("symbol", F.array(F.struct(*BAR)).alias("_bar"), *[F.col(c).alias(f"_{c}") for c in SUMS])
    both = state.join(new, "symbol", "full_outer")
    grown = _with_bar()
    tail = F.slice(grown, F.greatest(F.size(grown) - TAIL + 1, F.lit(1)), TAIL).alias("tail")
    return both.select("symbol", tail, *[F.coalesce(f"_{c}", c).alias(c) for c in SUMS])
