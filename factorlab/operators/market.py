"""Adjusted bars, industry indices and yearly sector universes, built from clean daily bars.

Every window runs along one fund or one industry, whose rows are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ("open", "high", "low", "close")


def price_actions(fund_actions: DataFrame) -> DataFrame:
    """The announcement in force of each (symbol, ex_date, kind): the latest, then the highest id."""
    last = F.max_by(F.struct("unit_ratio", "cash_per_unit"), F.struct("announced_at", "action_id"))
    return fund_actions.groupBy("symbol", "ex_date", "kind").agg(last.alias("_a")).select("symbol", "ex_date", "kind", "_a.*")


def adjust_bars(bars: DataFrame, fund_actions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean bars with prices and volumes brought to the units of each fund's last bar.

    A split into r units divides earlier prices by r and multiplies volumes; a cash distribution c
    after a close of P scales earlier prices by 1 - c / P. Actions after a fund's last bar, and
    those without a usable value, change nothing. ``adj_factor`` is the product of the price
    factors. Actions are laid between the bars of their fund, so no range join is needed. Columns
    named in ``keep`` are passed on as they are.
    """
    held = bars.select("symbol", "trade_date", *PRICES, "volume", "amount", *keep, F.lit(True).alias("_bar"))
    actions = price_actions(fund_actions).select("symbol", F.col("ex_date").alias("trade_date"), F.lit(False).alias("_bar"), "kind", "unit_ratio", "cash_per_unit")
    line = held.unionByName(actions, allowMissingColumns=True)
    fund = Window.partitionBy("symbol")
    # An action comes before the bar of its own day, which already trades in the new units.
    before = fund.orderBy("trade_date", "_bar").rowsBetween(Window.unboundedPreceding, -1)
    later = fund.orderBy(F.desc("trade_date"), F.desc("_bar")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumns({"_p": F.last("close", ignorenulls=True).over(before), "_end": F.max(F.when(F.col("_bar"), F.col("trade_date"))).over(fund)})
    ratio, cash = F.col("unit_ratio"), F.col("cash_per_unit")
    counts = ~F.col("_bar") & (F.col("trade_date") <= F.col("_end"))
    split = counts & (F.col("kind") == "split") & (ratio > 0) & (ratio < float("inf"))
    paid = counts & (F.col("kind") == "distribution") & (cash > 0) & (cash < F.col("_p"))
    line = line.withColumns({
        "_factor": F.when(split, 1 / ratio).when(paid, 1 - cash / F.col("_p")).otherwise(1.0),
        "_units": F.when(split, ratio).otherwise(1.0),
    })
    line = line.withColumns({"adj_factor": F.product("_factor").over(later), "_units": F.product("_units").over(later)}).where("_bar")
    prices = [(F.col(c) * F.col("adj_factor")).alias(c) for c in PRICES]
    return line.select("symbol", "trade_date", *prices, (F.col("volume") * F.col("_units")).alias("volume"), "amount", "adj_factor", *keep)


def industry_index(bars: DataFrame, base: float = 1000.0, means: tuple[str, ...] = ()) -> DataFrame:
    """Daily equal-weight index bars of each industry from adjusted bars with their ``industry``.

    Each day the previous index close moves by the mean of the funds' prices relative to their own
    previous close. Funds count from their second bar on; bars without an industry do not count.
    Columns named in ``means`` are averaged over the same bars, NULLs left out.
    """
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    moved = bars.withColumn("_p", previous).where(F.col("_p").isNotNull() & F.col("industry").isNotNull())
    daily = moved.groupBy("industry", "trade_date").agg(
        F.count(F.lit(1)).alias("n_funds"),
        *[F.avg(F.col(c) / F.col("_p")).alias(c) for c in PRICES],
        *[F.sum(c).alias(c) for c in ("volume", "amount")],
        *[F.avg(c).alias(c) for c in means],
    )
    past = Window.partitionBy("industry").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    level = daily.withColumn("_level", F.lit(base) * F.coalesce(F.product("close").over(past), F.lit(1.0)))
    prices = [(F.col("_level") * F.col(c)).alias(c) for c in PRICES]
    return level.select("industry", "trade_date", "n_funds", *prices, "volume", "amount", *means)


def sector_universe(bars: DataFrame) -> DataFrame:
    """One fund per industry and year: the one most traded in the year before, as a membership list.

    ``bars`` carry their ``industry``; a fund's industry is that of its last bar of the year. Equal
    amounts go to the smallest code.
    """
    yearly = bars.groupBy("symbol", F.year("trade_date").alias("_y")).agg(
        F.max_by("industry", "trade_date").alias("industry"), F.sum("amount").alias("amount")
    )
    order = F.struct(F.col("amount").isNull(), -F.col("amount"), F.col("symbol"))
    best = yearly.where(F.col("industry").isNotNull()).groupBy("industry", "_y").agg(F.min_by(F.struct("symbol", "amount"), order).alias("_f"))
    return best.select(
        "industry", F.make_date(F.col("_y") + 1, F.lit(1), F.lit(1)).alias("added_on"),
        F.make_date(F.col("_y") + 2, F.lit(1), F.lit(1)).alias("removed_on"), "_f.symbol", "_f.amount",
    )
