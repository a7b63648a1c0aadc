"""Telling signal from luck and from overlap: significance, orthogonal factors, walk-forward weights."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.joins import bounded_broadcast
from factorlab.operators.evaluation import signal_ic
from factorlab.operators.quality import open_day_numbers

SMALLEST_EIGENVALUE = 1e-7


def open_day_returns(bars: DataFrame, calendar: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """``bars`` with ``ret_<h>``: the return from each close to the one in force h open days later.

    A suspended fund's return spans as many open days as any other's. It is NULL if the fund has
    no bar on that day or later. The frames range over open-day numbers, all on one sort.
    """
    days = open_day_numbers(calendar).select(F.col("cal_date").alias("trade_date"), "day_no")
    by_fund = Window.partitionBy("symbol")
    ahead = by_fund.orderBy("day_no")
    last_day = F.max("day_no").over(by_fund)

    def ret(h: int):
        close = F.last("close").over(ahead.rangeBetween(Window.currentRow, h))
        return F.when(last_day >= F.col("day_no") + h, F.try_divide(close, F.col("close")) - 1.0)

    return bars.join(bounded_broadcast(days), "trade_date").withColumns({f"ret_{h}": ret(h) for h in horizons}).drop("day_no")


def horizon_ic(panel: DataFrame, factors: Sequence[str], horizons: Sequence[int]) -> DataFrame:
    """Daily IC of each factor against each ``ret_<h>``: ``factor, horizon, trade_date, ic``."""
    pairs = [F.struct(F.lit(f).alias("factor"), F.lit(h).alias("horizon"), F.col(f).alias("value"), F.col(f"ret_{h}").alias("ret")) for f in factors for h in horizons]
    return signal_ic(panel.select("trade_date", F.inline(F.array(*pairs))), ["factor", "horizon"]).select("factor", "horizon", "trade_date", "ic")


def mean_ic_significance(daily: DataFrame) -> DataFrame:
    """Mean IC per factor and horizon, with a t-statistic that allows for overlapping returns.

    The variance of the mean is Newey and West's: autocovariances up to L = 2 (horizon - 1) dates with
    weights that decline to zero. Their weighted sum equals the mean square of all sums of L + 1
    dates in a row, those that reach beyond either end included, divided by L + 1; so two
    moving sums do, whatever L is. ``t_stat`` is NULL with fewer than two dates or equal ICs.

    Windows hold one row per date, so they are bounded by the calendar.
    """
    keys = ["factor", "horizon"]
    whole = Window.partitionBy(*keys)
    by_date = whole.orderBy("trade_date")
    lags = 2 * (F.col("horizon") - 1)
    known = daily.where(F.col("ic").isNotNull()).withColumns({"n": F.count("*").over(whole), "i": F.row_number().over(by_date), "off": F.col("ic") - F.avg("ic").over(whole)})
    running = F.sum("off").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = known.withColumn("upto", running)
    # Sums that end on each date, and those that start on each of the last L dates.
    before = known.select(*keys, (F.col("i") + lags + 1).alias("i"), F.col("upto").alias("before"))
    sums = known.join(before, [*keys, "i"], "left").withColumn("ending", F.col("upto") - F.coalesce("before", F.lit(0.0)))
    rest = F.when(F.col("i") > F.col("n") - lags, F.col("upto") - F.col("off")).otherwise(0.0)
    squares = F.sum(F.col("ending") ** 2 + rest**2) / (F.first("n") * (F.first(lags) + 1))
    found = sums.groupBy(*keys).agg(F.avg("ic").alias("mean_ic"), F.count("*").alias("n_dates"), squares.alias("v"), (F.min("ic") != F.max("ic")).alias("varies"))
    t_stat = F.when(F.col("varies") & (F.col("v") > 0), F.col("mean_ic") / F.sqrt(F.col("v") / F.col("n_dates")))
    return found.select(*keys, "mean_ic", "n_dates", t_stat.alias("t_stat"))


def orthogonal_factors(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """The factors of each date made uncorrelated while they stay as close as possible to themselves.

    Uses the rows with all factors. Each date's standardised values are multiplied by the inverse
    square root of their correlation matrix. All factors are NULL on a date where one has a single
    value or the matrix is nearly singular. A date has at most one row per listed fund.
    """
    names = list(factors)

    def turn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        x = rows[names].to_numpy(np.float64)
        result = np.full(x.shape, np.nan)
        if len(x) > len(names) and (x.min(axis=0) < x.max(axis=0)).all():
            z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
            z -= z.mean(axis=0)
            values, vectors = np.linalg.eigh(z.T @ z / (len(z) - 1))
            if values[0] >= SMALLEST_EIGENVALUE:
                result = z @ (vectors / np.sqrt(values)) @ vectors.T
        return rows.assign(**dict(zip(names, result.T)))

    complete = panel.select("symbol", "trade_date", *names, "fwd_return", F.col("fwd_return").isNotNull().alias("_known")).dropna(subset=names)
    turned = complete.groupBy("trade_date").applyInPandas(turn, complete.schema)
    # Pandas has no NULL of its own among numbers, so a mark tells an unknown return from NaN.
    fwd_return = F.when(F.col("_known"), F.coalesce("fwd_return", F.lit(float("nan")))).alias("fwd_return")
    return turned.select("symbol", "trade_date", *[F.when(~F.isnan(f), F.col(f)).alias(f) for f in names], fwd_return)


def walk_forward_weights(features: DataFrame, names: Sequence[str], ridge: float = 0.01) -> DataFrame:
    """Each date's weights for ``names``, fitted on all rows whose return was known by that date.

    ``features`` has trade_date, ``known_on`` (the day that completes a row's return), fwd_return and
    the named columns without NULLs. Minimises the mean squared error plus ``ridge`` times the sum
    of squared weights; the intercept is free. Columns ``trade_date, n_train, intercept, weights``.

    Rows are summed up to one row of cross products per date; running totals of these hold all that
    a fit needs, so no date reads earlier rows again.
    """
    columns = [F.lit(1.0), *map(F.col, names), F.col("fwd_return")]
    k = len(columns)
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    known = features.where(F.col("known_on").isNotNull() & F.col("fwd_return").isNotNull())
    sums = known.groupBy(F.col("known_on").alias("trade_date")).agg(*[F.sum(columns[i] * columns[j]).alias(f"s_{i}_{j}") for i, j in upper])
    # One row per date: the window without a partition is bounded by the calendar.
    past = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dates = features.select("trade_date").distinct().withColumn("scored", F.lit(True)).join(sums, "trade_date", "full")
    totals = dates.select("trade_date", "scored", *[F.sum(f"s_{i}_{j}").over(past).alias(f"s_{i}_{j}") for i, j in upper])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for day, *flat in batch.itertuples(index=False):
                moments = np.zeros((k, k))
                for (i, j), value in zip(upper, flat):
                    moments[i, j] = moments[j, i] = value
                n, mean = moments[0, 0], moments[0, 1:] / moments[0, 0]
                cov = moments[1:, 1:] / n - np.outer(mean, mean)
                weights = np.linalg.solve(cov[:-1, :-1] + ridge * np.eye(k - 2), cov[:-1, -1])
                rows.append((day, round(n), float(mean[-1] - weights @ mean[:-1]), weights.tolist()))
            yield pd.DataFrame(rows, columns=["trade_date", "n_train", "intercept", "weights"])

    fitted = totals.where(F.col("scored") & (F.col("s_0_0") > 0)).drop("scored")
    return fitted.mapInPandas(solve, "trade_date date, n_train long, intercept double, weights array<double>")


def walk_forward_scores(features: DataFrame, weights: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each row's expected return by its own date's weights: ``symbol, trade_date, score, n_train``."""
    score = F.col("intercept")
    for i, name in enumerate(names):
        score = score + F.col("weights")[i] * F.col(name)
    return features.join(bounded_broadcast(weights), "trade_date").select("symbol", "trade_date", score.alias("score"), "n_train")
