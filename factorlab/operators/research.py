"""Research operators: parameter sweeps, neutralised and restricted ICs, regressions, learned
factor weights, bootstrap intervals and factor stability.

Heavy lifting stays in Spark aggregations: a regression per date needs only the date's
cross-product sums, which one ``groupBy(trade_date)`` produces; the small per-date systems are
then solved with numpy inside ``mapInPandas`` tasks. Learned weights need one global set of
covariances, a 6x6 summary that the driver solves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab import FACTORS, MERGED_FACTORS
from factorlab.functions.exprs import average_rank, safe_corr
from factorlab.functions.joins import bounded_broadcast
from factorlab.operators import combine, evaluation, portfolio
from factorlab.operators.quality import open_day_numbers
from factorlab.operators.timeseries import forward_return_expr, momentum_expr, rolling_many, series_window
from factorlab.session import ensure_checkpoint_dir

# --- iterative merging ----------------------------------------------------------------------


def iterative_merge(panel: DataFrame, factors: Sequence[str] = FACTORS, threshold: float = 0.9) -> DataFrame:
    """Merge the most correlated pair at or above ``threshold`` until none is left.

    The narrow panel is checkpointed once to the shared checkpoint folder. Each round computes
    the pooled correlation matrix (one global aggregation whose k*k result is collected),
    replaces the chosen pair by the mean of its members' per-date z-scores, named ``a+b``, and
    checkpoints the reduced panel so the next round does not replay the lineage.
    Output: ``round, factor_a, factor_b, corr, merged_name``, one row per merge.
    """
    spark = panel.sparkSession
    names = {f"c{i}": f for i, f in enumerate(factors)}
    ensure_checkpoint_dir(spark)
    current = panel.select("symbol", "trade_date", *[F.col(f).alias(c) for c, f in names.items()]).checkpoint()
    merges = []
    next_id = len(names)
    for rnd in range(1, len(factors)):
        cols = list(names)
        corr = combine.factor_correlation(current, cols).collect()
        best = None
        for r in corr:
            a, b, c = names[r["factor_a"]], names[r["factor_b"]], r["corr"]
            if a < b and c is not None and c >= threshold:
                cand = (-c, a, b, r["factor_a"], r["factor_b"])
                best = cand if best is None or cand < best else best
        if best is None:
            break
        neg_c, a, b, ca, cb = best
        new = f"c{next_id}"
        next_id += 1
        z = combine.zscore_exprs([ca, cb], prefix="_z_")
        current = current.withColumns(z).withColumn(new, (F.col(f"_z_{ca}") + F.col(f"_z_{cb}")) / 2.0)
        current = current.drop(ca, cb, f"_z_{ca}", f"_z_{cb}").checkpoint()
        names = {k: v for k, v in names.items() if k not in (ca, cb)}
        names[new] = f"{a}+{b}"
        merges.append((rnd, a, b, -neg_c, names[new]))
    schema = "round int, factor_a string, factor_b string, corr double, merged_name string"
    return spark.createDataFrame(merges, schema)


# --- parameter sweep ------------------------------------------------------------------------

MOMENTUM_WINDOWS = tuple(range(5, 61, 5))
VOLATILITY_WINDOWS = (5, 10, 15, 20, 30, 40, 60)


def window_sweep(bars: DataFrame, momentum_windows=MOMENTUM_WINDOWS, volatility_windows=VOLATILITY_WINDOWS, min_symbols: int = 5) -> DataFrame:
    """Mean daily Pearson IC of momentum, AVol and VVol for every window length.

    All signals are built in one pass of per-fund windows (long ones from shorter ones), unpivoted to one row per (fund, date,
    signal) and correlated with the next-bar return in one aggregation keyed by (family, window,
    date): the sweep costs one shuffle of bars and one of partial sums, whatever the grid size.
    """
    signals = {}
    for w in momentum_windows:
        signals[f"momentum_{w}"] = ("momentum", w)
    for w in volatility_windows:
        signals[f"avol_{w}"] = ("avol", w)
        signals[f"vvol_{w}"] = ("vvol", w)
    wide = bars.withColumns({**{f"momentum_{w}": momentum_expr(w) for w in momentum_windows}, "ret": forward_return_expr(1)})
    if volatility_windows:
        wide = rolling_many(wide, [(col, w, f"{out}_{w}") for w in volatility_windows for col, out in (("amount", "avol"), ("volume", "vvol"))])
    structs = [
        F.struct(F.lit(fam).alias("family"), F.lit(w).alias("window"), F.col(k).alias("value"))
        for k, (fam, w) in signals.items()
    ]
    long = wide.select("trade_date", "ret", F.inline(F.array(*structs)))
    daily = evaluation.signal_ic(long, ["family", "window"], min_symbols=min_symbols)
    return daily.groupBy("family", "window").agg(F.avg("ic").alias("mean_ic"), F.count("ic").alias("n_dates"))


# --- industry and universe views ------------------------------------------------------------


def industry_demeaned(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Bars with an industry, each factor minus its (date, industry) mean of non-NULL values.

    Where all of an industry's values are equal the difference is exactly 0, free of the mean's rounding.

    ``panel`` carries an ``industry`` column; rows without one are left out. The panel is
    shuffled once by date, and the demeaning window as well as any per-date aggregation or
    ranking that follows reuse that partitioning.
    """
    labelled = panel.where(F.col("industry").isNotNull()).repartition("trade_date")
    w = Window.partitionBy("trade_date", "industry")
    apart = {f: F.min(f).over(w) != F.max(f).over(w) for f in factors}
    return labelled.withColumns({f: F.when(apart[f], F.col(f) - F.avg(f).over(w)).when(F.col(f).isNotNull(), 0.0) for f in factors})


def industry_neutral_ic(panel: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Mean daily IC of each factor after subtracting its (date, industry) mean."""
    demeaned = industry_demeaned(panel, factors)
    return evaluation.complete_factor_rows(evaluation.mean_ic(evaluation.daily_ic(demeaned, factors)), factors)


def industry_neutral_long_short(merged_with_industry: DataFrame, factors: Sequence[str] = MERGED_FACTORS, quantiles: int = 5) -> DataFrame:
    """Daily long-short returns of quintile portfolios picked on industry-demeaned factor values.

    Funds are ranked across the whole market by how far their value sits above their industry's
    mean that day, so the portfolio's bets are within industries rather than between them.
    Columns ``factor, trade_date, ls_return``.
    """
    demeaned = industry_demeaned(merged_with_industry, factors)
    return portfolio.long_short_returns(portfolio.assign_legs(demeaned, factors, quantiles))


def industry_factor_means(panel: DataFrame, factors: Sequence[str] = FACTORS, ret: str | None = None) -> DataFrame:
    """Per (industry, date): bars and the mean of each factor's non-NULL values.

    With ``ret`` the mean of that return column's non-NULL values is added under the same
    name, which makes the result an industry-level panel that the portfolio operators accept.
    A date's industries are few, so the aggregation combines map-side to one buffer per
    (industry, date) in each task.
    """
    labelled = panel.where(F.col("industry").isNotNull())
    extra = [F.avg(ret).alias(ret)] if ret else []
    return labelled.groupBy("industry", "trade_date").agg(
        F.count(F.lit(1)).alias("n_funds"), *[F.avg(f).alias(f) for f in factors], *extra
    )


def industry_long_short(merged_with_industry: DataFrame, factors: Sequence[str] = MERGED_FACTORS, quantiles: int = 5) -> DataFrame:
    """Daily long-short returns of portfolios formed across industries rather than funds.

    Each industry is one asset: its factor values and next-bar return are the means over its
    funds that day. Per factor and date the top ``floor(n/quantiles)`` industries are held long
    and as many from the bottom short, equal-weighted, as ``portfolio.assign_legs`` does for funds.
    Columns ``factor, trade_date, ls_return``.
    """
    industries = industry_factor_means(merged_with_industry, factors, ret="fwd_return")
    legs = portfolio.assign_legs(industries, factors, quantiles, entity="industry")
    return portfolio.long_short_returns(legs)


# --- regression and learned weights ---------------------------------------------------------

REGRESSION_MIN_SYMBOLS = 12


def standardized_features(merged: DataFrame, factors: Sequence[str] = MERGED_FACTORS) -> DataFrame:
    """Per-date z-scores of the six factors, named ``z_<factor>``, with ``fwd_return``."""
    return merged.select("symbol", "trade_date", "fwd_return", *factors).withColumns(combine.zscore_exprs(factors))


def _complete(features: DataFrame, factors: Sequence[str]) -> DataFrame:
    cond = F.col("fwd_return").isNotNull()
    for f in factors:
        cond = cond & F.col(f"z_{f}").isNotNull()
    return features.where(cond)


def cross_sectional_regression(features: DataFrame, factors: Sequence[str] = MERGED_FACTORS, min_symbols: int = REGRESSION_MIN_SYMBOLS) -> DataFrame:
    """Fama-MacBeth style: per-date OLS of ``fwd_return`` on z-scored factors plus an intercept.

    Each date's complete rows are solved together by least squares, which tells a nearly dependent
    design from a rank-deficient one; a date has at most one row per listed fund. Dates with fewer
    than ``min_symbols`` complete rows or a rank-deficient design are skipped. Output per term:
    mean daily coefficient, its t-statistic and the number of fitted dates, which may be 0.
    """
    zs = [f"z_{f}" for f in factors]
    terms = ["intercept", *factors]

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        # The order of a date's rows must not change the last digits.
        rows = rows.sort_values([*zs, "fwd_return"])
        x = np.column_stack([np.ones(len(rows)), rows[zs].to_numpy()])
        if len(rows) < min_symbols or np.linalg.matrix_rank(x) < len(terms):
            return pd.DataFrame(columns=["trade_date", "term", "coef"], dtype=object)
        coef = np.linalg.lstsq(x, rows["fwd_return"].to_numpy(), rcond=None)[0]
        return pd.DataFrame({"trade_date": rows["trade_date"].iloc[0], "term": terms, "coef": coef})

    complete = _complete(features, factors).select("trade_date", "fwd_return", *zs)
    daily = complete.groupBy("trade_date").applyInPandas(solve, "trade_date date, term string, coef double")
    g = daily.groupBy("term").agg(F.avg("coef").alias("coef"), F.stddev_samp("coef").alias("_sd"), F.count("coef").alias("n_dates"))
    t_stat = F.try_divide(F.col("coef"), F.col("_sd") / F.sqrt(F.col("n_dates")))
    names = features.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    return names.join(g, "term", "left").select("term", "coef", t_stat.alias("t_stat"), F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates"))


def train_cutoff(complete: DataFrame, train_share: float = 0.7):
    """The last training date: the ``floor(share * count)``-th of the distinct dates of ``complete``.

    One ordered window over the distinct dates, a table bounded by the calendar; only the date
    itself reaches the driver. ``None`` when no date is a training date.
    """
    dates = complete.select("trade_date").distinct()
    w = Window.orderBy("trade_date")
    numbered = dates.withColumns({"_i": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy())})
    train = numbered.where(F.col("_i") <= F.floor(F.col("_n") * F.lit(train_share)))
    return train.agg(F.max("trade_date")).first()[0]


def learned_factor_weights(features: DataFrame, factors: Sequence[str] = MERGED_FACTORS, ridge: float = 0.01, train_share: float = 0.7, min_symbols: int = 5) -> DataFrame:
    """Ridge weights learned on the earlier dates, and the combined score's IC on the later ones.

    Minimises ``mean((y - b - w.x)^2) + ridge * |w|^2`` with an unpenalised intercept. The
    complete feature rows are checkpointed to the shared checkpoint folder, since three jobs read
    them (the date split, the training moments and the test IC). The solution needs only the
    training rows' means and population covariances: one aggregation keyed by variable pair
    yields the 28 of them, and the driver solves the resulting small system. Output
    ``term, weight``: the intercept, one weight per factor and ``test_mean_ic``.
    """
    spark = features.sparkSession
    zs = [f"z_{f}" for f in factors]
    ensure_checkpoint_dir(spark)
    complete = _complete(features, factors).select("trade_date", "fwd_return", *zs).checkpoint()
    cutoff = train_cutoff(complete, train_share)
    k = len(zs)
    weights: list = [None] * (k + 1)
    if cutoff is not None:
        train = complete.where(F.col("trade_date") <= F.lit(cutoff))
        names = [*zs, "fwd_return"]
        moments = combine.pair_rows(train, names).groupBy("factor_a", "factor_b").agg(
            F.avg("a").alias("mean"), F.covar_pop("a", "b").alias("cov")
        )
        got = {(r["factor_a"], r["factor_b"]): r for r in moments.collect()}
        cov = np.empty((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = got[(zs[i], zs[j])]["cov"]
        cy = np.array([got[(zs[i], "fwd_return")]["cov"] for i in range(k)])
        means = [got[(z, z)]["mean"] for z in zs]
        w = np.linalg.solve(cov + ridge * np.eye(k), cy)
        b = got[("fwd_return", "fwd_return")]["mean"] - float(np.dot(w, means))
        weights = [b, *[float(x) for x in w]]
    rows = [("intercept", weights[0]), *[(f, weights[i + 1]) for i, f in enumerate(factors)]]
    test_ic = None
    if cutoff is not None:
        score = F.lit(weights[0])
        for i, z in enumerate(zs):
            score = score + F.lit(weights[i + 1]) * F.col(z)
        test = complete.where(F.col("trade_date") > F.lit(cutoff)).withColumn("score", score)
        daily = evaluation.daily_ic(test, ["score"], min_symbols=min_symbols)
        test_ic = daily.agg(F.avg("ic")).first()[0]
    rows.append(("test_mean_ic", test_ic))
    return spark.createDataFrame(rows, "term string, weight double")


# --- bootstrap ------------------------------------------------------------------------------


def _poisson_one(u: F.Column, max_k: int = 12) -> F.Column:
    """Poisson(1) draw by inverse CDF of a uniform ``u``."""
    cdf, p, expr = 0.0, math.exp(-1.0), None
    for k in range(max_k):
        cdf += p
        expr = F.when(u < F.lit(cdf), F.lit(k)) if expr is None else expr.when(u < F.lit(cdf), F.lit(k))
        p /= k + 1
    return expr.otherwise(F.lit(max_k))


def sharpe_bootstrap(returns: DataFrame, replicates: int = 1000, level: float = 0.95, seed: int = 7, periods_per_year: float = 252) -> DataFrame:
    """Poisson-bootstrap confidence interval of each factor's annualised Sharpe ratio.

    Every daily return gets an independent Poisson(1) weight in each replicate, drawn from a hash
    of (factor, date, replicate, seed), so results do not depend on partitioning or retries.
    Weighted sums per (factor, replicate) are aggregated map-side; no replicate collects rows.
    Output: ``factor, sharpe, ci_lower, ci_upper, n_dates, replicates``.
    """
    valid = returns.where(F.col("ls_return").isNotNull()).select("factor", "trade_date", "ls_return")
    rep = valid.withColumn("rep", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    h = F.xxhash64(F.col("factor"), F.col("trade_date"), F.col("rep"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)
    weighted = rep.withColumn("w", _poisson_one(u))
    r = F.col("ls_return")
    sums = weighted.groupBy("factor", "rep").agg(
        F.sum("w").alias("sw"), F.sum(F.col("w") * r).alias("swr"), F.sum(F.col("w") * r * r).alias("swrr")
    )
    mean = F.col("swr") / F.col("sw")
    var = F.try_divide(F.col("swrr") - F.col("sw") * mean * mean, F.col("sw") - 1.0)
    sharpe = F.when(var > 0, mean / F.sqrt(var) * math.sqrt(periods_per_year))
    boot = sums.withColumn("s", sharpe)
    tail = (1.0 - level) / 2.0
    ci = boot.groupBy("factor").agg(F.percentile("s", [tail, 1.0 - tail]).alias("_ci"))
    point = valid.groupBy("factor").agg(
        (F.try_divide(F.avg(r), F.stddev_samp(r)) * math.sqrt(periods_per_year)).alias("sharpe"), F.count(r).alias("n_dates")
    )
    return point.join(ci, "factor").select(
        "factor", "sharpe", F.col("_ci")[0].alias("ci_lower"), F.col("_ci")[1].alias("ci_upper"), "n_dates",
        F.lit(replicates).alias("replicates"),
    )


# --- stability ------------------------------------------------------------------------------


def previous_open_day(calendar: DataFrame) -> DataFrame:
    """Each open day with the open day before it: ``cal_date, prev_open``."""
    numbered = open_day_numbers(calendar)
    return numbered.select("cal_date", F.lag("cal_date").over(Window.orderBy("day_no")).alias("prev_open"))


def factor_rank_autocorrelation(panel: DataFrame, calendar: DataFrame, factors: Sequence[str] = FACTORS, min_symbols: int = 5) -> DataFrame:
    """Rank correlation of each factor between an open day and the previous open day.

    A fund counts on day t when it has a value on t and on the previous open day p. Its value on
    p is its previous bar's value when that bar is dated p, which a lag along the fund gives
    without joining the panel to itself.
    """
    prev = bounded_broadcast(previous_open_day(calendar)).withColumnRenamed("cal_date", "trade_date")
    w = series_window()
    lagged = panel.select("symbol", "trade_date", *factors).withColumns(
        {"_pd": F.lag("trade_date").over(w), **{f"_p_{f}": F.lag(f).over(w) for f in factors}}
    )
    staged = lagged.join(prev, "trade_date").repartition("trade_date")
    structs = [
        F.struct(F.lit(f).alias("factor"), F.col(f).alias("v"), F.when(F.col("_pd") == F.col("prev_open"), F.col(f"_p_{f}")).alias("vp"))
        for f in factors
    ]
    long = staged.select("symbol", "trade_date", F.inline(F.array(*structs)))
    both = long.where(F.col("v").isNotNull() & F.col("vp").isNotNull())
    win = Window.partitionBy("factor", "trade_date")
    ranked = both.withColumns({"_r": average_rank("v", win.orderBy("v")), "_rp": average_rank("vp", win.orderBy("vp"))})
    out = ranked.groupBy("factor", "trade_date").agg(safe_corr("_r", "_rp").alias("autocorr"), F.count(F.lit(1)).alias("n_symbols"))
    return out.where(F.col("n_symbols") >= min_symbols)
