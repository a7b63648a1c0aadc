"""Factor redundancy: correlation matrices, per-date standardisation and equal-weight merges.

A pooled correlation matrix is one aggregation keyed by factor pair: every task folds its rows
into k(k+1)/2 small covariance buffers before the shuffle, whatever the panel size.
Standardisation is a window over ``trade_date`` with no ordering, so each date's cross-section
is buffered once and all factors are scaled in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab import FACTORS
from factorlab.functions.exprs import clamp_unit

MIN_SYMBOLS = 5


def _pairs(factors: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(factors)) for j in range(i, len(factors))]


def pair_rows(panel: DataFrame, factors: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per panel row and unordered factor pair (diagonal included) where both are valued.

    Columns ``keys..., factor_a, factor_b, a, b``. Grouping these rows by pair keeps every
    aggregate narrow (a handful of buffers), so the partial aggregation stays inside whole-stage
    code generation whatever the number of factors, and each task combines its rows map-side
    into one buffer per pair (and key) before anything is shuffled.
    """
    structs = [
        F.struct(
            F.lit(factors[i]).alias("factor_a"), F.lit(factors[j]).alias("factor_b"),
            F.col(factors[i]).alias("a"), F.col(factors[j]).alias("b"),
        )
        for i, j in _pairs(factors)
    ]
    exploded = panel.select(*keys, F.inline(F.array(*structs)))
    return exploded.where(F.col("a").isNotNull() & F.col("b").isNotNull())


def _pair_corr() -> Column:
    """Correlation of a pair's complete rows: 1 on the diagonal wherever the factor varies.

    NULL with fewer than two rows or zero variance on either side.
    """
    sd_a, sd_b = F.stddev_samp("a"), F.stddev_samp("b")
    diag = F.when((F.count(F.lit(1)) >= 2) & (sd_a > 0), F.lit(1.0))
    off = clamp_unit(F.try_divide(F.covar_samp("a", "b"), sd_a * sd_b))
    return F.when(F.col("factor_a") == F.col("factor_b"), diag).otherwise(off)


def _both_orders(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Write each unordered pair as (a, b) and, off the diagonal, also as (b, a)."""
    vals = [F.col(f) for f in fields]
    fwd = F.struct(F.col("factor_a").alias("factor_a"), F.col("factor_b").alias("factor_b"), *vals)
    rev = F.struct(F.col("factor_b").alias("factor_a"), F.col("factor_a").alias("factor_b"), *vals)
    both = F.when(F.col("factor_a") == F.col("factor_b"), F.array(fwd)).otherwise(F.array(fwd, rev))
    return pairs.select(F.inline(both))


def factor_correlation(panel: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Pooled Pearson correlation of every ordered pair, over rows where both are non-NULL.

    Columns ``factor_a, factor_b, corr``; k*k rows with the diagonal. Each unordered pair is
    computed once and written in both orders, so the matrix is exactly symmetric. A pair with no
    complete row still gets a row, with a NULL correlation.
    """
    g = pair_rows(panel, factors).groupBy("factor_a", "factor_b").agg(_pair_corr().alias("corr"))
    return _both_orders(_all_pairs(panel, factors).join(g, ["factor_a", "factor_b"], "left"), ["corr"])


def _all_pairs(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """The k(k+1)/2 unordered pairs as a small table, so that empty pairs keep their row."""
    rows = [(factors[i], factors[j]) for i, j in _pairs(factors)]
    return panel.sparkSession.createDataFrame(rows, "factor_a string, factor_b string")


def factor_correlation_by_date(panel: DataFrame, factors: Sequence[str] = FACTORS, min_symbols: int = MIN_SYMBOLS) -> DataFrame:
    """Average over dates of the cross-sectional correlation of every ordered pair.

    A date counts for a pair with at least ``min_symbols`` funds valued on both and non-zero
    variance on both sides. Columns ``factor_a, factor_b, corr, n_dates``.
    """
    daily = pair_rows(panel, factors, ["trade_date"]).groupBy("trade_date", "factor_a", "factor_b").agg(
        F.when(F.count(F.lit(1)) >= min_symbols, _pair_corr()).alias("d")
    )
    summary = daily.groupBy("factor_a", "factor_b").agg(F.avg("d").alias("corr"), F.count("d").alias("n_dates"))
    full = _all_pairs(panel, factors).join(summary, ["factor_a", "factor_b"], "left").select(
        "factor_a", "factor_b", "corr", F.coalesce(F.col("n_dates"), F.lit(0)).alias("n_dates")
    )
    return _both_orders(full, ["corr", "n_dates"])


def correlated_pairs(corr: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs with ``factor_a < factor_b`` and signed correlation at or above ``threshold``."""
    return corr.where((F.col("factor_a") < F.col("factor_b")) & (F.col("corr") >= threshold)).select(
        "factor_a", "factor_b", "corr"
    )


def zscore_exprs(factors: Sequence[str], prefix: str = "z_") -> dict[str, Column]:
    """Per-date z-score of each factor over that date's non-NULL values.

    NULL when the value is NULL, the date has fewer than two values, or their deviation is 0.
    """
    w = Window.partitionBy("trade_date")
    out = {}
    for f in factors:
        c = F.col(f)
        out[f"{prefix}{f}"] = F.when(
            c.isNotNull(), F.try_divide(c - F.avg(c).over(w), F.stddev_samp(c).over(w))
        )
    return out


def cross_sectional_zscore(panel: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Long form ``symbol, trade_date, factor, z``: every factor of every panel row on one scale."""
    wide = panel.select("symbol", "trade_date", *factors).withColumns(zscore_exprs(factors))
    structs = [F.struct(F.lit(f).alias("factor"), F.col(f"z_{f}").alias("z")) for f in factors]
    return wide.select("symbol", "trade_date", F.inline(F.array(*structs)))


def merge_factors(
    panel: DataFrame,
    groups: Mapping[str, Sequence[str]] | None = None,
    standardize: bool = True,
    keep_order: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each group of factors by the equal-weight mean of its members.

    ``groups`` maps a new name to its members (default ``{"vol": ["avol", "vvol"]}``); an empty one
    leaves the panel as it is. With
    ``standardize`` members are per-date z-scores first, so equal weights mean equal influence;
    the mean is NULL if any member is. Members are dropped; every other column is copied
    unchanged and no row is added or dropped. The merged column takes the place of the first
    member, unless ``keep_order`` gives the output columns.
    """
    groups = {"vol": ["avol", "vvol"]} if groups is None else dict(groups)
    members = [m for ms in groups.values() for m in ms]
    if not members:
        return panel.select(*(keep_order or panel.columns))
    staged = panel
    if standardize:
        staged = staged.withColumns(zscore_exprs(members, prefix="_z_"))
    src = "_z_" if standardize else ""
    merged = {}
    for name, ms in groups.items():
        total = None
        for m in ms:
            total = F.col(f"{src}{m}") if total is None else total + F.col(f"{src}{m}")
        merged[name] = total / F.lit(float(len(ms)))
    staged = staged.withColumns(merged)
    if keep_order is None:
        first_of = {ms[0]: name for name, ms in groups.items()}
        keep_order = []
        for c in panel.columns:
            if c in first_of:
                keep_order.append(first_of[c])
            elif c not in members:
                keep_order.append(c)
    return staged.select(*keep_order)


def merged_correlation(panel: DataFrame, groups: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The pooled correlation matrix after merging ``groups`` (default AVol and VVol into Vol)."""
    groups = {"vol": ["avol", "vvol"]} if groups is None else dict(groups)
    merged = merge_factors(panel.select("symbol", "trade_date", *FACTORS), groups)
    factors = [c for c in merged.columns if c not in ("symbol", "trade_date")]
    return factor_correlation(merged, factors)
