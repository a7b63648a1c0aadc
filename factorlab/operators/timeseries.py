"""Trailing-window operators along each fund's own bars.

All windows are ``partitionBy(symbol).orderBy(trade_date)``; "n bars earlier" counts the fund's
rows, not calendar or open days, and gaps are not filled. A fund's daily history is bounded by
the calendar (about 250 rows a year), so a per-fund partition stays small however many funds the
panel holds: scale comes from the number of funds, which spreads across tasks.

Every operator appends one nullable double column and keeps every input row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BY = "symbol"
ORDER = "trade_date"


def series_window(by: str | Sequence[str] = BY, order: str = ORDER) -> Window:
    """The per-fund time-order window."""
    by = [by] if isinstance(by, str) else list(by)
    return Window.partitionBy(*by).orderBy(order)


def trailing(n: int, by=BY, order=ORDER) -> Window:
    """The last ``n`` rows of a fund up to and including the current one."""
    return series_window(by, order).rowsBetween(-(n - 1), Window.currentRow)


def has_rows(n: int, by=BY, order=ORDER) -> Column:
    """Whether the fund has at least ``n`` rows up to and including this one.

    A row number is O(1) per row and shared by every frame, where a ``count`` over a sliding
    frame is re-aggregated on each row.
    """
    return F.row_number().over(series_window(by, order)) >= n


def momentum_expr(n: int, price: str = "close", by=BY, order=ORDER) -> Column:
    """``price[t] / price[t-n] - 1``; NULL for a fund's first ``n`` bars."""
    return F.try_divide(F.col(price), F.lag(price, n).over(series_window(by, order))) - F.lit(1.0)


def momentum(df: DataFrame, window: int = 20, price: str = "close", out: str = "momentum", by=BY, order=ORDER) -> DataFrame:
    """Cumulative simple return over the trailing ``window`` bars."""
    return df.withColumn(out, momentum_expr(window, price, by, order))


def difference(df: DataFrame, col: str, lag: int = 1, out: str | None = None, by=BY, order=ORDER) -> DataFrame:
    """``x[t] - x[t-lag]`` along each fund's bars; NULL when either term is NULL."""
    return df.withColumn(out or f"{col}_diff", F.col(col) - F.lag(col, lag).over(series_window(by, order)))


def rolling_std_expr(col: str, n: int, by=BY, order=ORDER) -> Column:
    """Sample deviation of the last ``n`` values; NULL unless all ``n`` rows exist and are non-NULL."""
    w = trailing(n, by, order)
    full = has_rows(n, by, order) & (F.count(col).over(w) == n)
    return F.when(full, F.stddev_samp(col).over(w))


def rolling_std(df: DataFrame, col: str, window: int = 10, out: str | None = None, by=BY, order=ORDER) -> DataFrame:
    """Trailing sample standard deviation over a full window of bars."""
    return df.withColumn(out or f"{col}_std", rolling_std_expr(col, window, by, order))


def rolling_sum_expr(col: str, n: int, min_valid: int | None = None, by=BY, order=ORDER) -> Column:
    """Sum of the non-NULL values among the last ``n`` rows.

    NULL unless ``n`` rows exist and at least ``min_valid`` (default ``n``) values are non-NULL.
    """
    v = n if min_valid is None else min_valid
    w = trailing(n, by, order)
    ok = has_rows(n, by, order) & (F.count(col).over(w) >= v)
    return F.when(ok, F.coalesce(F.sum(col).over(w), F.lit(0.0)))


def rolling_sum(df: DataFrame, col: str, window: int = 20, min_valid: int | None = None, out: str | None = None, by=BY, order=ORDER) -> DataFrame:
    """Trailing sum with a minimum count of valid values."""
    return df.withColumn(out or f"{col}_sum", rolling_sum_expr(col, window, min_valid, by, order))


def rolling_mean_expr(col: str, n: int, by=BY, order=ORDER) -> Column:
    """Mean of the last ``n`` values; NULL unless all ``n`` rows exist and are non-NULL."""
    w = trailing(n, by, order)
    full = has_rows(n, by, order) & (F.count(col).over(w) == n)
    return F.when(full, F.avg(col).over(w))


def rolling_many(
    df: DataFrame,
    deviations: Sequence[tuple[str, int, str]] = (),
    sums: Sequence[tuple[str, int, int, str]] = (),
    by=BY,
    order=ORDER,
) -> DataFrame:
    """Several trailing deviations ``(column, window, out)`` and sums ``(column, window, min_valid, out)``.

    The values are those of ``rolling_std_expr`` and ``rolling_sum_expr``, which add up a whole frame
    on each row. Here a window is put together from its newer and its older half, and these from
    theirs, so a row costs a few lags however long the window is. Deviations combine mean and squared
    distance of the halves, which keeps a constant window at exactly 0.
    """
    w = series_window(by, order)
    halves: dict[tuple[str, str], set[int]] = {}
    for kind, col, n in [("std", c, n) for c, n, _ in deviations] + [("sum", c, n) for c, n, *_ in sums]:
        lengths = halves.setdefault((kind, col), set())
        todo = [n]
        while todo:
            if (k := todo.pop()) > 1 and k not in lengths:
                lengths.add(k)
                todo += [k // 2, k - k // 2]
    name = {key: f"_r{i}" for i, key in enumerate(halves)}
    start = {}
    for (kind, col), p in name.items():
        x = F.col(col).cast("double")
        # Mean and squared distance of one row, or total and count of its valid values.
        pair = (x, F.when(x.isNotNull(), 0.0)) if kind == "std" else (F.coalesce(x, F.lit(0.0)), x.isNotNull().cast("int"))
        start |= {f"{p}a1": pair[0], f"{p}b1": pair[1]}
    staged = df.withColumns(start)
    for depth in range(1, max((n - 1).bit_length() for lengths in halves.values() for n in lengths) + 1):
        older, joined = {}, {}
        for key, lengths in halves.items():
            p = name[key]
            for n in (n for n in sorted(lengths) if (n - 1).bit_length() == depth):
                old, new = n // 2, n - n // 2
                older |= {f"{p}{part}{n}_old": F.lag(f"{p}{part}{old}", new).over(w) for part in "ab"}
                a, b, a_old, b_old = (F.col(c) for c in (f"{p}a{new}", f"{p}b{new}", f"{p}a{n}_old", f"{p}b{n}_old"))
                if key[0] == "std":
                    apart = a_old - a
                    joined |= {f"{p}a{n}": a + apart * (old / n), f"{p}b{n}": b + b_old + apart * apart * (old * new / n)}
                else:
                    joined |= {f"{p}a{n}": a + a_old, f"{p}b{n}": b + b_old}
        staged = staged.withColumns(older).withColumns(joined).drop(*older)
    outs = {out: F.sqrt(F.col(f"{name['std', c]}b{n}") / (n - 1)) for c, n, out in deviations}
    outs |= {out: F.when(F.col(f"{name['sum', c]}b{n}") >= v, F.col(f"{name['sum', c]}a{n}")) for c, n, v, out in sums}
    temp = [*start, *[f"{name[key]}{part}{n}" for key, lengths in halves.items() for n in lengths for part in "ab"]]
    return staged.withColumns(outs).drop(*temp)


def forward_return_expr(horizon: int = 1, price: str = "close", by=BY, order=ORDER) -> Column:
    """``price[t+h] / price[t] - 1`` with ``t+h`` the fund's h-th next bar; NULL for its last h bars."""
    return F.try_divide(F.lead(price, horizon).over(series_window(by, order)), F.col(price)) - F.lit(1.0)


def forward_return(df: DataFrame, horizon: int = 1, price: str = "close", out: str = "fwd_return", by=BY, order=ORDER) -> DataFrame:
    """The return a factor should predict. The only operator that reads later bars."""
    return df.withColumn(out, forward_return_expr(horizon, price, by, order))


# ---------------------------------------------------------------------------------------------
# Exponentially weighted average
# ---------------------------------------------------------------------------------------------

# Weights older than this fraction of the newest weight are below double precision and dropped.
EWMA_TOLERANCE = 1e-18
# Largest scale factor r^-B a block may reach, far below the double range.
EWMA_MAX_SCALE = 1e150


def ewma_decay(span: float) -> float:
    """Decay per bar, ``1 - 2 / (span + 1)``."""
    if span <= 1:
        raise ValueError("EWMA span must be greater than 1")
    return 1.0 - 2.0 / (span + 1.0)


def ewma_block_length(spans: Sequence[float]) -> int:
    """Rows per block so that the oldest weight in a block is below ``EWMA_TOLERANCE``."""
    rs = [ewma_decay(s) for s in spans]
    b = max(math.ceil(math.log(EWMA_TOLERANCE) / math.log(r)) for r in rs)
    if any(b * -math.log(r) > math.log(EWMA_MAX_SCALE) for r in rs):
        raise ValueError("EWMA spans too far apart to share one block length; compute them separately")
    return b


def _compatible_groups(specs: Sequence[tuple[str, float, str]]) -> list[list[tuple[str, float, str]]]:
    """Split specs, longest span first, into groups that can share one block length."""
    groups: list[list[tuple[str, float, str]]] = []
    for spec in sorted(specs, key=lambda x: -x[1]):
        for g in groups:
            try:
                ewma_block_length([s for _, s, _ in g] + [spec[1]])
            except ValueError:
                continue
            g.append(spec)
            break
        else:
            groups.append([spec])
    return groups


def ewma_many(df: DataFrame, specs: Sequence[tuple[str, float, str]], by=BY, order=ORDER) -> DataFrame:
    """Exponentially weighted averages with normalised weights, for several (column, span, out).

    ``ewma[t] = sum_j r^(t-j) x[j] / sum_j r^(t-j)`` over earlier-or-equal rows ``j`` with
    non-NULL ``x[j]``, ages counted in rows and ``r = 1 - 2/(span+1)``. A NULL input adds no
    weight but still ages older rows, and gives NULL on its own row. The first row's value is its
    own input.

    A recursive filter is not a Spark aggregate, so the sums are rebuilt from running sums. Rows
    are cut into blocks of ``B`` rows, chosen so that ``r^B`` is below double precision. Within
    a block ``S[q] = r^q * sum_{p<=q} r^-p x[p]`` is an ordinary running sum, with ``r^-p``
    bounded by ``r^-B``; each row then adds ``r^(q+1)`` times the final ``S`` of the previous
    block, taken by a ``last(ignorenulls)`` running frame. Older blocks weigh less than ``r^B``
    and drop out. The cost is O(rows) with one extra sort of each fund's rows and no extra
    shuffle, because ``(symbol, block)`` windows reuse the partitioning on symbol. Spans too far apart to
    share a block length (their ``r^-B`` would overflow) are computed in separate groups.
    """
    specs = list(specs)
    if not specs:
        return df
    groups = _compatible_groups(specs)
    if len(groups) > 1:
        for g in groups:
            df = ewma_many(df, g, by, order)
        return df
    block = ewma_block_length([s for _, s, _ in specs])
    w = series_window(by, order)
    by_cols = [by] if isinstance(by, str) else list(by)
    idx = F.row_number().over(w) - 1
    staged = df.withColumn("_ew_i", idx).withColumns(
        {"_ew_b": F.floor(F.col("_ew_i") / block), "_ew_q": F.col("_ew_i") % block}
    )
    wb = (
        Window.partitionBy(*by_cols, "_ew_b")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {}
    for k, (col, span, _out) in enumerate(specs):
        r = ewma_decay(span)
        grow = F.pow(F.lit(r), -F.col("_ew_q"))
        shrink = F.pow(F.lit(r), F.col("_ew_q"))
        x = F.col(col)
        sums[f"_ew_n{k}"] = shrink * F.sum(F.when(x.isNotNull(), x * grow).otherwise(F.lit(0.0))).over(wb)
        sums[f"_ew_d{k}"] = shrink * F.sum(F.when(x.isNotNull(), grow).otherwise(F.lit(0.0))).over(wb)
    staged = staged.withColumns(sums)
    # Within a fund the block number only grows with the date, so ordering the carry by (block,
    # date) equals ordering by date and reuses the sort of the block window above.
    before = Window.partitionBy(*by_cols).orderBy("_ew_b", order).rowsBetween(Window.unboundedPreceding, -1)
    last_block = F.col("_ew_q") == block - 1
    carries = {}
    for k in range(len(specs)):
        for part in ("n", "d"):
            name = f"_ew_{part}{k}"
            carries[f"{name}c"] = F.coalesce(
                F.last(F.when(last_block, F.col(name)), ignorenulls=True).over(before), F.lit(0.0)
            )
    staged = staged.withColumns(carries)
    outs = {}
    for k, (col, span, out) in enumerate(specs):
        r = ewma_decay(span)
        age = F.pow(F.lit(r), F.col("_ew_q") + 1)
        num = F.col(f"_ew_n{k}") + age * F.col(f"_ew_n{k}c")
        den = F.col(f"_ew_d{k}") + age * F.col(f"_ew_d{k}c")
        outs[out] = F.when(F.col(col).isNotNull(), F.try_divide(num, den))
    temp = ["_ew_i", "_ew_b", "_ew_q"] + list(sums) + list(carries)
    return staged.withColumns(outs).drop(*temp)


def ewma(df: DataFrame, col: str, span: float = 20, out: str = "ewma", by=BY, order=ORDER) -> DataFrame:
    """Exponentially weighted average of one column; see ``ewma_many``."""
    return ewma_many(df, [(col, span, out)], by, order)
