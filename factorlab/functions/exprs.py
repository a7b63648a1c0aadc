"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage codegen.

Spark runs with ANSI mode on: ``x / 0`` raises and so does ``corr`` on a constant column. Every
division here goes through ``try_divide``, which yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so that it can never sort above every number or pass a range check."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing ASCII white space and ideographic spaces (U+3000)."""
    return F.regexp_replace(_c(col), r"^[\s\u3000]+|[\s\u3000]+$", "")


def bull_power(close="close", low="low") -> Column:
    """Bull power of a bar: how far the close sits above the low."""
    return _c(close) - _c(low)


def bear_power(high="high", close="close") -> Column:
    """Bear power of a bar: how far the close sits below the high."""
    return _c(high) - _c(close)


def bull_bear_ratio(high="high", low="low", close="close") -> Column:
    """Bull power over bear power; NULL when the close is at the high (bear power 0)."""
    return F.try_divide(bull_power(close, low), bear_power(high, close))


def net_pressure(high="high", low="low", close="close", volume="volume") -> Column:
    """Signed, volume-weighted balance of bulls over bears; 0 for a bar with no range."""
    bull = bull_power(close, low)
    bear = bear_power(high, close)
    rng = _c(high) - _c(low)
    return F.when(rng == 0, F.lit(0.0)).otherwise(F.try_divide(bull - bear, rng) * _c(volume))


def clamp_unit(c: Column) -> Column:
    """Clamp a correlation into [-1, 1] against last-bit rounding; NULL stays NULL.

    ``greatest`` and ``least`` skip NULL arguments, so the NULL case is kept explicitly.
    """
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def safe_corr(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over the rows where both inputs are non-NULL.

    NULL, never an error, with fewer than two such rows or zero variance on either side. Both
    inputs are masked by the other's NULLs so that each standard deviation covers the same rows.
    """
    ca, cb = _c(a), _c(b)
    am = F.when(cb.isNotNull(), ca)
    bm = F.when(ca.isNotNull(), cb)
    return clamp_unit(F.try_divide(F.covar_samp(am, bm), F.stddev_samp(am) * F.stddev_samp(bm)))


def safe_stddev_ratio(numerator: Column, values: Column) -> Column:
    """``numerator / stddev_samp(values)``: NULL with fewer than two values or zero deviation."""
    return F.try_divide(numerator, F.stddev_samp(values))


def average_rank(value: str | Column, window: Window, among: str | Column | None = None) -> Column:
    """Ascending rank where tied values share the mean of the ranks they span.

    ``window`` must be partitioned and ordered by ``value``. The lowest rank of a tie group is
    ``rank()``, the highest is the number of rows at or below the value, which a RANGE frame
    counts, so both come from one sort. With ``among``, only rows where it is not NULL are ranked
    and counted, so one sort serves several such choices; the other rows' ranks mean nothing.
    """
    up_to = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if among is not None:
        tied = F.count(_c(among)).over(window.rangeBetween(Window.currentRow, Window.currentRow))
        return F.count(_c(among)).over(up_to) - (tied - 1) / 2.0
    return (F.rank().over(window) + F.count(F.lit(1)).over(up_to)) / 2.0
