"""Column expressions shared by the operators: bar arithmetic, safe statistics, text keys."""

from factorlab.functions.exprs import (
    average_rank,
    bear_power,
    bull_bear_ratio,
    bull_power,
    clamp_unit,
    nan_to_null,
    net_pressure,
    safe_corr,
    safe_stddev_ratio,
    strip_spaces,
)
from factorlab.functions.joins import bounded_broadcast

__all__ = [
    "average_rank",
    "bear_power",
    "bounded_broadcast",
    "bull_bear_ratio",
    "bull_power",
    "clamp_unit",
    "nan_to_null",
    "net_pressure",
    "safe_corr",
    "safe_stddev_ratio",
    "strip_spaces",
]
