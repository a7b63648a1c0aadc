"""Rows of the point-in-time panel never see what was published after their own day."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from factorlab.operators.rotation import rotation_legs

MESSAGE = "feed_seq long, symbol string, trade_date date, high double, low double, close double, volume double, amount double, published_at timestamp"
SHARES = "symbol string, effective_date date, shares_outstanding double, announced_at timestamp"


def message(seq: int, day: date, close: float, delay: int = 0, symbol: str = "A") -> tuple:
    published = datetime(day.year, day.month, day.day, 8) + timedelta(days=delay)
    return seq, symbol, day, close + 1, close - 1, close, 10.0 * seq, close, published


def test_rotation_weights_use_earlier_months_only(spark):
    months = [date(2024, m, 28) for m in (1, 2, 3)]
    names = "abcdef"
    factors = ["mom_diff", "mom_term", "avol", "vvol", "turnover", "ls_amount", "ls_change"]
    means = spark.createDataFrame([(n, d, *[float(i)] * 7) for d in months for i, n in enumerate(names)], f"industry string, trade_date date, {', '.join(f + ' double' for f in factors)}")
    # Returns rise with the factors in January and fall with them in February.
    returns = [(n, d, float(i if d == months[0] else -i)) for d in months[:2] for i, n in enumerate(names)]
    rows = rotation_legs(means, spark.createDataFrame(returns, "industry string, trade_date date, next_return double")).collect()
    assert {r.trade_date for r in rows} == set(months[1:])
    february = {r.industry: r for r in rows if r.trade_date == months[1]}
    assert [february[n].leg for n in names] == [-1, 0, 0, 0, 0, 1]
    assert all(abs(r.score) < 1e-9 for r in rows if r.trade_date == months[2])
