"""factorlab: price/volume factor research on daily fund bars, built on Spark DataFrames.

The library turns a raw vendor feed of daily bars into a clean bar table, computes momentum,
trading-volatility, turnover and bull/bear pressure factors along each fund's history, and
evaluates them across funds: information coefficients, factor correlations and merges, and
long-short portfolio statistics. Every step is a DataFrame transformation that Spark plans,
partitions and shuffles; nothing is collected to the driver.
"""

__version__ = "0.1.0"

FACTORS = ("mom_diff", "mom_term", "avol", "vvol", "turnover", "ls_amount", "ls_change")
MERGED_FACTORS = ("mom_diff", "mom_term", "vol", "turnover", "ls_amount", "ls_change")
