"""Data-quality reports over the feed, the clean bars and the fund list.

None of these pairs rows within a group: gaps come from each bar's distance to its previous bar
in open-day numbers, runs of stale prices from a running count of price changes, and restatements
from one aggregation that keeps the first and the effective message of each key.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from factorlab import FACTORS
from factorlab.functions.exprs import strip_spaces
from factorlab.functions.joins import bounded_broadcast
from factorlab.operators.timeseries import series_window


def open_day_numbers(calendar: DataFrame) -> DataFrame:
    """Open days numbered 1, 2, ... in date order: ``cal_date, day_no``.

    The calendar has one row per day, so this single ordered window is small by construction.
    """
    days = calendar.where(F.col("is_open")).select("cal_date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("cal_date")))


def bar_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open days inside each fund's first-to-last bar range on which it has no bar.

    Each bar looks back to its previous bar; the open days strictly between them are exactly the
    gaps, generated from their day numbers. Work is proportional to bars plus gaps.
    """
    numbers = bounded_broadcast(open_day_numbers(calendar))
    numbered = bars.select("symbol", "trade_date").join(
        numbers.withColumnRenamed("cal_date", "trade_date"), "trade_date"
    )
    prev = F.lag("day_no").over(series_window())
    stepped = numbered.withColumn("_prev", prev).where(F.col("day_no") - F.col("_prev") > 1)
    missing = stepped.select(
        "symbol", F.explode(F.sequence(F.col("_prev") + 1, F.col("day_no") - 1)).alias("day_no")
    )
    return missing.join(numbers, "day_no").select("symbol", F.col("cal_date").alias("trade_date"))


def redeliveries(feed: DataFrame) -> DataFrame:
    """Feed messages seen more than once: ``feed_seq, copies, identical``.

    Copies are identical when the smallest and largest hash of a whole row agree, so only hashes
    are shuffled, never the long notes. NULLs leave a hash unchanged, so each field's absence is
    hashed as well; NaN equals NaN.
    """
    row = F.xxhash64(*feed.columns, *[F.col(c).isNull() for c in feed.columns])
    g = feed.groupBy("feed_seq").agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return g.where(F.col("copies") >= 2).select("feed_seq", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"))


def restatements(candidates: DataFrame) -> DataFrame:
    """Clean bars whose effective message differs from the first one in close, volume or amount.

    ``candidates`` are valid final and correction messages. One aggregation per key keeps the
    first and the latest message by ``(published_at, feed_seq)`` and counts distinct messages.
    """
    payload = F.struct("feed_seq", "close", "volume", "amount")
    order = F.struct("published_at", "feed_seq")
    g = candidates.groupBy("symbol", "trade_date").agg(
        F.min_by(payload, order).alias("_first"),
        F.max_by(payload, order).alias("_last"),
        F.count_distinct("feed_seq").alias("versions"),
    )
    changed = (F.col("_first.feed_seq") != F.col("_last.feed_seq")) & (
        (F.col("_first.close") != F.col("_last.close"))
        | (F.col("_first.volume") != F.col("_last.volume"))
        | (F.col("_first.amount") != F.col("_last.amount"))
    )
    return g.where(changed).select(
        "symbol",
        "trade_date",
        "versions",
        F.col("_first.close").alias("first_close"),
        F.col("_last.close").alias("close"),
        (F.try_divide(F.col("_last.close"), F.col("_first.close")) - 1.0).alias("close_change"),
        F.col("_first.volume").alias("first_volume"),
        F.col("_last.volume").alias("volume"),
    )


def orphan_symbols(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Symbols with clean bars but no row in the fund list, with their bar count and date range."""
    per_symbol = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    known = bounded_broadcast(funds.select(F.trim("symbol").alias("symbol")))
    return per_symbol.join(known, "symbol", "left_anti")


def bars_outside_listing(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Bars dated before their fund's listing or on or after its delisting."""
    f = bounded_broadcast(funds.select("symbol", "list_date", "delist_date"))
    joined = bars.select("symbol", "trade_date").join(f, "symbol")
    problem = F.when(F.col("trade_date") < F.col("list_date"), F.lit("before_listing")).when(
        F.col("delist_date").isNotNull() & (F.col("trade_date") >= F.col("delist_date")), F.lit("after_delisting")
    )
    return joined.withColumn("problem", problem).where(F.col("problem").isNotNull()).select("symbol", "trade_date", "problem")


def stale_runs(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Maximal runs of consecutive bars with an unchanged close, at least ``min_bars`` long."""
    w = series_window()
    changed = F.when(F.lag("close").over(w) == F.col("close"), F.lit(0)).otherwise(F.lit(1))
    runs = bars.withColumn("_chg", changed).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    g = runs.groupBy("symbol", "_run").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count(F.when(F.col("volume") == 0, F.lit(1))).alias("zero_volume_bars"),
    )
    return g.where(F.col("n_bars") >= min_bars).select("symbol", "start_date", "end_date", "n_bars", "zero_volume_bars")


@pandas_udf(T.StringType())
def nfkc(names: pd.Series) -> pd.Series:
    """Unicode NFKC form of each name (Spark has no built-in normalisation)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def name_key() -> F.Column:
    """A fund name as a grouping key: NFKC form with outer white space removed."""
    return strip_spaces(nfkc(strip_spaces("fund_name")))


def name_collisions(funds: DataFrame) -> DataFrame:
    """Name keys held by two or more fund codes, with the codes sorted."""
    keyed = funds.where(F.col("fund_name").isNotNull()).select(name_key().alias("fund_name"), "symbol")
    g = keyed.groupBy("fund_name").agg(
        F.count_distinct("symbol").alias("n_funds"), F.array_sort(F.collect_set("symbol")).alias("symbols")
    )
    return g.where(F.col("n_funds") >= 2)


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per date: bars, advancers, decliners, unchanged (against each fund's previous close), money traded."""
    ret = F.try_divide(F.col("close"), F.lag("close").over(series_window())) - 1.0
    r = bars.withColumn("_ret", ret)
    return r.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_funds"),
        F.count(F.when(F.col("_ret") > 0, 1)).alias("advancers"),
        F.count(F.when(F.col("_ret") < 0, 1)).alias("decliners"),
        F.count(F.when(F.col("_ret") == 0, 1)).alias("unchanged"),
        F.sum("amount").alias("total_amount"),
    )


def publication_lags(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per kind: distinct messages and approximate 50/90/99th percentiles of publication lag in hours.

    Copies of a message fold into one row first (map-side, then one shuffle of three narrow
    columns); the percentiles come from mergeable sketches whose rank error is ``1/accuracy``.
    """
    lag_h = (F.unix_micros("published_at") - F.unix_date("trade_date").cast("long") * 86_400_000_000) / 3.6e9
    once = feed.groupBy("kind", "feed_seq").agg(F.first(lag_h).alias("lag_hours"))
    pct = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    g = once.groupBy("kind").agg(F.count(F.lit(1)).alias("n_messages"), pct.alias("_p"))
    return g.select("kind", "n_messages", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def active_funds_by_month(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: approximate distinct funds (HyperLogLog++) and exact bar count."""
    return bars.groupBy(F.trunc("trade_date", "month").alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).alias("n_funds"), F.count(F.lit(1)).alias("n_bars")
    )


def factor_quantiles(panel: DataFrame, factors: Sequence[str] = FACTORS, accuracy: int = 10000) -> DataFrame:
    """Per factor: exact count and approximate 1/25/50/75/99th percentiles of its non-NULL values."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    aggs = []
    for f in factors:
        aggs += [F.count(f).alias(f"{f}__n"), F.percentile_approx(f, probs, accuracy).alias(f"{f}__q")]
    wide = panel.agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("factor"), F.col(f"{f}__n").alias("n_values"), *[F.col(f"{f}__q")[i].alias(n) for i, n in enumerate(["q01", "q25", "q50", "q75", "q99"])])
        for f in factors
    ]
    return wide.select(F.inline(F.array(*structs))).where(F.col("n_values") > 0)


def factor_coverage(panel: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Per factor and year: panel rows, valued rows, funds with a value, and the valued share.

    Counted per (year, fund) first, which reuses the panel's partitioning on symbol, then per
    year: distinct funds need no distinct aggregation.
    """
    per_fund = panel.groupBy(F.year("trade_date").alias("year"), "symbol").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(f).alias(f"{f}__v") for f in factors]
    )
    per_year = per_fund.groupBy("year").agg(
        F.sum("_n").alias("n_bars"),
        *[F.sum(f"{f}__v").alias(f"{f}__v") for f in factors],
        *[F.count(F.when(F.col(f"{f}__v") > 0, 1)).alias(f"{f}__s") for f in factors],
    )
    structs = [
        F.struct(F.lit(f).alias("factor"), F.col(f"{f}__v").alias("n_valued"), F.col(f"{f}__s").alias("n_symbols"))
        for f in factors
    ]
    long = per_year.select("year", "n_bars", F.inline(F.array(*structs)))
    return long.select(
        "factor", "year", F.col("n_bars").cast("bigint"), F.col("n_valued").cast("bigint"),
        F.col("n_symbols").cast("bigint"), (F.col("n_valued") / F.col("n_bars")).alias("share"),
    )
