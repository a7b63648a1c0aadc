"""From the raw vendor feed to one effective daily bar per fund and day.

The feed carries redeliveries (same ``feed_seq``, same content), intraday snapshots, late
corrections, NaN prices, swapped high/low, negative volumes and bars on closed days. Cleaning is
three steps:

1. ``validate_feed`` tags every message with the first rule it breaks (or NULL).
2. ``quarantine`` lists the broken messages, one row per ``feed_seq``.
3. ``effective_bars`` keeps, per (symbol, trade_date), the valid final or correction message with
   the latest ``(published_at, feed_seq)``.

Step 3 is an aggregation (``max``), not a window: Spark combines map-side before the shuffle,
so a fund with dozens of messages a day, or a message delivered many times, costs one buffer per
task, and the choice is independent of row order and of how many times a message was
redelivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.exprs import nan_to_null
from factorlab.functions.joins import bounded_broadcast

BAR_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "amount", "feed_seq", "published_at")
BAR_KINDS = ("final", "correction")
PRICE_COLUMNS = ("open", "high", "low", "close")



def normalize_feed(feed: DataFrame) -> DataFrame:
    """Trim the symbol and turn NaN prices into NULL; every other column is unchanged."""
    return feed.withColumns({"symbol": F.trim("symbol"), **{c: nan_to_null(c) for c in PRICE_COLUMNS}})


def open_days(calendar: DataFrame) -> DataFrame:
    """The open days of a trade calendar as a one-column table ``cal_date``."""
    return calendar.where(F.col("is_open")).select("cal_date").distinct()


def rejection_reason() -> F.Column:
    """The first validation rule a normalised message breaks, or NULL when it is valid.

    Expects an ``_open`` flag from the calendar. Rules, in order: closed day, bad price (NULL,
    NaN or not positive), bad range (the low above, or the high below, the open or close), bad
    volume and bad amount (NULL or negative).
    """
    o, h, lo, c = (F.col(x) for x in PRICE_COLUMNS)
    bad_price = F.lit(False)
    for x in (o, h, lo, c):
        bad_price = bad_price | x.isNull() | (x <= 0)
    bad_range = (lo > F.least(o, c)) | (h < F.greatest(o, c))
    return (
        F.when(F.col("_open").isNull(), F.lit("closed_day"))
        .when(bad_price, F.lit("bad_price"))
        .when(bad_range, F.lit("bad_range"))
        .when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit("bad_volume"))
        .when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit("bad_amount"))
    )


def validate_feed(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Normalise the feed and add ``reason``: the first rule each message breaks, NULL if valid."""
    days = bounded_broadcast(open_days(calendar)).select(
        F.col("cal_date").alias("_day"), F.lit(True).alias("_open")
    )
    normal = normalize_feed(feed)
    joined = normal.join(days, normal["trade_date"] == days["_day"], "left")
    return joined.withColumn("reason", rejection_reason()).drop("_day", "_open")


def quarantine(validated: DataFrame) -> DataFrame:
    """One row per distinct ``feed_seq`` that breaks a rule, with the first rule it breaks.

    Redeliveries are copies of one message, so any copy gives the same row; the aggregation
    folds them map-side.
    """
    bad = validated.where(F.col("reason").isNotNull())
    return bad.groupBy("feed_seq").agg(
        *[F.first(c).alias(c) for c in ("symbol", "trade_date", "kind", "reason")]
    )


def bar_candidates(validated: DataFrame) -> DataFrame:
    """Valid final and correction messages: the only rows a daily bar can come from."""
    return validated.where(F.col("reason").isNull() & F.col("kind").isin(*BAR_KINDS))


def effective_bars(candidates: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Per (symbol, trade_date), the candidate with the latest ``(published_at, feed_seq)``.

    ``max`` is an ordinary aggregate, so Spark combines map-side before the shuffle: however
    many copies, corrections or messages a fund-day has (the flagship fund, or a message
    redelivered many times), each task ships at most one row per key, and the shuffle is keyed
    by (symbol, trade_date) so no single fund lands in one task. The per-fund windows that follow
    shuffle the clean bars once more, on symbol; that exchange carries exactly one narrow row per
    bar. Both carry only ``columns``: name those that are needed to move less.
    """
    # Messages equal in the first two fields are copies, so the other fields never decide.
    order = ["published_at", "feed_seq"]
    message = F.struct(*order, *[c for c in columns if c not in ("symbol", "trade_date", *order)])
    latest = candidates.groupBy("symbol", "trade_date").agg(F.max(message).alias("_bar"))
    return latest.select("symbol", "trade_date", "_bar.*").select(*columns)


def clean_bars(feed: DataFrame, calendar: DataFrame, published_before=None, published_until=None, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """The clean bar table: one effective daily bar per (symbol, trade_date).

    ``published_before`` keeps messages with ``published_at < t`` and ``published_until`` those
    with ``published_at <= t``; both filters reach the Parquet scan. ``columns`` are those of the result.
    """
    if published_before is not None:
        feed = feed.where(F.col("published_at") < F.lit(published_before).cast("timestamp"))
    if published_until is not None:
        feed = feed.where(F.col("published_at") <= F.lit(published_until).cast("timestamp"))
    return effective_bars(bar_candidates(validate_feed(feed, calendar)), columns)
