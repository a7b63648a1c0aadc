"""Reference data joined to bars: shares outstanding, industry labels and research universes.

Shares are an as-of lookup (latest announcement in force on each bar's date). Spark has no as-of
join, and a range join on symbol would pair every bar with every announcement of its fund, so the
lookup is a union of bars and announcements sorted along each fund's timeline, where each bar
takes the last announcement before it. That costs one sort per fund and never builds pairs.

Industry labels and universe memberships are a handful of rows per fund; they are broadcast when
their size is within a checked bound and joined with an interval condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.exprs import strip_spaces
from factorlab.functions.joins import bounded_broadcast


def resolve_share_changes(share_changes: DataFrame, by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """One row per ``by`` columns and effective_date: the value from the latest announcement of it.

    The value may be NULL when that announcement carries no figure.
    """
    latest = share_changes.groupBy(*by, "effective_date").agg(
        F.max_by(
            F.struct("shares_outstanding"), F.struct("announced_at", "shares_outstanding")
        ).alias("_v")
    )
    return latest.select(*by, "effective_date", F.col("_v.shares_outstanding").alias("shares_outstanding"))


def shares_as_of(bars: DataFrame, share_changes: DataFrame, by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Append ``shares_outstanding`` in force on each bar's date.

    Among the fund's resolved figures with ``effective_date <= trade_date`` the latest applies;
    NULL when none does. Announcement time does not limit which figure is used. Output rows are
    partitioned by symbol and sorted by date, which the per-fund windows that follow reuse. ``by``
    names the columns of both tables that tell one series of bars from another.
    """
    resolved = resolve_share_changes(share_changes, by)
    cols = [c for c in bars.columns if c != "shares_outstanding"]
    tagged_bars = bars.select(*cols, F.lit(1).alias("_tag"), F.lit(None).cast("struct<v:double>").alias("_sh"))
    tagged_shares = resolved.select(
        *by,
        F.col("effective_date").alias("trade_date"),
        F.lit(0).alias("_tag"),
        F.struct(F.col("shares_outstanding").alias("v")).alias("_sh"),
    )
    both = tagged_bars.unionByName(tagged_shares, allowMissingColumns=True)
    w = (
        Window.partitionBy(*by)
        .orderBy("trade_date", "_tag")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("_cur", F.last("_sh", ignorenulls=True).over(w))
    return carried.where(F.col("_tag") == 1).select(*cols, F.col("_cur.v").alias("shares_outstanding"))


def normalize_industry(col="industry") -> F.Column:
    """Industry label trimmed and lower-cased, so spellings that differ only so are one industry."""
    return F.lower(strip_spaces(col))


def attach_industry(bars: DataFrame, industry_map: DataFrame) -> DataFrame:
    """Append ``industry``: the label in force for the bar's fund on the bar's date.

    A label applies when ``valid_from <= trade_date < valid_to`` (NULL ``valid_to`` is open);
    of several, the latest ``valid_from`` wins; none gives NULL. No bar is added or dropped: a fund's
    few labels come as one list, latest first, and each bar takes the first that covers it, so the
    bars are not sorted again.
    """
    label = F.struct((-F.unix_date("valid_from")).alias("latest"), normalize_industry().alias("industry"), "valid_from", "valid_to")
    labels = bounded_broadcast(industry_map.groupBy(F.col("symbol").alias("_sym")).agg(F.array_sort(F.collect_list(label)).alias("_labels")))
    day = F.col("trade_date")
    covering = F.filter("_labels", lambda x: (x["valid_from"] <= day) & (x["valid_to"].isNull() | (day < x["valid_to"])))
    joined = bars.join(labels, bars["symbol"] == labels["_sym"], "left")
    return joined.withColumn("industry", F.get(covering, F.lit(0))["industry"]).drop("_sym", "_labels")


def membership_condition(list_name: str, day: F.Column) -> F.Column:
    """A membership row of ``list_name`` that covers ``day``."""
    return (
        (F.col("list_name") == F.lit(list_name))
        & (F.col("added_on") <= day)
        & (F.col("removed_on").isNull() | (day < F.col("removed_on")))
    )


def universe_as_of(members: DataFrame, funds: DataFrame, list_name: str, day) -> DataFrame:
    """Funds in universe ``list_name`` on ``day``, with their trimmed names (NULL if unknown)."""
    d = F.lit(day).cast("date")
    syms = members.where(membership_condition(list_name, d)).select("symbol").distinct()
    names = funds.select("symbol", strip_spaces("fund_name").alias("fund_name"))
    return syms.join(names, "symbol", "left").select("symbol", "fund_name")


def restrict_to_universe(bars: DataFrame, members: DataFrame, list_name: str = "sector_core") -> DataFrame:
    """Keep bars whose fund is a member of ``list_name`` on the bar's own date.

    A left-semi join: overlapping memberships never duplicate a bar.
    """
    m = bounded_broadcast(
        members.where(F.col("list_name") == F.lit(list_name)).select(
            F.col("symbol").alias("_sym"), "added_on", "removed_on"
        )
    )
    cond = (
        (bars["symbol"] == m["_sym"])
        & (m["added_on"] <= bars["trade_date"])
        & (m["removed_on"].isNull() | (bars["trade_date"] < m["removed_on"]))
    )
    return bars.join(m, cond, "left_semi")
