"""Data-quality and reference-data jobs over the feed, the clean bars and the fund tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.operators import quality, reference
from factorlab.operators.cleaning import bar_candidates, validate_feed
from factorlab.plans.common import clean_bars_from, panel_from
from factorlab.sources.tables import (
    read_bar_feed,
    read_funds,
    read_industry_map,
    read_trade_calendar,
    read_universe_members,
)

BAR_OUT = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "amount"]
DEFAULT_UNIVERSE = "sector_core"
DEFAULT_UNIVERSE_DAY = "2020-06-30"


def bar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open days inside each fund's trading life with no clean bar."""
    return quality.bar_gaps(clean_bars_from(spark, tables_dir), read_trade_calendar(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the vendor delivered more than once, and whether the copies are identical."""
    return quality.redeliveries(read_bar_feed(spark, tables_dir))


def restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars whose values changed after first publication, and by how much."""
    validated = validate_feed(read_bar_feed(spark, tables_dir), read_trade_calendar(spark, tables_dir))
    return quality.restatements(bar_candidates(validated))


def orphan_feed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund codes with clean bars that are missing from the fund list."""
    return quality.orphan_symbols(clean_bars_from(spark, tables_dir), read_funds(spark, tables_dir))


def bars_outside_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars dated before listing or on or after delisting."""
    return quality.bars_outside_listing(clean_bars_from(spark, tables_dir), read_funds(spark, tables_dir))


def stale_price_runs(spark: SparkSession, tables_dir: str, min_bars: int = 3) -> DataFrame:
    """Runs of at least ``min_bars`` consecutive bars with an unchanged close."""
    return quality.stale_runs(clean_bars_from(spark, tables_dir, columns=("symbol", "trade_date", "close", "volume")), min_bars)


def fund_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund names shared by several codes, so that no report joins or groups on name."""
    return quality.name_collisions(read_funds(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per open day: funds that rose, fell or stayed flat, and total money traded."""
    return quality.market_breadth(clean_bars_from(spark, tables_dir))


def publication_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate publication-lag percentiles per message kind."""
    return quality.publication_lags(read_bar_feed(spark, tables_dir))


def approx_active_funds_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct funds with a clean bar per calendar month."""
    return quality.active_funds_by_month(clean_bars_from(spark, tables_dir))


def approx_factor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of each factor over the whole panel."""
    return quality.factor_quantiles(panel_from(spark, tables_dir))


def factor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per factor and year, how many clean bars have a value."""
    return quality.factor_coverage(panel_from(spark, tables_dir))


def universe_as_of(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_UNIVERSE, day: str = DEFAULT_UNIVERSE_DAY) -> DataFrame:
    """Members of research universe ``list_name`` on ``day``, with their trimmed names."""
    return reference.universe_as_of(read_universe_members(spark, tables_dir), read_funds(spark, tables_dir), list_name, day)


def restrict_to_universe(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_UNIVERSE) -> DataFrame:
    """Clean bars of funds that are members of ``list_name`` on the bar's own date."""
    bars = clean_bars_from(spark, tables_dir).select(*BAR_OUT)
    return reference.restrict_to_universe(bars, read_universe_members(spark, tables_dir), list_name)


def attach_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean bar's level-1 industry in force on its date (trimmed, lower case)."""
    bars = clean_bars_from(spark, tables_dir).select("symbol", "trade_date")
    return reference.attach_industry(bars, read_industry_map(spark, tables_dir)).select("symbol", "trade_date", "industry")
