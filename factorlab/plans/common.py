"""Shared building blocks of the jobs: clean bars and the factor panel from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.operators.cleaning import clean_bars
from factorlab.operators.factors import factor_panel
from factorlab.operators.reference import shares_as_of
from factorlab.sources.tables import read_bar_feed, read_share_changes, read_trade_calendar

# What the factors read of a bar.
FACTOR_INPUTS = ("symbol", "trade_date", "high", "low", "close", "volume", "amount")


def clean_bars_from(spark: SparkSession, tables_dir: str, **cut) -> DataFrame:
    """The clean bar table computed from ``bar_feed`` and ``trade_calendar``."""
    return clean_bars(read_bar_feed(spark, tables_dir), read_trade_calendar(spark, tables_dir), **cut)


def bars_with_shares(spark: SparkSession, tables_dir: str, bars: DataFrame | None = None) -> DataFrame:
    """Clean bars with the shares outstanding in force on each date."""
    bars = clean_bars_from(spark, tables_dir) if bars is None else bars
    return shares_as_of(bars, read_share_changes(spark, tables_dir))


def panel_from(spark: SparkSession, tables_dir: str, bars: DataFrame | None = None, keep: tuple[str, ...] = (), **params) -> DataFrame:
    """The factor panel (seven factors and ``fwd_return``) of every clean bar."""
    bars = clean_bars_from(spark, tables_dir, columns=FACTOR_INPUTS) if bars is None else bars
    return factor_panel(bars_with_shares(spark, tables_dir, bars), keep=keep, **params)
