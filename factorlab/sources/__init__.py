"""Readers for the raw feed, the reference tables and plain daily-bar tables, with explicit schemas."""

from factorlab.sources.bars import STUDY_UNIVERSE, keep_funds, load_bars, load_universe
from factorlab.sources.tables import (
    BAR_FEED_SCHEMA,
    read_bar_feed,
    read_fund_actions,
    read_funds,
    read_industry_map,
    read_share_changes,
    read_trade_calendar,
    read_universe_members,
    table_path,
)

__all__ = [
    "BAR_FEED_SCHEMA",
    "STUDY_UNIVERSE",
    "keep_funds",
    "load_bars",
    "load_universe",
    "read_bar_feed",
    "read_fund_actions",
    "read_funds",
    "read_industry_map",
    "read_share_changes",
    "read_trade_calendar",
    "read_universe_members",
    "table_path",
]
