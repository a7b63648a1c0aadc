"""Jobs that write adjusted bars, industry indices, sector universes and an industry rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import market, rotation
from factorlab.operators.cleaning import BAR_COLUMNS
from factorlab.operators.reference import attach_industry
from factorlab.operators.research import industry_factor_means
from factorlab.plans.common import clean_bars_from, panel_from
from factorlab.plans.storage import read_keyed, write_keyed
from factorlab.session import fresh_dir
from factorlab.sources.tables import read_fund_actions, read_industry_map


def _written(rows: DataFrame, name: str, key: list[str], by_year: bool = True) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    write_keyed(rows, path, key, by_year)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def build_adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean bars adjusted for splits and distributions, so that returns hold across them."""
    rows = market.adjust_bars(clean_bars_from(spark, tables_dir), read_fund_actions(spark, tables_dir))
    return _written(rows, "adjusted-bars", ["symbol", "trade_date"])


def build_industry_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily index bars of each industry, on which factors can run as on a fund's bars."""
    bars = market.adjust_bars(clean_bars_from(spark, tables_dir), read_fund_actions(spark, tables_dir))
    rows = market.industry_index(attach_industry(bars, read_industry_map(spark, tables_dir)))
    return _written(rows, "industry-index", ["industry", "trade_date"])


def build_sector_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the membership list of the most traded fund per industry, chosen anew each year."""
    rows = market.sector_universe(attach_industry(clean_bars_from(spark, tables_dir), read_industry_map(spark, tables_dir)))
    return _written(rows, "sector-universe", ["industry", "added_on"], by_year=False)


def industry_rotation_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each month, hold the industries that score best on six factors and sell the worst.

    Factors are weighted by their correlations with returns in earlier months only. Writes the
    legs, which it returns, and each month's long-short return.
    """
    out_dir = out_dir or fresh_dir(spark, "industry-rotation")
    write_keyed(clean_bars_from(spark, tables_dir), f"{out_dir}/clean_bars", ["symbol", "trade_date"])
    bars = read_keyed(spark, f"{out_dir}/clean_bars", BAR_COLUMNS)
    industries = read_industry_map(spark, tables_dir)
    dates = rotation.month_ends(bars)  # twelve rows a year
    month_end_rows = panel_from(spark, tables_dir, bars=bars).join(F.broadcast(dates), "trade_date", "left_semi")
    means = industry_factor_means(attach_industry(month_end_rows, industries))
    index = market.industry_index(attach_industry(market.adjust_bars(bars, read_fund_actions(spark, tables_dir)), industries))
    write_keyed(rotation.rotation_legs(means, rotation.next_returns(index, dates)), f"{out_dir}/legs", ["trade_date", "industry"], by_year=False)
    legs = spark.read.parquet(f"{out_dir}/legs")
    write_keyed(rotation.monthly_returns(legs), f"{out_dir}/monthly_returns", ["trade_date"], by_year=False)
    return legs
