"""Explicit schemas and readers for the vendor feed and the reference tables.

Every reader takes the folder that holds the tables (one ``<name>.parquet`` each, or any format
Spark reads) and returns a DataFrame with a fixed schema, so that a vendor adding or retyping a
column is caught at the scan instead of deep inside a job. Readers select only declared columns,
which lets Spark prune everything else at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("kind", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

FUNDS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("fund_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("delist_date", T.DateType()),
        T.StructField("tracking_index", T.StringType()),
        T.StructField("mgmt_fee_pct", T.DoubleType()),
    ]
)

INDUSTRY_MAP_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

SHARE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("shares_outstanding", T.DoubleType()),
        T.StructField("announced_at", T.TimestampType()),
    ]
)

UNIVERSE_MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("removed_on", T.DateType()),
    ]
)

TRADE_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("cal_date", T.DateType()),
        T.StructField("is_open", T.BooleanType()),
    ]
)

FUND_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("unit_ratio", T.DoubleType()),
        T.StructField("cash_per_unit", T.DoubleType()),
        T.StructField("announced_at", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir}/{name}")


def read_bar_feed(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The raw daily-bar feed: one row per vendor message, redeliveries included."""
    return _read(spark, tables_dir, "bar_feed", BAR_FEED_SCHEMA, fmt)


def read_funds(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Fund list, one row per fund code."""
    return _read(spark, tables_dir, "funds", FUNDS_SCHEMA, fmt)


def read_industry_map(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Level-1 industry of each fund with its validity interval."""
    return _read(spark, tables_dir, "industry_map", INDUSTRY_MAP_SCHEMA, fmt)


def read_share_changes(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Shares outstanding as announced, restatements included."""
    return _read(spark, tables_dir, "share_changes", SHARE_CHANGES_SCHEMA, fmt)


def read_fund_actions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Unit splits and cash distributions as announced, later announcements included."""
    return _read(spark, tables_dir, "fund_actions", FUND_ACTIONS_SCHEMA, fmt)


def read_universe_members(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Membership intervals of the research universes."""
    return _read(spark, tables_dir, "universe_members", UNIVERSE_MEMBERS_SCHEMA, fmt)


def read_trade_calendar(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per calendar day with its open flag."""
    return _read(spark, tables_dir, "trade_calendar", TRADE_CALENDAR_SCHEMA, fmt)
