"""Daily bars from any table Spark reads, and the fund universe of the original sector study.

``load_bars`` is for users who already hold one bar per fund and day (their own vendor's or an
exchange's file) rather than the raw message feed that ``operators.cleaning`` turns into bars.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlab.functions.exprs import nan_to_null
from factorlab.functions.joins import bounded_broadcast

BAR_SCHEMA = {
    "symbol": T.StringType(),
    "trade_date": T.DateType(),
    "open": T.DoubleType(),
    "high": T.DoubleType(),
    "low": T.DoubleType(),
    "close": T.DoubleType(),
    "volume": T.DoubleType(),
    "amount": T.DoubleType(),
    "shares_outstanding": T.DoubleType(),
}
REQUIRED = ("symbol", "trade_date", "high", "low", "close", "volume", "amount")


def load_bars(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: Mapping[str, str] | None = None,
    check_unique: bool = False,
) -> DataFrame:
    """Read daily bars into the bar schema: symbol, trade_date, prices, volume, amount.

    ``columns`` maps source column names to ours (for example ``{"Close": "close"}``). Columns of
    the bar schema are cast to its types; the symbol is trimmed and NaN numbers become NULL, so
    that they can never sort above every value. Other columns pass through unchanged, and
    ``open`` and ``shares_outstanding`` are optional. With ``check_unique`` a repeated
    (symbol, trade_date) fails the job that consumes the bars; the check is a window on the key,
    which the per-fund windows of the factors reuse.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    raw = reader.load(path)
    for src, ours in (columns or {}).items():
        raw = raw.withColumnRenamed(src, ours)
    missing = [c for c in REQUIRED if c not in raw.columns]
    if missing:
        raise ValueError(f"bar table lacks columns {missing}; map them with columns=")
    typed = {}
    for c, t in BAR_SCHEMA.items():
        if c in raw.columns:
            col = F.col(c).cast(t)
            typed[c] = nan_to_null(col) if isinstance(t, T.DoubleType) else col
    typed["symbol"] = F.trim(F.col("symbol").cast("string"))
    bars = raw.withColumns(typed)
    if check_unique:
        n = F.count(F.lit(1)).over(Window.partitionBy("symbol", "trade_date"))
        err = F.raise_error(F.concat(F.lit("repeated bar for "), F.col("symbol"), F.lit(" on "), F.col("trade_date").cast("string")))
        bars = bars.withColumn("_dup", F.when(n > 1, err)).where(F.col("_dup").isNull()).drop("_dup")
    return bars


# The 23 sector funds of the original study: six-digit code and fund name, in its order.
# Two codes carry the same name there; both are kept, and nothing joins or groups on the name.
STUDY_UNIVERSE = [
    ("159507", "广发国证通信ETF"),
    ("159512", "广发中证全指汽车ETF"),
    ("159542", "大成中证工程机械ETF"),
    ("159611", "广发中证全指电力ETF"),
    ("159666", "华夏中证全指运输ETF"),
    ("159745", "国泰中证全指建筑材料ETF"),
    ("159768", "房地产ETF"),
    ("159805", "传媒ETF"),
    ("159862", "食品ETF"),
    ("159870", "化工ETF"),
    ("159996", "国泰中证全指家电ETF"),
    ("159997", "天弘中证电子ETF"),
    ("159998", "天弘中证计算机ETF"),
    ("510630", "天弘中证计算机ETF"),
    ("512010", "易方达沪深300医药ETF"),
    ("512070", "非银ETF"),
    ("512400", "南方中证申万有色金属ETF"),
    ("512660", "国泰中证军工ETF"),
    ("512820", "中证银行ETF"),
    ("515210", "国泰中证钢铁ETF"),
    ("515220", "国泰中证煤炭ETF"),
    ("516090", "易方达中证新能源ETF"),
    ("516550", "嘉实中证大农业ETF"),
]


def load_universe(spark: SparkSession, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """A fixed fund universe ``symbol, fund_name``: read from ``path``, or the study's 23 funds."""
    if path is None:
        return spark.createDataFrame(STUDY_UNIVERSE, "symbol string, fund_name string")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(F.trim(F.col("symbol").cast("string")).alias("symbol"), F.col("fund_name").cast("string"))


def keep_funds(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep only the bars of funds listed in ``universe`` (a left-semi join on symbol).

    The universe is broadcast when its estimated size is within the checked bound, else joined
    by shuffle; a fund listed twice never duplicates a bar.
    """
    return bars.join(bounded_broadcast(universe.select("symbol")), "symbol", "left_semi")
