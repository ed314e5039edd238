"""Universe selection jobs over the vendor daily rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from rangebreak.operators import universe as U
from rangebreak.plans.common import SQL_SELECTED, SQL_VENDOR_DAILY, selected_tickers, universe_table, vendor_daily
from rangebreak.sources.tables import read_table
from rangebreak.workspace import new_store_root, shared_dir

AS_OF = dt.date(2024, 12, 31)
NOW = dt.datetime(2025, 1, 2)
SCAN_START, SCAN_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def daily_features(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = 6,
                   store_dir: str | None = None) -> DataFrame:
    """True range, dollar volume, range % and return per ticker-day in the lookback."""
    return U.daily_features(vendor_daily(spark, data_dir, store_dir), as_of, months)


def universe_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, store_dir: str | None = None) -> DataFrame:
    """Per-ticker liquidity and volatility over the lookback, with the breakout score."""
    return U.universe_metrics(daily_features(spark, data_dir, as_of, store_dir=store_dir))


def approx_universe_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Universe metrics with a sketch-based median volume, for ranking many tickers cheaply."""
    m = U.universe_metrics(daily_features(spark, data_dir, as_of), approx_median=True)
    return m.select("ticker", "days", "avg_volume", "median_volume", "avg_dollar_volume", "avg_atr_pct", "orb_score")


def universe_top_n(spark: SparkSession, data_dir: str, n: int = 50, as_of: dt.date = AS_OF,
                   store_dir: str | None = None) -> DataFrame:
    """The ``n`` best breakout scores among sane tickers."""
    return U.universe_top_n(universe_metrics(spark, data_dir, as_of, store_dir), n)


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the selection."""
    return U.universe_summary(universe_top_n(spark, data_dir))


def universe_upsert(spark: SparkSession, data_dir: str, now: dt.datetime = NOW, store_dir: str | None = None) -> DataFrame:
    """Clear all flags, upsert the new top 50 and replace the store's universe table with the result;
    returns that table. The first time, the landed snapshot is the table to start from. Winners are
    selected from the store's daily table, if it has one."""
    shared_dir(spark)
    store_dir = store_dir or new_store_root(spark, "universe")
    return _store_selection(spark, data_dir, universe_top_n(spark, data_dir, store_dir=store_dir), now, store_dir)


def _store_selection(spark: SparkSession, data_dir: str, top: DataFrame, now: dt.datetime, store_dir: str) -> DataFrame:
    path = os.path.join(store_dir, "universe")
    table = U.universe_upsert(universe_table(spark, data_dir, store_dir), top, now)
    table.checkpoint().write.mode("overwrite").parquet(path)  # one row per ticker; it may replace its own source
    return spark.read.parquet(path)


def universe_selection(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole selection job: metrics, top 50, the new universe table, and the summary of the
    selection (returned)."""
    shared_dir(spark)
    store_dir = store_dir or new_store_root(spark, "universe")
    top = universe_top_n(spark, data_dir, store_dir=store_dir).checkpoint()  # 50 rows, for the table and the summary
    _store_selection(spark, data_dir, top, NOW, store_dir)
    return U.universe_summary(top)


def universe_listing(spark: SparkSession, data_dir: str, selected_only: bool = True) -> DataFrame:
    """The stored universe by descending dollar volume."""
    return U.universe_listing(read_table(spark, data_dir, "universe_snapshot"), selected_only)


def universe_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded daily rows of the selected tickers in the scan range."""
    d = U.universe_scan(vendor_daily(spark, data_dir), selected_tickers(spark, data_dir), SCAN_START, SCAN_END)
    return d.select("ticker", "date", "open", "high", "low", "close", "volume")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a selected ticker has a daily row, within the scan range."""
    return U.trading_calendar(vendor_daily(spark, data_dir), selected_tickers(spark, data_dir), SCAN_START, SCAN_END)


# Reference SQL (DuckDB dialect, over views named like the landed tables) stating what the selection
# jobs return; tests compare each job with its statement.
TRADING_CALENDAR_SQL = "WITH " + SQL_VENDOR_DAILY + ", " + SQL_SELECTED + """
SELECT DISTINCT date FROM vdaily
WHERE ticker IN (SELECT ticker FROM selected) AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

UNIVERSE_SCAN_SQL = "WITH " + SQL_VENDOR_DAILY + ", " + SQL_SELECTED + """
SELECT ticker, date, open, high, low, close, volume FROM vdaily
WHERE ticker IN (SELECT ticker FROM selected) AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND volume > 0 AND close > 0"""

UNIVERSE_LISTING_SQL = """
SELECT ticker, avg_dollar_volume, avg_daily_volume, avg_atr_pct, avg_price, in_top50, last_updated,
       CAST(row_number() OVER (ORDER BY avg_dollar_volume DESC NULLS LAST, ticker) AS INTEGER) AS pos
FROM universe_snapshot WHERE in_top50"""
