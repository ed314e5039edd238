"""Inputs shared by the jobs: the deduplicated bar store and its session-localized form."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.config import Session
from rangebreak.operators.bars import (PRICE_VALUES, bar_store_rows, day_partitioned, first_landed, localized_bars,
                                      whole_volume, within)
from rangebreak.sources.store import BarStore, DailyTable
from rangebreak.sources.tables import read_parquet_if_present, read_table

DAILY_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "vwap"]


def bar_source(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The bars of a loaded store, or the landed minute records if no store with bars is given."""
    store = BarStore(spark, os.path.join(store_dir, "bars")) if store_dir else None
    return store.read() if store and store.exists() else read_table(spark, data_dir, "bar_feed")


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar store rows from landed minute records: first landed version per ``(ticker, ts)``."""
    return bar_store_rows(read_table(spark, data_dir, "bar_feed"))


def session_bars(spark: SparkSession, data_dir: str, session: Session = Session(), days: DataFrame | None = None,
                 minutes: tuple[int, int] | None = None, store_dir: str | None = None) -> DataFrame:
    """Bars with their exchange-local session date and minute, partitioned by ``(ticker, date)``;
    ``minutes`` lets bars that can never fall in that local window be dropped before the shuffle."""
    return day_partitioned(bar_source(spark, data_dir, store_dir), session, days, minutes, PRICE_VALUES)


def day_bars(spark: SparkSession, data_dir: str, session: Session = Session(), store_dir: str | None = None) -> DataFrame:
    """Bars with their session date and minute, not repartitioned: input to per-day aggregates."""
    return localized_bars(bar_source(spark, data_dir, store_dir), session, values=PRICE_VALUES)


def regular_session_bars(spark: SparkSession, data_dir: str, session: Session = Session(),
                         since: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """Bars that may lie in the regular session, as input to the daily rollup (an aggregate, so the
    bars are not repartitioned by day first). ``since`` bounds the scan; earlier sessions may be partial."""
    bars = bar_source(spark, data_dir, store_dir)
    if since is not None:
        bars = within(bars, since - dt.timedelta(days=1), None)
    return localized_bars(bars, session, minutes=(session.open_m, session.close_m), values=PRICE_VALUES + ("vwap",))


def vendor_daily(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The daily table of a store; without one, vendor daily rows keyed by ``(ticker, UTC date of
    timestamp)``, earliest landed wins, volume null as 0."""
    from rangebreak.functions.timecols import epoch_ms_to_utc

    table = DailyTable(spark, os.path.join(store_dir, "daily")) if store_dir else None
    if table and table.exists():
        return table.rows().select(*DAILY_COLUMNS)
    raw = read_table(spark, data_dir, "daily_feed")
    rows = raw.select(
        "ticker", F.to_date(epoch_ms_to_utc("timestamp")).alias("date"), "open", "high", "low", "close",
        "volume", "vwap", "landed_at")
    first = first_landed(rows, key=("ticker", "date"), order=("landed_at",))
    return first.withColumn("volume", whole_volume("volume")).select(*DAILY_COLUMNS)


def universe_table(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The universe table of a store, or the landed snapshot if the store has none."""
    stored = read_parquet_if_present(spark, os.path.join(store_dir, "universe")) if store_dir else None
    return read_table(spark, data_dir, "universe_snapshot") if stored is None else stored


def selected_tickers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Tickers flagged in the universe selection (``in_top50`` true)."""
    return universe_table(spark, data_dir, store_dir).filter(F.col("in_top50")).select("ticker").distinct()


# Reference SQL (DuckDB dialect) over views named like the landed tables: fragments shared by the
# statements that state what each job returns. Tests run them beside the Spark jobs.
def sql_round(expr: str, places: int = 2) -> str:
    """Half-to-even rounding of a double on its scaled binary value."""
    return f"(round_even(CAST({expr} AS DOUBLE) * 1e{places}, 0) / 1e{places} + 0.0)"


SQL_BARS = """bars AS (
  SELECT ticker, make_timestamp(timestamp * 1000) AS ts, open, high, low, close,
         CAST(coalesce(round(volume), 0) AS BIGINT) AS volume, vwap, transactions AS num_trades,
         batch, landed_at, timestamp
  FROM (SELECT * FROM bar_feed
        WHERE ticker IS NOT NULL AND timestamp IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
          AND low IS NOT NULL AND close IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, timestamp
                                   ORDER BY landed_at, batch, open NULLS LAST, high NULLS LAST, low NULLS LAST,
                                            close NULLS LAST, volume NULLS LAST, vwap NULLS LAST,
                                            transactions NULLS LAST) = 1)
)"""

SQL_LBARS = SQL_BARS + """, lbars AS (
  SELECT *, CAST(lt AS DATE) AS date, CAST(hour(lt) * 60 + minute(lt) AS INTEGER) AS m
  FROM (SELECT *, (ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS lt FROM bars)
)"""

SQL_ROLLUP = SQL_LBARS + """, rollup AS (
  SELECT ticker, date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
         CAST(sum(volume) AS BIGINT) AS volume,
         sum(vwap * volume) FILTER (WHERE vwap IS NOT NULL) / CAST(sum(volume) AS DOUBLE) AS vwap
  FROM lbars WHERE m >= 570 AND m < 960
  GROUP BY ticker, date HAVING sum(volume) <> 0
)"""

SQL_DAY_RANGES = """, days AS (
  SELECT *, orb_high - orb_low AS width,
         coalesce(day_bars >= 30 AND range_bars >= 5 AND orb_high - orb_low > 1e-2, false) AS valid
  FROM (SELECT ticker, date, count(*) AS day_bars,
               count(*) FILTER (WHERE m >= 570 AND m < 600) AS range_bars,
               max(high) FILTER (WHERE m >= 570 AND m < 600) AS orb_high,
               min(low) FILTER (WHERE m >= 570 AND m < 600) AS orb_low,
               CAST(coalesce(sum(volume) FILTER (WHERE m >= 570 AND m < 600), 0) AS BIGINT) AS orb_volume
        FROM lbars GROUP BY ticker, date)
)"""


def sql_setups(only_days: str | None = None) -> str:
    """Setup bars of valid days; ``only_days`` names a CTE of (ticker, date) to keep."""
    keep = f" JOIN {only_days} k ON k.ticker = l.ticker AND k.date = l.date" if only_days else ""
    return f""", setups AS (
  SELECT l.ticker, l.date, l.ts, l.m, l.open, l.high, l.low, l.close, d.orb_high, d.orb_low, d.orb_volume
  FROM lbars l JOIN days d ON d.ticker = l.ticker AND d.date = l.date{keep}
  WHERE d.valid AND l.m >= 600 AND l.m <= 955
)"""


SQL_DAYS = SQL_LBARS + SQL_DAY_RANGES + sql_setups()


def sql_entries(cutoff: int | None) -> str:
    cut = f" AND m < {cutoff}" if cutoff is not None else ""
    return f""", entries AS (
  SELECT ticker, date, direction, ts AS entry_time, close AS signal_close,
         close * (1 + (CASE direction WHEN 'LONG' THEN 1 ELSE -1 END) * 5e-4) AS entry_price,
         orb_high, orb_low, orb_volume, CASE direction WHEN 'LONG' THEN 1 ELSE -1 END AS side
  FROM (SELECT *, CASE WHEN close > orb_high THEN 'LONG' ELSE 'SHORT' END AS direction
        FROM setups WHERE (close > orb_high OR close < orb_low){cut}
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ts) = 1)
)"""


SQL_PERCENT_BRACKETS = """, brackets AS (
  SELECT *, entry_price - side * risk AS stop, entry_price + side * risk * 2e0 AS target
  FROM (SELECT *, entry_price * (5e-1 / 1e2) AS risk FROM entries) WHERE risk > 0
)"""

SQL_RANGE_BRACKETS = """, brackets AS (
  SELECT *, entry_price + side * risk * 2e0 AS target
  FROM (SELECT *, side * (entry_price - stop) AS risk
        FROM (SELECT *, CASE WHEN direction = 'LONG' THEN orb_low ELSE orb_high END AS stop FROM entries))
  WHERE risk > 0
)"""

SQL_EXITS = """, touches AS (
  SELECT b.ticker, b.date, s.ts, s.m, s.close,
         CASE WHEN b.direction = 'LONG' THEN s.low <= b.stop ELSE s.high >= b.stop END AS stop_hit,
         CASE WHEN b.direction = 'LONG' THEN s.high >= b.target ELSE s.low <= b.target END AS target_hit
  FROM brackets b JOIN setups s ON s.ticker = b.ticker AND s.date = b.date AND s.ts > b.entry_time
), exits AS (
  SELECT b.*, t.ts AS exit_time,
         CASE WHEN t.stop_hit THEN 'stop' WHEN t.target_hit THEN 'target' ELSE 'eod' END AS reason_exit,
         CASE WHEN t.stop_hit THEN b.stop WHEN t.target_hit THEN b.target ELSE t.close END AS exit_price
  FROM brackets b JOIN (SELECT * FROM touches WHERE stop_hit OR target_hit OR m >= 955
                        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ts) = 1) t
    USING (ticker, date)
)"""

SQL_VENDOR_DAILY = """vdaily AS (
  SELECT ticker, date, open, high, low, close, CAST(coalesce(round(volume), 0) AS BIGINT) AS volume, vwap FROM (
    SELECT ticker, CAST(make_timestamp(timestamp * 1000) AS DATE) AS date, open, high, low, close, volume, vwap,
           landed_at FROM daily_feed)
  QUALIFY row_number() OVER (PARTITION BY ticker, date
                             ORDER BY landed_at, open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST,
                                      volume NULLS LAST, vwap NULLS LAST) = 1
)"""

SQL_SELECTED = """selected AS (SELECT DISTINCT ticker FROM universe_snapshot WHERE in_top50)"""
