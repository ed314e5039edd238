"""Load jobs: landed vendor records into the bar store and the daily table, and load planning.

Write jobs take a store folder and return the table read back. When called as a query
with only a data folder, a fresh store folder is taken under the shared checkpoint
folder (``workspace.new_store_root``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.config import Session
from rangebreak.operators import bars as B
from rangebreak.operators import daily as D
from rangebreak.operators import loading as L
from rangebreak.plans.common import SQL_BARS, SQL_LBARS, SQL_ROLLUP, SQL_VENDOR_DAILY, bar_source, regular_session_bars, vendor_daily
from rangebreak.sources.store import BarStore, DailyTable, months_between
from rangebreak.sources.tables import read_parquet_if_present, read_table
from rangebreak.workspace import new_store_root

SESSION = Session()
LOAD_START, LOAD_END = dt.date(2023, 1, 1), dt.date(2024, 12, 31)


def bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed minute record as a bar row (UTC ts, whole volume); nothing filtered."""
    return B.normalize_bars(read_table(spark, data_dir, "bar_feed"))


def bars_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the bar table rules, one count per rule."""
    return B.schema_violations(read_table(spark, data_dir, "bar_feed"))


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append to the Parquet folder ``path`` the rows not already in it (compared on every column,
    nulls equal), so appending the same rows again, or after a failure, adds nothing."""
    if rows.limit(1).count() == 0:
        return
    rows = rows.distinct()
    seen = read_parquet_if_present(spark, path, rows.schema)
    if seen is not None:
        rows = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in rows.columns], "left_anti")
    if rows.limit(1).count() > 0:
        # Materialized first: the anti join reads the folder this append writes to.
        rows.checkpoint(eager=True).write.mode("append").parquet(path)


def quarantine(spark: SparkSession, bad: DataFrame, store_dir: str) -> None:
    """Keep incomplete records under ``store_dir/_quarantine``, each distinct record once."""
    append_new_rows(spark, bad, os.path.join(store_dir, "_quarantine"))


def load_bars(spark: SparkSession, raw: DataFrame, store_dir: str) -> DataFrame:
    """Load landed records into the bar store at ``store_dir``: quarantine incomplete records
    (appended under ``_quarantine``), keep the first landed version of each new key, append it.

    Rerunning with the same or overlapping records adds nothing twice.
    """
    ok, bad = B.split_quarantine(raw)
    quarantine(spark, bad, store_dir)
    store = BarStore(spark, os.path.join(store_dir, "bars"), SESSION)
    if span := time_span(ok):
        store.insert(B.first_landed_bars(ok), *span)
    return store.bars()


def time_span(raw: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """First and last bar time of landed records, from their timestamp column alone."""
    span = raw.agg(F.min("timestamp"), F.max("timestamp")).first()
    utc = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return None if span[0] is None else (utc(span[0]), utc(span[1]))


def minute_bar_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load all landed minute records into a bar store; returns the store read back."""
    store_dir = store_dir or new_store_root(spark, "minute_bar_load")
    return load_bars(spark, read_table(spark, data_dir, "bar_feed"), store_dir)


def bars_insert_ignore(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1),
                       store_dir: str | None = None) -> DataFrame:
    """Store built from records landed before ``cutoff``, then the later records inserted:
    keys already stored are ignored even if their prices differ."""
    store_dir = store_dir or new_store_root(spark, "bars_insert_ignore")
    raw = read_table(spark, data_dir, "bar_feed")
    lit = F.lit(cutoff).cast("timestamp_ntz")
    load_bars(spark, raw.filter(F.col("landed_at") < lit), store_dir)
    return load_bars(spark, raw.filter(F.col("landed_at") >= lit), store_dir)


def daily_rollup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Regular-session daily bars rolled up from the bars (New York dates)."""
    return D.daily_rollup(regular_session_bars(spark, data_dir, SESSION, store_dir=store_dir), SESSION)


def daily_direct_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Vendor daily aggregates loaded by UTC date; stored rows are never replaced."""
    store_dir = store_dir or new_store_root(spark, "daily_direct_load")
    table = DailyTable(spark, os.path.join(store_dir, "daily"))
    table.append_unseen(vendor_daily(spark, data_dir))
    return table.rows()


def daily_bar_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Daily table from vendor rows, then every rolled-up session replaces the vendor row of its key. The bars
    are those of the store, if it holds any."""
    store_dir = store_dir or new_store_root(spark, "daily_bar_build")
    table = DailyTable(spark, os.path.join(store_dir, "daily"))
    table.append_unseen(vendor_daily(spark, data_dir))
    table.replace(D.daily_rollup(regular_session_bars(spark, data_dir, SESSION, store_dir=store_dir), SESSION))
    return table.rows()


def daily_upsert(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2024, 7, 1),
                 store_dir: str | None = None) -> DataFrame:
    """Vendor daily table with the rollup of sessions from ``since`` on replacing matching keys."""
    store_dir = store_dir or new_store_root(spark, "daily_upsert")
    table = DailyTable(spark, os.path.join(store_dir, "daily"))
    table.append_unseen(vendor_daily(spark, data_dir))
    fresh = D.daily_rollup(regular_session_bars(spark, data_dir, SESSION, since), SESSION).filter(F.col("date") >= F.lit(since))
    table.replace(fresh)
    return table.rows()


def refresh(spark: SparkSession, raw: DataFrame, store_dir: str) -> DataFrame:
    """Add newly landed records to the bar store and rebuild the daily rows of every session that
    received a bar, from the stored bars of those sessions.

    The sessions to rebuild come from all incoming bars, not only the ones the store lacked, so a
    rerun after a stop between the two writes rebuilds the same days; rerunning changes nothing.
    The stored bars are read only within the incoming time range (widened by two days, which
    covers any session that range touches), then cut exactly to the touched sessions.
    """
    ok, bad = B.split_quarantine(raw)
    quarantine(spark, bad, store_dir)
    store = BarStore(spark, os.path.join(store_dir, "bars"), SESSION)
    table = DailyTable(spark, os.path.join(store_dir, "daily"))
    span = time_span(ok)
    if span is None:
        return table.rows()
    store.insert(B.first_landed_bars(ok), *span)
    lo, hi = span[0] - dt.timedelta(days=2), span[1] + dt.timedelta(days=2)
    touched = B.localize(B.parse_bars(ok).select("ticker", "ts"), SESSION).select("ticker", "date").distinct()
    stored = store.stored_within(months_between(lo, hi), lo, hi).drop("month")
    days = B.localize(stored, SESSION).join(touched, ["ticker", "date"], "left_semi")
    table.replace(D.daily_rollup(days, SESSION))
    return table.rows()


def incremental_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                        store_dir: str | None = None) -> DataFrame:
    """Store and daily table from records landed before ``cutoff``, then one refresh with the rest;
    the final daily table equals a full rollup."""
    store_dir = store_dir or new_store_root(spark, "incremental_refresh")
    raw = read_table(spark, data_dir, "bar_feed")
    lit = F.lit(cutoff).cast("timestamp_ntz")
    refresh(spark, raw.filter(F.col("landed_at") < lit), store_dir)
    return refresh(spark, raw.filter(F.col("landed_at") >= lit), store_dir)


def landing_audit(spark: SparkSession, data_dir: str, late_days: int = 1) -> DataFrame:
    """Per landed batch of minute records: new bars, replays, vendor corrections and late records."""
    raw = read_table(spark, data_dir, "bar_feed")
    ok, _ = B.split_quarantine(raw)
    return L.landing_audit(B.parse_bars(ok), B.first_landed_bars(ok), late_days)


def active_symbols(spark: SparkSession, data_dir: str, requested: list[str] | None = None) -> DataFrame:
    """Listed symbols to load, minus exclusions, trimmed and upper-cased; or those of ``requested``."""
    listed = read_table(spark, data_dir, "listings") if requested is None else \
        spark.createDataFrame([(symbol,) for symbol in requested], "symbol string")
    return L.active_symbols(listed, read_table(spark, data_dir, "exclusions"))


def date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day load chunks per active symbol and timespan over the load range."""
    return L.date_chunks(active_symbols(spark, data_dir), LOAD_START, LOAD_END, 30)


def pending_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of active symbols with no successful attempt yet."""
    return L.pending_chunks(date_chunks(spark, data_dir), read_table(spark, data_dir, "load_ledger"))


def load_log_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the landed attempts to an append-only attempt log, then return the latest-state view."""
    store_dir = store_dir or new_store_root(spark, "load_log")
    log_dir = os.path.join(store_dir, "attempts")
    append_new_rows(spark, read_table(spark, data_dir, "load_ledger").select(*L.LEDGER_COLUMNS), log_dir)
    return L.latest_attempts(spark.read.parquet(log_dir))


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks and offered rows per status of each chunk's latest attempt."""
    return L.load_progress(L.latest_attempts(read_table(spark, data_dir, "load_ledger")))


def backfill_plan(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ranges of sessions missing inside each ticker's stored history, to load again."""
    bars = bar_source(spark, data_dir, store_dir)
    bars = B.parse_bars(B.split_quarantine(bars)[0]) if "timestamp" in bars.columns else bars
    return L.backfill_plan(L.traded_sessions(bars, SESSION))


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor daily rows beside the days rolled up from minute bars."""
    return D.reconcile(vendor_daily(spark, data_dir), daily_rollup(spark, data_dir))


def _require_bars(raw: DataFrame) -> DataFrame:
    if raw.limit(1).count() == 0:
        raise ValueError("the bar store is empty: nothing to plan a refresh from")
    return raw


def refresh_plan(spark: SparkSession, data_dir: str, end: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """Range still to load per stored ticker from one high-water mark over all tickers."""
    return L.refresh_plan(_require_bars(read_table(spark, data_dir, "bar_feed")), end, per_ticker=False)


def refresh_plan_per_ticker(spark: SparkSession, data_dir: str, end: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """Range still to load per ticker from its own latest bar, so lagging tickers get filled."""
    return L.refresh_plan(read_table(spark, data_dir, "bar_feed"), end, per_ticker=True)


# Reference SQL (DuckDB dialect, over views named like the landed tables) stating what the load
# jobs return; tests compare each job with its statement.

BARS_NORMALIZE_SQL = """
SELECT ticker, make_timestamp(timestamp * 1000) AS ts, open, high, low, close,
       CAST(coalesce(round(volume), 0) AS BIGINT) AS volume, vwap, transactions AS num_trades, batch, landed_at
FROM bar_feed"""

BARS_SCHEMA_CHECK_SQL = """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT count(*) FILTER (WHERE ticker IS NULL) AS null_ticker,
         count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
         count(*) FILTER (WHERE open IS NULL) AS null_open,
         count(*) FILTER (WHERE high IS NULL) AS null_high,
         count(*) FILTER (WHERE low IS NULL) AS null_low,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         count(*) FILTER (WHERE volume IS NOT NULL AND volume <> floor(volume)) AS fractional_volume,
         count(*) FILTER (WHERE ticker IS NOT NULL AND timestamp IS NOT NULL)
           - count(DISTINCT (ticker, timestamp)) FILTER (WHERE ticker IS NOT NULL AND timestamp IS NOT NULL)
           AS duplicate_key
  FROM bar_feed
) UNPIVOT (violations FOR rule IN (null_ticker, null_timestamp, null_open, null_high, null_low, null_close,
                                   null_volume, fractional_volume, duplicate_key))"""

# The bar store after loading everything; loading in batches, by stream or with replays must equal it.
BAR_STORE_SQL = "WITH " + SQL_BARS + """
SELECT ticker, ts, open, high, low, close, volume, vwap, num_trades FROM bars"""

DAILY_ROLLUP_SQL = "WITH " + SQL_ROLLUP + """
SELECT ticker, date, open, high, low, close, volume, vwap FROM rollup"""

DAILY_DIRECT_LOAD_SQL = "WITH " + SQL_VENDOR_DAILY + """
SELECT ticker, date, open, high, low, close, volume, vwap FROM vdaily"""


def daily_replace_sql(since: str | None) -> str:
    """Vendor rows with the rollup (of sessions from ``since`` on, if given) replacing matching keys."""
    cond = f"WHERE date >= DATE '{since}'" if since else ""
    return "WITH " + SQL_ROLLUP + ", " + SQL_VENDOR_DAILY + f""", fresh AS (SELECT * FROM rollup {cond})
SELECT ticker, date, open, high, low, close, volume, vwap FROM fresh
UNION ALL
SELECT ticker, date, open, high, low, close, volume, vwap FROM vdaily
WHERE (ticker, date) NOT IN (SELECT (ticker, date) FROM fresh)"""


DAILY_BAR_BUILD_SQL = daily_replace_sql(None)
DAILY_UPSERT_SQL = daily_replace_sql("2024-07-01")

SQL_ACTIVE = """active AS (
  SELECT DISTINCT upper(trim(symbol)) AS ticker FROM listings WHERE symbol IS NOT NULL
  EXCEPT
  SELECT upper(trim(symbol)) FROM exclusions WHERE symbol IS NOT NULL
)"""

ACTIVE_SYMBOLS_SQL = "WITH " + SQL_ACTIVE + " SELECT ticker FROM active"

SQL_CHUNKS = SQL_ACTIVE + """, chunks AS (
  SELECT ticker, timespan, CAST(s AS DATE) AS chunk_start, least(CAST(s AS DATE) + 29, DATE '2024-12-31') AS chunk_end
  FROM active, (VALUES ('minute'), ('day')) AS t(timespan),
       generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 30 DAY) AS g(s)
)"""

DATE_CHUNKS_SQL = "WITH " + SQL_CHUNKS + " SELECT ticker, timespan, chunk_start, chunk_end FROM chunks"

PENDING_CHUNKS_SQL = "WITH " + SQL_CHUNKS + """
SELECT ticker, timespan, chunk_start, chunk_end FROM chunks c
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.status = 'ok' AND l.ticker = c.ticker
                  AND l.timespan = c.timespan AND l.chunk_start = c.chunk_start)"""

SQL_LATEST_ATTEMPTS = """latest AS (
  SELECT ticker, timespan, chunk_start, chunk_end, rows_downloaded, status, error_msg, downloaded_at
  FROM load_ledger
  QUALIFY row_number() OVER (PARTITION BY ticker, timespan, chunk_start
                             ORDER BY downloaded_at DESC, chunk_end DESC NULLS LAST,
                                      rows_downloaded DESC NULLS LAST, status DESC NULLS LAST,
                                      error_msg DESC NULLS LAST) = 1
)"""

LOAD_LOG_UPSERT_SQL = "WITH " + SQL_LATEST_ATTEMPTS + " SELECT * FROM latest"

LOAD_PROGRESS_SQL = "WITH " + SQL_LATEST_ATTEMPTS + """
SELECT status, count(*) AS chunks, CAST(coalesce(sum(rows_downloaded), 0) AS BIGINT) AS rows
FROM latest GROUP BY status"""

REFRESH_PLAN_SQL = """
SELECT ticker, CAST(make_timestamp((SELECT max(timestamp) FROM bar_feed) * 1000) AS DATE) + 1 AS start,
       DATE '2025-01-31' AS "end"
FROM (SELECT DISTINCT ticker FROM bar_feed)
WHERE CAST(make_timestamp((SELECT max(timestamp) FROM bar_feed) * 1000) AS DATE) + 1 <= DATE '2025-01-31'"""

REFRESH_PLAN_PER_TICKER_SQL = """
SELECT ticker, start, DATE '2025-01-31' AS "end" FROM (
  SELECT ticker, CAST(make_timestamp(max(timestamp) * 1000) AS DATE) + 1 AS start FROM bar_feed GROUP BY ticker)
WHERE start <= DATE '2025-01-31'"""

BACKFILL_PLAN_SQL = "WITH " + SQL_LBARS + """, traded AS (
  SELECT DISTINCT ticker, date FROM lbars WHERE m >= 570 AND m < 960
), missed AS (
  SELECT t.ticker, c.date, c.n - row_number() OVER (PARTITION BY t.ticker ORDER BY c.date) AS run
  FROM (SELECT ticker, min(date) AS first, max(date) AS last FROM traded GROUP BY ticker) t
  JOIN (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM traded)) c
    ON c.date BETWEEN t.first AND t.last
  WHERE (t.ticker, c.date) NOT IN (SELECT (ticker, date) FROM traded)
)
SELECT ticker, min(date) AS start, max(date) AS "end", count(*) AS sessions FROM missed GROUP BY ticker, run"""

DAILY_RECONCILIATION_SQL = "WITH " + SQL_ROLLUP + ", " + SQL_VENDOR_DAILY + """
SELECT ticker, date, CASE WHEN v.close IS NULL THEN 'bars' WHEN r.close IS NULL THEN 'vendor' ELSE 'both' END AS found_in,
       v.close AS vendor_close, r.close AS bar_close, v.volume AS vendor_volume, r.volume AS bar_volume,
       100 * (r.close / nullif(v.close, 0) - 1) AS close_diff_pct,
       CAST(r.volume AS DOUBLE) / nullif(v.volume, 0) AS volume_ratio
FROM vdaily v FULL JOIN rollup r USING (ticker, date)"""

LANDING_AUDIT_SQL = "WITH " + SQL_BARS + """, rec AS (
  SELECT ticker, make_timestamp(timestamp * 1000) AS ts, open, high, low, close, batch, landed_at,
         min(landed_at) OVER (PARTITION BY ticker, CAST(make_timestamp(timestamp * 1000) AS DATE)) AS day_first
  FROM bar_feed
  WHERE ticker IS NOT NULL AND timestamp IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL
)
SELECT r.batch, min(r.landed_at) AS landed_at, count(*) AS records,
       count(*) FILTER (WHERE r.landed_at = b.landed_at AND r.batch = b.batch) AS new_bars,
       count(*) FILTER (WHERE (r.landed_at, r.batch) > (b.landed_at, b.batch)) AS replays,
       count(*) FILTER (WHERE (r.landed_at, r.batch) > (b.landed_at, b.batch)
                        AND NOT (r.open = b.open AND r.high = b.high AND r.low = b.low AND r.close = b.close))
         AS changed_replays,
       count(*) FILTER (WHERE r.landed_at > r.day_first + INTERVAL 1 DAY) AS late_records
FROM rec r LEFT JOIN bars b ON b.ticker = r.ticker AND b.ts = r.ts
GROUP BY r.batch"""
