"""Breakout research jobs: ranges, setups, entries, exits and study trades.

Jobs with a ``store_dir`` read the bars loaded there; without one they read the landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.config import GRID_STOP_PCT, GRID_TARGET_MULT, Costs, Session, SetupRules
from rangebreak.operators import search, signals, trades
from rangebreak.plans.common import (SQL_DAYS, SQL_EXITS, SQL_LBARS, SQL_PERCENT_BRACKETS, SQL_RANGE_BRACKETS,
                                     day_bars, session_bars, sql_entries, sql_round)
from rangebreak.workspace import shared_dir

SESSION = Session()
RULES = SetupRules()
COSTS = Costs()


def session_localize(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every stored bar with its New York session date and minute of day."""
    return day_bars(spark, data_dir, SESSION, store_dir).select(
        "ticker", "ts", "date", "m", "open", "high", "low", "close", "volume")


def opening_range(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Opening range and setup validity of every ticker-day with bars."""
    return signals.opening_range(day_bars(spark, data_dir, SESSION, store_dir), SESSION, RULES)


def all_setup_bars(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return signals.setup_bars(session_bars(spark, data_dir, SESSION, store_dir=store_dir), SESSION, RULES)


def setup_bars(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bars after the opening range on every valid setup day, each with its day's range."""
    return all_setup_bars(spark, data_dir, store_dir).select(
        "ticker", "date", "ts", "m", "open", "high", "low", "close", "orb_high", "orb_low")


def _entries(spark: SparkSession, data_dir: str, cutoff_m: int | None) -> DataFrame:
    return signals.entries_only(signals.with_entry(all_setup_bars(spark, data_dir), cutoff_m, COSTS))


def breakout_entry(spark: SparkSession, data_dir: str, cutoff_m: int = 870) -> DataFrame:
    """First close outside the range before the cutoff per valid ticker-day, with the slipped entry price."""
    return _entries(spark, data_dir, cutoff_m).select(
        "ticker", "date", "direction", "entry_time", "signal_close", "entry_price", "orb_high", "orb_low")


def percent_bracket(spark: SparkSession, data_dir: str, sl_pct: float = 0.5, tp_mult: float = 2.0) -> DataFrame:
    """Stop and target a fixed percentage from each entry."""
    b = signals.with_bracket(_entries(spark, data_dir, SESSION.cutoff_m), signals.PercentBracket(sl_pct, tp_mult))
    return b.filter(F.col("risk") > 0).select("ticker", "date", "direction", "entry_price", "risk", "stop", "target")


def range_bracket(spark: SparkSession, data_dir: str, tp_mult: float = 2.0) -> DataFrame:
    """Stop at the far edge of the range, target twice the risk, per study entry (no cutoff)."""
    b = signals.with_bracket(_entries(spark, data_dir, None), signals.RangeBracket(tp_mult))
    return b.filter(F.col("risk") > 0).select("ticker", "date", "direction", "entry_price", "risk", "stop", "target")


def fixed_risk_size(spark: SparkSession, data_dir: str, budget: float = 100.0) -> DataFrame:
    """Shares per study entry for a fixed money risk."""
    b = signals.with_bracket(_entries(spark, data_dir, None), signals.RangeBracket(2.0)).filter(F.col("risk") > 0)
    return trades.fixed_risk_size(b, budget).select("ticker", "date", "risk", "shares")


def _percent_trades(spark: SparkSession, data_dir: str, sl_pct: float, tp_mult: float) -> DataFrame:
    entered = signals.with_entry(all_setup_bars(spark, data_dir), SESSION.cutoff_m, COSTS)
    return signals.resolve_trades(signals.with_bracket(entered, signals.PercentBracket(sl_pct, tp_mult)), SESSION)


def first_touch_exit(spark: SparkSession, data_dir: str, sl_pct: float = 0.5, tp_mult: float = 2.0) -> DataFrame:
    """Exit of each percent-bracketed entry: stop, target or the 15:55 close."""
    return (_percent_trades(spark, data_dir, sl_pct, tp_mult).filter(F.col("reason_exit").isNotNull())
            .select("ticker", "date", "direction", "entry_price", "exit_time", "exit_price", "reason_exit"))


def unclosed_entries(spark: SparkSession, data_dir: str, sl_pct: float = 0.5, tp_mult: float = 2.0) -> DataFrame:
    """Entries that no later bar closes because the day lacks a 15:55 bar and no level was touched."""
    return (_percent_trades(spark, data_dir, sl_pct, tp_mult).filter(F.col("reason_exit").isNull())
            .select("ticker", "date", "direction", "entry_time", "entry_price", "last_bar_ts", "last_close"))


def study_trades(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Study trades with entry, exit, levels and size (the wide form of ``orb_all_tickers``)."""
    return trades.study_trades(all_setup_bars(spark, data_dir, store_dir), COSTS, 100.0, 2.0, SESSION)


def orb_all_tickers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The all-symbol study trades: every valid ticker-day, range stop, twice-risk target, 100 risk."""
    return study_trades(spark, data_dir, store_dir).select(
        "ticker", "date", "month", "pnl", "reason", "dir", "orb_range", "orb_volume")


def walk_forward_grid(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stop and target chosen each month on the six months before, over every valid ticker-day."""
    shared_dir(spark)
    entered = signals.with_entry(all_setup_bars(spark, data_dir, store_dir), SESSION.cutoff_m, COSTS)
    # One row per month and grid point, read twice: for the months and for their results.
    return search.walk_forward_grid(search.monthly_grid(search.grid_exits(entered)).checkpoint())


def relative_volume(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Opening-range volume of each ticker-day against its previous 14 sessions."""
    from rangebreak.operators.relvol import relative_volume as rv
    return rv(opening_range(spark, data_dir, store_dir))


def relvol_screen(spark: SparkSession, data_dir: str, min_relvol: float | None = 1.0,
                  top_n: int | None = 20) -> DataFrame:
    """Valid setups whose relative volume clears the threshold, top N per day."""
    from rangebreak.operators.relvol import relvol_screen as screen
    return screen(relative_volume(spark, data_dir), min_relvol, top_n)


def relvol_portfolio(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """One account without margin that trades each day's most unusual openings side by side."""
    from rangebreak.operators.relvol import cash_portfolio, relative_volume as rv, relvol_screen as screen
    trades = study_trades(spark, data_dir, store_dir).withColumnRenamed("dir", "direction")
    return cash_portfolio(screen(rv(opening_range(spark, data_dir, store_dir))), trades, costs=COSTS)


def r_multiple_sweep(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """R-multiple statistics of the study trades under several relative-volume screens."""
    from rangebreak.operators.relvol import r_multiple_sweep as sweep
    shared_dir(spark)
    # One row per ticker-day each; the sweep reads both several times.
    return sweep(study_trades(spark, data_dir, store_dir).checkpoint(), relative_volume(spark, data_dir, store_dir).checkpoint())


# Reference SQL (DuckDB dialect, over views named like the landed tables) stating what the research
# jobs return; tests compare each job with its statement.
SESSION_LOCALIZE_SQL = "WITH " + SQL_LBARS + """
SELECT ticker, ts, date, m, open, high, low, close, volume FROM lbars"""

OPENING_RANGE_SQL = "WITH " + SQL_DAYS + """
SELECT ticker, date, day_bars, range_bars, orb_high, orb_low, width, orb_volume, valid FROM days"""

SETUP_BARS_SQL = "WITH " + SQL_DAYS + """
SELECT ticker, date, ts, m, open, high, low, close, orb_high, orb_low FROM setups"""

BREAKOUT_ENTRY_SQL = "WITH " + SQL_DAYS + sql_entries(870) + """
SELECT ticker, date, direction, entry_time, signal_close, entry_price, orb_high, orb_low FROM entries"""

PERCENT_BRACKET_SQL = "WITH " + SQL_DAYS + sql_entries(870) + SQL_PERCENT_BRACKETS + """
SELECT ticker, date, direction, entry_price, risk, stop, target FROM brackets"""

RANGE_BRACKET_SQL = "WITH " + SQL_DAYS + sql_entries(None) + SQL_RANGE_BRACKETS + """
SELECT ticker, date, direction, entry_price, risk, stop, target FROM brackets"""

FIRST_TOUCH_EXIT_SQL = "WITH " + SQL_DAYS + sql_entries(870) + SQL_PERCENT_BRACKETS + SQL_EXITS + """
SELECT ticker, date, direction, entry_price, exit_time, exit_price, reason_exit FROM exits"""

UNCLOSED_ENTRIES_SQL = "WITH " + SQL_DAYS + sql_entries(870) + SQL_PERCENT_BRACKETS + SQL_EXITS + """
SELECT b.ticker, b.date, b.direction, b.entry_time, b.entry_price, l.last_bar_ts, l.last_close
FROM brackets b
JOIN (SELECT ticker, date, max(ts) AS last_bar_ts, arg_max(close, ts) AS last_close FROM setups GROUP BY ticker, date) l
  USING (ticker, date)
WHERE NOT EXISTS (SELECT 1 FROM exits e WHERE e.ticker = b.ticker AND e.date = b.date)"""

FIXED_RISK_SIZE_SQL = "WITH " + SQL_DAYS + sql_entries(None) + SQL_RANGE_BRACKETS + """
SELECT ticker, date, risk, CAST(greatest(1, floor(1e2 / risk)) AS BIGINT) AS shares FROM brackets"""

ORB_ALL_TICKERS_SQL = "WITH " + SQL_DAYS + sql_entries(None) + SQL_RANGE_BRACKETS + SQL_EXITS + """
SELECT ticker, date, strftime(date, '%Y-%m') AS month,
       side * (exit_price - entry_price) * shares - greatest(shares * 1e-2, 2e0) AS pnl,
       reason_exit AS reason, direction AS dir, orb_high - orb_low AS orb_range, orb_volume
FROM (SELECT *, CAST(greatest(1, floor(1e2 / risk)) AS BIGINT) AS shares FROM exits)"""

SQL_GRID_POINTS = ", ".join(f"({sl}e0, {tp}e0)" for sl in GRID_STOP_PCT for tp in GRID_TARGET_MULT)

WALK_FORWARD_GRID_SQL = "WITH " + SQL_DAYS + sql_entries(870) + """, grid(sl, tp) AS (VALUES """ + SQL_GRID_POINTS + """
), levels AS (
  SELECT *, entry_price - side * risk AS stop, entry_price + side * risk * tp AS target
  FROM (SELECT *, entry_price * (sl / 1e2) AS risk FROM entries, grid) WHERE risk > 0
), bars_after AS (
  SELECT b.*, s.ts, s.m, s.close AS bar_close,
         CASE WHEN b.direction = 'LONG' THEN s.low <= b.stop ELSE s.high >= b.stop END AS stop_hit,
         CASE WHEN b.direction = 'LONG' THEN s.high >= b.target ELSE s.low <= b.target END AS target_hit
  FROM levels b JOIN setups s ON s.ticker = b.ticker AND s.date = b.date AND s.ts > b.entry_time
), results AS (
  SELECT sl, tp, CAST(date_trunc('month', date) AS DATE) AS month, CAST(greatest(1, floor(1e2 / risk)) AS BIGINT) AS shares,
         side * (CASE WHEN stop_hit THEN stop WHEN target_hit THEN target ELSE bar_close END - entry_price) AS gain
  FROM bars_after WHERE stop_hit OR target_hit OR m >= 955
  QUALIFY row_number() OVER (PARTITION BY ticker, date, sl, tp ORDER BY ts) = 1
), months AS (
  SELECT month, row_number() OVER (ORDER BY month) AS i, count(*) OVER () AS n FROM (SELECT DISTINCT month FROM results)
), totals AS (
  SELECT m.month, m.i, m.n, g.sl, g.tp, coalesce(sum(r.gain * r.shares - greatest(r.shares * 1e-2, 2e0)), 0) AS pnl,
         count(r.gain) AS trades
  FROM months m CROSS JOIN grid g LEFT JOIN results r ON r.month = m.month AND r.sl = g.sl AND r.tp = g.tp
  GROUP BY ALL
), tests AS (
  SELECT t.month, t.sl, t.tp, t.pnl, t.trades, sum(p.pnl) AS past FROM totals t
  JOIN totals p ON p.sl = t.sl AND p.tp = t.tp AND p.i BETWEEN t.i - 6 AND t.i - 1
  WHERE t.i > 6 AND t.n >= 8 GROUP BY ALL
)
SELECT strftime(month, '%Y-%m') AS test_month, sl, tp, past AS lookback_pnl, pnl AS test_pnl, trades AS test_trades,
       avg(pnl) OVER (PARTITION BY month) AS mean_pnl
FROM tests QUALIFY row_number() OVER (PARTITION BY month ORDER BY """ + sql_round("past") + """ DESC, sl, tp) = 1"""

SQL_RELVOL = SQL_DAYS + """, relvol AS (
  SELECT ticker, date, orb_volume, prev_avg, CASE WHEN prev_avg <> 0 THEN orb_volume / prev_avg END AS relvol, valid
  FROM (SELECT *, avg(orb_volume) OVER (PARTITION BY ticker ORDER BY date
                                        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS prev_avg
        FROM days WHERE range_bars >= 1)
)"""

RELATIVE_VOLUME_SQL = "WITH " + SQL_RELVOL + " SELECT * FROM relvol"

RELVOL_SCREEN_SQL = "WITH " + SQL_RELVOL + """
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, relvol FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY relvol DESC NULLS LAST, ticker) AS rank
  FROM relvol WHERE valid AND relvol >= 1.0)
WHERE rank <= 20"""
