"""Backtest jobs: trailing-score picks, the compounding breakout backtest, the stop/target grid,
and saving and registering runs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangebreak.config import Strategy
from rangebreak.functions.numeric import round_half_even
from rangebreak.operators import backtest as BT
from rangebreak.operators import search as S
from rangebreak.operators import trades as TR
from rangebreak.operators import universe as U
from rangebreak.operators.metrics import backtest_metrics as metrics_of
from rangebreak.plans.common import (SQL_DAY_RANGES, SQL_EXITS, SQL_LBARS, SQL_PERCENT_BRACKETS, SQL_SELECTED,
                                     SQL_ROLLUP, SQL_VENDOR_DAILY, bar_source, selected_tickers, sql_entries, sql_round, sql_setups,
                                     vendor_daily)
from rangebreak.plans.ingest import daily_bar_build, minute_bar_load
from rangebreak.plans.universe import universe_upsert
from rangebreak.sources.tables import read_parquet_if_present, read_table
from rangebreak.workspace import new_store_root, shared_dir

START, END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
STRATEGY = Strategy()


def _scored_daily(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    """Traded daily rows of the selected tickers (any date: scores look back before the calendar)."""
    return U.universe_scan(vendor_daily(spark, data_dir, store_dir), selected_tickers(spark, data_dir, store_dir), None, None)


def trailing_score(spark: SparkSession, data_dir: str, start: dt.date | None = START, end: dt.date | None = END,
                   store_dir: str | None = None) -> DataFrame:
    """Breakout score per selected ticker and calendar date over the previous 180 days (null bound: open)."""
    d = _scored_daily(spark, data_dir, store_dir)
    calendar = d.select("date").distinct()
    if start is not None:
        calendar = calendar.filter(F.col("date") >= F.lit(start))
    if end is not None:
        calendar = calendar.filter(F.col("date") <= F.lit(end))
    return BT.trailing_score(d, calendar, STRATEGY.score)


def daily_candidates(spark: SparkSession, data_dir: str, k: int = 1, start: dt.date | None = START,
                     end: dt.date | None = END, store_dir: str | None = None) -> DataFrame:
    """The ``k`` best-scored tickers per trading date."""
    return BT.daily_candidates(trailing_score(spark, data_dir, start, end, store_dir), k)


def orb_backtest(spark: SparkSession, data_dir: str, strategy: Strategy = STRATEGY, start: dt.date | None = None,
                 end: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """Trade rows of the main backtest for one parameter set, over all history unless bounded.

    Reads the bars, daily rows and universe that ``store_dir`` holds, and landed tables for the rest."""
    shared_dir(spark)
    # Picks feed both the bar scan and the sizing order; k rows a day, materialized once.
    picks = daily_candidates(spark, data_dir, strategy.k, start, end, store_dir).checkpoint()
    return BT.orb_backtest(bar_source(spark, data_dir, store_dir), picks, strategy, start, end)


def load_select_backtest(spark: SparkSession, data_dir: str, strategy: Strategy = STRATEGY,
                         store_dir: str | None = None) -> DataFrame:
    """The whole workflow: load the landed feeds into the stores, select the universe from the stored daily
    table, and backtest that selection on what is stored. Returns the trades; a rerun changes nothing."""
    store_dir = store_dir or new_store_root(spark, "workflow")
    minute_bar_load(spark, data_dir, store_dir)
    daily_bar_build(spark, data_dir, store_dir)
    universe_upsert(spark, data_dir, store_dir=store_dir)
    return orb_backtest(spark, data_dir, strategy, store_dir=store_dir)


ACCOUNT = "number int, folder string, through date, capital double, last_trade_id int"


def resume_backtest(spark: SparkSession, data_dir: str, store_dir: str, end: dt.date | None = None,
                    strategy: Strategy = STRATEGY) -> DataFrame:
    """Carry the backtest of a store on over the dates after those it traded, up to ``end``.

    The store keeps the trades of every run, and an account with a row for each: the last date it traded, the
    capital then and the last trade's id. Trades count once their run is in the account, so a run that stopped
    leaves nothing behind, and one without new dates changes nothing. Returns all trades with capital_after.
    """
    shared_dir(spark)
    runs = read_parquet_if_present(spark, os.path.join(store_dir, "account"), ACCOUNT)
    runs = sorted(runs.collect()) if runs is not None else []  # one row for each resume
    last = runs[-1] if runs else None
    start = last.through + dt.timedelta(days=1) if last else None
    picks = daily_candidates(spark, data_dir, strategy.k, start, end, store_dir).checkpoint()
    through = picks.agg(F.max("date")).first()[0]
    if through is not None:
        capital, trade_id = (last.capital, last.last_trade_id) if last else (strategy.capital.initial, 0)
        folder = new_store_root(spark, "trades", os.path.join(store_dir, "account_trades"))
        BT.continued_backtest(bar_source(spark, data_dir, store_dir), picks, strategy, start, through, capital, trade_id) \
            .write.parquet(folder)
        values = (F.lit(len(runs) + 1), F.lit(folder), F.lit(through), F.coalesce(F.max_by("capital_after", "trade_id"), F.lit(capital)),
                  F.coalesce(F.max("trade_id"), F.lit(trade_id)))
        names = [field.split()[0] for field in ACCOUNT.split(", ")]
        record = spark.read.parquet(folder).agg(*[value.alias(name) for value, name in zip(values, names, strict=True)])
        record.write.mode("append").parquet(os.path.join(store_dir, "account"))
        runs.append(record.first())
    if not runs:
        return BT.continued_backtest(bar_source(spark, data_dir, store_dir), picks, strategy)
    return spark.read.parquet(*[run.folder for run in runs])


def backtest_resume(spark: SparkSession, data_dir: str, split: dt.date = dt.date(2024, 6, 30),
                    store_dir: str | None = None) -> DataFrame:
    """The main backtest up to ``split``, then carried on from what it stored."""
    store_dir = store_dir or new_store_root(spark, "resumed")
    resume_backtest(spark, data_dir, store_dir, split)
    return resume_backtest(spark, data_dir, store_dir)


def point_in_time_backtest(spark: SparkSession, data_dir: str, strategy: Strategy = STRATEGY,
                           store_dir: str | None = None) -> DataFrame:
    """Backtest in which each month trades only tickers selected from data before that month.

    Writes all monthly selections with the dates they are valid for, then joins them to the trading days by
    ticker and month. Scores look back at a ticker's days before it was selected, too.
    """
    shared_dir(spark)
    store_dir = store_dir or new_store_root(spark, "universes")
    daily = vendor_daily(spark, data_dir, store_dir)
    path = os.path.join(store_dir, "monthly_universes")
    U.monthly_universes(daily).write.mode("overwrite").parquet(path)
    chosen = spark.read.parquet(path).select("ticker", "valid_from")

    def selected(days: DataFrame) -> DataFrame:
        month = F.trunc("date", "month")
        return days.withColumn("valid_from", month).join(chosen, ["ticker", "valid_from"], "left_semi").drop("valid_from")

    traded = U.universe_scan(daily, chosen, None, None)
    scores = BT.trailing_score(traded, selected(traded).select("date").distinct(), strategy.score)
    picks = BT.daily_candidates(selected(scores), strategy.k).checkpoint()
    return BT.orb_backtest(bar_source(spark, data_dir, store_dir), picks, strategy)


def trade_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net result of each stored trade from prices, shares and commission."""
    t = read_table(spark, data_dir, "trade_log").filter(F.col("exit_price").isNotNull())
    return TR.trade_pnl(t.drop("pnl_gross", "commission", "pnl_net"), STRATEGY.costs).select(
        "trade_uid", "pnl_gross", "commission", "pnl_net")


def compounding_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored backtest trades re-sized with capital carried across each run."""
    runs = read_table(spark, data_dir, "trade_runs").filter(F.col("strategy") == "ORB_v4").select("run_id")
    t = (read_table(spark, data_dir, "trade_log").join(runs, "run_id", "left_semi")
         .withColumn("risk", F.abs(F.col("entry_price") - F.col("stop_loss")))
         .filter(F.col("exit_price").isNotNull() & (F.col("risk") > 0))
         .select("run_id", "trade_id", "direction", "entry_price", "exit_price", "risk"))
    led = TR.compounding_ledger(t, by=["run_id"], order=["trade_id"], capital=STRATEGY.capital,
                                costs=STRATEGY.costs, risk_col="risk")
    return led.select("run_id", "trade_id", "shares", round_half_even(F.col("pnl_net")).alias("pnl_net"),
                      "capital_after")


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_date", T.TimestampNTZType()),
    T.StructField("strategy", T.StringType()), T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()), T.StructField("total_trades", T.LongType()),
    T.StructField("params_json", T.StringType())])


def params_json(v: str, sl: float | None, tp: float | None, start: str | None, end: str | None,
                max_daily_trades: int) -> str:
    """Run parameters as a JSON object, JSON null kept for missing values."""
    return json.dumps({"v": v, "sl": sl, "tp": tp, "start": start, "end": end, "max_daily_trades": max_daily_trades})


def register_run(runs: DataFrame, trades: DataFrame, strategy: str, now: dt.datetime, params: str) -> DataFrame:
    """The run record to append: next id after the greatest existing one (1 if none), the traded
    date span and count, and the parameters. No row when there are no trades."""
    nxt = runs.select((F.coalesce(F.max("run_id"), F.lit(0)) + 1).cast("bigint")).scalar()
    span = trades.agg(F.min("date").alias("period_start"), F.max("date").alias("period_end"),
                      F.count(F.lit(1)).alias("total_trades")).filter(F.col("total_trades") > 0)
    return span.select(nxt.alias("run_id"), F.lit(now).cast("timestamp_ntz").alias("run_date"),
                       F.lit(strategy).alias("strategy"), "period_start", "period_end",
                       F.col("total_trades").cast("bigint"), F.lit(params).alias("params_json"))


def _known_runs(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Run ids of the landed run table and of runs this store has registered already."""
    runs = read_table(spark, data_dir, "trade_runs").select("run_id")
    stored = read_parquet_if_present(spark, os.path.join(store_dir, "runs"))
    if stored is not None:
        runs = runs.unionByName(stored.select(F.col("run_id").cast("bigint")))
    return runs


def _latest_traded_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "trade_runs")
    tl = read_table(spark, data_dir, "trade_log")
    latest = (runs.join(tl.select("run_id").distinct(), "run_id", "left_semi")
              .agg(F.max("run_id").alias("run_id")).filter(F.col("run_id").isNotNull()))
    return runs, tl.join(latest, "run_id", "left_semi")


def write_trades(trades: DataFrame, store_dir: str) -> None:
    """Replace the stored trades of the runs in ``trades``; a large run is written by many tasks."""
    (trades.repartitionByRange("run_id", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(os.path.join(store_dir, "trades")))


def append_run(spark: SparkSession, record: DataFrame, store_dir: str) -> DataFrame:
    """Append a run record to the store's run table; returns that record read back."""
    path = os.path.join(store_dir, "runs")
    record = record.checkpoint()
    record.write.mode("append").parquet(path)
    return spark.read.parquet(path).join(record.select("run_id"), "run_id", "left_semi")


TRADE_SAVE_COLUMNS = ["run_id"] + BT.TRADE_COLUMNS


def trades_save(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the latest traded run's trades as the current trade list; returns that run read back."""
    shared_dir(spark)
    store_dir = store_dir or new_store_root(spark, "trades")
    _, t = _latest_traded_run(spark, data_dir)
    t = BT.round_trades(t.select(*TRADE_SAVE_COLUMNS)).withColumn("slippage", F.lit(0.0))
    t = t.checkpoint()
    if t.limit(1).count() > 0:
        write_trades(t, store_dir)
        stored = (spark.read.parquet(os.path.join(store_dir, "trades"))
                  .withColumn("run_id", F.col("run_id").cast("bigint")))
        return stored.join(t.select("run_id").distinct(), "run_id", "left_semi").select(*TRADE_SAVE_COLUMNS)
    return t.select(*TRADE_SAVE_COLUMNS)


def run_register(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append a run record for the latest traded run's trades to the run table; returns the new record."""
    shared_dir(spark)
    store_dir = store_dir or new_store_root(spark, "runs")
    _, t = _latest_traded_run(spark, data_dir)
    rec = register_run(_known_runs(spark, data_dir, store_dir), t, "ORB_v4", dt.datetime(2025, 2, 1),
                       params_json("v4", 0.5, 2.0, "2024-01-01", None, 1))
    return append_run(spark, rec, store_dir)


def save_run(spark: SparkSession, data_dir: str, trades: DataFrame, store_dir: str, params: str) -> DataFrame:
    """Store trades under the next run id and append the run's record with its metrics; returns the
    record. Without trades nothing is written."""
    known = _known_runs(spark, data_dir, store_dir)
    record = register_run(known, trades, "ORB_v4", dt.datetime.now().replace(microsecond=0), params).checkpoint()
    numbered = trades.withColumn("run_id", record.select("run_id").scalar())
    record = record.join(metrics_of(numbered, ["run_id"]).drop("total_trades"), "run_id")
    if trades.limit(1).count() == 0:
        return record
    write_trades(BT.round_trades(numbered), store_dir)
    return append_run(spark, record, store_dir)


def _iso(date: dt.date | None) -> str | None:
    return date.isoformat() if date else None


def backtest_run(spark: SparkSession, data_dir: str, strategy: Strategy = STRATEGY, start: dt.date | None = None,
                 end: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """The whole backtest job: run it, save its trades under a new run id, append the run record
    with its metrics. Returns the run record with the metrics."""
    shared_dir(spark)
    store_dir = store_dir or new_store_root(spark, "backtest")
    trades = orb_backtest(spark, data_dir, strategy, start, end, store_dir).checkpoint()
    params = params_json("v4", strategy.sl_pct, strategy.tp_mult, _iso(start), _iso(end), strategy.k)
    return save_run(spark, data_dir, trades, store_dir, params)


def _grid_inputs(spark: SparkSession, data_dir: str, strategy: Strategy, start: dt.date | None, end: dt.date | None,
                 store_dir: str | None):
    shared_dir(spark)
    picks = daily_candidates(spark, data_dir, 1, start, end, store_dir).checkpoint()
    entered = BT.candidate_setups(bar_source(spark, data_dir, store_dir), picks, strategy, start, end)
    return entered, picks


def parameter_grid(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                   store_dir: str | None = None) -> DataFrame:
    """Metrics of all 120 stop/target pairs on the same setups, one top pick per day."""
    shared_dir(spark)
    entered, picks = _grid_inputs(spark, data_dir, STRATEGY, start, end, store_dir)
    # The metrics read the grid's trades five times: materialize them once (k trades a day per point).
    trades = S.grid_trades(entered, picks, STRATEGY).checkpoint()
    return metrics_of(trades, S.GRID)


def grid_best(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The stored runs with the highest total net profit."""
    return S.grid_best(read_table(spark, data_dir, "trade_runs"), read_table(spark, data_dir, "trade_log"), n)


def grid_search_run(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                    store_dir: str | None = None) -> DataFrame:
    """The whole optimize job: setups once, 120-point grid, top 20 by net P&L, and the winner's trades
    saved with its run record. Returns the top 20 grid points with their metrics."""
    shared_dir(spark)
    store_dir = store_dir or new_store_root(spark, "grid")
    entered, picks = _grid_inputs(spark, data_dir, STRATEGY, start, end, store_dir)
    trades = S.grid_trades(entered, picks, STRATEGY).checkpoint()
    metrics = metrics_of(trades, S.GRID)
    order = [F.desc("total_pnl_net"), F.asc("sl"), F.asc("tp")]
    from pyspark.sql import Window
    top = metrics.orderBy(*order).limit(20)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).checkpoint()
    best = top.filter(F.col("rank") == 1).select("sl", "tp")
    win = trades.join(best, S.GRID, "left_semi").drop(*S.GRID)
    if best.limit(1).count() > 0:
        b = best.first()
        save_run(spark, data_dir, win, store_dir, params_json("v4", b["sl"], b["tp"], _iso(start), _iso(end), 1))
    return top


# Reference SQL (DuckDB dialect, over views named like the landed tables) stating what the backtest
# jobs return; tests compare each job with its statement.
SQL_2024 = " WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"


def sql_scores(period: str = "", tables: str = SQL_VENDOR_DAILY + ", " + SQL_SELECTED) -> str:
    """Scores on every calendar date, or on those that the condition ``period`` keeps. ``tables`` defines
    the daily rows (vdaily) and the selected tickers (selected)."""
    return tables + """, d AS (
  SELECT * FROM vdaily WHERE ticker IN (SELECT ticker FROM selected) AND volume > 0 AND close > 0
), cal AS (
  SELECT DISTINCT date FROM d""" + period + """
), scores AS (
  SELECT t.ticker, c.date,
         avg(d.volume * d.close) / 1e8 * avg((d.high - d.low) / greatest(d.close, 1e-2) * 100) AS score,
         count(*) AS rows
  FROM (SELECT DISTINCT ticker FROM d) t CROSS JOIN cal c
  JOIN d ON d.ticker = t.ticker AND d.date >= c.date - 180 AND d.date < c.date
  GROUP BY t.ticker, c.date HAVING count(*) >= 20
)"""


TRAILING_SCORE_SQL = "WITH " + sql_scores(SQL_2024) + " SELECT ticker, date, score, rows FROM scores"

DAILY_CANDIDATES_SQL = "WITH " + sql_scores(SQL_2024) + """
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, score FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, ticker) AS rank FROM scores)
WHERE rank <= 1"""

TRADE_PNL_SQL = """
SELECT trade_uid, pnl_gross, commission, pnl_gross - commission AS pnl_net FROM (
  SELECT trade_uid,
         (CASE direction WHEN 'LONG' THEN 1 WHEN 'SHORT' THEN -1 END) * (exit_price - entry_price) * shares AS pnl_gross,
         greatest(shares * 5e-3 * 2, 2e0) AS commission
  FROM trade_log WHERE exit_price IS NOT NULL)"""

COMPOUNDING_LEDGER_SQL = """
WITH RECURSIVE t AS (
  SELECT run_id, trade_id, CASE direction WHEN 'LONG' THEN 1e0 ELSE -1e0 END AS side, entry_price, exit_price,
         abs(entry_price - stop_loss) AS risk,
         row_number() OVER (PARTITION BY run_id ORDER BY trade_id) AS i
  FROM trade_log
  WHERE run_id IN (SELECT run_id FROM trade_runs WHERE strategy = 'ORB_v4')
    AND exit_price IS NOT NULL AND abs(entry_price - stop_loss) > 0
), ledger(run_id, i, trade_id, shares, net, cap) AS (
  SELECT DISTINCT run_id, 0, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), 1e4 FROM t
  UNION ALL
  SELECT run_id, i, trade_id, shares, net, cap + net FROM (
    SELECT *, side * (exit_price - entry_price) * shares - greatest(shares * 1e-2, 2e0) AS net FROM (
      SELECT t.run_id, t.i, t.trade_id, t.side, t.entry_price, t.exit_price, l.cap,
             CAST(least(greatest(1, floor(l.cap * 1e-2 / t.risk)), greatest(1, floor(l.cap * 95e-2 / t.entry_price)),
                        9223372036854774784e0) AS BIGINT) AS shares
      FROM ledger l JOIN t ON t.run_id = l.run_id AND t.i = l.i + 1))
)
SELECT run_id, trade_id, shares, """ + sql_round("net") + """ AS pnl_net, cap AS capital_after
FROM ledger WHERE i > 0"""

SQL_SAVED_RUN = """saved AS (
  SELECT max(run_id) AS run_id FROM trade_runs WHERE run_id IN (SELECT run_id FROM trade_log)
)"""

TRADES_SAVE_SQL = "WITH " + SQL_SAVED_RUN + """
SELECT run_id, trade_id, ticker, date, direction, entry_time, """ + sql_round("entry_price") + """ AS entry_price,
       exit_time, """ + sql_round("exit_price") + """ AS exit_price, shares,
       """ + sql_round("pnl_gross") + " AS pnl_gross, " + sql_round("pnl_net") + """ AS pnl_net,
       """ + sql_round("commission") + """ AS commission, 0e0 AS slippage,
       """ + sql_round("orb_high") + " AS orb_high, " + sql_round("orb_low") + " AS orb_low, " + \
    sql_round("stop_loss") + """ AS stop_loss, reason_exit
FROM trade_log WHERE run_id = (SELECT run_id FROM saved)"""

RUN_REGISTER_SQL = "WITH " + SQL_SAVED_RUN + """
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM trade_runs) AS run_id, TIMESTAMP '2025-02-01 00:00:00' AS run_date,
       'ORB_v4' AS strategy, min(date) AS period_start, max(date) AS period_end, count(*) AS total_trades,
       '{"v": "v4", "sl": 0.5, "tp": 2.0, "start": "2024-01-01", "end": null, "max_daily_trades": 1}' AS params_json
FROM trade_log WHERE run_id = (SELECT run_id FROM saved)
HAVING count(*) > 0"""

GRID_BEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_pnl_net DESC, run_id) AS INTEGER) AS rank, run_id, sl, tp, trades,
       total_pnl_net
FROM (SELECT r.run_id, CAST(json_extract_string(r.params_json, '$.sl') AS DOUBLE) AS sl,
             CAST(json_extract_string(r.params_json, '$.tp') AS DOUBLE) AS tp, t.trades, t.total_pnl_net
      FROM trade_runs r
      JOIN (SELECT run_id, count(*) AS trades, """ + sql_round("sum(pnl_net)") + """ AS total_pnl_net
            FROM trade_log GROUP BY run_id) t ON t.run_id = r.run_id)
QUALIFY rank <= 20"""

SQL_PICKS = """, picks AS (
  SELECT date, ticker, row_number() OVER (PARTITION BY date ORDER BY score DESC, ticker) AS rank FROM scores
  QUALIFY rank <= 1
)"""

SQL_BACKTEST = SQL_DAY_RANGES + sql_setups("picks") + sql_entries(870) + SQL_PERCENT_BRACKETS + SQL_EXITS + """,
t AS (
  SELECT e.*, row_number() OVER (ORDER BY e.date, p.rank, e.ticker) AS i
  FROM exits e JOIN picks p ON p.ticker = e.ticker AND p.date = e.date
), ledger(i, shares, gross, comm, cap) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), 1e4
  UNION ALL
  SELECT i, shares, gross, comm, cap + (gross - comm) FROM (
    SELECT *, greatest(shares * 1e-2, 2e0) AS comm FROM (
      SELECT *, side * (exit_price - entry_price) * shares AS gross FROM (
        SELECT t.i, t.side, t.entry_price, t.exit_price, l.cap,
               CAST(least(greatest(1, floor(l.cap * 1e-2 / t.risk)), greatest(1, floor(l.cap * 95e-2 / t.entry_price)))
                    AS BIGINT) AS shares
        FROM ledger l JOIN t ON t.i = l.i + 1)))
)
SELECT CAST(t.i AS INTEGER) AS trade_id, t.ticker, t.date, t.direction, t.entry_time,
       """ + sql_round("t.entry_price") + """ AS entry_price, t.exit_time, """ + sql_round("t.exit_price") + """ AS exit_price,
       CAST(l.shares AS INTEGER) AS shares, """ + sql_round("l.gross") + " AS pnl_gross, " + \
    sql_round("l.gross - l.comm") + " AS pnl_net, " + sql_round("l.comm") + """ AS commission, 0e0 AS slippage,
       """ + sql_round("t.orb_high") + " AS orb_high, " + sql_round("t.orb_low") + " AS orb_low, " + \
    sql_round("t.stop") + """ AS stop_loss, t.reason_exit
FROM t JOIN ledger l ON l.i = t.i"""

ORB_BACKTEST_SQL = "WITH RECURSIVE " + SQL_LBARS + ", " + sql_scores() + SQL_PICKS + SQL_BACKTEST
BACKTEST_RESUME_SQL = ORB_BACKTEST_SQL.replace("t.reason_exit\nFROM", "t.reason_exit, l.cap AS capital_after\nFROM")


def sql_top_n(daily: str, by: str) -> str:
    """The 50 best tickers per group ``by`` among the daily rows of the relation ``daily``."""
    return f"""SELECT {by}, ticker FROM (
    SELECT {by}, ticker, avg(close) AS price, avg(volume) AS volume, avg(tr) / avg(close) * 100 AS atr,
           avg(volume * close) / 1e8 * avg(tr) / avg(close) * 100 AS score
    FROM (SELECT *, greatest(high - low, abs(high - pc), abs(low - pc)) AS tr
          FROM (SELECT *, coalesce(lag(close) OVER (PARTITION BY {by}, ticker ORDER BY date), close) AS pc FROM {daily}))
    GROUP BY {by}, ticker HAVING count(*) >= 50)
  WHERE price > 1 AND volume > 0 AND atr > 0
  QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY score DESC, ticker) <= 50"""


SQL_STORED_DAILY = SQL_ROLLUP + ", " + SQL_VENDOR_DAILY.replace("vdaily", "vendor", 1) + """, vdaily AS (
  SELECT * FROM rollup UNION ALL SELECT * FROM vendor WHERE (ticker, date) NOT IN (SELECT (ticker, date) FROM rollup)
), recent AS (
  SELECT *, 0 AS every FROM vdaily WHERE date BETWEEN DATE '2024-06-30' AND DATE '2024-12-31' AND volume > 0 AND close > 0
), selected AS (
  """ + sql_top_n("recent", "every") + ")"

LOAD_SELECT_BACKTEST_SQL = "WITH RECURSIVE " + sql_scores(tables=SQL_STORED_DAILY) + SQL_PICKS + SQL_BACKTEST

SQL_MONTHLY_UNIVERSES = SQL_VENDOR_DAILY + """, months AS (
  SELECT CAST(m AS DATE) AS valid_from, CAST(m AS DATE) - 1 AS as_of
  FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), max(date) + INTERVAL 8 MONTH, INTERVAL 1 MONTH)) AS m FROM vdaily)
), lookbacks AS (
  SELECT valid_from, v.* FROM months JOIN vdaily v ON v.date BETWEEN as_of - INTERVAL 6 MONTH AND as_of
  WHERE volume > 0 AND close > 0
), universes AS (
  """ + sql_top_n("lookbacks", "valid_from") + """
), selected AS (SELECT DISTINCT ticker FROM universes)"""

POINT_IN_TIME_BACKTEST_SQL = "WITH RECURSIVE " + SQL_LBARS + ", " + sql_scores(tables=SQL_MONTHLY_UNIVERSES) + """, picks AS (
  SELECT s.date, s.ticker, row_number() OVER (PARTITION BY s.date ORDER BY s.score DESC, s.ticker) AS rank
  FROM scores s JOIN universes u ON u.ticker = s.ticker AND u.valid_from = date_trunc('month', s.date)
  WHERE s.date IN (SELECT d.date FROM d JOIN universes v ON v.ticker = d.ticker AND v.valid_from = date_trunc('month', d.date))
  QUALIFY rank <= 1
)""" + SQL_BACKTEST
