"""Reports over the stored trade table: run metrics, filters, equity curves and P&L breakdowns.

Every report covers all stored runs at once, grouped by ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rangebreak.operators import metrics as M
from rangebreak.operators import reports as R
from rangebreak.plans.common import sql_round as r2
from rangebreak.sources.tables import read_table

BY = ["run_id"]
METRIC_COLUMNS = ["run_id", "total_trades", "winning_trades", "losing_trades", "win_rate", "avg_win", "avg_loss",
                  "profit_factor", "total_pnl_net", "max_drawdown_pct", "sharpe_ratio", "sortino_ratio",
                  "calmar_ratio", "avg_trade_duration"]


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_log")


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, win rate, means, profit factor, total and holding minutes per run."""
    return M.trade_stats(_trades(spark, data_dir), BY)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest percentage fall below the running equity peak per run, in trade order."""
    return M.max_drawdown(_trades(spark, data_dir), BY)


def sharpe_sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized Sharpe and Sortino of daily P&L per run."""
    return M.sharpe_sortino(_trades(spark, data_dir), BY)


def calmar_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized return over maximum drawdown per run."""
    return M.calmar_ratio(_trades(spark, data_dir), BY)


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen run metrics, one row per run."""
    return M.backtest_metrics(_trades(spark, data_dir), BY).select(*METRIC_COLUMNS)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored run record."""
    return R.latest_run(read_table(spark, data_dir, "trade_runs"))


def trades_filter(spark: SparkSession, data_dir: str, ticker: str | None = None, direction: str | None = "long",
                  reason: str | None = None, last: int | None = 150) -> DataFrame:
    """Stored trades by optional ticker, direction and exit reason, newest first."""
    return R.trades_filter(_trades(spark, data_dir), ticker, direction, reason, last)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity and drawdown after each trade per run."""
    return R.equity_curve(_trades(spark, data_dir))


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_pnl(_trades(spark, data_dir))


def pnl_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pnl_by_ticker(_trades(spark, data_dir))


def pnl_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pnl_by_reason(_trades(spark, data_dir))


def pnl_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pnl_by_direction(_trades(spark, data_dir))


def pnl_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pnl_by_weekday(_trades(spark, data_dir))


def pnl_histogram(spark: SparkSession, data_dir: str, step: float = 20.0) -> DataFrame:
    return R.pnl_histogram(_trades(spark, data_dir), step)


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_profile(_trades(spark, data_dir))


def winners_losers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.winners_losers(_trades(spark, data_dir), n)


# Reference SQL (DuckDB dialect, over views named like the landed tables) stating what the report
# jobs return; tests compare each job with its statement.
SQL_SIDE = "CASE direction WHEN 'LONG' THEN 1 WHEN 'SHORT' THEN -1 END"

SQL_STATS = """stats AS (
  SELECT run_id, CAST(n AS INTEGER) AS total_trades, CAST(w AS INTEGER) AS winning_trades,
         CAST(l AS INTEGER) AS losing_trades, """ + r2("w * 100.0 / n") + """ AS win_rate,
         """ + r2("coalesce(aw, 0)") + " AS avg_win, " + r2("coalesce(al, 0)") + """ AS avg_loss,
         """ + r2("CASE WHEN coalesce(sl, 0) = 0 THEN 999 ELSE coalesce(sw, 0) / abs(sl) END") + """ AS profit_factor,
         """ + r2("tot") + " AS total_pnl_net, " + r2("dur", 1) + """ AS avg_trade_duration
  FROM (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE pnl_net > 0) AS w,
               count(*) FILTER (WHERE pnl_net <= 0) AS l,
               avg(pnl_net) FILTER (WHERE pnl_net > 0) AS aw, avg(pnl_net) FILTER (WHERE pnl_net <= 0) AS al,
               sum(pnl_net) FILTER (WHERE pnl_net > 0) AS sw, sum(pnl_net) FILTER (WHERE pnl_net <= 0) AS sl,
               sum(pnl_net) AS tot, avg(date_diff('second', entry_time, exit_time) / 60.0) AS dur
        FROM trade_log GROUP BY run_id)
)"""

SQL_DRAWDOWN = """path AS (
  SELECT run_id, (equity - peak) / peak * 100 AS dd FROM (
    SELECT run_id, equity,
           greatest(1e4, max(equity) OVER (PARTITION BY run_id ORDER BY trade_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak
    FROM (SELECT run_id, trade_id,
                 1e4 + sum(coalesce(pnl_net, 0)) OVER (PARTITION BY run_id ORDER BY trade_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
          FROM trade_log))
), drawdown AS (SELECT run_id, least(min(dd), 0) AS dd FROM path GROUP BY run_id)"""

SQL_RATIOS = """daily AS (
  SELECT run_id, date, sum(pnl_net) AS d FROM trade_log GROUP BY run_id, date
), ratios AS (
  SELECT run_id,
         """ + r2("CASE WHEN n >= 2 AND sd > 0 THEN mean / sd * sqrt(252) ELSE 0 END") + """ AS sharpe_ratio,
         """ + r2("CASE WHEN nn >= 2 AND nsd > 0 THEN mean / nsd * sqrt(252) ELSE 0 END") + """ AS sortino_ratio
  FROM (SELECT run_id, count(d) AS n, avg(d) AS mean, stddev_samp(d) AS sd,
               count(d) FILTER (WHERE d < 0) AS nn, stddev_samp(d) FILTER (WHERE d < 0) AS nsd
        FROM daily GROUP BY run_id)
)"""

SQL_CALMAR = SQL_DRAWDOWN + """, calmar AS (
  SELECT t.run_id, """ + r2("CASE WHEN abs(dd.dd) = 0 THEN 0 "
                            "ELSE t.tot / 1e4 / greatest(1, t.span / 365.0) * 100 / abs(dd.dd) END") + """ AS calmar_ratio
  FROM (SELECT run_id, sum(pnl_net) AS tot, max(date) - min(date) AS span FROM trade_log GROUP BY run_id) t
  JOIN drawdown dd USING (run_id)
)"""

TRADE_STATS_SQL = "WITH " + SQL_STATS + " SELECT * FROM stats"

MAX_DRAWDOWN_SQL = "WITH " + SQL_DRAWDOWN + " SELECT run_id, " + r2("dd") + " AS max_drawdown_pct FROM drawdown"

SHARPE_SORTINO_SQL = "WITH " + SQL_RATIOS + " SELECT * FROM ratios"

CALMAR_RATIO_SQL = "WITH " + SQL_CALMAR + " SELECT * FROM calmar"

BACKTEST_METRICS_SQL = "WITH " + SQL_STATS + ", " + SQL_RATIOS + ", " + SQL_CALMAR + """
SELECT s.run_id, total_trades, winning_trades, losing_trades, win_rate, avg_win, avg_loss, profit_factor,
       total_pnl_net, """ + r2("d.dd") + """ AS max_drawdown_pct, sharpe_ratio, sortino_ratio, calmar_ratio,
       avg_trade_duration
FROM stats s JOIN drawdown d USING (run_id) JOIN ratios USING (run_id) JOIN calmar USING (run_id)"""

LATEST_RUN_SQL = "SELECT * FROM trade_runs ORDER BY run_id DESC LIMIT 1"

TRADES_FILTER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY entry_time DESC, trade_uid DESC) AS INTEGER) AS pos, trade_uid, run_id,
       ticker, direction, entry_time, pnl_net, reason_exit
FROM trade_log WHERE direction = 'LONG' QUALIFY pos <= 150"""

EQUITY_CURVE_SQL = """
WITH path AS (
  SELECT *, greatest(1e4, max(equity) OVER w) AS peak,
         last_value(equity) OVER (PARTITION BY run_id ORDER BY entry_time, trade_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final
  FROM (SELECT run_id, trade_id, entry_time, pnl_net,
               CAST(row_number() OVER (PARTITION BY run_id ORDER BY entry_time, trade_id) AS INTEGER) AS seq,
               1e4 + sum(coalesce(pnl_net, 0)) OVER (PARTITION BY run_id ORDER BY entry_time, trade_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
        FROM trade_log)
  WINDOW w AS (PARTITION BY run_id ORDER BY entry_time, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, seq, trade_id, entry_time, pnl_net, """ + r2("equity") + " AS equity, " + \
    r2("(equity - peak) / peak * 100") + " AS drawdown_pct, " + r2("final") + " AS final_capital, " + \
    r2("(final - 1e4) / 1e4 * 100") + """ AS return_pct
FROM path"""


def _summary_sql(keys: str, select_keys: str, wins: bool = True) -> str:
    extra = (", count(*) FILTER (WHERE pnl_net > 0) AS wins, "
             + r2("100.0 * count(*) FILTER (WHERE pnl_net > 0) / count(*)", 1) + " AS win_rate") if wins else ""
    return (f"SELECT {select_keys}, count(*) AS trades, " + r2("sum(pnl_net)") + " AS pnl, " + r2("avg(pnl_net)")
            + f" AS avg_pnl{extra} FROM trade_log GROUP BY {keys}")


MONTHLY_PNL_SQL = ("SELECT run_id, month, trades, pnl, wins, avg_pnl, win_rate FROM ("
                   + _summary_sql("run_id, strftime(date, '%Y-%m')", "run_id, strftime(date, '%Y-%m') AS month") + ")")

PNL_BY_REASON_SQL = _summary_sql("run_id, reason_exit", "run_id, reason_exit", wins=False)

PNL_BY_DIRECTION_SQL = _summary_sql("run_id, direction", "run_id, direction")

PNL_BY_WEEKDAY_SQL = _summary_sql("run_id, dayofweek(date), dayname(date)",
                                  "run_id, CAST(dayofweek(date) AS INTEGER) AS day_num, dayname(date) AS day_name")

PNL_BY_TICKER_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY pnl DESC, ticker) AS INTEGER) AS rank FROM (
  SELECT run_id, ticker, count(*) AS trades, """ + r2("sum(pnl_net)") + " AS pnl, " + r2("avg(pnl_net)") + """ AS avg_pnl,
         count(*) FILTER (WHERE pnl_net > 0) AS wins,
         coalesce(sum(pnl_net) FILTER (WHERE pnl_net > 0), 0) AS gross_win,
         coalesce(sum(pnl_net) FILTER (WHERE pnl_net <= 0), 0) AS gross_loss,
         """ + r2("100.0 * count(*) FILTER (WHERE pnl_net > 0) / count(*)", 1) + """ AS win_rate,
         """ + r2("CASE WHEN coalesce(sum(pnl_net) FILTER (WHERE pnl_net <= 0), 0) = 0 THEN 999 "
                  "ELSE coalesce(sum(pnl_net) FILTER (WHERE pnl_net > 0), 0) "
                  "/ abs(sum(pnl_net) FILTER (WHERE pnl_net <= 0)) END") + """ AS profit_factor
  FROM trade_log GROUP BY run_id, ticker)"""

PNL_HISTOGRAM_SQL = """
SELECT run_id, CAST(floor(pnl_net / 20e0) * 20e0 AS DOUBLE) AS bucket, count(*) AS trades
FROM trade_log WHERE pnl_net IS NOT NULL GROUP BY ALL"""

RUN_PROFILE_SQL = """
WITH daily AS (SELECT run_id, date, sum(pnl_net) AS d, count(*) AS n FROM trade_log GROUP BY run_id, date),
days AS (SELECT run_id, count(*) AS days, count(*) FILTER (WHERE d > 0) AS wd, sum(n) AS n,
                max(n) AS max_trades_per_day FROM daily GROUP BY run_id),
per AS (SELECT run_id, count(DISTINCT ticker) AS tickers, count(*) FILTER (WHERE direction = 'LONG') AS longs,
               count(*) FILTER (WHERE direction = 'SHORT') AS shorts,
               count(*) FILTER (WHERE reason_exit = 'stop') AS stops,
               count(*) FILTER (WHERE reason_exit = 'target') AS targets,
               count(*) FILTER (WHERE reason_exit = 'eod') AS eods
        FROM trade_log GROUP BY run_id)
SELECT run_id, days, wd * 100.0 / days AS pct_winning_days, n / days AS avg_trades_per_day,
       CAST(max_trades_per_day AS BIGINT) AS max_trades_per_day, tickers, longs, shorts, stops, targets, eods
FROM days JOIN per USING (run_id)"""

WINNERS_LOSERS_SQL = """
WITH per AS (SELECT run_id, ticker, count(*) AS trades, """ + r2("sum(pnl_net)") + """ AS pnl
             FROM trade_log GROUP BY run_id, ticker),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pnl DESC, ticker) AS b,
                  row_number() OVER (PARTITION BY run_id ORDER BY pnl, ticker) AS w FROM per)
SELECT run_id, 'best' AS side, CAST(b AS INTEGER) AS rank, ticker, trades, pnl FROM ranked WHERE b <= 10
UNION ALL
SELECT run_id, 'worst', CAST(w AS INTEGER), ticker, trades, pnl FROM ranked WHERE w <= 10"""
