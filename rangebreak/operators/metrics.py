"""Run metrics over trade tables. Every metric takes grouping columns ``by``, so one plan
serves a single run, all stored runs, or every point of a parameter grid at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangebreak.functions.numeric import round_half_even

INITIAL_CAPITAL = 10000.0
NO_LOSS_FACTOR = 999.0


def trade_stats(trades: DataFrame, by: list[str]) -> DataFrame:
    """Counts, win rate, mean win and loss, profit factor, total and mean holding minutes (a zero
    result is a loss; profit factor is 999 when nothing was lost)."""
    pnl = F.col("pnl_net")
    win, loss = pnl > 0, pnl <= 0
    minutes = F.timestamp_diff("SECOND", F.col("entry_time"), F.col("exit_time")) / 60.0
    agg = trades.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_trades"), F.count_if(win).alias("winning_trades"),
        F.count_if(loss).alias("losing_trades"),
        F.avg(F.when(win, pnl)).alias("_aw"), F.avg(F.when(loss, pnl)).alias("_al"),
        F.sum(F.when(win, pnl)).alias("_sw"), F.sum(F.when(loss, pnl)).alias("_sl"),
        F.sum(pnl).alias("_tot"), F.avg(minutes).alias("_dur"))
    pf = F.when(F.coalesce(F.col("_sl"), F.lit(0.0)) == 0, F.lit(NO_LOSS_FACTOR)).otherwise(
        F.coalesce(F.col("_sw"), F.lit(0.0)) / F.abs(F.col("_sl")))
    return agg.select(
        *by, F.col("total_trades").cast("int").alias("total_trades"),
        F.col("winning_trades").cast("int").alias("winning_trades"),
        F.col("losing_trades").cast("int").alias("losing_trades"),
        round_half_even(F.col("winning_trades") * 100.0 / F.col("total_trades")).alias("win_rate"),
        round_half_even(F.coalesce(F.col("_aw"), F.lit(0.0))).alias("avg_win"),
        round_half_even(F.coalesce(F.col("_al"), F.lit(0.0))).alias("avg_loss"),
        round_half_even(pf).alias("profit_factor"),
        round_half_even(F.col("_tot")).alias("total_pnl_net"),
        round_half_even(F.col("_dur"), 1).alias("avg_trade_duration"))


# Trades per bucket of a run's trade-id order; a bucket is the unit one task scans in order.
TRADE_ID_BUCKET = 4096


def trade_id_bucket() -> Column:
    return F.floor(F.col("trade_id") / F.lit(TRADE_ID_BUCKET))


def equity_path(trades: DataFrame, by: list[str], order: list[str], bucket: Column,
                capital: float = INITIAL_CAPITAL) -> DataFrame:
    """Adds seq (1, 2, ... in ``order``), equity, peak (never below starting capital) and drawdown %
    after each trade of each group ``by``.

    A two-level prefix scan, so no group has to sit in one task: ``bucket`` must never decrease
    along ``order`` (a coarsening of it, such as the trade date). Running sums and maxima are taken
    within each bucket, each bucket's total and best running sum are prefixed over the group's
    buckets (one row per bucket), and every trade adds its bucket's offset.
    """
    pnl = F.coalesce(F.col("pnl_net"), F.lit(0.0))
    within = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    local = (trades.withColumn("_b", bucket).withColumn("_ls", F.sum(pnl).over(within))
             .withColumn("_lm", F.max("_ls").over(within)).withColumn("_ln", F.count(F.lit(1)).over(within)))
    buckets = local.groupBy(*by, "_b").agg(F.sum(pnl).alias("_bs"), F.max("_ls").alias("_bm"),
                                           F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (buckets.withColumn("_off", F.coalesce(F.sum("_bs").over(before), F.lit(0.0)))
              .withColumn("_noff", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
              .withColumn("_top", F.col("_off") + F.col("_bm"))
              .withColumn("_prev", F.max("_top").over(before))
              .select(*by, "_b", "_off", "_noff", "_prev"))
    j = local.join(prefix, [*by, "_b"])
    equity = F.lit(capital) + (F.col("_off") + F.col("_ls"))
    peak = F.lit(capital) + F.greatest(F.lit(0.0), F.col("_prev"), F.col("_off") + F.col("_lm"))
    return (j.withColumn("seq", (F.col("_noff") + F.col("_ln")).cast("int"))
            .withColumn("equity", equity).withColumn("peak", peak)
            .withColumn("drawdown_pct", (F.col("equity") - F.col("peak")) / F.col("peak") * 100.0)
            .drop("_b", "_ls", "_lm", "_ln", "_off", "_noff", "_prev"))


def _raw_drawdown(trades: DataFrame, by: list[str]) -> DataFrame:
    return equity_path(trades, by, ["trade_id"], trade_id_bucket()).groupBy(*by).agg(
        F.least(F.min("drawdown_pct"), F.lit(0.0)).alias("_dd"))


def max_drawdown(trades: DataFrame, by: list[str]) -> DataFrame:
    """Deepest fall of equity below its running peak, in percent, in trade-id order."""
    return _raw_drawdown(trades, by).select(*by, round_half_even(F.col("_dd")).alias("max_drawdown_pct"))


def sharpe_sortino(trades: DataFrame, by: list[str]) -> DataFrame:
    """Annualized Sharpe and Sortino of daily money P&L on days with trades (0 when undefined)."""
    daily = trades.groupBy(*by, "date").agg(F.sum("pnl_net").alias("d"))
    neg = F.when(F.col("d") < 0, F.col("d"))
    s = daily.groupBy(*by).agg(
        F.count("d").alias("_n"), F.avg("d").alias("_mean"), F.stddev_samp("d").alias("_sd"),
        F.count(neg).alias("_nn"), F.stddev_samp(neg).alias("_nsd"))
    k = math.sqrt(252.0)
    sharpe = F.when((F.col("_n") >= 2) & (F.col("_sd") > 0), F.col("_mean") / F.col("_sd") * k).otherwise(0.0)
    sortino = F.when((F.col("_nn") >= 2) & (F.col("_nsd") > 0), F.col("_mean") / F.col("_nsd") * k).otherwise(0.0)
    return s.select(*by, round_half_even(sharpe).alias("sharpe_ratio"), round_half_even(sortino).alias("sortino_ratio"))


def calmar_ratio(trades: DataFrame, by: list[str], capital: float = INITIAL_CAPITAL,
                 drawdown: DataFrame | None = None) -> DataFrame:
    """Total return on starting capital per year (at least one) over the unrounded maximum drawdown.

    ``drawdown`` (by, ``_dd``) may be passed when the caller has computed it already."""
    tot = trades.groupBy(*by).agg(F.sum("pnl_net").alias("_tot"),
                                  F.datediff(F.max("date"), F.min("date")).alias("_span"))
    j = tot.join(drawdown if drawdown is not None else _raw_drawdown(trades, by), by)
    years = F.greatest(F.lit(1.0), F.col("_span") / 365.0)
    dd = F.abs(F.col("_dd"))
    calmar = F.when(dd == 0, F.lit(0.0)).otherwise(F.col("_tot") / capital / years * 100.0 / dd)
    return j.select(*by, round_half_even(calmar).alias("calmar_ratio"))


def backtest_metrics(trades: DataFrame, by: list[str]) -> DataFrame:
    """The thirteen run metrics in one row per group ``by``; groups without trades have no row.
    The drawdown path is computed once and serves both the maximum drawdown and Calmar."""
    dd = _raw_drawdown(trades, by)
    max_dd = dd.select(*by, round_half_even(F.col("_dd")).alias("max_drawdown_pct"))
    return (trade_stats(trades, by).join(max_dd, by)
            .join(sharpe_sortino(trades, by), by).join(calmar_ratio(trades, by, drawdown=dd), by))
