"""Stop/target parameter grid on shared setups, and ranking of stored runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangebreak.config import GRID_STOP_PCT, GRID_TARGET_MULT, Strategy
from rangebreak.functions.numeric import round_half_even
from rangebreak.operators import signals
from rangebreak.operators.backtest import compound_closed
from rangebreak.operators.metrics import backtest_metrics
from rangebreak.operators.trades import fixed_risk_size, trade_pnl

GRID = ["sl", "tp"]


def grid_points(stop_pcts=GRID_STOP_PCT, target_mults=GRID_TARGET_MULT):
    """The grid as an array column of (sl, tp) structs, to explode next to the rows that need it."""
    return F.array(*[F.struct(F.lit(float(s)).alias("sl"), F.lit(float(t)).alias("tp"))
                     for s in stop_pcts for t in target_mults])


def grid_exits(entered: DataFrame, strategy: Strategy = Strategy(), stop_pcts=GRID_STOP_PCT,
               target_mults=GRID_TARGET_MULT) -> DataFrame:
    """Closed trades of every ticker-day for every grid point, not sized yet.

    Entries are found once. Only bars that could be a first touch for some bracket (new lows
    or highs since entry, and the end-of-day bar) are fanned out over the grid; exits are
    then resolved per ``(ticker, date, sl, tp)`` within the same partitioning.
    """
    cand = signals.touch_candidates(entered, strategy.session)
    fanned = cand.select("*", F.explode(grid_points(stop_pcts, target_mults)).alias("_g")).select(
        "*", F.col("_g.sl").alias("sl"), F.col("_g.tp").alias("tp")).drop("_g")
    bracketed = signals.with_bracket(fanned, signals.PercentBracket("sl", "tp"))
    closed = signals.resolve_trades(bracketed, strategy.session, keys=tuple(GRID))
    return closed.filter(F.col("reason_exit").isNotNull())


def grid_trades(entered: DataFrame, picks: DataFrame, strategy: Strategy = Strategy(),
                stop_pcts=GRID_STOP_PCT, target_mults=GRID_TARGET_MULT) -> DataFrame:
    """Stored-trade rows for every grid point, each compounded in its own group."""
    return compound_closed(grid_exits(entered, strategy, stop_pcts, target_mults), picks, strategy, GRID)


def monthly_grid(exits: DataFrame, strategy: Strategy = Strategy(), budget: float = 100.0) -> DataFrame:
    """Trades and net P&L per grid point and month (its first day), each trade sized for the same money risk."""
    sized = trade_pnl(fixed_risk_size(exits, budget), strategy.costs)
    return sized.groupBy(*GRID, F.trunc("date", "month").alias("month")).agg(
        F.sum("pnl_net").alias("pnl"), F.count(F.lit(1)).alias("trades"))


def walk_forward_grid(monthly: DataFrame, lookback: int = 6, min_months: int = 8, stop_pcts=GRID_STOP_PCT,
                      target_mults=GRID_TARGET_MULT) -> DataFrame:
    """Each month, the grid point that earned most in the ``lookback`` trade months before it, and what it
    then earned, beside the mean of all points.

    ``monthly`` is ``monthly_grid`` output. Trade months are those with a trade at any point; a point without
    trades in a month earned 0 there. Totals are compared in cents; ties go to the smaller stop, then the
    smaller target. Fewer than ``min_months`` trade months give no rows. Everything here has a row per
    month and grid point, however many trades there were.
    """
    months = monthly.select("month").distinct().withColumns(
        {"_i": F.row_number().over(Window.orderBy("month")), "_months": F.count(F.lit(1)).over(Window.partitionBy())})
    every = months.select("*", F.inline(grid_points(stop_pcts, target_mults)))
    past = Window.partitionBy(*GRID).orderBy("month").rowsBetween(-lookback, -1)
    none = {"pnl": 0.0, "trades": 0}
    filled = every.join(monthly, ["month", *GRID], "left").fillna(none).withColumn("lookback_pnl", F.sum("pnl").over(past))
    tests = filled.filter((F.col("_i") > lookback) & (F.col("_months") >= min_months))
    best = Window.partitionBy("month").orderBy(F.desc(round_half_even("lookback_pnl")), *GRID)
    ranked = tests.withColumns({"mean_pnl": F.avg("pnl").over(Window.partitionBy("month")), "_rank": F.row_number().over(best)})
    return ranked.filter(F.col("_rank") == 1).select(
        F.date_format("month", "yyyy-MM").alias("test_month"), *GRID, "lookback_pnl", F.col("pnl").alias("test_pnl"),
        F.col("trades").cast("bigint").alias("test_trades"), "mean_pnl")


def parameter_grid(entered: DataFrame, picks: DataFrame, strategy: Strategy = Strategy(),
                   stop_pcts=GRID_STOP_PCT, target_mults=GRID_TARGET_MULT) -> tuple[DataFrame, DataFrame]:
    """(trades, metrics) for every grid point; metrics hold one row per point that traded."""
    t = grid_trades(entered, picks, strategy, stop_pcts, target_mults)
    return t, backtest_metrics(t, GRID)


def grid_best(runs: DataFrame, trades: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` stored runs by total net P&L (ties by run id), with sl and tp from their parameters."""
    per = trades.groupBy("run_id").agg(F.count(F.lit(1)).alias("trades"),
                                       round_half_even(F.sum("pnl_net")).alias("total_pnl_net"))
    r = runs.select("run_id", F.get_json_object("params_json", "$.sl").cast("double").alias("sl"),
                    F.get_json_object("params_json", "$.tp").cast("double").alias("tp"))
    j = r.join(per, "run_id")
    order = [F.desc("total_pnl_net"), F.asc("run_id")]
    top = j.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "run_id", "sl", "tp", "trades",
                      "total_pnl_net")
