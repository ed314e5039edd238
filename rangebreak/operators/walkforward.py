"""Walk-forward study of ticker-selection criteria over monthly folds.

Folds are rows, not a driver loop: every run, fold, ticker and criterion is evaluated
in one plan. Lookback windows are joined as equi-joins on calendar month (each fold
is expanded into the months its lookback covers), never as a range or cross join.
Trade inputs need run_id, ticker, date and pnl_net.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangebreak.functions.numeric import round_half_even
from rangebreak.operators.metrics import NO_LOSS_FACTOR

FOLD = ["run_id", "test_month"]
# Selection criteria in the order that breaks ties between equally good ones.
CRITERIA = ["dollar_volume", "range_pct", "score", "win_rate", "profit_factor", "pnl"]


def monthly_trades(trades: DataFrame) -> DataFrame:
    """Trades per run, ticker and month (its first day): count, P&L, winners, gains and losses.

    Folds are made of whole months, so every later step reads this small table, not the trades.
    """
    pnl = F.col("pnl_net")
    return trades.groupBy("run_id", "ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(pnl), F.lit(0.0)).alias("pnl"), F.count_if(pnl > 0).alias("wins"),
        F.coalesce(F.sum(F.when(pnl > 0, pnl)), F.lit(0.0)).alias("gains"),
        F.coalesce(F.sum(F.when(pnl <= 0, pnl)), F.lit(0.0)).alias("losses"))


def walk_forward_folds(monthly: DataFrame, lookback: int = 6, min_months: int = 8) -> DataFrame:
    """Each trade month from the ``lookback + 1``-th on is a test month; its lookback runs from the
    first day of the trade month ``lookback`` places earlier to the last day of the previous one.
    Months without trades are skipped; runs with fewer than ``min_months`` trade months have no folds."""
    months = monthly.select("run_id", F.col("month").alias("m")).distinct()
    w = Window.partitionBy("run_id").orderBy("m")
    f = (months.withColumn("i", F.row_number().over(w))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("run_id")))
         .withColumn("_first", F.lag("m", lookback).over(w)).withColumn("_prev", F.lag("m", 1).over(w)))
    f = f.filter((F.col("_n") >= min_months) & (F.col("i") > lookback))
    return f.select("run_id", F.date_format("m", "yyyy-MM").alias("test_month"),
                    F.col("_first").alias("lookback_start"), F.last_day("_prev").alias("lookback_end"),
                    F.col("m").alias("test_start"), F.last_day("m").alias("test_end"))


def fold_tickers(monthly: DataFrame) -> DataFrame:
    """The tickers a run traded at all: the candidates of each of its folds."""
    return monthly.select("run_id", "ticker").distinct()


def _lookback_months(folds: DataFrame) -> DataFrame:
    months = F.sequence(F.col("lookback_start"), F.trunc("lookback_end", "month"), F.expr("INTERVAL 1 MONTH"))
    return folds.select(*FOLD, F.explode(months).alias("month"))


def _spine(folds: DataFrame, tickers: DataFrame) -> DataFrame:
    return folds.select(*FOLD).join(tickers, "run_id")


def fold_price_metrics(daily: DataFrame, folds: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per fold and fold ticker, lookback mean volume, dollar volume, range % and score (0 without rows)."""
    lm = _lookback_months(folds).join(tickers, "run_id")
    parts = {"avg_volume": F.col("volume"), "avg_dollar_volume": F.col("volume") * F.col("close"),
             "avg_range_pct": (F.col("high") - F.col("low")) / F.greatest(F.col("close"), F.lit(0.01)) * 100.0}
    months = daily.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        *[F.sum(value.cast("double")).alias(f"{name}_sum") for name, value in parts.items()],
        *[F.count(value).alias(f"{name}_n") for name, value in parts.items()])
    agg = months.join(lm, ["ticker", "month"]).groupBy(*FOLD, "ticker").agg(
        *[F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in parts])
    agg = agg.withColumn("score", F.col("avg_dollar_volume") / 1e8 * F.col("avg_range_pct"))
    out = _spine(folds, tickers).join(agg, FOLD + ["ticker"], "left")
    return out.select(*FOLD, "ticker", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                         for c in ["avg_volume", "avg_dollar_volume", "avg_range_pct", "score"]])


def fold_trade_metrics(monthly: DataFrame, folds: DataFrame, tickers: DataFrame, min_trades: int = 3) -> DataFrame:
    """Per fold and fold ticker, lookback trades, P&L, win rate and profit factor; all 0 under ``min_trades``."""
    agg = monthly.join(_lookback_months(folds), ["run_id", "month"]).groupBy(*FOLD, "ticker").agg(
        F.sum("n").alias("_n"), F.sum("pnl").alias("_sum"), F.sum("wins").alias("_w"),
        F.sum("gains").alias("_gw"), F.sum("losses").alias("_gl"))
    out = _spine(folds, tickers).join(agg, FOLD + ["ticker"], "left")
    enough = F.coalesce(F.col("_n"), F.lit(0)) >= min_trades
    pf = F.when(F.col("_gl") == 0, F.lit(NO_LOSS_FACTOR)).otherwise(F.col("_gw") / F.abs(F.col("_gl")))
    return out.select(
        *FOLD, "ticker",
        F.when(enough, F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias("trades"),
        F.when(enough, round_half_even(F.col("_sum"))).otherwise(F.lit(0.0)).alias("pnl"),
        F.when(enough, round_half_even(F.col("_w") * 100.0 / F.col("_n"), 1)).otherwise(F.lit(0.0)).alias("win_rate"),
        F.when(enough, round_half_even(pf)).otherwise(F.lit(0.0)).alias("profit_factor"))


def fold_eligibility(trade_metrics: DataFrame, full: int = 5) -> DataFrame:
    """Tickers eligible for trade-based picks: those with ``full`` lookback trades; failing that, those
    with any (counts under the minimum read as 0); failing that, the fold is dropped."""
    w = Window.partitionBy(*FOLD)
    m = trade_metrics.withColumn("_max", F.max("trades").over(w))
    tier = F.when(F.col("_max") >= full, F.lit(full)).when(F.col("_max") > 0, F.lit(3))
    keep = F.when(F.col("_max") >= full, F.col("trades") >= full).otherwise(F.col("trades") > 0)
    return m.filter((F.col("_max") > 0) & keep).select(*FOLD, "ticker", "trades", tier.cast("int").alias("tier"))


def criterion_picks(price_metrics: DataFrame, trade_metrics: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per fold with eligible tickers, the best ticker under each criterion (ties to the smallest ticker)."""
    live = eligible.select(*FOLD).distinct()
    price = (price_metrics.join(live, FOLD, "left_semi")
             .select(*FOLD, "ticker", F.col("avg_dollar_volume").alias("dollar_volume"),
                     F.col("avg_range_pct").alias("range_pct"), "score")
             .unpivot(FOLD + ["ticker"], ["dollar_volume", "range_pct", "score"], "criterion", "value"))
    trade = (trade_metrics.join(eligible.select(*FOLD, "ticker"), FOLD + ["ticker"], "left_semi")
             .select(*FOLD, "ticker", "win_rate", "profit_factor", "pnl")
             .unpivot(FOLD + ["ticker"], ["win_rate", "profit_factor", "pnl"], "criterion", "value"))
    allc = price.unionByName(trade)
    w = Window.partitionBy(*FOLD, "criterion").orderBy(F.desc("value"), F.asc("ticker"))
    return (allc.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select(*FOLD, "criterion", "ticker", F.col("value").cast("double").alias("value")))


def _test_months(monthly: DataFrame) -> DataFrame:
    return monthly.select("run_id", "ticker", F.date_format("month", "yyyy-MM").alias("test_month"),
                          F.col("pnl").alias("_pnl"), F.col("n").alias("_n"))


def out_of_sample(picks: DataFrame, monthly: DataFrame) -> DataFrame:
    """Test-month P&L and trade count of each pick; 0 when it did not trade that month."""
    j = picks.join(_test_months(monthly), FOLD + ["ticker"], "left")
    return j.select(*FOLD, "criterion", "ticker", round_half_even(F.coalesce(F.col("_pnl"), F.lit(0.0))).alias("pnl"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("trades"))


def equal_weight_baseline(monthly: DataFrame, eligible: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per fold with eligible tickers, the run's test-month P&L spread evenly over all fold tickers."""
    live = eligible.select(*FOLD).distinct()
    month = _test_months(monthly).groupBy(*FOLD).agg(F.sum("_pnl").alias("_pnl"))
    n = tickers.groupBy("run_id").agg(F.count(F.lit(1)).alias("_k"))
    j = live.join(month, FOLD, "left").join(n, "run_id")
    return j.select(*FOLD, round_half_even(F.coalesce(F.col("_pnl"), F.lit(0.0)) / F.col("_k")).alias("pnl"))


def random_totals(monthly: DataFrame, eligible: DataFrame, tickers: DataFrame, draws: int = 10_000, seed: int = 1) -> DataFrame:
    """What ``draws`` random pickers earned in each run: rows (run_id, totals), the totals in cents and in order.

    A picker takes one ticker in each fold with eligible tickers, all fold tickers being equally likely, and
    earns its test-month result, 0 if it was idle. The draw depends only on the seed, the run, the month
    and the picker, never on how rows are spread.
    """
    live = eligible.select(*FOLD).distinct()
    earned = _test_months(monthly).join(live, FOLD).groupBy(*FOLD).agg(
        F.sort_array(F.collect_list(F.struct("ticker", round_half_even("_pnl").alias("pnl")))).alias("_earned"))
    folds = live.join(earned, FOLD, "left").join(tickers.groupBy("run_id").agg(F.count(F.lit(1)).alias("_k")), "run_id")
    drawn = folds.select("*", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("_picker"))
    place = F.pmod(F.xxhash64(F.lit(seed), *FOLD, "_picker"), F.col("_k")).cast("int")
    totals = drawn.select("run_id", "_picker", F.coalesce(F.get("_earned.pnl", place), F.lit(0.0)).alias("_pnl")) \
        .groupBy("run_id", "_picker").agg(round_half_even(F.sum("_pnl")).alias("_total"))
    return totals.groupBy("run_id").agg(F.sort_array(F.collect_list("_total")).alias("totals"))


def random_pick_baseline(summary: DataFrame, totals: DataFrame) -> DataFrame:
    """Each criterion's total beside those of random pickers: how many it beats, and their 5th, 50th and 95th percentile."""
    n = F.size("totals")
    beaten = F.size(F.filter("totals", lambda total: total < F.col("total_pnl")))
    at = lambda share: F.get("totals", F.floor((n - 1) * share).cast("int"))
    return summary.filter(F.col("criterion") != "baseline").join(totals, "run_id").select(
        "run_id", "criterion", "total_pnl", (beaten * 100.0 / n).alias("beats_pct"), at(0.05).alias("random_low"),
        at(0.5).alias("random_median"), at(0.95).alias("random_high"))


def criteria_summary(oos: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per run and criterion (and the baseline): months, total and mean P&L, up and down months,
    win %, and flags for the best and worst criterion (ties to the earlier criterion)."""
    rows = oos.select("run_id", "test_month", "criterion", "pnl").unionByName(
        baseline.select("run_id", "test_month", F.lit("baseline").alias("criterion"), "pnl"))
    g = rows.groupBy("run_id", "criterion").agg(
        F.count(F.lit(1)).alias("months"), F.sum("pnl").alias("_tot"),
        F.count_if(F.col("pnl") > 0).alias("months_pos"), F.count_if(F.col("pnl") <= 0).alias("months_neg"))
    g = g.withColumn("total_pnl", round_half_even(F.col("_tot")))
    order = F.array_position(F.array(*[F.lit(c) for c in CRITERIA]), F.col("criterion"))
    is_crit = F.col("criterion") != "baseline"
    wb = Window.partitionBy("run_id", is_crit).orderBy(F.desc("total_pnl"), order)
    ww = Window.partitionBy("run_id", is_crit).orderBy(F.asc("total_pnl"), order)
    return g.select(
        "run_id", "criterion", "months", "total_pnl", (F.col("total_pnl") / F.col("months")).alias("avg_pnl"),
        "months_pos", "months_neg", (F.col("months_pos") * 100.0 / F.col("months")).alias("win_pct"),
        (is_crit & (F.row_number().over(wb) == 1)).alias("best"),
        (is_crit & (F.row_number().over(ww) == 1)).alias("worst"))
