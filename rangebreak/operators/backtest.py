"""Daily picks by trailing breakout score, and the compounding breakout backtest built on them."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangebreak.config import ScoreRules, Strategy
from rangebreak.functions.numeric import round_half_even
from rangebreak.operators import signals, trades
from rangebreak.operators.bars import PRICE_VALUES, day_partitioned, within


def score_inputs(daily: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Per daily row: dollar volume and range % (close floored at ``min_close``)."""
    return daily.select(
        "ticker", "date", (F.col("volume") * F.col("close")).alias("dv"),
        ((F.col("high") - F.col("low")) / F.greatest(F.col("close"), F.lit(rules.min_close)) * 100.0).alias("rp"))


def trailing_score(daily: DataFrame, calendar: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Score of each ticker on each calendar date D over its rows in ``[D - days, D)``.

    ``score = mean(volume * close) / 1e8 * mean(range %)`` when the window holds at least
    ``min_rows`` rows. A ticker need not trade on D itself, so probe rows for every
    calendar date a ticker could score on (after its first row, up to ``days`` after its
    last) are unioned with its data rows, and one range window per ticker aggregates the
    rows strictly before each probe. Rows per ticker are bounded by the calendar.
    ``calendar`` is one row per date, so broadcasting it is bounded by the date range.
    """
    inputs = score_inputs(daily, rules)
    spans = inputs.groupBy("ticker").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = F.sequence(F.date_add("_lo", 1), F.date_add("_hi", rules.lookback_days))
    probes = (spans.select("ticker", F.explode(days).alias("date"))
              .join(F.broadcast(calendar.select("date").distinct()), "date", "left_semi")
              .select("ticker", "date", F.lit(None).cast("double").alias("dv"), F.lit(None).cast("double").alias("rp"),
                      F.lit(True).alias("_probe")))
    rows = inputs.withColumn("_probe", F.lit(False)).unionByName(probes)
    w = (Window.partitionBy("ticker").orderBy(F.unix_date("date"))
         .rangeBetween(-rules.lookback_days, -1))
    scored = (rows.withColumn("rows", F.count("dv").over(w))
              .withColumn("_mdv", F.avg("dv").over(w)).withColumn("_mrp", F.avg("rp").over(w)))
    return (scored.filter(F.col("_probe") & (F.col("rows") >= rules.min_rows))
            .select("ticker", "date", (F.col("_mdv") / rules.dollar_volume_scale * F.col("_mrp")).alias("score"),
                    "rows"))


def daily_candidates(scores: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` best-scored tickers per date (ties by ticker), ranked from 1."""
    w = Window.partitionBy("date").orderBy(F.desc("score"), F.asc("ticker"))
    return (scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("date", "rank", "ticker", "score"))


def candidate_setups(raw_bars: DataFrame, picks: DataFrame, strategy: Strategy,
                     start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Setup bars of the picked ticker-days only, with their entry attached.

    The picks (at most ``k`` per date, so bounded by the date range) are broadcast into the
    bar scan before the shuffle, and plain timestamp bounds reach the Parquet reader.
    """
    day = dt.timedelta(days=1)  # a session can reach into the UTC dates next to its own
    raw_bars = within(raw_bars, start and start - day, end and end + 2 * day)
    bars = day_partitioned(raw_bars, strategy.session, days=picks, values=PRICE_VALUES)
    setups = signals.setup_bars(bars, strategy.session, strategy.setup)
    return signals.with_entry(setups, strategy.session.cutoff_m, strategy.costs)


TRADE_COLUMNS = ["trade_id", "ticker", "date", "direction", "entry_time", "entry_price", "exit_time", "exit_price",
                 "shares", "pnl_gross", "pnl_net", "commission", "slippage", "orb_high", "orb_low", "stop_loss",
                 "reason_exit"]
MONEY = ["entry_price", "exit_price", "pnl_gross", "pnl_net", "commission", "orb_high", "orb_low", "stop_loss"]


def compound_closed(closed: DataFrame, picks: DataFrame, strategy: Strategy, by: list[str]) -> DataFrame:
    """Size closed trades with compounding capital per group ``by`` in (date, pick rank) order,
    number them from 1 and round money to cents: the stored trade rows of each run."""
    return _compounded(closed, picks, strategy, by).drop("capital_after")


def _compounded(closed: DataFrame, picks: DataFrame, strategy: Strategy, by: list[str]) -> DataFrame:
    """Stored trade rows with the unrounded capital after each trade."""
    ranked = closed.join(picks.select("ticker", "date", "rank"), ["ticker", "date"])
    sized = trades.compounding_ledger(ranked, by=by, order=["date", "rank", "ticker"], capital=strategy.capital,
                                      costs=strategy.costs, risk_col="risk")
    numbered = trades.number_trades(sized, by, ["date", "rank", "ticker"])
    out = numbered.withColumn("stop_loss", F.col("stop")).withColumn("slippage", F.lit(0.0))
    out = trades.round_money(out, MONEY)
    return out.select(*by, *TRADE_COLUMNS, "capital_after").withColumn("shares", F.col("shares").cast("int"))


def orb_backtest(raw_bars: DataFrame, picks: DataFrame, strategy: Strategy = Strategy(),
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The main backtest for one parameter set: picks, breakout entry before the cutoff, percent
    bracket, first-touch exit and compounding sizing. Trades that nothing closes are dropped, unless
    the strategy closes them at the day's last bar."""
    return continued_backtest(raw_bars, picks, strategy, start, end).drop("capital_after")


def continued_backtest(raw_bars: DataFrame, picks: DataFrame, strategy: Strategy = Strategy(), start: dt.date | None = None,
                       end: dt.date | None = None, capital: float | None = None, last_trade_id: int = 0) -> DataFrame:
    """Trade rows with capital_after (not rounded), carrying on from an earlier run's capital and last trade."""
    if capital is not None:
        strategy = replace(strategy, capital=replace(strategy.capital, initial=capital))
    entered = candidate_setups(raw_bars, picks, strategy, start, end)
    bracketed = signals.with_bracket(entered, signals.PercentBracket(strategy.sl_pct, strategy.tp_mult))
    closed = signals.resolve_trades(bracketed, strategy.session, close_unclosed=strategy.close_unclosed).filter(F.col("reason_exit").isNotNull())
    run = closed.withColumn("run", F.lit(0))
    return _compounded(run, picks, strategy, ["run"]).drop("run").withColumn("trade_id", F.col("trade_id") + last_trade_id)


def round_trades(df: DataFrame) -> DataFrame:
    return trades.round_money(df, [c for c in MONEY if c in df.columns])


__all__ = ["trailing_score", "daily_candidates", "orb_backtest", "candidate_setups", "compound_closed",
           "round_half_even", "round_trades"]
