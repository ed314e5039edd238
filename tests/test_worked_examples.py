"""Worked examples of the universe, walk-forward, relative-volume and report rules.

All tickers, bars and trades are made up; every expected value follows from the rules by hand.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from rangebreak.operators import universe as U
from rangebreak.operators import walkforward as W
from rangebreak.plans import research
from tests.handmade import at, feed, feed_rows, range_day

DAILY = "ticker string, date date, open double, high double, low double, close double, volume long, vwap double"


def days(n, start=dt.date(2024, 7, 1)):
    return [start + dt.timedelta(days=k) for k in range(n)]


def daily(spark, tickers):
    """Daily rows (high, low, close, volume) repeated over as many days as given."""
    return spark.createDataFrame([(t, d, c, h, lo, c, v, None) for t, n, h, lo, c, v in tickers for d in days(n)], DAILY)


def test_universe_metrics_and_ranking(spark):
    rows = daily(spark, [("CALM", 50, 102.0, 98.0, 100.0, 1000), ("WILD", 60, 110.0, 90.0, 100.0, 1000),
                         ("YOUNG", 49, 110.0, 90.0, 100.0, 1000), ("PENNY", 50, 1.1, 0.9, 1.0, 10**9)])
    metrics = U.universe_metrics(U.daily_features(rows, dt.date(2024, 12, 31), 6))
    got = {r.ticker: r for r in metrics.collect()}
    assert set(got) == {"CALM", "WILD", "PENNY"}  # 49 days are too few
    calm = got["CALM"]
    # True range 4 on a price of 100; 100,000 dollars a day is a thousandth of 1e8.
    assert (calm.days, calm.atr, calm.avg_atr_pct, calm.avg_dollar_volume, calm.ret_std) == (50, 4.0, 4.0, 100000.0, 0.0)
    assert calm.orb_score == pytest.approx(0.004) and got["WILD"].orb_score == pytest.approx(0.02)
    # A mean price of 1 is not above 1, however large the score.
    assert [(r.rank, r.ticker) for r in U.universe_top_n(metrics, 2).orderBy("rank").collect()] == [(1, "WILD"), (2, "CALM")]


def test_universe_upsert_keeps_dropped_tickers(spark):
    old = [("OLD", "Old Inc", "Tech", 5.0, 1.0, 2.0, 3.0, 4.0, 6.0, True, dt.datetime(2024, 1, 1)),
           ("BOTH", "Both Inc", None, None, 1.0, 2.0, 3.0, None, 6.0, False, dt.datetime(2024, 1, 1))]
    schema = ("ticker string, name string, sector string, market_cap double, avg_daily_volume double, avg_dollar_volume double, "
              "avg_atr_pct double, avg_spread_pct double, avg_price double, in_top50 boolean, last_updated timestamp_ntz")
    top = spark.createDataFrame([("BOTH", 10.0, 20.0, 30.0, 40.0), ("NEW", 1.0, 1.0, 1.0, 1.0)],
                                "ticker string, avg_volume double, avg_dollar_volume double, avg_atr_pct double, avg_price double")
    got = {r.ticker: tuple(r)[1:] for r in U.universe_upsert(spark.createDataFrame(old, schema), top, dt.datetime(2025, 1, 2)).collect()}
    assert got == {"OLD": ("Old Inc", "Tech", 5.0, 1.0, 2.0, 3.0, 4.0, 6.0, False, dt.datetime(2024, 1, 1)),
                   "BOTH": ("Both Inc", None, None, 10.0, 20.0, 30.0, None, 40.0, True, dt.datetime(2025, 1, 2)),
                   "NEW": (None, None, None, 1.0, 1.0, 1.0, None, 1.0, True, dt.datetime(2025, 1, 2))}


def study(spark):
    """One run over eight months: AAA wins 10 five times a month, BBB loses 4 three times a month."""
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    rows = [(1, "AAA", m + dt.timedelta(days=k), 10.0) for m in months for k in range(5)]
    rows += [(1, "BBB", m + dt.timedelta(days=k), -4.0) for m in months for k in range(3)]
    return W.monthly_trades(spark.createDataFrame(rows, "run_id long, ticker string, date date, pnl_net double"))


def test_folds_to_summary(spark):
    monthly = study(spark)
    folds, tickers = W.walk_forward_folds(monthly), W.fold_tickers(monthly)
    assert [(r.test_month, r.lookback_start, r.lookback_end) for r in folds.orderBy("test_month").collect()] == [
        ("2024-07", dt.date(2024, 1, 1), dt.date(2024, 6, 30)), ("2024-08", dt.date(2024, 2, 1), dt.date(2024, 7, 31))]
    trade = W.fold_trade_metrics(monthly, folds, tickers)
    got = {(r.test_month, r.ticker): (r.trades, r.pnl, r.win_rate) for r in trade.collect()}
    assert got["2024-07", "AAA"] == (30, 300.0, 100.0) and got["2024-08", "BBB"] == (18, -72.0, 0.0)
    # BBB trades more money a day, so price criteria pick it; AAA wins under every trade criterion.
    prices = spark.createDataFrame([(t, d, c, c + 1, c - 1, c, v, None) for t, c, v in (("AAA", 10.0, 100), ("BBB", 10.0, 10**6))
                                    for d in days(240, dt.date(2024, 1, 1))], DAILY)
    eligible = W.fold_eligibility(trade)
    picks = W.criterion_picks(W.fold_price_metrics(prices, folds, tickers), trade, eligible)
    chosen = {(r.test_month, r.criterion): r.ticker for r in picks.collect()}
    assert chosen["2024-07", "dollar_volume"] == "BBB" and chosen["2024-07", "range_pct"] == "AAA"  # equal ranges: first ticker
    assert {chosen["2024-08", c] for c in ("win_rate", "profit_factor", "pnl")} == {"AAA"}
    summary = {r.criterion: r for r in W.criteria_summary(
        W.out_of_sample(picks, monthly), W.equal_weight_baseline(monthly, eligible, tickers)).collect()}
    assert (summary["pnl"].months, summary["pnl"].total_pnl, summary["pnl"].win_pct) == (2, 100.0, 100.0)
    assert summary["dollar_volume"].total_pnl == -24.0 and summary["baseline"].total_pnl == 38.0  # (50 - 12) / 2 a month
    assert summary["range_pct"].best and summary["dollar_volume"].worst and not summary["baseline"].best


def test_unclosed_entries_lists_a_day_that_stops_early(spark, tmp_path):
    day = dt.date(2024, 1, 16)  # winter: 15:55 New York is 20:55 UTC, which this day lacks
    bars = range_day(day) + [(at(day, 15, 0), 100, 102, 100, 102), (at(day, 20, 50), 102, 102.6, 101.9, 102.5)]
    feed(spark, feed_rows("AAA", bars)).write.parquet(os.path.join(tmp_path, "bar_feed.parquet"))
    (row,) = research.unclosed_entries(spark, str(tmp_path)).collect()
    assert (row.ticker, row.direction, row.last_bar_ts, row.last_close) == ("AAA", "LONG", at(day, 20, 50), 102.5)
