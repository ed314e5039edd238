"""Backtests over time and stores: no hindsight, resuming, limited money, missed sessions and luck."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rangebreak.operators import loading as L
from rangebreak.operators import search as S
from rangebreak.operators import walkforward as W
from rangebreak.plans import backtest, ingest, research, study

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def data(root):
    return os.path.join(root, "sf0.01")


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_missed_sessions_run_over_holidays_and_stop_at_the_ends(spark):
    # Made-up tickers. The market is shut on the 4th; B starts late, and misses the 3rd, 5th and 8th.
    open_days = [dt.date(2024, 7, day) for day in (1, 2, 3, 5, 8, 9, 10)]
    traded = {"A": open_days, "B": [open_days[1], open_days[5]], "C": open_days[3:4], "D": [open_days[0], open_days[2], open_days[6]]}
    bars = [(ticker, dt.datetime.combine(day, dt.time(13, 31))) for ticker, days in traded.items() for day in days]
    bars += [("B", dt.datetime(2024, 7, 5, 12, 0)), ("A", bars[0][1])]  # before the opening; a repeated bar
    plan = L.backfill_plan(L.traded_sessions(spark.createDataFrame(bars, "ticker string, ts timestamp_ntz")))
    assert rows(plan) == [("B", open_days[2], open_days[4], 3), ("D", open_days[1], open_days[1], 1), ("D", open_days[3], open_days[5], 3)]


def test_later_months_never_change_the_choice_of_stop_and_target(spark):
    draw = random.Random(2)
    months = [dt.date(2023 + n // 12, n % 12 + 1, 1) for n in range(12)]
    totals = [(sl, tp, month, float(draw.randint(-300, 300)), 2) for sl in (0.5, 1.0) for tp in (1.0, 2.0) for month in months
              if draw.random() < 0.8]
    table = spark.createDataFrame(totals, "sl double, tp double, month date, pnl double, trades long")
    choose = lambda known: S.walk_forward_grid(known, stop_pcts=(0.5, 1.0), target_mults=(1.0, 2.0)).orderBy("test_month").collect()
    every = choose(table)
    earned = defaultdict(float, {(sl, tp, month): pnl for sl, tp, month, pnl, _ in totals})
    for row, at in zip(every, range(6, 12), strict=True):
        past = {(sl, tp): sum(earned[sl, tp, month] for month in months[at - 6:at]) for sl in (0.5, 1.0) for tp in (1.0, 2.0)}
        assert (row.sl, row.tp) == min(past, key=lambda pair: (-past[pair], pair)) and row.lookback_pnl == past[row.sl, row.tp]
    assert choose(table.filter(F.col("month") < months[9])) == every[:3]
    assert choose(table.filter(F.col("month") < months[7])) == []


def cut_after(spark, data, day, folder):
    """A data folder without bars and daily rows after a day."""
    end = int(dt.datetime.combine(day + DAY, dt.time(4), dt.timezone.utc).timestamp() * 1000)
    for name in ("bar_feed", "daily_feed", "universe_snapshot"):
        table = spark.read.parquet(f"{data}/{name}.parquet")
        table = table.filter(F.col("timestamp") < end) if "timestamp" in table.columns else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_what_happens_later_leaves_earlier_trades_unchanged(spark, data, tmp_path):
    every = rows(backtest.point_in_time_backtest(spark, data))
    day = every[len(every) // 2][2]
    early = rows(backtest.point_in_time_backtest(spark, cut_after(spark, data, day, tmp_path)))
    assert early == [trade for trade in every if trade[2] <= day] and len(early) < len(every)


def test_resuming_often_equals_one_run_and_adds_nothing_twice(spark, data, store_dir):
    every = rows(backtest.orb_backtest(spark, data))
    for end in (every[3][2], every[9][2], every[9][2], None):
        found = backtest.resume_backtest(spark, data, store_dir, end)
    assert [row[:-1] for row in rows(found)] == every
    assert rows(backtest.resume_backtest(spark, data, store_dir)) == rows(found)


def test_the_workflow_can_run_again_on_its_store(spark, data, store_dir):
    first = rows(backtest.load_select_backtest(spark, data, store_dir=store_dir))
    assert first and rows(backtest.load_select_backtest(spark, data, store_dir=store_dir)) == first


def test_the_portfolio_never_holds_more_than_its_capital(spark, data):
    taken = research.relvol_portfolio(spark, data).collect()
    trades = {(t.date, t.ticker): t for t in research.study_trades(spark, data).collect()}
    days = defaultdict(list)
    for offer in research.relvol_screen(spark, data).collect():
        if (trade := trades.get((offer.date, offer.ticker))) and trade.entry_price > 0:
            days[offer.date].append((trade.entry_time, offer.rank, trade))
    cash, wanted = 10_000.0, []
    for day in sorted(days):
        held, earned = [], 0.0
        for entered, rank, t in sorted(days[day], key=lambda offer: offer[:2]):
            busy = sum(other.entry_price * n for other, n in held if other.exit_time > entered)
            shares = int(min(cash * 0.01 / t.risk, (cash - busy) / t.entry_price))
            if shares >= 1:
                held.append((t, shares))
                assert busy + t.entry_price * shares <= cash + 1e-6
                earned += (1 if t.dir == "LONG" else -1) * (t.exit_price - t.entry_price) * shares - max(shares * 0.01, 2.0)
                wanted.append((day, t.ticker, rank, shares, round(cash, 6)))
        cash += earned
    assert wanted and [(t.date, t.ticker, t.rank, t.shares, round(t.capital, 6)) for t in taken] == wanted


def test_random_pickers_earn_what_chance_gives(spark):
    # Three made-up tickers over one fold: 30, -10 and idle. Each is drawn by a third of the pickers.
    fold = (1, "2024-07")
    monthly = spark.createDataFrame([(1, "A", dt.date(2024, 7, 1), 30.0, 1), (1, "B", dt.date(2024, 7, 1), -10.0, 1)],
                                    "run_id long, ticker string, month date, pnl double, n long")
    live = spark.createDataFrame([fold], "run_id long, test_month string")
    tickers = spark.createDataFrame([(1, name) for name in "ABC"], "run_id long, ticker string")
    totals = W.random_totals(monthly, live, tickers, draws=6000)
    shares = {value: totals.first().totals.count(value) / 6000 for value in (-10.0, 0.0, 30.0)}
    assert all(abs(share - 1 / 3) < 0.03 for share in shares.values())
    assert totals.collect() == W.random_totals(monthly.repartition(3), live, tickers.repartition(5), draws=6000).collect()
    summary = spark.createDataFrame([(1, "pnl", 30.0), (1, "score", 0.0), (1, "baseline", 7.0)], "run_id long, criterion string, total_pnl double")
    found = {row.criterion: row for row in W.random_pick_baseline(summary, totals).collect()}
    assert set(found) == {"pnl", "score"} and abs(found["pnl"].beats_pct - 200 / 3) < 3
    assert (found["score"].random_low, found["score"].random_median, found["score"].random_high) == (-10.0, 0.0, 30.0)


def test_random_pick_baseline_has_every_criterion(spark, data):
    found = study.random_pick_baseline(spark, data, draws=500)
    summary = study.criteria_summary(spark, data).filter("criterion <> 'baseline'")
    assert rows(found.select("run_id", "criterion", "total_pnl")) == rows(summary.select("run_id", "criterion", "total_pnl"))
    assert found.filter("beats_pct not between 0 and 100 or random_low > random_median or random_median > random_high").count() == 0


def test_reconciliation_has_every_day_of_both_sides(spark, data):
    found = ingest.daily_reconciliation(spark, data)
    assert found.filter("found_in <> 'vendor'").count() == ingest.daily_rollup(spark, data).count()
