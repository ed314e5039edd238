"""Hand-worked cases: each expected value follows from the rules by hand, not from running a program."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rangebreak.config import Capital, Costs, ScoreRules, Session
from rangebreak.operators import backtest as BT
from rangebreak.operators import daily as D
from rangebreak.operators import metrics as M
from rangebreak.operators import signals as S
from rangebreak.operators import trades as TR
from rangebreak.operators import walkforward as W
from rangebreak.operators.bars import day_partitioned
from tests.handmade import at, feed, feed_rows, range_day, trade_rows

DAY = dt.date(2024, 1, 16)  # winter: 09:30 New York is 14:30 UTC


def percent_trades(spark, later, cutoff=870):
    """Percent-bracket trades (0.5 %, 2x) of one ticker-day, sized with compounding capital."""
    raw = feed(spark, feed_rows("AAA", range_day(DAY) + later))
    setups = S.setup_bars(day_partitioned(raw))
    entered = S.with_entry(setups, cutoff, Costs())
    closed = S.resolve_trades(S.with_bracket(entered, S.PercentBracket(0.5, 2.0)))
    closed = closed.filter(F.col("reason_exit").isNotNull()).withColumn("run", F.lit(1))
    led = TR.compounding_ledger(closed, by=["run"], order=["date"], capital=Capital(), costs=Costs())
    return led.collect()


def test_long_target(spark):
    (t,) = percent_trades(spark, [(at(DAY, 15, 0), 100, 102, 100, 102), (at(DAY, 15, 1), 102, 104, 102, 103)])
    assert t.direction == "LONG" and t.reason_exit == "target"
    assert t.entry_price == pytest.approx(102.051)
    assert t.stop == pytest.approx(101.540745)
    assert t.target == pytest.approx(103.07151)
    assert t.shares == 93
    assert round(t.pnl_net, 2) == pytest.approx(92.91)


def test_both_levels_in_one_bar_is_a_stop(spark):
    (t,) = percent_trades(spark, [(at(DAY, 15, 0), 100, 102, 100, 102), (at(DAY, 15, 1), 102, 104, 101, 103)])
    assert t.reason_exit == "stop"
    assert round(t.pnl_net, 2) == pytest.approx(-49.45)


def test_end_of_day_exit_at_the_1555_close(spark):
    later = [(at(DAY, 15, 0), 100, 102, 100, 102), (at(DAY, 20, 55), 102, 102.6, 101.9, 102.5)]
    (t,) = percent_trades(spark, later)
    assert t.reason_exit == "eod"
    assert t.exit_time == at(DAY, 20, 55)
    assert round(t.pnl_net, 2) == pytest.approx(39.76)


def test_no_1555_bar_leaves_the_trade_unclosed(spark):
    later = [(at(DAY, 15, 0), 100, 102, 100, 102), (at(DAY, 20, 50), 102, 102.6, 101.9, 102.5)]
    assert percent_trades(spark, later) == []


def test_unclosed_trade_can_close_at_the_last_bar(spark):
    later = [(at(DAY, 15, 0), 100, 102, 100, 102), (at(DAY, 20, 50), 102, 102.6, 101.9, 102.5)]
    raw = feed(spark, feed_rows("AAA", range_day(DAY) + later))
    entered = S.with_entry(S.setup_bars(day_partitioned(raw)), 870, Costs())
    (t,) = S.resolve_trades(S.with_bracket(entered, S.PercentBracket(0.5, 2.0)), close_unclosed=True).collect()
    assert (t.reason_exit, t.exit_time, t.exit_price) == ("last_bar", at(DAY, 20, 50), 102.5)


def test_short_target(spark):
    (t,) = percent_trades(spark, [(at(DAY, 15, 0), 100, 100, 98, 98), (at(DAY, 15, 1), 98, 98, 96, 97)])
    assert t.direction == "SHORT" and t.reason_exit == "target"
    assert t.entry_price == pytest.approx(97.951)
    assert t.shares == 96
    assert round(t.pnl_net, 2) == pytest.approx(92.03)


def test_close_on_the_range_edge_is_no_entry(spark):
    assert percent_trades(spark, [(at(DAY, 15, 0), 100, 101, 100, 101), (at(DAY, 20, 55), 101, 101, 100, 100.5)]) == []


def test_cutoff_blocks_the_backtest_but_not_the_study(spark):
    later = [(at(DAY, 19, 30), 100, 102, 100, 102), (at(DAY, 19, 31), 102, 109, 102, 108)]
    assert percent_trades(spark, later) == []
    raw = feed(spark, feed_rows("AAA", range_day(DAY) + later))
    (t,) = TR.study_trades(S.setup_bars(day_partitioned(raw))).collect()
    assert t.entry_time == at(DAY, 19, 30)


def test_range_bracket_study_trade(spark):
    later = [(at(DAY, 15, 0), 100, 102, 100, 102), (at(DAY, 15, 1), 102, 109, 102, 108)]
    raw = feed(spark, feed_rows("AAA", range_day(DAY) + later))
    (t,) = TR.study_trades(S.setup_bars(day_partitioned(raw))).collect()
    assert t.stop == pytest.approx(99.0)
    assert t.target == pytest.approx(108.153)
    assert t.shares == 32
    assert t.reason == "target"
    assert t.pnl == pytest.approx(193.264)
    assert t.month == "2024-01" and t.orb_range == pytest.approx(2.0)


@pytest.mark.parametrize("bars", [
    range_day(DAY, n=29),                                                             # 29 bars in the day
    range_day(DAY, n=4) + [(at(DAY, 15, i), 100, 101, 99, 100) for i in range(26)],  # 4 in the range
    [(b[0], 100, 100, 100, 100) for b in range_day(DAY)] + [(at(DAY, 16, 0), 100, 102, 100, 102)],  # flat
])
def test_invalid_setups(spark, bars):
    ranges = S.opening_range(day_partitioned(feed(spark, feed_rows("AAA", bars)))).collect()
    assert [r.valid for r in ranges] == [False]


def test_thirty_bars_make_a_valid_setup(spark):
    ranges = S.opening_range(day_partitioned(feed(spark, feed_rows("AAA", range_day(DAY))))).collect()
    assert [(r.valid, r.day_bars, r.range_bars, r.width) for r in ranges] == [(True, 30, 30, 2.0)]


def test_daylight_saving_both_opens_are_minute_570(spark):
    rows = feed_rows("AAA", [(dt.datetime(2025, 1, 15, 14, 30), 1, 1, 1, 1), (dt.datetime(2025, 7, 15, 13, 30), 1, 1, 1, 1)])
    got = sorted((r.date, r.m) for r in day_partitioned(feed(spark, rows)).collect())
    assert got == [(dt.date(2025, 1, 15), 570), (dt.date(2025, 7, 15), 570)]


def test_null_vwap_lowers_daily_vwap(spark):
    bars = [(at(DAY, 14, 30), 10, 10, 10, 10, 100.0, 10.0), (at(DAY, 14, 31), 10, 10, 10, 10, 100.0, None)]
    (d,) = D.daily_rollup(day_partitioned(feed(spark, feed_rows("AAA", bars)))).collect()
    assert d.vwap == pytest.approx(5.0) and d.volume == 200


def test_score_window_is_the_previous_180_days(spark):
    d0 = dt.date(2024, 7, 1)
    rows = [("AAA", d0 - dt.timedelta(days=k), 1.0, 2.0 * (k + 1), 1.0, 1.0, 100, None) for k in (181, 180, 1, 0)]
    daily = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, "
                                        "close double, volume long, vwap double")
    cal = spark.createDataFrame([(d0,)], "date date")
    (s,) = BT.trailing_score(daily, cal, ScoreRules(min_rows=1)).filter(F.col("date") == d0).collect()
    assert s.rows == 2
    # range % of the two rows that count: (2 * 181 - 1) * 100 and (2 * 2 - 1) * 100
    assert s.score == pytest.approx(100.0 / 1e8 * (361.0 * 100 + 3.0 * 100) / 2)


METRIC_TRADES = [dict(trade_uid=i, run_id=1, trade_id=i, ticker="AAA", date=dt.date(2024, 3, 4 + i),
                      direction="LONG", entry_time=dt.datetime(2024, 3, 4 + i, 15), entry_price=10.0,
                      exit_time=dt.datetime(2024, 3, 4 + i, 16), exit_price=11.0, shares=1, pnl_net=p)
                 for i, p in enumerate([100.0, -50.0, -30.0, 0.0])]


def test_run_metrics_hand_case(spark):
    (m,) = M.backtest_metrics(trade_rows(spark, METRIC_TRADES), ["run_id"]).collect()
    assert (m.total_trades, m.winning_trades, m.losing_trades) == (4, 1, 3)
    assert m.profit_factor == pytest.approx(1.25)
    assert m.max_drawdown_pct == pytest.approx(-0.79)
    assert m.sharpe_ratio == pytest.approx(1.19)
    assert m.sortino_ratio == pytest.approx(5.61)
    assert m.calmar_ratio == pytest.approx(0.25)
    assert m.avg_trade_duration == pytest.approx(60.0)


def test_metric_sentinels_with_one_winning_trade(spark):
    (m,) = M.backtest_metrics(trade_rows(spark, METRIC_TRADES[:1]), ["run_id"]).collect()
    assert m.profit_factor == 999.0
    assert (m.max_drawdown_pct, m.sharpe_ratio, m.sortino_ratio, m.calmar_ratio) == (0.0, 0.0, 0.0, 0.0)


@pytest.mark.parametrize("counts, expected", [((5, 4), ["AAA"]), ((4, 2), ["AAA"]), ((2, 2), [])])
def test_fold_eligibility_tiers(spark, counts, expected):
    rows = [(1, "2024-07", t, n) for t, n in zip(["AAA", "BBB"], counts)]
    metrics = spark.createDataFrame(rows, "run_id long, test_month string, ticker string, trades long")
    metrics = metrics.withColumn("trades", F.when(F.col("trades") >= 3, F.col("trades")).otherwise(F.lit(0)))
    assert sorted(r.ticker for r in W.fold_eligibility(metrics).collect()) == expected


def test_compounding_uses_the_notional_cap_below_a_wide_stop(spark):
    rows = [(1, 1, "LONG", 100.0, 101.0, 0.5), (1, 2, "LONG", 100.0, 99.0, 0.5)]
    t = spark.createDataFrame(rows, "run long, trade_id int, direction string, entry_price double, "
                                    "exit_price double, risk double")
    led = sorted(TR.compounding_ledger(t, ["run"], ["trade_id"], Capital(), Costs()).collect(), key=lambda r: r.trade_id)
    assert led[0].shares == 95  # min(floor(100 / 0.5), floor(9500 / 100))
    assert led[0].capital_after == pytest.approx(10000 + 95 - 2)
    assert led[1].shares == int(10093 * 0.95 / 100)


def test_session_parameters_default_to_new_york():
    assert Session().tz == "America/New_York" and Session().open_m == 570 and Session().eod_m == 955
