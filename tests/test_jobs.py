"""Jobs whose result has no single SQL statement, checked against plain computations."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rangebreak.config import Strategy
from rangebreak.operators import backtest as BT
from rangebreak.operators import search as S
from rangebreak.plans import backtest, research, universe
from rangebreak.sources.tables import read_table


@pytest.fixture(scope="module")
def data(root):
    return os.path.join(root, "sf0.01")


def money_rows(df, cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_each_grid_point_equals_its_single_run(spark, data):
    picks = backtest.daily_candidates(spark, data, 1).checkpoint()
    bars = read_table(spark, data, "bar_feed")
    entered = BT.candidate_setups(bars, picks, Strategy(), backtest.START, backtest.END)
    grid = S.grid_trades(entered, picks, Strategy(), (0.3, 1.0), (1.5, 5.0)).checkpoint()
    cols = ["trade_id", "ticker", "date", "direction", "entry_price", "exit_time", "exit_price", "shares", "pnl_net",
            "reason_exit"]
    for sl in (0.3, 1.0):
        for tp in (1.5, 5.0):
            single = BT.orb_backtest(bars, picks, Strategy(sl_pct=sl, tp_mult=tp), backtest.START, backtest.END)
            point = grid.filter((F.col("sl") == sl) & (F.col("tp") == tp))
            assert money_rows(point, cols) == money_rows(single, cols)


def test_grid_has_all_points_that_traded(spark, data):
    metrics = backtest.parameter_grid(spark, data)
    assert metrics.select("sl", "tp").distinct().count() == 120


def test_approximate_median_is_within_one_percent_of_the_middle_rank(spark, data):
    approx = {r.ticker: r for r in universe.approx_universe_metrics(spark, data).collect()}
    exact = {r.ticker: r for r in universe.universe_metrics(spark, data).collect()}
    assert approx.keys() == exact.keys()
    volumes = defaultdict(list)
    for r in universe.daily_features(spark, data).collect():
        volumes[r.ticker].append(r.volume)
    for t, a in approx.items():
        e = exact[t]
        assert (a.days, a.avg_volume, a.avg_dollar_volume, a.orb_score) == \
            (e.days, e.avg_volume, e.avg_dollar_volume, e.orb_score)
        v = sorted(volumes[t])
        n, slack = len(v), max(1, math.floor(0.01 * len(v)))
        mid = (n - 1) / 2
        ranks = [i for i, x in enumerate(v) if x == a.median_volume]
        assert ranks and min(abs(i - mid) for i in ranks) <= slack + 0.5


def test_backtest_runs_into_one_store_get_new_ids(spark, root, tmp_path):
    data = os.path.join(root, "sf0.001")
    store = str(tmp_path / "bt")
    first = backtest.backtest_run(spark, data, store_dir=store).select("run_id").collect()
    second = backtest.backtest_run(spark, data, store_dir=store).select("run_id").collect()
    both = sorted(r.run_id for r in spark.read.parquet(os.path.join(store, "runs")).collect())
    landed = read_table(spark, data, "trade_runs").agg(F.max("run_id")).first()[0] or 0
    assert [r.run_id for r in first] == [landed + 1] and both == [landed + 1, landed + 2]
    assert [r.run_id for r in second] == [landed + 2]
    trades = spark.read.parquet(os.path.join(store, "trades"))
    assert sorted(r.run_id for r in trades.select("run_id").distinct().collect()) == both


def test_universe_selection_writes_the_upserted_table(spark, data, tmp_path):
    store = str(tmp_path / "u")
    summary = universe.universe_selection(spark, data, store_dir=store).collect()
    written = spark.read.parquet(os.path.join(store, "universe"))
    assert money_rows(written, written.columns) == money_rows(universe.universe_upsert(spark, data), written.columns)
    assert money_rows(spark.createDataFrame(summary), summary[0].__fields__) == \
        money_rows(universe.universe_summary(spark, data), summary[0].__fields__)


def test_grid_search_saves_the_best_point(spark, data, tmp_path):
    store = str(tmp_path / "g")
    top = backtest.grid_search_run(spark, data, store_dir=store).orderBy("rank").collect()
    grid = backtest.parameter_grid(spark, data).orderBy(F.desc("total_pnl_net"), "sl", "tp").limit(20).collect()
    assert [(r.sl, r.tp, r.total_pnl_net) for r in top] == [(r.sl, r.tp, r.total_pnl_net) for r in grid]
    saved = spark.read.parquet(os.path.join(store, "trades"))
    (run,) = spark.read.parquet(os.path.join(store, "runs")).collect()
    assert {"sharpe", "max_drawdown_pct", "profit_factor"} & set(run.__fields__) and run.total_pnl_net == pytest.approx(top[0].total_pnl_net)
    assert saved.count() == run.total_trades == top[0].total_trades
    assert round(saved.agg(F.sum("pnl_net")).first()[0], 2) == pytest.approx(top[0].total_pnl_net)


def test_end_to_end_study_equals_its_steps(spark, data):
    from rangebreak.plans import study
    from rangebreak.plans.common import vendor_daily

    whole = study.criteria_study_run(spark, data)
    trades = research.study_trades(spark, data).select(
        F.lit(0).cast("bigint").alias("run_id"), "ticker", "date", F.col("pnl").alias("pnl_net"))
    steps = study.Study(trades, vendor_daily(spark, data)).summary()
    assert money_rows(whole, whole.columns) == money_rows(steps, whole.columns)


def test_trades_filter_without_a_limit_numbers_every_match(spark, data):
    from rangebreak.plans import reports

    got = reports.trades_filter(spark, data, ticker=None, direction="short", reason="stop", last=None).collect()
    trades = [r for r in read_table(spark, data, "trade_log").collect()
              if r.direction == "SHORT" and r.reason_exit == "stop"]
    trades.sort(key=lambda r: (r.entry_time, r.trade_uid), reverse=True)
    assert [(r.pos, r.trade_uid) for r in got] == [(i + 1, t.trade_uid) for i, t in enumerate(trades)]


def test_refresh_plan_fails_without_bars(spark, tmp_path):
    from rangebreak.plans import ingest
    from rangebreak.sources.schemas import BAR_FEED

    empty = str(tmp_path / "landed")
    spark.createDataFrame([], BAR_FEED).write.parquet(os.path.join(empty, "bar_feed.parquet"))
    with pytest.raises(ValueError):
        ingest.refresh_plan(spark, empty)
