"""The physical plans are the ones intended: no Python on bars, copies collapsed before the
shuffle, one pass per stage, pruned scans and bounded broadcasts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from rangebreak.operators import bars as B
from rangebreak.plans import backtest, ingest, research
from rangebreak.plans.common import regular_session_bars
from tests.handmade import feed, feed_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def data(root):
    return os.path.join(root, "sf0.001")


@pytest.mark.parametrize("job", [research.orb_all_tickers, ingest.daily_rollup, backtest.trailing_score,
                                 ingest.minute_bar_load])
def test_no_python_evaluation(spark, data, capsys, job):
    text = plan(job(spark, data), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_study_shuffles_bars_twice_at_most(spark, data, capsys):
    text = plan(research.orb_all_tickers(spark, data), capsys)
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) <= 2, exchanges


def test_picks_reach_the_bar_scan_as_a_broadcast(spark, data, capsys):
    text = plan(backtest.orb_backtest(spark, data, start=backtest.START, end=backtest.END), capsys)
    assert "BroadcastHashJoin LeftSemi" in text
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp,\d+\), LessThan\(timestamp,\d+\)", text)


def test_compounding_is_the_only_python_step_and_sees_trades(spark, data, capsys):
    text = plan(backtest.orb_backtest(spark, data), capsys)
    assert text.count("MapInArrow") == 2 and not any(node in text for node in PYTHON_NODES)  # the node and its details


def test_upsert_bounds_the_bar_scan(spark, data, capsys):
    text = plan(regular_session_bars(spark, data, since=dt.date(2024, 7, 1)), capsys)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp,\d+\)", text)


def test_a_hot_group_of_copies_keeps_the_first_landed(spark):
    # Made-up feed: one bar landed 3,000 times with different closes, plus a quiet second bar.
    t0 = dt.datetime(2024, 1, 16, 15, 0)
    rows = []
    for i in range(3000):
        rows += feed_rows("HOT", [(t0, 100, 101, 99, 100 + i / 1000)], batch=f"b{i:05d}",
                          landed=dt.datetime(2024, 2, 1) + dt.timedelta(minutes=3000 - i))
    rows += feed_rows("HOT", [(t0 + dt.timedelta(minutes=1), 100, 101, 99, 100.5)])
    got = sorted((r.ts, r.close) for r in B.day_partitioned(feed(spark, rows).repartition(16)).collect())
    assert got == [(t0, 102.999), (t0 + dt.timedelta(minutes=1), 100.5)]


def test_store_anti_join_reads_only_the_incoming_time_range(spark, data, capsys, store_dir):
    from rangebreak.sources.store import BarStore
    from rangebreak.sources.tables import read_table

    ingest.load_bars(spark, read_table(spark, data, "bar_feed"), store_dir)
    store = BarStore(spark, os.path.join(store_dir, "bars"))
    lo, hi = dt.datetime(2024, 3, 4, 14, 30), dt.datetime(2024, 3, 4, 21, 0)
    text = plan(store.stored_within(["2024-03"], lo, hi), capsys)
    assert re.search(r"PartitionFilters: \[.*month.*2024-03", text)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ts,2024-03-04T14:30\)", text)
