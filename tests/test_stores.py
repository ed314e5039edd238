"""Analysis on loaded stores, open date bounds, feeds kept as folders, and long runs."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from rangebreak.config import Strategy
from rangebreak.operators.trades import compounding_ledger
from rangebreak.plans import backtest, ingest, research, universe
from rangebreak.sources.tables import read_table
from rangebreak.streaming import bar_stream


@pytest.fixture(scope="module")
def data(root):
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="module")
def loaded(spark, data, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("loaded"))
    ingest.minute_bar_load(spark, data, store_dir=store)
    return store


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_study_trades_are_the_same_from_store_and_feed(spark, data, loaded, capsys):
    from_store = research.orb_all_tickers(spark, data, store_dir=loaded)
    capsys.readouterr()
    from_store.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" not in plan
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1
    assert rows(from_store) == rows(research.orb_all_tickers(spark, data))


def test_backtest_reads_the_store_and_open_bounds_cover_everything(spark, data, loaded):
    every = rows(backtest.orb_backtest(spark, data))
    assert every == rows(backtest.orb_backtest(spark, data, store_dir=loaded))
    assert every == rows(backtest.orb_backtest(spark, data, start=dt.date(2000, 1, 1), end=dt.date(2050, 1, 1)))
    since = dt.date(2024, 3, 1)
    late = rows(backtest.orb_backtest(spark, data, start=since))
    assert [r[1:3] for r in late] == [r[1:3] for r in every if r[2] >= since]


def test_a_date_range_prunes_the_months_of_a_store(spark, data, loaded, capsys):
    backtest.orb_backtest(spark, data, start=dt.date(2024, 3, 1), end=dt.date(2024, 3, 31), store_dir=loaded).explain("formatted")
    assert re.search(r"PartitionFilters: \[.*month.* >= 2024-02.*month.* <= 2024-04", capsys.readouterr().out)


def test_selection_reaches_the_backtest(spark, data, tmp_path):
    store = str(tmp_path)
    table = rows(universe.universe_upsert(spark, data, store_dir=store))
    assert rows(universe.universe_upsert(spark, data, store_dir=store)) == table
    chosen = {r.ticker for r in spark.read.parquet(os.path.join(store, "universe")).where("in_top50").collect()}
    picked = {r.ticker for r in backtest.daily_candidates(spark, data, 50, store_dir=store).collect()}
    assert picked and picked <= chosen


def test_run_records_get_consecutive_ids(spark, data, store_dir):
    first, second = (backtest.run_register(spark, data, store_dir=store_dir).collect() for _ in range(2))
    assert len(first) == len(second) == 1 and second[0].run_id == first[0].run_id + 1


def test_stream_reads_a_feed_kept_as_a_folder(spark, data, tmp_path):
    landed = str(tmp_path / "landed")
    read_table(spark, data, "bar_feed").limit(5000).repartition(4).write.parquet(os.path.join(landed, "bar_feed.parquet"))
    streamed = rows(bar_stream.minute_bar_stream_load(spark, landed))
    assert streamed and streamed == rows(ingest.minute_bar_load(spark, landed))


def test_compounding_a_long_run_is_linear(spark):
    trades = spark.range(40_000).select(
        F.lit(1).alias("run"), F.col("id").alias("n"), F.lit("LONG").alias("direction"), F.lit(100.0).alias("entry_price"),
        F.when(F.col("id") % 2 == 0, 101.0).otherwise(99.0).alias("exit_price"), F.lit(1.0).alias("risk"))
    began = time.time()
    last = compounding_ledger(trades, ["run"], ["n"]).orderBy(F.desc("n")).first()
    assert last.n == 39_999 and time.time() - began < 60


def test_compounding_goes_on_when_shares_reach_the_largest_bigint(spark):
    trades = spark.range(8_000).select(
        F.lit(1).alias("run"), F.col("id").alias("n"), F.lit("LONG").alias("direction"), F.lit(100.0).alias("entry_price"),
        F.lit(102.0).alias("exit_price"), F.lit(1.0).alias("risk"))
    before, last = compounding_ledger(trades, ["run"], ["n"]).orderBy(F.desc("n")).limit(2).collect()[::-1]
    assert last.n == 7_999 and before.shares == last.shares == 2**63 - 1024
    assert last.pnl_gross == 2.0 * last.shares and last.capital_after == before.capital_after + last.pnl_net


def test_strategy_can_close_trades_at_the_last_bar(spark, data):
    closed = backtest.orb_backtest(spark, data, Strategy(close_unclosed=True))
    assert closed.count() >= backtest.orb_backtest(spark, data).count()


def test_requested_symbols_replace_the_listing(spark, data):
    assert [r.ticker for r in ingest.active_symbols(spark, data, [" abc ", "ABC"]).collect()] == ["ABC"]
