"""Laws of the load jobs: reruns and replays change nothing, load order and splits do not matter,
an incremental refresh equals a full rebuild, and a restarted stream ends where one run ends."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from rangebreak.operators import bars as B
from rangebreak.operators import daily as D
from rangebreak.plans import ingest
from rangebreak.sources.store import BarStore, DailyTable
from rangebreak.sources.tables import read_table
from rangebreak.sources.versions import VersionedMonths
from rangebreak.streaming import bar_stream


def rows(df):
    """Sorted rows, floats to 9 places (sums may differ in the last bits with the adding order)."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, root):
    return read_table(spark, os.path.join(root, "odd"), "bar_feed")


@pytest.fixture(scope="module")
def full(spark, raw):
    return rows(B.bar_store_rows(raw))


def test_loading_twice_changes_nothing(spark, raw, full, store_dir):
    ingest.load_bars(spark, raw, store_dir)
    assert rows(ingest.load_bars(spark, raw, store_dir)) == full


def test_load_order_and_splits_do_not_matter(spark, raw, full, store_dir):
    cut = F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz")
    ingest.load_bars(spark, raw.filter(F.col("landed_at") >= cut), store_dir)
    assert rows(ingest.load_bars(spark, raw.filter(F.col("landed_at") < cut), store_dir)) == full


def test_replay_with_a_new_price_keeps_the_stored_bar(spark, raw, full, store_dir):
    ingest.load_bars(spark, raw, store_dir)
    replay = raw.limit(5).withColumn("close", F.col("close") + 1.0).withColumn(
        "landed_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")).withColumn("batch", F.lit("zz"))
    assert rows(ingest.load_bars(spark, replay, store_dir)) == full


def test_incomplete_records_are_quarantined_once(spark, raw, store_dir):
    # A made-up record without a close: it must be quarantined, not stored.
    bad = raw.limit(1).withColumn("close", F.lit(None).cast("double")).withColumn("ticker", F.lit("ZZZQ"))
    ingest.load_bars(spark, bad, store_dir)
    ingest.load_bars(spark, bad, store_dir)
    assert spark.read.parquet(os.path.join(store_dir, "_quarantine")).count() == 1
    assert BarStore(spark, os.path.join(store_dir, "bars")).bars().filter(F.col("ticker") == "ZZZQ").count() == 0


def test_store_is_partitioned_by_session_month(spark, raw, store_dir):
    ingest.load_bars(spark, raw, store_dir)
    parts = [os.path.basename(p) for p in glob.glob(os.path.join(store_dir, "bars", "version=*", "month=*"))]
    assert parts and all(len(p) == len("month=2024-01") for p in parts)


def test_incremental_refresh_equals_full_rollup_and_a_rerun_changes_nothing(spark, raw, store_dir):
    cut = F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")
    ingest.refresh(spark, raw.filter(F.col("landed_at") < cut), store_dir)
    once = rows(ingest.refresh(spark, raw.filter(F.col("landed_at") >= cut), store_dir))
    again = rows(ingest.refresh(spark, raw.filter(F.col("landed_at") >= cut), store_dir))
    expected = rows(D.daily_rollup(B.day_partitioned(raw)))
    assert once == expected and again == expected


def test_daily_replace_rewrites_only_touched_months(spark, store_dir):
    table = DailyTable(spark, os.path.join(store_dir, "daily"))
    schema = "ticker string, date date, open double, high double, low double, close double, volume long, vwap double"
    # Made-up daily rows in two months.
    first = spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, None),
                                   ("AAA", dt.date(2024, 2, 1), 2.0, 2.0, 2.0, 2.0, 2, None)], schema)
    table.append_unseen(first)
    table.replace(spark.createDataFrame([("AAA", dt.date(2024, 2, 1), 3.0, 3.0, 3.0, 3.0, 3, None)], schema))
    got = {(r.date, r.close) for r in table.rows().collect()}
    assert got == {(dt.date(2024, 1, 2), 1.0), (dt.date(2024, 2, 1), 3.0)}


def test_stream_restart_gives_the_same_store(spark, raw, full, tmp_path):
    # Landing folder made by the test: the records split into files by landing month.
    landing = str(tmp_path / "landing")
    months = sorted(r.m for r in raw.select(F.date_format("landed_at", "yyyy-MM").alias("m")).distinct().collect())
    half = len(months) // 2
    for i, m in enumerate(months):
        stage = str(tmp_path / f"stage{i}")
        raw.filter(F.date_format("landed_at", "yyyy-MM") == m).coalesce(1).write.parquet(stage)
        (part,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(stage, part), os.path.join(landing, f"bar_feed_{i:03d}.parquet"))
        if i == half:
            store = str(tmp_path / "store")
            bar_stream.run_to_end(bar_stream.start_bar_stream(spark, landing, store, max_files_per_trigger=3))
    bar_stream.run_to_end(bar_stream.start_bar_stream(spark, landing, store, max_files_per_trigger=3))
    assert rows(BarStore(spark, os.path.join(store, "bars")).bars()) == full


def test_attempt_log_appends_each_attempt_once(spark, root, store_dir):
    data = os.path.join(root, "odd")
    first = rows(ingest.load_log_upsert(spark, data, store_dir=store_dir))
    again = rows(ingest.load_log_upsert(spark, data, store_dir=store_dir))
    log = spark.read.parquet(os.path.join(store_dir, "attempts"))
    assert first == again
    assert log.count() == read_table(spark, data, "load_ledger").distinct().count()


def test_stream_keeps_the_daily_table_current(spark, raw, tmp_path):
    landing = str(tmp_path / "landing")
    cut = F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")
    for i, part in enumerate([raw.filter(F.col("landed_at") < cut), raw.filter(F.col("landed_at") >= cut)]):
        stage = str(tmp_path / f"stage{i}")
        part.coalesce(1).write.parquet(stage)
        (f,) = [x for x in os.listdir(stage) if x.endswith(".parquet")]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(stage, f), os.path.join(landing, f"bar_feed_{i}.parquet"))
        store = str(tmp_path / "store")
        bar_stream.run_to_end(bar_stream.start_bar_stream(spark, landing, store, with_daily=True))
    daily = DailyTable(spark, os.path.join(store, "daily")).rows()
    assert rows(daily) == rows(D.daily_rollup(B.day_partitioned(raw)))


def test_refresh_resumes_after_a_stop_between_its_writes(spark, raw, store_dir):
    cut = F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")
    first, second = raw.filter(F.col("landed_at") < cut), raw.filter(F.col("landed_at") >= cut)
    ingest.refresh(spark, first, store_dir)
    # A stop after the bars were stored but before the daily rows were rebuilt.
    BarStore(spark, os.path.join(store_dir, "bars")).insert(
        B.first_landed_bars(second), *ingest.time_span(second))
    resumed = rows(ingest.refresh(spark, second, store_dir))
    assert resumed == rows(D.daily_rollup(B.day_partitioned(raw)))


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("writes_before", range(3))
def test_a_refresh_that_stops_anywhere_can_run_again(spark, raw, store_dir, monkeypatch, writes_before):
    # Landed late first, so the refresh has to add bars, replace stored ones and rebuild days.
    cut = F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz")
    ingest.refresh(spark, raw.filter(F.col("landed_at") >= cut), store_dir)
    tables = BarStore(spark, os.path.join(store_dir, "bars")), DailyTable(spark, os.path.join(store_dir, "daily"))
    before = [table.read().count() for table in tables]
    commit, done = VersionedMonths._commit, []

    def stop(self, rows):
        if len(done) == writes_before:
            raise Stopped
        done.append(rows)
        commit(self, rows)

    monkeypatch.setattr(VersionedMonths, "_commit", stop)
    try:
        ingest.refresh(spark, raw.filter(F.col("landed_at") < cut), store_dir)
    except Stopped:
        assert all(table.read().count() >= rows for table, rows in zip(tables, before, strict=True))
    monkeypatch.undo()
    daily = rows(ingest.refresh(spark, raw.filter(F.col("landed_at") < cut), store_dir))
    assert rows(tables[0].bars()) == rows(B.bar_store_rows(raw))
    assert daily == rows(D.daily_rollup(B.localized_bars(raw)))
    assert set(tables[1].files.superseded()) and not set(tables[1].files.superseded()) & {
        folder for folders in tables[1].files.current().values() for folder in folders}
