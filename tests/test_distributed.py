"""Distributed forms agree with plain sequential computations on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rangebreak.functions.ordering import number_in_order
from rangebreak.functions.timecols import utc_day_span, utc_minutes_may_fall_in
from rangebreak.operators.metrics import equity_path


def brute_equity(pnls, capital=10000.0):
    out, eq, peak = [], capital, capital
    for p in pnls:
        eq += p
        peak = max(peak, eq)
        out.append((eq, peak, (eq - peak) / peak * 100.0))
    return out


@pytest.fixture(scope="module")
def trades(spark):
    rng = random.Random(7)
    rows = []
    for run in (1, 2, 3):
        for i in range(1, 60 if run != 3 else 2):
            # Made-up money results, with zeros and a missing value among them.
            p = None if (run, i) == (2, 5) else round(rng.choice([0.0, rng.uniform(-80, 120)]), 2)
            rows.append((run, i, p))
    return spark.createDataFrame(rows, "run_id long, trade_id int, pnl_net double").repartition(5)


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_equity_path_buckets_do_not_change_the_path(spark, trades, width):
    got = equity_path(trades, ["run_id"], ["trade_id"], F.floor(F.col("trade_id") / width)).collect()
    by_run = {}
    for r in trades.collect():
        by_run.setdefault(r.run_id, []).append((r.trade_id, r.pnl_net or 0.0))
    for r in got:
        seq = sorted(by_run[r.run_id])
        i = [t for t, _ in seq].index(r.trade_id)
        eq, peak, dd = brute_equity([p for _, p in seq])[i]
        assert r.seq == i + 1
        assert r.equity == pytest.approx(eq) and r.peak == pytest.approx(peak)
        assert r.drawdown_pct == pytest.approx(dd, abs=1e-9)


def test_number_in_order_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), i) for i in range(997)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(7)
    got = {(r.k, r.id): r.pos for r in number_in_order(df, [F.desc("k"), F.asc("id")]).collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [got[r] for r in expected] == list(range(1, len(rows) + 1))


def _minutes_around(days):
    return [dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=i) for d in days for i in range(0, 1440, 7)]


DST_DAYS = [dt.date(2024, 3, 9) + dt.timedelta(days=i) for i in range(4)] + \
           [dt.date(2024, 11, 2) + dt.timedelta(days=i) for i in range(4)]


@pytest.mark.parametrize("tz", ["America/New_York", "Asia/Tokyo", "Australia/Sydney"])
def test_utc_prefilters_never_drop_a_bar_they_should_keep(spark, tz):
    df = spark.createDataFrame([(t,) for t in _minutes_around(DST_DAYS)], "ts timestamp_ntz")
    lt = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("ts"))
    rows = df.select("ts", (F.hour(lt) * 60 + F.minute(lt)).alias("m"), F.to_date(lt).alias("local_date"),
                     F.to_date("ts").alias("utc_date"),
                     utc_minutes_may_fall_in("ts", tz, 570, 960).alias("maybe")).collect()
    a, b = utc_day_span(tz)
    assert all(r.maybe for r in rows if 570 <= r.m < 960)
    assert any(not r.maybe for r in rows)
    assert all(r.local_date + dt.timedelta(days=a) <= r.utc_date <= r.local_date + dt.timedelta(days=b)
               for r in rows)


def _sorted_rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_results_do_not_depend_on_input_order_or_partitioning(spark, root):
    from rangebreak.operators import bars as B
    from rangebreak.operators import signals as S
    from rangebreak.operators import trades as TR
    from rangebreak.sources.tables import read_table

    raw = read_table(spark, f"{root}/odd", "bar_feed")
    shuffled = raw.repartition(13, F.rand(5)).sortWithinPartitions(F.rand(9))
    a = TR.study_trades(S.setup_bars(B.day_partitioned(raw)))
    b = TR.study_trades(S.setup_bars(B.day_partitioned(shuffled)))
    assert _sorted_rows(a) == _sorted_rows(b)


def test_results_do_not_depend_on_the_session_time_zone(spark, root):
    from rangebreak.plans import ingest, research

    data = f"{root}/odd"
    before = (_sorted_rows(research.orb_all_tickers(spark, data)), _sorted_rows(ingest.daily_rollup(spark, data)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = (_sorted_rows(research.orb_all_tickers(spark, data)), _sorted_rows(ingest.daily_rollup(spark, data)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
