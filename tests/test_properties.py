"""Property tests on generated feeds: the first landed version of every bar wins, whatever the copies."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rangebreak.operators import bars as B
from tests.handmade import feed

BASE = dt.datetime(2024, 3, 8, 14, 30)
EPOCH = dt.datetime(1970, 1, 1)

# Made-up feed records: a few tickers and minutes, several landings and batches, some missing fields.
record = st.tuples(
    st.sampled_from(["AAA", "BB.A"]), st.integers(0, 3), st.integers(0, 2), st.sampled_from(["b1", "b2", "b3"]),
    st.sampled_from([10.0, 10.5, 11.0]), st.one_of(st.none(), st.sampled_from([100.0, 250.0])),
    st.one_of(st.none(), st.sampled_from([10.2, 10.4])))


def model(records):
    """The winner per key by hand: earliest landing, then batch, then present before missing and
    smaller before larger, field by field (open, high, low, close, volume, vwap, trades)."""
    def order(r):
        vals = r[4:]
        return (r[2], r[3]) + tuple(x for v in vals for x in ((v is None), (v if v is not None else 0.0)))
    best = {}
    for r in records:
        key = (r[0], r[1])
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    return {k: (v[7], None if v[8] is None else round(v[8]), v[9]) for k, v in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_store_rows_keep_the_first_landed_version(spark, recs):
    rows, full = [], []
    for ticker, minute, landing, batch, close, volume, vwap in recs:
        ts = BASE + dt.timedelta(minutes=minute)
        landed = dt.datetime(2024, 4, 1) + dt.timedelta(days=landing)
        ms = int((ts - EPOCH).total_seconds() * 1000)
        rows.append((ticker, ms, 10.0, 12.0, 9.0, close, volume, vwap, 1, batch, landed))
        full.append((ticker, minute, landing, batch, 10.0, 12.0, 9.0, close, volume, vwap, 1))
    got = {(r.ticker, int((r.ts - BASE).total_seconds() // 60)): (r.close, r.volume, r.vwap)
           for r in B.bar_store_rows(feed(spark, rows).repartition(3)).collect()}
    expected = {k: (c, 0 if v is None else v, w) for k, (c, v, w) in model(full).items()}
    assert got == expected
