"""Builders for small hand-made inputs. All bars, trades and tickers here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from rangebreak.sources.schemas import BAR_FEED, TRADE_LOG

EPOCH = dt.datetime(1970, 1, 1)
LANDED = dt.datetime(2024, 2, 1)


def utc_ms(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds() * 1000)


def feed_rows(ticker: str, bars, batch: str = "b1", landed: dt.datetime = LANDED):
    """bar_feed rows from (utc datetime, open, high, low, close[, volume[, vwap]]) tuples."""
    rows = []
    for b in bars:
        t, o, h, lo, c = b[:5]
        vol = b[5] if len(b) > 5 else 100.0
        vwap = b[6] if len(b) > 6 else float(c)
        rows.append((ticker, utc_ms(t), float(o), float(h), float(lo), float(c), vol, vwap, 1, batch, landed))
    return rows


def feed(spark, rows):
    return spark.createDataFrame(rows, BAR_FEED)


def range_day(day: dt.date, utc_open_hour: int = 14, utc_open_minute: int = 30, n: int = 30):
    """``n`` one-minute bars from the session open with high 101, low 99 and close 100."""
    start = dt.datetime.combine(day, dt.time(utc_open_hour, utc_open_minute))
    return [(start + dt.timedelta(minutes=i), 100, 101, 99, 100) for i in range(n)]


def at(day: dt.date, hour: int, minute: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, minute))


def trade_rows(spark, trades):
    """trade_log rows from dicts; missing fields are null."""
    names = [f.name for f in TRADE_LOG.fields]
    return spark.createDataFrame([tuple(t.get(n) for n in names) for t in trades], TRADE_LOG)
