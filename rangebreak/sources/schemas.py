"""Fixed schemas of the landed input tables and of the stores.

Reading with a declared schema keeps types stable when a vendor file drifts and
lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_OHLC = (("open", D), ("high", D), ("low", D), ("close", D))

BAR_FEED = _struct(("ticker", S), ("timestamp", L), *_OHLC, ("volume", D), ("vwap", D), ("transactions", I),
                   ("batch", S), ("landed_at", TS))
DAILY_FEED = _struct(("ticker", S), ("timestamp", L), *_OHLC, ("volume", D), ("vwap", D), ("transactions", I),
                     ("landed_at", TS))
LISTINGS = _struct(("symbol", S), ("name", S), ("sector", S), ("listed_on", DT))
EXCLUSIONS = _struct(("symbol", S), ("reason", S), ("excluded_on", DT))
LOAD_LEDGER = _struct(("ticker", S), ("timespan", S), ("chunk_start", DT), ("chunk_end", DT),
                      ("rows_downloaded", I), ("status", S), ("error_msg", S), ("downloaded_at", TS))
UNIVERSE = _struct(("ticker", S), ("name", S), ("sector", S), ("market_cap", D), ("avg_daily_volume", D),
                   ("avg_dollar_volume", D), ("avg_atr_pct", D), ("avg_spread_pct", D), ("avg_price", D),
                   ("in_top50", B), ("last_updated", TS))
TRADE_RUNS = _struct(("run_id", L), ("run_date", TS), ("strategy", S), ("period_start", DT), ("period_end", DT),
                     ("params_json", S))
TRADE_LOG = _struct(("trade_uid", L), ("run_id", L), ("trade_id", I), ("ticker", S), ("date", DT),
                    ("direction", S), ("entry_time", TS), ("entry_price", D), ("exit_time", TS), ("exit_price", D),
                    ("shares", I), ("pnl_gross", D), ("pnl_net", D), ("commission", D), ("slippage", D),
                    ("orb_high", D), ("orb_low", D), ("stop_loss", D), ("reason_exit", S))

# Store tables written by the load jobs.
BARS = _struct(("ticker", S), ("ts", TS), *_OHLC, ("volume", L), ("vwap", D), ("num_trades", I))
STORED_BARS = T.StructType([*BARS.fields, *_struct(("batch", S), ("landed_at", TS)).fields])
DAILY = _struct(("ticker", S), ("date", DT), *_OHLC, ("volume", L), ("vwap", D))

DAY_COUNTS = _struct(("ticker", S), ("date", DT), ("bars", L), ("first_ts", TS), ("last_ts", TS), ("volume", L),
                     *[(name, L) for name in ("zero_volume", "bad_close", "high_below_low", "open_outside",
                                              "close_outside", "null_vwap")])

SCHEMAS: dict[str, T.StructType] = {
    "bar_feed": BAR_FEED,
    "daily_feed": DAILY_FEED,
    "listings": LISTINGS,
    "exclusions": EXCLUSIONS,
    "load_ledger": LOAD_LEDGER,
    "universe_snapshot": UNIVERSE,
    "trade_runs": TRADE_RUNS,
    "trade_log": TRADE_LOG,
}
