"""Vendor minute records to bars: normalize, validate, quarantine and keep the first landed version.

A bar is keyed by ``(ticker, ts)``. The first landed version of a key wins (earliest
``landed_at``, ties to the smaller batch name); later replays never change it.
Deduplication is a ``row_number`` window limited to the first row per key; Spark keeps
that row on the map side before the exchange, so copies of a bar collapse before they
travel, and the shuffle is keyed on ``(ticker, ts)``, which spreads even the most active
ticker across all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangebreak.config import Session
from rangebreak.functions.timecols import epoch_ms_to_utc, local_time, utc_day_span, utc_minutes_may_fall_in

BAR_COLUMNS = ["ticker", "ts", "open", "high", "low", "close", "volume", "vwap", "num_trades"]
REQUIRED_FEED_COLUMNS = ["ticker", "timestamp", "open", "high", "low", "close"]


def whole_volume(col: Column | str) -> Column:
    """Vendor volume (a double holding whole numbers) as a long, missing volume as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.round(c), F.lit(0.0)).cast("bigint")


def parse_bars(raw: DataFrame) -> DataFrame:
    """Vendor records with the store's names and a UTC ``ts``; values as landed (volume may be null)."""
    return raw.select(
        "ticker",
        epoch_ms_to_utc("timestamp").alias("ts"),
        "open", "high", "low", "close", "volume", "vwap",
        F.col("transactions").cast("int").alias("num_trades"),
        "batch",
        "landed_at",
    )


def finish_bars(parsed: DataFrame) -> DataFrame:
    """Whole ``volume`` with null as 0."""
    return parsed.withColumn("volume", whole_volume("volume")) if "volume" in parsed.columns else parsed


# Bar values in the order copies of one bar are compared when their landing ties.
ALL_VALUES = ("open", "high", "low", "close", "volume", "vwap", "num_trades")
# The values the signal, trade and range steps read; vwap and the trade count come last in the
# comparison, so leaving them out changes no price or volume that these steps see.
PRICE_VALUES = ("open", "high", "low", "close", "volume")


def normalize_bars(raw: DataFrame) -> DataFrame:
    """One bar row per vendor record: UTC ``ts``, whole ``volume`` (null as 0), ``num_trades``.

    Nothing is filtered or repaired; ``batch`` and ``landed_at`` are carried for deduplication.
    """
    return finish_bars(parse_bars(raw))


def complete_feed_rows(raw: DataFrame) -> Column:
    """Predicate: the record has every field the bar table requires."""
    cond = F.lit(True)
    for c in REQUIRED_FEED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records fit to store, records missing a required field)."""
    ok = complete_feed_rows(raw)
    return raw.filter(ok), raw.filter(~ok)


def first_landed(bars: DataFrame, key: tuple[str, ...] = ("ticker", "ts"),
                 order: tuple[str, ...] = ("landed_at", "batch")) -> DataFrame:
    """Per key, the row with the smallest ``order`` tuple; exact repeats collapse.

    Rows are compared on ``order`` first and then on all their values (a missing value
    after a present one), so the pick is deterministic whatever the input order or
    partitioning, and a copy with more fields filled wins over a sparser one. A
    ``row_number`` window sorts within the key's partition (its comparator is generated
    code); if ``bars`` is already hash-partitioned on a subset of ``key`` no exchange is added.
    """
    rest = [c for c in bars.columns if c not in key and c not in order]
    ordering = [F.col(c).asc_nulls_last() for c in order] + [F.col(c).asc_nulls_last() for c in rest]
    w = Window.partitionBy(*key).orderBy(*ordering)
    return bars.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_landed_bars(raw: DataFrame) -> DataFrame:
    """Complete landed records reduced to the first landed version per ``(ticker, ts)``, with their
    landing columns ``batch`` and ``landed_at``."""
    ok, _ = split_quarantine(raw)
    return finish_bars(first_landed(parse_bars(ok))).select(*BAR_COLUMNS, "batch", "landed_at")


def bar_store_rows(raw: DataFrame) -> DataFrame:
    """Landed records to store rows: complete records only, first landed version per ``(ticker, ts)``."""
    return first_landed_bars(raw).select(*BAR_COLUMNS)


def schema_violations(raw: DataFrame) -> DataFrame:
    """How many landed records break each rule of the bar table (all nine rules, 0 if none)."""
    rules = ["null_ticker", "null_timestamp", "null_open", "null_high", "null_low", "null_close",
             "null_volume", "fractional_volume", "duplicate_key"]
    wide = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}")
          for c in ["ticker", "timestamp", "open", "high", "low", "close", "volume"]],
        F.count_if(F.col("volume").isNotNull() & (F.col("volume") != F.floor("volume"))).alias("fractional_volume"),
        (F.count_if(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
         - F.count_distinct("ticker", "timestamp")).alias("duplicate_key"),
    )
    return wide.unpivot([], rules, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations"))


def within(bars: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Landed records or stored bars from ``start`` to before ``end`` (UTC dates, null: open), as
    literal bounds that reach the Parquet reader."""
    for date, low in ((start, True), (end, False)):
        if date is None:
            continue
        if "timestamp" in bars.columns:
            at = int(dt.datetime.combine(date, dt.time(), dt.timezone.utc).timestamp() * 1000)
            column, bound = F.col("timestamp"), F.lit(at)
        else:
            column, bound = F.col("ts"), F.lit(date.isoformat()).cast("timestamp_ntz")
        bars = bars.filter(column >= bound if low else column < bound)
        if "month" in bars.columns:  # of the session, which may have begun on the UTC date before
            month = (date - dt.timedelta(days=1) if low else date).isoformat()[:7]
            bars = bars.filter(F.col("month") >= month if low else F.col("month") <= month)
    return bars


def localize(bars: DataFrame, session: Session = Session()) -> DataFrame:
    """Attach the exchange-local session ``date`` and minute of day ``m`` to each bar.

    The zone conversion is the costly part, so it is computed once per row into a column
    that both derived columns read (the optimizer keeps the two projections apart).
    """
    lt = bars.withColumn("_lt", local_time("ts", session.tz))
    return lt.withColumn("date", F.to_date("_lt")).withColumn(
        "m", (F.hour("_lt") * 60 + F.minute("_lt")).cast("int")).drop("_lt")


def localized_bars(raw: DataFrame, session: Session = Session(), days: DataFrame | None = None,
                   minutes: tuple[int, int] | None = None, values: tuple[str, ...] = ALL_VALUES) -> DataFrame:
    """Landed records or stored bars with their session ``date`` and minute ``m``, one row per bar.

    Bars read from a store have one version each and are taken as they are. Landed records are deduplicated on ``(ticker, ts)`` first: Spark shuffles on that key and keeps one
    row per key on the map side before the exchange, so however many copies of one bar landed,
    only a few cross the network. The zone conversion then runs once per distinct bar, after that
    shuffle. Consumers that only aggregate per ticker-day take these rows as they are (their
    aggregate combines partially before its own, much smaller, exchange); consumers that scan a
    day's bars in order use ``day_partitioned``.

    ``days`` (ticker, date), when given, keeps only those sessions: a broadcast semi join on the
    UTC date before the shuffle and an exact one on the local date after it (``days`` must be
    small, such as k picks a day). ``minutes`` ``(start, end)``, when given, drops before the
    shuffle every bar whose local minute can never lie in ``[start, end)``; callers still filter
    on ``m`` exactly. ``values`` names the bar values to carry (a prefix-ordered subset of
    ``ALL_VALUES``); the others are never read from the files.
    """
    landed = "timestamp" in raw.columns
    parsed = (parse_bars(split_quarantine(raw)[0]).select("ticker", "ts", *values, "batch", "landed_at") if landed
              else raw.select("ticker", "ts", *values))
    if minutes is not None:
        parsed = parsed.filter(utc_minutes_may_fall_in("ts", session.tz, *minutes))
    if days is not None:
        # Cheap first cut on the UTC date, before any zone conversion: a local day spans a
        # fixed set of UTC dates. The exact cut on the local date follows.
        a, b = utc_day_span(session.tz)
        span = days.select("ticker", F.explode(F.sequence(F.date_add("date", a), F.date_add("date", b)))
                           .alias("_utc_date")).distinct()
        parsed = (parsed.withColumn("_utc_date", F.to_date("ts"))
                  .join(F.broadcast(span), ["ticker", "_utc_date"], "left_semi").drop("_utc_date"))
    bars = localize(first_landed(parsed) if landed else parsed, session)
    if days is not None:
        bars = bars.join(F.broadcast(days.select("ticker", "date").distinct()), ["ticker", "date"], "left_semi")
    return finish_bars(bars) if landed else bars


def day_partitioned(raw: DataFrame, session: Session = Session(), days: DataFrame | None = None,
                    minutes: tuple[int, int] | None = None, values: tuple[str, ...] = ALL_VALUES) -> DataFrame:
    """``localized_bars`` hash-partitioned on the session day ``(ticker, date)``, where a group holds
    at most one row per minute; the range, entry and exit steps that follow need no further exchange."""
    return localized_bars(raw, session, days, minutes, values).repartition("ticker", "date")
