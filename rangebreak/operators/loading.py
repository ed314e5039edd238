"""Planning and tracking the load: symbols, date chunks, the attempt ledger and refresh ranges."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangebreak.config import Session
from rangebreak.functions.timecols import epoch_ms_to_utc
from rangebreak.operators.bars import localize

CHUNK_KEY = ["ticker", "timespan", "chunk_start"]
LEDGER_COLUMNS = ["ticker", "timespan", "chunk_start", "chunk_end", "rows_downloaded", "status", "error_msg",
                  "downloaded_at"]


def clean_symbol(col: str):
    return F.upper(F.trim(F.col(col)))


def active_symbols(listings: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Distinct listed symbols (trimmed, upper-cased) minus excluded ones."""
    listed = listings.select(clean_symbol("symbol").alias("ticker")).filter(F.col("ticker").isNotNull()).distinct()
    excluded = exclusions.select(clean_symbol("symbol").alias("ticker")).filter(F.col("ticker").isNotNull())
    return listed.join(excluded, "ticker", "left_anti")


def date_chunks(symbols: DataFrame, start: dt.date, end: dt.date, days: int = 30,
                timespans: tuple[str, ...] = ("minute", "day")) -> DataFrame:
    """Inclusive, gapless ``days``-long chunks from ``start`` to ``end`` per symbol and timespan."""
    starts = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(days)} DAYS"))
    spans = F.array(*[F.lit(t) for t in timespans])
    return (symbols.select("ticker", F.explode(spans).alias("timespan"), F.explode(starts).alias("chunk_start"))
            .withColumn("chunk_end", F.least(F.date_add("chunk_start", days - 1), F.lit(end))))


def pending_chunks(chunks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Chunks with no successful attempt at any time; ``no_data`` and ``error`` chunks stay pending."""
    done = ledger.filter(F.col("status") == "ok").select(*CHUNK_KEY).distinct()
    return chunks.join(done, CHUNK_KEY, "left_anti")


def latest_attempts(ledger: DataFrame) -> DataFrame:
    """The newest attempt per chunk (greatest ``downloaded_at``); exact repeats count once."""
    rest = [c for c in LEDGER_COLUMNS if c not in CHUNK_KEY]
    order = F.struct("downloaded_at", *[c for c in rest if c != "downloaded_at"])
    picked = ledger.groupBy(*CHUNK_KEY).agg(F.max_by(F.struct(*rest), order).alias("_r"))
    return picked.select(*CHUNK_KEY, *[F.col("_r." + c).alias(c) for c in rest])


def load_log_upsert(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Latest state after adding ``attempts`` to the append-only ``log``: the newest attempt wins."""
    return latest_attempts(log.select(*LEDGER_COLUMNS).unionByName(attempts.select(*LEDGER_COLUMNS)))


def load_progress(latest: DataFrame) -> DataFrame:
    """Chunks and offered rows per status of the latest attempts."""
    return latest.groupBy("status").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.coalesce(F.sum("rows_downloaded"), F.lit(0)).cast("bigint").alias("rows"))


def traded_sessions(bars: DataFrame, session: Session = Session()) -> DataFrame:
    """The distinct (ticker, date) with a bar in the regular session, from bars with ticker and ts.

    Zones and session times fall on whole quarters of an hour, so bars are first reduced to the quarters
    they lie in: far fewer rows are converted and shuffled than there are bars.
    """
    width = math.gcd(session.open_m, session.close_m, 15)
    slots = bars.select("ticker", F.expr(f"ts - make_dt_interval(0, 0, minute(ts) % {width}) AS ts")).distinct()
    regular = (F.col("m") >= session.open_m) & (F.col("m") < session.close_m)
    return localize(slots, session).filter(regular).select("ticker", "date").distinct()


def backfill_plan(sessions: DataFrame) -> DataFrame:
    """Unbroken runs of sessions that a ticker missed between two it traded in.

    ``sessions`` holds the distinct (ticker, date). The calendar is made of the dates on which any ticker
    traded, so weekends and holidays neither count nor end a run. It has one row per date and is broadcast.
    """
    order = Window.orderBy("date")
    calendar = sessions.select("date").distinct().select(
        "date", F.row_number().over(order).alias("_n"), F.lag("date").over(order).alias("_before"),
        F.lead("date").over(order).alias("_after"))
    own = Window.partitionBy("ticker").orderBy("date")
    placed = sessions.join(F.broadcast(calendar), "date").withColumns(
        {"start": F.lag("_after").over(own), "sessions": (F.col("_n") - F.lag("_n").over(own) - 1).cast("bigint")})
    return placed.filter(F.col("sessions") > 0).select("ticker", "start", F.col("_before").alias("end"), "sessions")


def refresh_plan(raw_bars: DataFrame, end: dt.date, per_ticker: bool = False) -> DataFrame:
    """Per stored ticker, the range still to load: (latest UTC bar date + 1 day) to ``end``.

    With ``per_ticker`` each ticker starts after its own latest bar; otherwise one high-water
    mark (the latest bar date of any ticker) serves all. Current tickers get no row.
    """
    per = raw_bars.groupBy("ticker").agg(F.max("timestamp").alias("_hw"))
    # One mark for all: a scalar subquery over the per-ticker marks, evaluated once by Spark.
    hw = F.col("_hw") if per_ticker else per.select(F.max("_hw")).scalar()
    out = per.select("ticker", F.date_add(F.to_date(epoch_ms_to_utc(hw)), 1).alias("start"))
    return out.withColumn("end", F.lit(end)).filter(F.col("start") <= F.col("end"))


def landing_audit(parsed: DataFrame, stored: DataFrame, late_days: int = 1) -> DataFrame:
    """Per landed batch: records, records that brought a new bar (the first landed version of
    their key), replays of a bar first landed in an earlier batch, replays whose prices differ
    from the stored version (vendor corrections), and late records (landed more than
    ``late_days`` days after the first record of the same ticker and UTC date: their day had
    been delivered already).

    ``parsed`` holds the landed records with ``ts``, ``batch`` and ``landed_at``; ``stored`` the
    first landed version of every key with its ``batch`` and ``landed_at``. The join is on the
    bar key, so both sides shuffle on it once; the per-batch counts combine partially.
    The first delivery of a ticker-day is a window over that day's records, a bounded group.
    """
    day = Window.partitionBy("ticker", F.to_date("ts"))
    parsed = parsed.withColumn("_day_first", F.min("landed_at").over(day))
    first = stored.select("ticker", "ts", F.col("batch").alias("_fb"), F.col("landed_at").alias("_fl"),
                          *[F.col(c).alias(f"_s{c}") for c in ("open", "high", "low", "close")])
    j = parsed.join(first, ["ticker", "ts"], "left")
    is_first = (F.col("landed_at") == F.col("_fl")) & (F.col("batch") == F.col("_fb"))
    replay = F.struct("landed_at", "batch") > F.struct("_fl", "_fb")
    changed = replay & ~((F.col("open") == F.col("_sopen")) & (F.col("high") == F.col("_shigh"))
                         & (F.col("low") == F.col("_slow")) & (F.col("close") == F.col("_sclose")))
    late = F.col("landed_at") > F.timestamp_add("DAY", F.lit(late_days), F.col("_day_first"))
    return j.groupBy("batch").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("records"),
        F.count_if(is_first).alias("new_bars"), F.count_if(replay).alias("replays"),
        F.count_if(changed).alias("changed_replays"), F.count_if(late).alias("late_records"))
