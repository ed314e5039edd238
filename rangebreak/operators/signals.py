"""Opening-range breakout signals, set-based over every ticker-day at once.

The strategy is defined bar by bar within a day; here each step is a column, a window
aggregate or a grouped aggregate over the ``(ticker, date)`` group. Deduplicated bars
shuffle once on that key (see ``day_partitioned``); the range, the entry and the exit
all run inside that partitioning without another exchange.
A ticker-day holds at most one day of minute bars, so no group grows with the data,
and hashing on ``(ticker, date)`` spreads even the most active ticker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangebreak.config import Costs, Session, SetupRules

DAY = ("ticker", "date")


def side_of(direction: Column | str) -> Column:
    d = F.col(direction) if isinstance(direction, str) else direction
    return F.when(d == "LONG", F.lit(1)).when(d == "SHORT", F.lit(-1))


def _day() -> Window:
    return Window.partitionBy(*DAY)


def _range_flag(session: Session) -> Column:
    return (F.col("m") >= session.open_m) & (F.col("m") < session.range_end_m)


def _valid(day_bars: Column, range_bars: Column, width: Column, rules: SetupRules) -> Column:
    return ((day_bars >= rules.min_day_bars) & (range_bars >= rules.min_range_bars)
            & F.coalesce(width > rules.min_width, F.lit(False)))


def opening_range(lbars: DataFrame, session: Session = Session(), rules: SetupRules = SetupRules()) -> DataFrame:
    """Per ticker-day with bars: bar counts, range high/low/width/volume and the setup validity test."""
    rf = _range_flag(session)
    agg = lbars.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("day_bars"),
        F.count_if(rf).alias("range_bars"),
        F.max(F.when(rf, F.col("high"))).alias("orb_high"),
        F.min(F.when(rf, F.col("low"))).alias("orb_low"),
        F.coalesce(F.sum(F.when(rf, F.col("volume"))), F.lit(0)).cast("bigint").alias("orb_volume"),
    )
    width = F.col("orb_high") - F.col("orb_low")
    return agg.select(
        *DAY, "day_bars", "range_bars", "orb_high", "orb_low", width.alias("width"), "orb_volume",
        _valid(F.col("day_bars"), F.col("range_bars"), width, rules).alias("valid"),
    )


def with_day_range(lbars: DataFrame, session: Session = Session(), rules: SetupRules = SetupRules()) -> DataFrame:
    """Each bar with its day's opening range and validity, as window aggregates over the ticker-day."""
    w = _day()
    rf = _range_flag(session)
    out = (lbars
           .withColumn("orb_high", F.max(F.when(rf, F.col("high"))).over(w))
           .withColumn("orb_low", F.min(F.when(rf, F.col("low"))).over(w))
           .withColumn("orb_volume", F.coalesce(F.sum(F.when(rf, F.col("volume"))).over(w), F.lit(0)).cast("bigint"))
           .withColumn("_day_bars", F.count(F.lit(1)).over(w))
           .withColumn("_range_bars", F.count_if(rf).over(w)))
    width = F.col("orb_high") - F.col("orb_low")
    return (out.withColumn("valid", _valid(F.col("_day_bars"), F.col("_range_bars"), width, rules))
            .drop("_day_bars", "_range_bars"))


def setup_bars(lbars: DataFrame, session: Session = Session(), rules: SetupRules = SetupRules()) -> DataFrame:
    """Bars after the opening range (``range_end <= m <= eod``) on valid setup days, with the range attached.

    ``lbars`` should be partitioned by ``(ticker, date)`` (see ``day_partitioned``); to restrict
    the days (such as daily picks), semi-join them before partitioning so only those days shuffle.
    """
    ranged = with_day_range(lbars, session, rules)
    return (ranged.filter(F.col("valid") & (F.col("m") >= session.range_end_m) & (F.col("m") <= session.eod_m))
            .select(*DAY, "ts", "m", "open", "high", "low", "close", "orb_high", "orb_low", "orb_volume"))


def _signal(cutoff_m: int | None) -> Column:
    s = (F.col("close") > F.col("orb_high")) | (F.col("close") < F.col("orb_low"))
    return s & (F.col("m") < cutoff_m) if cutoff_m is not None else s


def with_entry(setups: DataFrame, cutoff_m: int | None = 870, costs: Costs = Costs()) -> DataFrame:
    """Setup bars with their day's entry: first close strictly outside the range (before ``cutoff_m``).

    Adds entry_time, signal_close, direction and entry_price (slipped) to every bar of the day;
    they are null on days without a signal.
    """
    w = _day()
    sig_ts = F.when(_signal(cutoff_m), F.col("ts"))
    out = (setups.withColumn("entry_time", F.min(sig_ts).over(w))
           .withColumn("signal_close", F.min_by(F.col("close"), sig_ts).over(w)))
    direction = (F.when(F.col("signal_close") > F.col("orb_high"), F.lit("LONG"))
                 .when(F.col("signal_close").isNotNull(), F.lit("SHORT")))
    out = out.withColumn("direction", direction)
    return out.withColumn("entry_price",
                          F.col("signal_close") * (F.lit(1.0) + side_of("direction") * F.lit(costs.slippage)))


@dataclass(frozen=True)
class PercentBracket:
    """Stop ``sl_pct`` percent away from the entry, target ``tp_mult`` times that risk."""

    sl_pct: float | str = 0.5
    tp_mult: float | str = 2.0

    def levels(self) -> tuple[Column, Column, Column]:
        sl = F.col(self.sl_pct) if isinstance(self.sl_pct, str) else F.lit(float(self.sl_pct))
        tp = F.col(self.tp_mult) if isinstance(self.tp_mult, str) else F.lit(float(self.tp_mult))
        side = side_of("direction")
        risk = F.col("entry_price") * (sl / F.lit(100.0))
        return risk, F.col("entry_price") - side * risk, F.col("entry_price") + side * risk * tp


@dataclass(frozen=True)
class RangeBracket:
    """Stop at the far edge of the opening range, target ``tp_mult`` times the risk."""

    tp_mult: float = 2.0

    def levels(self) -> tuple[Column, Column, Column]:
        side = side_of("direction")
        stop = F.when(F.col("direction") == "LONG", F.col("orb_low")).otherwise(F.col("orb_high"))
        risk = side * (F.col("entry_price") - stop)
        return risk, stop, F.col("entry_price") + side * risk * F.lit(float(self.tp_mult))


def with_bracket(df: DataFrame, bracket) -> DataFrame:
    risk, stop, target = bracket.levels()
    return df.withColumn("risk", risk).withColumn("stop", stop).withColumn("target", target)


def _touches() -> tuple[Column, Column]:
    long_ = F.col("direction") == "LONG"
    stop_hit = F.when(long_, F.col("low") <= F.col("stop")).otherwise(F.col("high") >= F.col("stop"))
    target_hit = F.when(long_, F.col("high") >= F.col("target")).otherwise(F.col("low") <= F.col("target"))
    return stop_hit, target_hit


ENTRY_FIELDS = ["direction", "entry_time", "signal_close", "entry_price", "orb_high", "orb_low", "orb_volume",
                "risk", "stop", "target"]


EXIT_REASONS = ("stop", "target", "eod")  # exit reasons in the order they are tested on a bar


def resolve_trades(bracketed: DataFrame, session: Session = Session(), keys: tuple[str, ...] = (),
                   close_unclosed: bool = False) -> DataFrame:
    """One row per entry (per ticker-day and ``keys``) with its first-touch exit.

    Scans the bars strictly after entry: the first bar touching the stop (which wins a tie) or
    the target ends the trade at that level; else the first bar with ``m >= eod`` at its close.
    Trades that nothing closes keep a null exit (``reason_exit`` null) and carry the day's last
    bar in last_bar_ts and last_close; with ``close_unclosed`` they end instead at that last bar's
    close with reason ``last_bar`` (when it comes after the entry). Entries with ``risk <= 0`` are
    left out.

    The entry fields are the same on every bar of a group, so they are grouping keys; each exit
    field is its own ``min_by`` on the event time, which keeps the aggregate a hash aggregate.
    Grouping on the day (plus ``keys``) needs no exchange when the bars are partitioned by day.
    """
    stop_hit, target_hit = _touches()
    after = F.col("ts") > F.col("entry_time")
    code = (F.when(after & stop_hit, F.lit(0)).when(after & target_hit, F.lit(1))
            .when(after & (F.col("m") >= session.eod_m), F.lit(2)))
    price = (F.when(stop_hit, F.col("stop")).when(target_hit, F.col("target")).otherwise(F.col("close")))
    event_ts = F.when(code.isNotNull(), F.col("ts"))
    rows = bracketed.filter(F.col("entry_time").isNotNull() & (F.col("risk") > 0))
    agg = rows.groupBy(*DAY, *keys, *ENTRY_FIELDS).agg(
        F.min(event_ts).alias("exit_time"),
        F.min_by(price, event_ts).alias("exit_price"),
        F.min_by(code, event_ts).alias("_code"),
        F.max("ts").alias("last_bar_ts"),
        F.max_by("close", "ts").alias("last_close"))
    reason = F.lit(None).cast("string")
    for i, r in reversed(list(enumerate(EXIT_REASONS))):
        reason = F.when(F.col("_code") == i, F.lit(r)).otherwise(reason)
    out = agg.select(*DAY, *keys, *ENTRY_FIELDS, "exit_time", "exit_price", reason.alias("reason_exit"),
                     "last_bar_ts", "last_close")
    if close_unclosed:
        late = F.col("reason_exit").isNull() & (F.col("last_bar_ts") > F.col("entry_time"))
        out = (out.withColumn("exit_time", F.when(late, F.col("last_bar_ts")).otherwise(F.col("exit_time")))
               .withColumn("exit_price", F.when(late, F.col("last_close")).otherwise(F.col("exit_price")))
               .withColumn("reason_exit", F.when(late, F.lit("last_bar")).otherwise(F.col("reason_exit"))))
    return out


def entries_only(entered: DataFrame) -> DataFrame:
    """One row per ticker-day that has an entry (from ``with_entry`` output); the entry fields are
    the same on every bar of the day, so a distinct over them keeps one row per day."""
    return (entered.filter(F.col("entry_time").isNotNull())
            .select(*DAY, "direction", "entry_time", "signal_close", "entry_price", "orb_high", "orb_low",
                    "orb_volume").distinct())


def touch_candidates(entered: DataFrame, session: Session = Session()) -> DataFrame:
    """Bars after entry that could be a first touch for some bracket: a strictly new low or new high
    since entry, or a bar at or past ``eod``. No other bar can end a trade first, whatever its levels,
    so the grid fans out over these few rows instead of every bar.
    """
    after = entered.filter(F.col("entry_time").isNotNull() & (F.col("ts") > F.col("entry_time")))
    w = Window.partitionBy(*DAY).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    prev_low, prev_high = F.min("low").over(w), F.max("high").over(w)
    return (after.withColumn("_pl", prev_low).withColumn("_ph", prev_high)
            .filter(F.col("_pl").isNull() | (F.col("low") < F.col("_pl")) | (F.col("high") > F.col("_ph"))
                    | (F.col("m") >= session.eod_m))
            .drop("_pl", "_ph"))
