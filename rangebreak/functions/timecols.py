"""Time columns: vendor epochs to zone-less UTC, and exchange-local date and minute."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_utc(col: Column | str) -> Column:
    """Epoch milliseconds to a zone-less timestamp holding UTC (independent of the session zone)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_time(ts: Column | str, tz: str) -> Column:
    """Zone-less UTC timestamp to zone-less wall-clock time in ``tz`` (daylight saving honoured)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), c)


def local_date(ts: Column | str, tz: str) -> Column:
    return F.to_date(local_time(ts, tz))


def local_minute(ts: Column | str, tz: str) -> Column:
    """Minute of the local day, hour * 60 + minute."""
    lt = local_time(ts, tz)
    return (F.hour(lt) * 60 + F.minute(lt)).cast("int")


def zone_offsets_minutes(tz: str, first_year: int = 1990, last_year: int = 2060) -> tuple[int, int]:
    """Smallest and largest UTC offset of ``tz`` in minutes over the given years (sampled twice a month)."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(tz)
    offs = {int(dt.datetime(y, mo, d, 12, tzinfo=zone).utcoffset().total_seconds() // 60)
            for y in range(first_year, last_year + 1) for mo in range(1, 13) for d in (1, 15)}
    return min(offs), max(offs)


def utc_minutes_may_fall_in(ts: Column | str, tz: str, start_m: int, end_m: int) -> Column:
    """Cheap superset test on a UTC timestamp: could its local minute of day in ``tz`` lie in
    ``[start_m, end_m)``? Uses only the UTC clock and the zone's offset range, so it costs
    no zone conversion and can run before a shuffle to drop bars that can never qualify."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo_off, hi_off = zone_offsets_minutes(tz)
    lo, width = start_m - hi_off, (end_m - start_m) + (hi_off - lo_off)
    if width >= 1440:
        return F.lit(True)
    utc_m = F.hour(c) * 60 + F.minute(c)
    return F.pmod(utc_m - F.lit(lo), F.lit(1440)) < F.lit(width)


def utc_day_span(tz: str) -> tuple[int, int]:
    """Days ``(a, b)`` such that every instant of local day D in ``tz`` falls on a UTC date in
    ``[D + a, D + b]``, from the zone's offset range (New York gives (0, 1))."""
    lo_off, hi_off = zone_offsets_minutes(tz)
    return (-hi_off) // 1440, (1440 - lo_off - 1) // 1440
