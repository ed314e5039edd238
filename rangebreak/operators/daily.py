"""Daily session bars: the regular-session rollup of minute bars and key-wise replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebreak.config import Session

DAILY_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "vwap"]
DAILY_KEY = ["ticker", "date"]


def daily_rollup(lbars: DataFrame, session: Session = Session()) -> DataFrame:
    """One bar per ticker and session date over the regular session ``open_m <= m < close_m``.

    First open, max high, min low, last close, total volume and
    ``vwap = sum(vwap * volume over bars with a vwap) / sum(volume)`` (a missing vwap lowers it).
    Days with no volume are left out. Dirty bars are used as they are. Every function here
    combines partially, so only one partial row per ticker-day and input task is shuffled.

    The session test is a condition inside each aggregate rather than a filter: a filter on
    ``m`` (a function of ``ts``) would be pushed below the deduplication and evaluate the zone
    conversion again for every landed record before the shuffle.
    """
    regular = (F.col("m") >= session.open_m) & (F.col("m") < session.close_m)
    ts = F.when(regular, F.col("ts"))
    agg = lbars.groupBy(*DAILY_KEY).agg(
        F.min_by("open", ts).alias("open"),
        F.max(F.when(regular, F.col("high"))).alias("high"),
        F.min(F.when(regular, F.col("low"))).alias("low"),
        F.max_by("close", ts).alias("close"),
        F.sum(F.when(regular, F.col("volume"))).cast("bigint").alias("volume"),
        F.sum(F.when(regular & F.col("vwap").isNotNull(), F.col("vwap") * F.col("volume"))).alias("_pv"),
    )
    return (agg.filter(F.col("volume") != 0)
            .withColumn("vwap", F.try_divide(F.col("_pv"), F.col("volume").cast("double")))
            .select(*DAILY_COLUMNS))


def reconcile(vendor: DataFrame, rolled: DataFrame) -> DataFrame:
    """Vendor days beside the days rolled up from minute bars, one row per key of either table.

    ``found_in`` tells which side has the day. The close differs in percent of the vendor's, the volume as a
    ratio to it; both are null if a side is missing or the vendor's value is 0.
    """
    v, b = (df.select(*DAILY_KEY, F.col("close").alias(f"{side}_close"), F.col("volume").alias(f"{side}_volume"),
                      F.lit(True).alias(f"_{side}")) for df, side in ((vendor, "vendor"), (rolled, "bar")))
    found = F.when(F.col("_vendor") & F.col("_bar"), "both").when(F.col("_vendor"), "vendor").otherwise("bars")
    return v.join(b, DAILY_KEY, "full_outer").select(
        *DAILY_KEY, found.alias("found_in"), "vendor_close", "bar_close", "vendor_volume", "bar_volume",
        ((F.try_divide("bar_close", "vendor_close") - 1.0) * 100.0).alias("close_diff_pct"),
        F.try_divide(F.col("bar_volume").cast("double"), F.col("vendor_volume").cast("double")).alias("volume_ratio"))


def replace_keys(existing: DataFrame, new: DataFrame, key: list[str] = DAILY_KEY) -> DataFrame:
    """Rows of ``new`` replace rows of ``existing`` with the same key; other existing rows stay."""
    cols = existing.columns
    return existing.join(new.select(*key), key, "left_anti").unionByName(new.select(*cols))


def add_unseen(existing: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` whose key ``existing`` lacks (insert-or-ignore)."""
    return new.join(existing.select(*key), key, "left_anti")
