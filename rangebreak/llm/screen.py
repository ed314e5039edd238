"""A screen of bounded size that keeps most rows without a partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unless told otherwise, the screen has PAGES bitmaps of 32,768 bits: 1 MB, however many keys there are.
PAGES, PAGE_BITS = 256, 32_768
#: No screen made for a number of keys has more pages: 64 MB.
MOST_PAGES = 16_384


def pages_for(keys: int) -> int:
    """Pages of a screen that turns away seven of eight rows without a partner, up to MOST_PAGES."""
    return min(max(PAGES, -(-8 * keys // PAGE_BITS)), MOST_PAGES)


def screened(rows: DataFrame, key: str, wanted: DataFrame, keep: bool = True, pages: int = PAGES) -> DataFrame:
    """The rows whose bigint column ``key`` may occur in the bigint column of that name in ``wanted``;
    with ``keep=False`` all other rows.

    No row with a partner is lost; rows without one pass more often the more keys are wanted. The
    screen is broadcast: ``pages`` bounds its size, not the data.
    """
    place = f"pmod({key}, {pages * PAGE_BITS})"
    bitmaps = wanted.groupBy(F.expr(f"{place} div {PAGE_BITS}").alias("page")) \
        .agg(F.expr(f"bitmap_construct_agg({place} % {PAGE_BITS})").alias("page_bits"))
    byte = f"conv(hex(substring(page_bits, cast({place} % {PAGE_BITS} div 8 as int) + 1, 1)), 16, 10)"
    passes = F.expr(f"coalesce((cast({byte} as int) >> cast({place} % 8 as int)) & 1 = 1, false)")
    return rows.withColumn("page", F.expr(f"{place} div {PAGE_BITS}")).join(F.broadcast(bitmaps), "page", "left") \
        .where(passes if keep else ~passes).drop("page", "page_bits")
