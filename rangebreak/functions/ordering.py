"""Numbering rows in a global order without gathering them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted, and the sorted result is checkpointed so
    partition ids and row ids are fixed; each partition's offset then comes from a prefix sum
    over one count per partition (as many rows as partitions), and every row adds its place
    within its partition. No task ever holds more than its own partition.
    """
    ranked = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    joined = ranked.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    return joined.withColumn(name, (F.col("_off") + F.col("_rid") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_rid", "_off", "_first")
