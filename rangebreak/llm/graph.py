"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.workspace import new_store_root

#: Has Spark delete the shuffle files of a query when it ends, not when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A fresh folder for saved steps that nothing reads after the block, which deletes it."""
    root = new_store_root(spark, "scratch")
    try:
        yield root
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def saved(spark: SparkSession, rows: DataFrame, name: str, parent: str | None = None) -> DataFrame:
    """Write rows to a fresh folder in ``parent`` or the shared checkpoint folder and read them from there.

    The work behind them is done once, and a lost executor costs no more than reading again. Once the
    rows are written, Spark deletes the shuffle files behind them.
    """
    path = new_store_root(spark, name, parent)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: rows (node, component), all bigint.

    ``links`` has the columns a and b. Every node is hooked to its smallest neighbour, first over all
    neighbours, then over the smaller ones, until nothing changes: the number of rounds grows with
    the logarithm of the longest chain, and each round only aggregates and joins.
    """
    state = saved(spark, links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a <> b").distinct(), "links")
    previous = None
    while (current := _digest(state)) != previous:
        previous = current
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.where("b > a").join(least, "a").selectExpr("b a", "m b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b a", "m b").union(least).where("a <> b").distinct()
        state = saved(spark, small, "links")
    return state.selectExpr("a node", "b component").union(state.select("b", "b").distinct())


def _digest(links: DataFrame) -> tuple:
    """Equal for equal link tables, whatever their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
