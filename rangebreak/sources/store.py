"""The bar store and the daily table as versioned Parquet folders.

Both are partitioned by month, so an append or a rebuild touches only the months
it concerns and readers prune the rest. Writes are idempotent: the bar store
appends only keys it lacks (checked against the touched months only), and the
daily table rewrites whole touched months. Each write becomes visible at once (see
``versions``), so a job can stop at any point and run again. One writer per store is
assumed; data is written before any ledger that records it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangebreak.config import Session
from rangebreak.functions.timecols import local_date
from rangebreak.operators.daily import DAILY_KEY
from rangebreak.sources.schemas import BARS, DAILY, STORED_BARS
from rangebreak.sources.versions import MONTH as PART
from rangebreak.sources.versions import VersionedMonths
from rangebreak.workspace import shared_dir

BAR_KEY = ["ticker", "ts"]
BAR_COLUMNS = [f.name for f in BARS.fields]


class BarStore:
    """Minute bars keyed by ``(ticker, ts)``, partitioned by session month.

    The earliest landed version of a key wins (``landed_at``, then ``batch``), whatever order
    the records are loaded in: a later version never replaces a stored bar, and an earlier one
    that arrives late replaces it. The files keep ``batch`` and ``landed_at`` for that test.
    """

    LANDING = ["batch", "landed_at"]

    def __init__(self, spark: SparkSession, path: str, session: Session = Session()):
        self.spark, self.session, self.files = spark, session, VersionedMonths(spark, path, STORED_BARS)
        shared_dir(spark)

    def month_of(self, ts_col: str = "ts"):
        return F.date_format(local_date(ts_col, self.session.tz), "yyyy-MM")

    def exists(self) -> bool:
        return bool(self.files.current())

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Stored bars, of all or some months, with their landing columns and partition month."""
        stored = self.files.read(months)
        if stored is None:
            empty = self.spark.createDataFrame([], BARS)
            return (empty.withColumn("batch", F.lit(None).cast("string"))
                    .withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
                    .withColumn(PART, F.lit(None).cast("string")))
        return stored.select(*BAR_COLUMNS, *self.LANDING, PART)

    def bars(self) -> DataFrame:
        return self.read().select(*BAR_COLUMNS)

    def _write(self, df: DataFrame, replace: bool) -> None:
        """Range-partitioned on ``ts`` (the month follows from it), so a month is written by many
        tasks and every file holds a sorted slice of time that readers can skip by its statistics."""
        self.files.write(df.repartitionByRange("ts").sortWithinPartitions("ts", "ticker"), replace)

    def stored_within(self, months: list[str], lo, hi) -> DataFrame:
        """Stored rows of the given months within ``[lo, hi]``: only those month folders are listed, and
        row groups outside the time range are skipped."""
        bound = [F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (lo, hi)]
        return self.read(months).filter(F.col(PART).isin(months) & F.col("ts").between(*bound))

    def insert(self, rows: DataFrame, lo: dt.datetime, hi: dt.datetime) -> None:
        """Add ``rows`` (one per key, with ``batch`` and ``landed_at``), whose ``ts`` lie in ``[lo, hi]``.

        Keys the store lacks are appended; each bar is written once. A key whose stored version
        landed later than the incoming one is replaced by rewriting only the months holding such
        keys, which happens only when records arrive out of landing order. Both bounds prune the
        stored side. Rerunning after a failure at any point gives the same store.
        """
        incoming = rows.select(*BAR_COLUMNS, *self.LANDING).withColumn(PART, self.month_of())
        if not self.exists():
            self._write(incoming, replace=False)
            return
        day = dt.timedelta(days=1)
        stored = self.stored_within(months_between(lo - day, hi + day), lo, hi) \
            .select(*BAR_KEY, F.struct(*self.LANDING).alias("_stored"))
        better = incoming.join(stored, BAR_KEY).filter(F.struct(*self.LANDING) < F.col("_stored")) \
            .drop("_stored").checkpoint(eager=True)
        self._write(incoming.join(stored, BAR_KEY, "left_anti"), replace=False)
        months = [r[PART] for r in better.select(PART).distinct().collect()]
        if months:
            kept = self.read(months).join(better.select(*BAR_KEY), BAR_KEY, "left_anti")
            self._write(kept.unionByName(better), replace=True)


def months_between(lo: dt.datetime, hi: dt.datetime) -> list[str]:
    """The months (yyyy-MM) from that of ``lo`` to that of ``hi``."""
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(lo.year * 12 + lo.month - 1, hi.year * 12 + hi.month)]


class DailyTable:
    """Rows keyed by ``(ticker, date)``, partitioned by month; daily bars unless ``schema`` says otherwise."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = DAILY):
        self.schema, self.columns = schema, schema.fieldNames()
        self.spark, self.files = spark, VersionedMonths(spark, path, schema)
        shared_dir(spark)

    def exists(self) -> bool:
        return bool(self.files.current())

    def read(self, months: list[str] | None = None) -> DataFrame:
        stored = self.files.read(months)
        if stored is None:
            return self.spark.createDataFrame([], self.schema).withColumn(PART, F.lit(None).cast("string"))
        return stored.select(*self.columns, PART)

    def rows(self) -> DataFrame:
        return self.read().select(*self.columns)

    @staticmethod
    def _month(df: DataFrame) -> DataFrame:
        return df.withColumn(PART, F.date_format("date", "yyyy-MM"))

    def append_unseen(self, rows: DataFrame) -> None:
        """Append rows whose key the table lacks; an existing row is never replaced."""
        incoming = self._month(rows.select(*self.columns))
        existing = self.read().join(F.broadcast(incoming.select(PART).distinct()), PART, "left_semi")
        new = incoming.join(existing.select(*DAILY_KEY), DAILY_KEY, "left_anti")
        self.files.write(new.repartition(PART), replace=False)

    def replace(self, rows: DataFrame) -> None:
        """Replace rows by key and rewrite only the touched months.

        ``rows`` replace existing rows of the same key; other rows of those months stay.
        Months are written whole to a new version, so rerunning the same replacement gives the same table.
        """
        new = self._month(rows.select(*self.columns)).checkpoint(eager=True)  # read three times below
        months = [row[PART] for row in new.select(PART).distinct().collect()]
        kept = self.read(months).join(new.select(*DAILY_KEY), DAILY_KEY, "left_anti")
        self.files.write(kept.unionByName(new).repartition(PART), replace=True)
