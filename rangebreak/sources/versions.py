"""Parquet tables by month whose readers switch from one state to the next at once.

Every write goes to a new version folder and changes nothing that readers see. Then one small file, the
commit, names the months the version adds to or replaces. A job that stops before the commit leaves the
table as it was; a rerun writes a version of its own. Since no file ever changes, a table can be read
while its next version is written from it.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangebreak.sources.tables import read_parquet_if_present

MONTH = "month"
COMMIT = "number long, version string, month string, replaces boolean"


class VersionedMonths:
    """Files of one table under ``path``; one writer at a time is assumed. ``schema`` leaves out the month."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path = spark, path
        self.schema = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField(MONTH, T.StringType())])

    def _commits(self) -> list:
        commits = read_parquet_if_present(self.spark, f"{self.path}/_commits", COMMIT)
        return [] if commits is None else sorted(commits.collect())  # a row for each month of each version

    def current(self) -> dict[str, list[str]]:
        """For every month, the folders that hold its rows."""
        folders: dict[str, list[str]] = defaultdict(list)
        for _, version, month, replaces in self._commits():
            if replaces:
                folders[month].clear()
            folders[month].append(f"{self.path}/version={version}/{MONTH}={month}")
        return folders

    def superseded(self) -> list[str]:
        """Folders of committed versions that no reader needs any more; delete them when no job runs."""
        used = {folder for folders in self.current().values() for folder in folders}
        return [folder for _, version, month, _ in self._commits()
                if (folder := f"{self.path}/version={version}/{MONTH}={month}") not in used]

    def read(self, months: list[str] | None = None) -> DataFrame | None:
        """The rows of all or some months with their month, or None if there are none."""
        folders = [folder for month, folders in self.current().items() if months is None or month in months for folder in folders]
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).drop("version") if folders else None

    def write(self, rows: DataFrame, replace: bool) -> None:
        """Add rows, which carry their month, to the months they are in, or put them in the place of these months."""
        number = max((row.number for row in self._commits()), default=0) + 1
        version = f"v{number}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/version={version}"
        rows.write.partitionBy(MONTH).parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).inputFiles()
        months = {re.search(rf"/{MONTH}=([^/]+)/", file)[1] for file in written}
        if months:
            self._commit([(number, version, month, replace) for month in sorted(months)])

    def _commit(self, rows: list[tuple]) -> None:
        """Make a version visible: Spark moves the finished file into place as its last step."""
        names = [field.split()[0] for field in COMMIT.split(", ")]
        entries = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row, strict=True)]) for row in rows])
        commit = self.spark.range(1).select(F.inline(entries)).select(F.col("number").cast("long"), *names[1:])
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")
