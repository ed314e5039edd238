"""Read the landed tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rangebreak.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame; known tables are read with their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_parquet_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return df
