"""Stream landed minute records into the bar store, optionally keeping the daily table current.

The source is a folder that vendor batches land in as Parquet files; the file source
reads them in arrival order, and the checkpoint records which files each micro-batch
took, so a stopped stream resumes where it stopped. Each micro-batch is applied with
``foreachBatch`` as an idempotent insert-or-ignore into the store (first version of a
key wins), so a batch replayed after a failure adds nothing twice. No stream state is
kept: deduplication is against the store itself, which is why no watermark is needed
and late records still reach their session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rangebreak.plans.ingest import load_bars, refresh
from rangebreak.sources.schemas import BAR_FEED
from rangebreak.sources.store import BarStore, DailyTable
from rangebreak.workspace import new_store_root, shared_dir


def start_bar_stream(spark: SparkSession, landing_path: str, store_dir: str,
                     max_files_per_trigger: int | None = None, with_daily: bool = False,
                     available_now: bool = True) -> StreamingQuery:
    """Start the load stream from ``landing_path`` into the stores under ``store_dir``.

    The path may hold wildcards and match files as well as folders of part files.

    With ``with_daily`` each micro-batch also rebuilds the daily rows of the sessions it touched.
    The checkpoint lives in ``store_dir/_checkpoint``; restarting with the same folders resumes.
    """
    shared_dir(spark)
    reader = spark.readStream.schema(BAR_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    landed = reader.parquet(landing_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if with_daily:
            refresh(session, batch, store_dir)
        else:
            load_bars(session, batch, store_dir)

    writer = (landed.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", os.path.join(store_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def minute_bar_stream_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bar store built by streaming the landed minute records of ``data_dir``; returns the store."""
    store_dir = store_dir or new_store_root(spark, "bar_stream")
    run_to_end(start_bar_stream(spark, f"{data_dir}/bar_feed*.parquet", store_dir))
    return BarStore(spark, os.path.join(store_dir, "bars")).bars()


def daily_stream_rollup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Daily table kept current by the load stream; returns the daily table after the stream."""
    store_dir = store_dir or new_store_root(spark, "daily_stream")
    run_to_end(start_bar_stream(spark, f"{data_dir}/bar_feed*.parquet", store_dir, with_daily=True))
    return DailyTable(spark, os.path.join(store_dir, "daily")).rows()
