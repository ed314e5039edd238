"""Where jobs keep their stores and cut lineage.

Stores and materialized intermediates live under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a local run
or a test) does a fresh folder get created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without the setting (a test or a laptop run) gets a fresh folder of
    its own; on a cluster the setting is required, since executors on other machines must
    see what is written.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="rangebreak-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_store_root(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A fresh folder for one run of a write job, under ``parent`` or the shared folder."""
    return os.path.join(parent or os.path.join(shared_dir(spark), "stores"), f"{job}-{uuid.uuid4().hex[:12]}")
