"""Where jobs write, and the limits that steer physical plans.

Settings are read from the Spark session so that a cluster operator can set
them with ``--conf`` without code changes:

* ``spark.tillcast.outputDir`` - root folder for published tables. When it is
  unset, outputs go below the session's checkpoint folder.
* ``spark.tillcast.broadcastMaxRows`` - largest dimension (in rows) that may be
  broadcast to every task; larger sides use a shuffle join.
* ``spark.tillcast.inputFormat`` - format of the input tables (``parquet`` by
  default, or ``csv``), each stored as ``<table>.<format>`` in the source folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh private folder; a cluster session without one is
    an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tillcast-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Root folder for the tables a job publishes from the inputs in ``source_dir``.

    Outputs of different input folders never share a path.
    """
    base = spark.conf.get("spark.tillcast.outputDir", None)
    if not base:
        base = checkpoint_dir(spark) + "/tillcast-output"
    digest = hashlib.sha1(os.path.abspath(source_dir).encode("utf-8")).hexdigest()[:10]
    return f"{base.rstrip('/')}/{digest}"


def output_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{output_root(spark, source_dir)}/{name}"


def broadcast_max_rows(spark: SparkSession) -> int:
    value = spark.conf.get("spark.tillcast.broadcastMaxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS
