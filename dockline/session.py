"""Where jobs keep intermediate and built tables.

Built tables and lineage-cutting checkpoints go to the shared folder the cluster
names in ``spark.checkpoint.dir``. When a session has none (a bare local
session), Spark's own table location ``spark.sql.warehouse.dir`` is used instead. On a
cluster that is often a disk of one machine, so there the setting is required.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and built tables, registering it as checkpoint dir."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
        folder = base.rstrip("/") + "/_dockline_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def input_key(raw_dir: str) -> str:
    """A short stable name for an input folder, used to keep builds of different inputs apart."""
    norm = raw_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


def work_folder(spark: SparkSession, raw_dir: str) -> str:
    """Folder holding the warehouse built from ``raw_dir``."""
    return f"{shared_folder(spark)}/dockline/{input_key(raw_dir)}"
