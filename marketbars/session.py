"""Where jobs keep the tables they write for themselves.

Stored tables, ledgers and streaming checkpoints go under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session with
no such setting gets a fresh folder of its own, because there every task runs
on the one machine that owns it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "stored tables and stream checkpoints are kept there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketbars-"))
    return sc.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location for a table this run creates."""
    return os.path.join(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")
