"""Where jobs keep intermediate and output data: the session's checkpoint location.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every
executor can reach; jobs write their materialised layers and streaming state
under it. Only a session on one machine may lack the setting; it gets a fresh
folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CONF_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="scorebook-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder that no earlier run used, under the checkpoint location."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
