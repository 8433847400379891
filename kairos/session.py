"""Session helpers: where jobs keep the tables and stream checkpoints they write.

Jobs that materialise a table (merged current-state tables, stream sinks and
stream checkpoints) put it under the shared folder named by the session's
``spark.checkpoint.dir`` setting, so that any executor can read it back and a
lost executor never loses the only copy.  In local mode, when the setting is
absent, a fresh private folder is created once per session and recorded as the
checkpoint folder.  On a cluster an unset folder is an error: a machine-local
folder there would not be visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's written tables and checkpoints."""
    path = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not path and spark.sparkContext.getCheckpointDir():
        # Spark adds a folder with a new name for every session to the one it was given
        path = os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set: name a shared folder (HDFS, S3, ...) that every executor can read"
        )
    path = tempfile.mkdtemp(prefix="kairos-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder for a table named ``name``."""
    return os.path.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
