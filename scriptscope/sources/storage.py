"""Where jobs write their tables.

Written tables go under the session's checkpoint directory (``spark.checkpoint.dir``), which on
a cluster names a shared folder that every executor and a restarted driver can reach. Each run
writes to a new folder of its own, so nothing earlier is ever overwritten or removed.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint directory to write tables to."""


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When none is set and Spark runs in local mode, a fresh temporary folder is made and set as
    the checkpoint directory; on a cluster a missing setting is an error, since a folder local
    to the driver would not be seen by the executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = sc.getCheckpointDir() if sc is not None else spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scriptscope-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, under the work root."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:12]}"
