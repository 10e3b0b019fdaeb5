"""Where jobs put the datasets they write.

Jobs that write (format copies, landed exports, stream state) need a folder
that every executor can reach and that outlives the call, because the
DataFrames they return read those files lazily. The cluster names that folder
in ``spark.checkpoint.dir``; a local session without it gets a fresh folder
under the system temp directory, which is only valid because a local session
has a single machine.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session is local, a fresh temp folder is made and
    registered as the checkpoint directory. On a cluster an unset value is an
    error: a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="formatbench-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of a job under the shared root."""
    root = shared_root(spark)
    return f"{root}/formatbench/{job}-{uuid.uuid4().hex[:12]}"
