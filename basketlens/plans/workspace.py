"""Where jobs write: a folder under the cluster's shared checkpoint directory.

The location comes from the session setting ``spark.checkpoint.dir``, which a
cluster points at shared storage. Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder only in local mode."""
    context = spark.sparkContext
    value = spark.conf.get(_SETTING, None) or context.getConf().get(_SETTING, None) or context.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(f"set {_SETTING} to a folder on shared storage")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-"))
    return context.getCheckpointDir()


def dataset_key(root: str) -> str:
    """A stable folder name for a dataset root: its last part plus a short hash of the path."""
    clean = root.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9._-]", "_", clean.rsplit("/", 1)[-1]) or "root"
    return f"{tail}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def job_dir(spark: SparkSession, root: str, job: str) -> str:
    """Folder for one job's output over one dataset."""
    return f"{shared_dir(spark)}/basketlens/{dataset_key(root)}/{job}"
