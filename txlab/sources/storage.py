"""Where jobs put intermediate and output tables.

On a cluster every path must live on shared storage.  The session names one
such folder in ``spark.checkpoint.dir``; jobs that need scratch or output
space take a fresh sub-folder of it.  Only when the setting is missing and
Spark runs in local mode do we pick a local folder ourselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a fresh local folder only for local-mode sessions, and
    records it as the session's checkpoint folder so later calls agree.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="txlab-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/txlab/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
