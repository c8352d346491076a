"""Shared working folders for checkpoints, stream state and stored views.

Everything a job writes lives below the session's ``spark.checkpoint.dir``,
which on a cluster must name a shared file system.  Only a local-mode
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, also set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tagpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (stream checkpoints, sinks, snapshots)."""
    return f"{checkpoint_root(spark)}/tagpulse/{job}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df):
    """Checkpoint ``df`` to the shared folder, computing it once.

    A reliable checkpoint writes its input in a second job; persisting first
    lets that job read the computed partitions instead of recomputing them.
    The result reads from the checkpoint files, so its lineage is cut.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done
