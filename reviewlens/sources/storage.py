"""Where jobs write: the cluster's shared checkpoint folder.

Jobs that persist tables (scored reviews, quarantine, exports, stream output)
write below the folder the cluster names in ``spark.checkpoint.dir``, which is
shared storage visible to every executor.  Each run takes a fresh, uniquely
named folder.  A result that readers expect at one fixed place is finished
first and then put there; the one before it is moved aside, not deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; fails when it is unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that write"
        )
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "reviewlens", job, f"run-{uuid.uuid4().hex}")


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and the file system that it lies on."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = file_system(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, finished: str, place: str) -> None:
    """Move the folder ``finished`` to ``place``, where it replaces the one before.

    Both lie on one file system.  The earlier folder goes to a name of its own
    in ``<place>-replaced``, from where it can be taken back; if the new one
    cannot be moved, it returns at once.  Readers find no folder for the moment
    between the two moves.
    """
    new, fs = file_system(spark, finished)
    target, _ = file_system(spark, place)
    aside, _ = file_system(spark, os.path.join(f"{place}-replaced", uuid.uuid4().hex))
    replaces = fs.exists(target)
    fs.mkdirs(aside.getParent() if replaces else target.getParent())
    if replaces and not fs.rename(target, aside):
        raise OSError(f"cannot move the earlier result at {place} aside")
    if not fs.rename(new, target):
        if replaces:
            fs.rename(aside, target)
        raise OSError(f"cannot move {finished} to {place}")
