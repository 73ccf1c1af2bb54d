"""Spark session settings and shared helpers for jobs.

Jobs never pick a machine-local folder on their own: intermediate tables and
job outputs go under the folder the cluster names in ``spark.checkpoint.dir``
unless the caller passes an explicit output path.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; timestamps
# are zone-free, so the session zone is pinned to UTC for text conversions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "access-recon",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster without one this raises, because a machine-local folder
    would lose data when an executor is lost. A local-mode session (one
    machine, tests and laptops) without one gets a fresh scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output path "
            "or configure a shared checkpoint folder")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job run: the caller's path, or a fresh folder
    below the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/access_recon/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def private_folder(spark: SparkSession, path: str) -> str:
    """Make ``path`` a folder that only its owner can enter, before anything is
    written there. The rights are set through the path's Hadoop file system;
    stores without rights leave it as it is."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    owner_only = jvm.org.apache.hadoop.fs.permission.FsPermission("700")
    fs.mkdirs(folder, owner_only)
    fs.setPermission(folder, owner_only)
    return path
