"""Where jobs keep the tables they write, and small file-system checks.

Jobs that cut lineage or keep state write into the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only when a session has none (a local run)
is a fresh folder made for it.  File-system calls go through Hadoop's
``FileSystem`` so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="geoposts-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def lasting_root(spark: SparkSession) -> str:
    """Where tables outlive their session: ``geoposts.tables.dir``, else the configured checkpoint folder.

    Spark gives each session a folder of its own below that one.
    """
    return (
        spark.conf.get("geoposts.tables.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or checkpoint_root(spark)
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, *parts, uuid.uuid4().hex])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark reports it in ``_metadata.file_path``."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A value that changes with any file under ``paths``: its name, size or modification time.

    Spark lists the files and combines their metadata; no content is read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
        .select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    )
    found = files.agg(F.count("*").alias("n"), F.bit_xor("file").alias("files")).first()
    return f"{'|'.join(qualified(spark, p) for p in sorted(paths))}|{found['n']}|{found['files']}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))
