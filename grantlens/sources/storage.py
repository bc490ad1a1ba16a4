"""Where jobs write: the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stage tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh folder of its own; a cluster session must name a shared folder,
    because executors on other machines cannot see a machine-local one.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="grantlens-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/grantlens/{job}/{uuid.uuid4().hex}"


def report_dir(spark: SparkSession, report: str, root: str) -> str:
    """The folder of a report that is kept and refreshed, one for each folder of source tables."""
    return f"{shared_dir(spark)}/grantlens/reports/{report}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system so any scheme works."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def files_mark(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file under ``path`` is added, removed or rewritten. No file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    n, mark = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))).first()
    return f"{n}:{mark}"


def mark_done(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``; fails if there is one."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).create(p, False).close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path`` in order; none if it does not exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []
