"""Session helpers: a configured local session and shared output folders.

Library code never changes the settings of a session it is given. It only
reads ``spark.checkpoint.dir`` to find the shared folder where jobs write their
tables and checkpoints; ``local_session`` sets one for local use when absent.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tradelens") -> SparkSession:
    """A local session configured for this library's workloads (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared, durable folder. Only a local
    session without the setting gets a fresh private folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="tradelens-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the parent of the session's checkpoint folder.

    ``setCheckpointDir`` adds a per-application sub-folder; job outputs live one
    level up, under ``tradelens``, so reruns from new sessions find them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        base = configured
    else:
        base = os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    return base.rstrip("/") + "/tradelens"


def job_output(spark: SparkSession, job: str, source_root: str) -> str:
    """Output folder of one job for one input folder.

    Outputs of the same job over different inputs do not mix, and a rerun over
    the same input finds, and replaces, its own earlier output.
    """
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{job}/{digest}"


def to_local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local URI."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
