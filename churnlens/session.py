"""Session settings and the shared working folder.

Jobs that write (the mart, models, predictions, explanations, streams) put
their output under the shared folder the cluster names in
``spark.checkpoint.dir``. On a local session without that setting a fresh
temporary folder is taken, so tests and notebooks work unchanged; on a
cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "churnlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew-join handling splits hot keys (a seller or product holding a large
    share of order lines). On a cluster, give ``shuffle_partitions`` a value
    well above the data size divided by 256 MB (AQE merges the small ones).
    Timestamps are zone-free, so the session zone only matters for text
    output; it is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Shuffle partitions are coalesced to about this size at run time, and
        # files are split into scan tasks of about the same size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        # Checkpoints written to cut lineage (rankings, hashed SMOTE rounds) are
        # deleted once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. Only a local session without it gets
    a new temporary folder, which is then recorded in the session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="churnlens-")
        sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for outputs derived from one input location.

    Outputs of different inputs never mix: the folder name carries a short
    digest of the source path.
    """
    where = source if "://" in source or source.startswith("file:") else os.path.abspath(source)
    digest = hashlib.sha1(where.encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source)) or "data"
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "churnlens", f"{name}-{digest}", *parts])


def snapshot(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for outputs that hold only as long as the raw files of ``source`` stay the same.

    Its name carries a digest of their names, sizes and modification times, so a
    replaced or added file leads to a new folder and the outputs are made afresh.
    """
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(source)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files = []
    for pattern in ("raw_*", "raw_*/*"):
        found = system.globStatus(jvm.org.apache.hadoop.fs.Path(folder, pattern))
        files += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found or []]
    state = hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:12]
    return workspace(spark, source, f"data-{state}", *parts)
