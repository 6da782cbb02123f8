"""Spark session settings the analyses rely on.

All times are UTC: feed timestamps carry no zone and are read as UTC, and
window, minute and hour boundaries are counted from the Unix epoch.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library expects; applied by build_session and
# by configure() on a session someone else created.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: Settings that results depend on; readers apply them to any session.
RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",  # of a JSON object's repeated keys, the last one counts
}


def set_results(spark: SparkSession) -> None:
    for k, v in RESULT_SETTINGS.items():
        spark.conf.set(k, v)


def list_in_few_tasks(spark: SparkSession) -> None:
    """List and read many small files or folders with a few tasks per core.

    Spark otherwise starts up to 10,000 tasks to list them, and one for every 32 files to read them.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.files.openCostInBytes", str(512 << 10))


def build_session(master: str | None = None, app_name: str = "tickerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"  # drop checkpoint files no frame refers to
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the analyses need to an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)
    set_results(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used to cut lineage, making sure Spark knows it.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is.  Only a local-mode session without that setting (tests, a laptop)
    gets a fresh temporary folder, since there the local disk is the cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tickerlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{name}-{os.urandom(6).hex()}")
    return path
