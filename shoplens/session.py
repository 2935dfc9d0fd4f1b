"""Session settings the jobs are written for, and the storage locations they use."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Settings the jobs are written for: UTC session time; adaptive execution that coalesces
#: small shuffle partitions, aims for ~128 MB partitions and splits skewed join partitions
#: (one buyer and one crawler session each hold about a tenth of the rows), also where the next
#: step groups by the joined key and so needs one more shuffle; a disk-backed
#: RocksDB state store, because the live marts keep de-duplication state with no watermark;
#: checkpoint files removed once the frames using them are gone; no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

#: Session setting naming the root folder for marts, exports and models written by the jobs.
OUTPUT_ROOT_CONF = "spark.shoplens.outputRoot"


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage: ``spark.checkpoint.dir`` of the session.

    When the session names none, a ``_checkpoints`` folder below :func:`output_root` (the
    warehouse storage, shared by all executors) is set once and used.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        spark.sparkContext.setCheckpointDir(output_path(spark, "_checkpoints"))
        found = spark.sparkContext.getCheckpointDir()
    return found


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.shoplens.outputRoot``, else the warehouse folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "shoplens")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def shop_path(spark: SparkSession, location: str, *parts: str) -> str:
    """A path below :func:`output_root` for results of the raw tables at ``location`` alone."""
    return output_path(spark, hashlib.sha1(location.encode()).hexdigest()[:12], *parts)
