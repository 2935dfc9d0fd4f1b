"""Mart storage: each build is a snapshot of its own, shown to readers when it is complete.

A target is either a storage path or a catalog table name (``db.table``). A path holds one folder for
each build; an empty marker file, written last, makes it the one that is read. A table name is a view of
the latest build, which is a table of its own. So readers who started earlier finish on
the rows they began with, and a failed build changes nothing.

Builds that this process made are deleted once two newer ones of it are there. Builds of other runs
stay until their owner deletes them; see :func:`outdated_snapshots`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.files import path_exists

#: The nine marts the refresh job maintains.
MART_NAMES = (
    "rfm_user_features",
    "cohort_retention",
    "purchase_funnel",
    "category_pairs",
    "order_category_baskets",
    "ml_churn_clv_features",
    "country_distribution",
    "category_distribution",
    "monthly_active_users",
)

#: names of a build's folder and of the file that marks it complete
_PREFIX, _COMPLETE = "snapshot-", "_COMPLETE"
#: builds that this process made, by application and target
_made: dict[tuple[str, str], list[str]] = {}


def _is_table_name(target: str) -> bool:
    return "/" not in target and ":" not in target


def _folder(spark: SparkSession, path: str):
    """``path`` for Hadoop's file functions, and the file system that holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _snapshots(spark: SparkSession, target: str) -> list[str]:
    """Complete builds below a path, oldest first."""
    folder, files = _folder(spark, target)
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{_PREFIX}*/{_COMPLETE}"))
    return sorted(status.getPath().getParent().toString() for status in found or [])


def new_snapshot(spark: SparkSession, target: str) -> str:
    """A folder for the next build below ``target``, which nobody reads before :func:`show_snapshot`."""
    known = _snapshots(spark, target)
    number = int(known[-1].rsplit(_PREFIX, 1)[1].split("-")[0]) + 1 if known else 1
    return f"{target.rstrip('/')}/{_PREFIX}{number:09d}-{uuid.uuid4().hex[:12]}"


def show_snapshot(spark: SparkSession, snapshot: str) -> None:
    """Makes a finished build the one that is read from now on."""
    folder, files = _folder(spark, snapshot)
    files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, _COMPLETE), True).close()


def latest_snapshot(spark: SparkSession, target: str) -> str | None:
    """The folder of the build that is read now, or None without any."""
    return next(reversed(_snapshots(spark, target)), None)


def outdated_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Folders of complete builds that new readers no longer use."""
    return _snapshots(spark, target)[:-1]


def _delete_own(spark: SparkSession, target: str, snapshot: str) -> None:
    """Deletes builds of ``target`` that this process made, all but the last two."""
    own = _made.setdefault((spark.sparkContext.applicationId, target), [])
    own.append(snapshot)
    while len(own) > 2:
        oldest = own.pop(0)
        if _is_table_name(oldest):
            spark.sql(f"DROP TABLE IF EXISTS {oldest}")
        else:
            folder, files = _folder(spark, oldest)
            files.delete(folder, True)


def write_mart(df: DataFrame, target: str) -> None:
    """Build the mart at ``target`` anew; readers see it once it is complete."""
    spark = df.sparkSession
    if _is_table_name(target):
        if "." in target:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.rsplit('.', 1)[0]}")
        snapshot = f"{target}_{uuid.uuid4().hex}"
        df.write.format("parquet").saveAsTable(snapshot)
        spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {snapshot}")
    else:
        snapshot = new_snapshot(spark, target)
        df.write.parquet(snapshot)
        show_snapshot(spark, snapshot)
    _delete_own(spark, target, snapshot)


def write_report(df: DataFrame, target: str) -> None:
    """Replace the table at ``target`` by plain files; readers see a short gap."""
    if _is_table_name(target):
        if "." in target:
            df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {target.rsplit('.', 1)[0]}")
        df.write.mode("overwrite").format("parquet").saveAsTable(target)
    else:
        df.write.mode("overwrite").parquet(target)


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    """The latest complete build of a mart, or a plain table or Parquet folder."""
    if _is_table_name(target):
        return spark.table(target)
    return spark.read.parquet(latest_snapshot(spark, target) or target)


def mart_target(root: str, name: str) -> str:
    """Target of mart ``name`` under a root folder or catalog namespace."""
    if _is_table_name(root):
        return f"{root}.{name}"
    return f"{root.rstrip('/')}/{name}"


def mart_exists(spark: SparkSession, target: str) -> bool:
    """Whether a mart was written completely at ``target``."""
    if _is_table_name(target):
        return spark.catalog.tableExists(target)
    return latest_snapshot(spark, target) is not None or path_exists(spark, f"{target}/_SUCCESS")
