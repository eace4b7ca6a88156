"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# shuffle sizes at runtime (a join side is broadcast only when its measured
# size is under the threshold), skewed partitions are split, and all
# timestamps are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Merge small shuffle partitions up to the advisory size (64 MB) rather
    # than keeping as many as possible: fewer, fuller tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Cost of opening a file when packing input splits: with the 4 MB
    # default a small table becomes one or two tasks; large inputs are split
    # at spark.sql.files.maxPartitionBytes either way.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fuelscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    ...). When the setting is missing and Spark runs in local mode, one
    machine is the whole cluster, so a fresh local folder is created and
    recorded in the session; on a real cluster a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fuelscope-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared one and read back.

    What reads it then shares one computation, which a lost executor cannot undo.
    """
    path = fresh_work_dir(df.sparkSession, name)
    with small_scans(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_scans(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """What runs inside the block reads files in pieces of at most ``size``.

    Survey rows take some 30 times more room in memory than in a Parquet file. Sorting
    or grouping the rows of a usual piece (128 MB) spills all of them to disk; those of a
    small one fit into a task's share of the memory.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fuelscope`` importable in executors' Python workers.

    Plans that run Python on executors (pandas UDFs, ``mapInPandas``,
    ``applyInPandas``) need the package there. This zips the installed
    package once per application and adds it with ``addPyFile``, as
    ``--py-files`` would; the zip is read only by the driver, which serves it
    to the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import fuelscope
    package_dir = os.path.dirname(os.path.abspath(fuelscope.__file__))
    staging = tempfile.mkdtemp(prefix="fuelscope-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "fuelscope"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="fuelscope")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
