"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

# Settings that matter for every job in the package: adaptive execution
# re-plans joins from runtime sizes and splits skewed shuffle partitions,
# and Arrow carries the few pandas-based steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Large shuffles: start from many partitions and let adaptive execution
    # coalesce them to about this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (first crawl row per app id) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "appmotif",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that publish tables or cut lineage need it; it must be a folder
    every executor can reach, such as HDFS or object storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "before running jobs that write tables or checkpoints")
        # A single-machine session (tests, local runs) may use a local folder.
        path = tempfile.mkdtemp(prefix="appmotif-ck-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder.

    Keyed by a digest of the input folder so that runs over different
    inputs never share tables, while reruns over the same input find the
    tables (and stored model replies) of earlier runs.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/appmotif/{digest}/{job}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (once per application).

    Jobs that run Python on executors (model calls, neighbour search,
    t-SNE) need the package there; it is zipped from where it is loaded
    and added with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="appmotif-pkg-")
    zipped = shutil.make_archive(os.path.join(out, "appmotif"), "zip",
                                 os.path.dirname(here), os.path.basename(here))
    spark.sparkContext.addPyFile(zipped)
    _SHIPPED.add(app)
