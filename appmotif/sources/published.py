"""Published tables: snapshot writes that never delete earlier data.

A published table is a folder holding one sub-folder per snapshot and a
small append-only commit log.  Writing a new snapshot and then appending
its commit record replaces the table for every reader in one step, keeps
earlier snapshots intact for readers that are still running, and never
removes a path.  A snapshot that fails its checks is simply never
committed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class TableNotPublishedError(FileNotFoundError):
    """The table was never published (no committed snapshot)."""


class DuplicateKeyError(ValueError):
    """A table would hold one key on more than one row."""


def new_snapshot_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _commit(spark: SparkSession, root: str, snapshot: str) -> None:
    record = spark.createDataFrame(
        [(snapshot, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
        _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/{_COMMITS}")


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """Id of the newest committed snapshot of ``root``."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/{_COMMITS}")
        row = commits.agg(F.max("snapshot").alias("s")).first()
    except AnalysisException as exc:
        raise TableNotPublishedError(
            f"table {root} has not been published yet: run the job that "
            f"writes it first") from exc
    if row is None or row["s"] is None:
        raise TableNotPublishedError(f"table {root} has no committed snapshot")
    return row["s"]


def read_published(spark: SparkSession, root: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """The newest committed snapshot of a published table."""
    path = f"{root}/snapshot={latest_snapshot(spark, root)}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*schema.names) if schema is not None else df


def is_published(spark: SparkSession, root: str) -> bool:
    try:
        latest_snapshot(spark, root)
        return True
    except TableNotPublishedError:
        return False


def duplicate_key_count(df: DataFrame, key: str) -> int:
    """Number of key values found on more than one row (NULL as one value)."""
    return df.groupBy(key).count().where("count > 1").limit(1).count()


def _require_unique(df: DataFrame, root: str, key: str) -> None:
    if duplicate_key_count(df.select(key), key):
        raise DuplicateKeyError(
            f"refusing to publish {root}: {key} occurs on more than one row")


def publish(df: DataFrame, root: str, key: str | None = None,
            partition_by: list[str] | None = None, check_first: bool = False) -> str:
    """Write ``df`` as a new snapshot of ``root`` and commit it.

    With ``key``, the commit is refused (DuplicateKeyError) when a key occurs
    twice, so readers keep seeing the previous table.  The written snapshot
    is checked, or with ``check_first`` the frame itself, so that a refused
    table leaves no files; that computes the key column twice and suits frames
    that are cheap to repeat.  Returns the snapshot id.
    """
    spark = df.sparkSession
    if key is not None and check_first:
        _require_unique(df, root, key)
    snapshot = new_snapshot_id()
    path = f"{root}/snapshot={snapshot}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if key is not None and not check_first:
        _require_unique(spark.read.parquet(path), root, key)
    _commit(spark, root, snapshot)
    return snapshot
