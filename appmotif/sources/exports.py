"""CSV and JSON exports of the published tables.

CSV options are chosen so text survives a round trip: quotes are escaped
by doubling them, outer white space is kept, and empty strings are
written empty (so NULL and '' read back alike).  Exports are written to
new folders and never replace an existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmotif import schemas
from appmotif.taxonomy import CLASSES, DRIVERS

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}

EXPORT_SCHEMA = T.StructType([f for f in schemas.MAPPED.fields if f.name != "src_order"])

# Folder of the CSV dataset with all rows; the others are named by their label.
JOINT = "all"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_csv_bundle(df: DataFrame, out_dir: str) -> dict[str, str]:
    """Seven headed CSV datasets: all rows, one per class, one per driver.

    Returns each dataset's folder by name: ``all`` and the labels in lower
    case.  Every dataset has all 15 columns.
    """
    rows = df.select(*schemas.EXPORT_COLUMNS)
    parts = {JOINT: rows}
    for column, labels in (("psychographic_class", CLASSES), ("motivational_driver", DRIVERS)):
        parts |= {label.lower(): rows.where(F.col(column) == label) for label in labels}
    folders = {name: f"{out_dir.rstrip('/')}/{name}" for name in parts}
    for name, part in parts.items():
        write_csv(part, folders[name])
    return folders


def export_json(df: DataFrame, path: str) -> None:
    """JSON records, one per row, with NULL fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
