"""Typed reads of the catalog and its companion tables.

Every input is read under a declared schema.  Before reading, the file's
own schema is compared with the declared one, so a file whose columns
cannot be read as the declared types fails the job with a clear message
instead of being coerced or silently filled with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from appmotif import schemas

# Widenings a reader may apply without losing information.
_SAFE_WIDENING = {
    (T.IntegerType, T.LongType), (T.ShortType, T.LongType),
    (T.ByteType, T.LongType), (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType), (T.FloatType, T.DoubleType),
    (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatchError(ValueError):
    """A source's columns cannot be read as the declared types."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _compatible(found.elementType, declared.elementType)
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (found.scale == declared.scale
                and found.precision <= declared.precision)
    return (type(found), type(declared)) in _SAFE_WIDENING


def check_schema(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise SchemaMismatchError unless every declared column can be read."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _compatible(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))


def read_typed(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` under ``schema`` after checking the file's own schema.

    For self-describing formats (Parquet, ORC, Avro) the footer schema is
    checked first; for text formats the declared schema is applied and
    unparseable values fail the read (``mode=FAILFAST``).
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt in ("parquet", "orc", "avro"):
        check_schema(reader.load(path).schema, schema, path)
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).load(path).select(*schema.names)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the package's input tables from a folder of Parquet tables."""
    return read_typed(spark, table_path(tables_dir, name), schemas.TABLES[name])


def catalog_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                 **options) -> DataFrame:
    """The raw crawl catalog under its declared eight-column schema.

    Values are returned unchanged: no trimming, case change or dedup, and
    NULL, '' and the text 'NULL' stay distinct.
    """
    return read_typed(spark, path, schemas.APPS, fmt, **options)
