"""Validation of the taxonomy and of classified tables.

Each check is one aggregation pass that returns counts of offending rows,
so it scales with the table and never collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmotif import taxonomy as tx
from appmotif.operators.classify import ATTRIBUTE_COLUMNS


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def _in(c: Column, values) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def class_driver_conflict(klass: Column, driver: Column) -> Column:
    """PRAGMATIC with a driver other than Achievement, or HEDONIC with Achievement."""
    return F.coalesce(
        ((klass == "PRAGMATIC") & (driver != tx.PRAGMATIC_DRIVER))
        | ((klass == "HEDONIC") & (driver == tx.PRAGMATIC_DRIVER)), F.lit(False))


def bad_labels(df: DataFrame) -> Column:
    """True for a row whose driver (and class, where present) is not allowed."""
    bad = ~_in(F.col("motivational_driver"), tx.DRIVERS)
    if "psychographic_class" in df.columns:
        bad = (bad | ~_in(F.col("psychographic_class"), tx.CLASSES)
               | class_driver_conflict(F.col("psychographic_class"),
                                       F.col("motivational_driver")))
    return bad


def validate_table(df: DataFrame, name: str) -> DataFrame:
    """One row: n_rows, n_duplicate_keys (on the first column), n_bad_labels, ok."""
    key = df.columns[0]
    out = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 _distinct_with_null(key).alias("_n_keys"),
                 F.sum(bad_labels(df).cast("long")).alias("n_bad_labels"))
    return out.select(
        F.lit(name).alias("table_name"), "n_rows",
        (F.col("n_rows") - F.coalesce(F.col("_n_keys"), F.lit(0))).alias("n_duplicate_keys"),
        F.coalesce(F.col("n_bad_labels"), F.lit(0)).alias("n_bad_labels"),
    ).withColumn("ok", (F.col("n_duplicate_keys") == 0) & (F.col("n_bad_labels") == 0))


def taxonomy_report(taxonomy: tx.Taxonomy) -> DataFrame:
    """Validation rows for the genre table, keyword rules and driver profiles."""
    parts = [validate_table(taxonomy.genres, "genre_taxonomy"),
             validate_table(taxonomy.keyword_rules, "keyword_rules"),
             validate_table(taxonomy.driver_profiles, "driver_profiles")]
    return reduce(DataFrame.unionByName, parts)


def require_valid_taxonomy(taxonomy: tx.Taxonomy) -> None:
    """Raise InvalidTaxonomyError when any taxonomy table is not ok."""
    report = taxonomy_report(taxonomy).collect()
    failed = [r["table_name"] for r in report if not r["ok"]]
    if failed:
        raise tx.InvalidTaxonomyError("taxonomy tables failed validation: " + ", ".join(failed))
    taxonomy.sizes.update({r["table_name"]: r["n_rows"] for r in report})


def label_consistency(df: DataFrame, key: str = "OriginalID") -> DataFrame:
    """One row of consistency counts over a classified table."""
    klass, driver = F.col("psychographic_class"), F.col("motivational_driver")
    bad_label = ~_in(klass, tx.CLASSES) | ~_in(driver, tx.DRIVERS)
    missing = reduce(lambda a, b: a | b,
                     [F.coalesce(F.col(c) == tx.MISSING_ATTRIBUTE, F.lit(True))
                      for c in ATTRIBUTE_COLUMNS])
    out = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(class_driver_conflict(klass, driver).cast("long")).alias("n_class_mismatch"),
        F.sum(bad_label.cast("long")).alias("n_bad_label"),
        F.sum(missing.cast("long")).alias("n_missing_attributes"),
        _distinct_with_null(key).alias("_n_ids"))
    counts = ["n_class_mismatch", "n_bad_label", "n_missing_attributes"]
    out = out.select(
        "n_rows", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
        (F.col("n_rows") - F.coalesce(F.col("_n_ids"), F.lit(0))).alias("n_duplicate_ids"))
    ok = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counts + ["n_duplicate_ids"]])
    return out.withColumn("ok", ok)
