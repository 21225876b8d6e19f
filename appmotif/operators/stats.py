"""Counts, shares and distributions over the classified catalog.

All are single aggregations with partial (map-side) aggregation; shares
are computed from the few aggregated rows, never from a second pass over
the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmotif.functions.installs import installs_lenient


def label_counts(df: DataFrame, label_col: str, count_col: str = "n_apps") -> DataFrame:
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias(count_col))


def with_share(counts: DataFrame, count_col: str, share_col: str, scale: float = 1.0) -> DataFrame:
    """Adds ``count / total`` (times ``scale``), total taken over the aggregated rows."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) * F.lit(scale) / total)


def label_shares(df: DataFrame) -> DataFrame:
    """Count and percentage per class and per driver."""
    parts = []
    for label_type, col in (("class", "psychographic_class"), ("driver", "motivational_driver")):
        parts.append(with_share(label_counts(df, col), "n_apps", "pct", 100.0)
                     .select(F.lit(label_type).alias("label_type"),
                             F.col(col).alias("label"), "n_apps", "pct"))
    return reduce(DataFrame.unionByName, parts)


def rule_coverage(df: DataFrame) -> DataFrame:
    """Share of apps decided by each classification method."""
    return with_share(label_counts(df, "classification_method"), "n_apps", "share")


def genre_driver_rollup(df: DataFrame) -> DataFrame:
    """App counts by class, driver and genre with subtotals and a grand total.

    ``level`` counts the rolled-up columns, which tells a subtotal's NULL
    from a NULL genre.
    """
    return (df.rollup("psychographic_class", "motivational_driver", "genre")
            .agg(F.count(F.lit(1)).alias("n_apps"),
                 F.bit_count(F.grouping_id()).cast("int").alias("level"))
            .select("level", "psychographic_class", "motivational_driver", "genre", "n_apps"))


def driver_quality_summary(df: DataFrame) -> DataFrame:
    """Per driver: apps, rated apps, mean rating and total reviews."""
    return df.groupBy("motivational_driver").agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("avg_score"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("total_reviews"))


def approx_quantiles(df: DataFrame, group: str, value: str, count_col: str,
                     qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Exact non-NULL count and approximate quantiles per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches of all partitions, so a hot group costs no more than any
    other.  Its rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx(value, list(qs), accuracy)
    out = df.groupBy(group).agg(F.count(value).alias(count_col), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in qs]
    return out.select(group, count_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def installs_quantiles(df: DataFrame) -> DataFrame:
    vals = df.withColumn("_installs", installs_lenient("realInstalls"))
    return approx_quantiles(vals, "motivational_driver", "_installs", "n_values")
