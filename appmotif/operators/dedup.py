"""Duplicate handling on the crawl key.

The crawl may hold an app id on several rows (re-crawls) and a dozen very
popular apps on a row of every crawl batch, so one id can hold a large
share of all rows.  Both operators therefore use aggregations that combine
partially on the map side: a hot id is reduced to one row per input
partition before the shuffle, never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, key: str = "OriginalID",
                order_col: str = "src_order") -> DataFrame:
    """Keep the row with the smallest ``order_col`` per ``key``.

    NULL keys form one group, so one NULL-key row survives.  The minimum
    of a struct led by the unique ``order_col`` picks exactly that row.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    first = F.min(F.struct(order_col, *others)).alias("_first")
    return (df.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in others + [order_col]])
            .select(*df.columns))


def duplicate_keys(df: DataFrame, key: str = "OriginalID",
                   order_col: str = "src_order") -> DataFrame:
    """Key values on two or more rows, with their row count and order span."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(order_col).alias(f"first_{order_col}"),
                 F.max(order_col).alias(f"last_{order_col}"))
            .where(F.col("n_rows") > 1))
