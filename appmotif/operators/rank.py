"""Rankings, limits and samples.

Global top-n uses sort + limit, which Spark runs as a per-partition top-n
followed by one bounded merge of n rows per partition.  Per-group top-k
uses ``row_number() <= k``, which Spark turns into a group limit applied
before the shuffle as well as after it, so a huge group (one driver holds
about half the catalog) sends only k rows per map partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appmotif.functions.installs import installs_lenient, installs_strict


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank."""
    head = df.orderBy(*order).limit(n)
    # After the limit at most n rows remain, already in one partition.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Up to ``k`` rows per ``group`` value by ``order``, with their rank."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_installed(df: DataFrame, n: int = 10000) -> DataFrame:
    """Most-installed apps by strict installs, then reviews (NULL last), then crawl order."""
    ranked = df.withColumn("installs_strict", installs_strict("realInstalls"))
    order = [F.col("installs_strict").desc(), F.col("reviews").desc_nulls_last(),
             F.col("src_order").asc()]
    return top_n(ranked, order, n)


def top_per_driver(df: DataFrame, k: int = 5) -> DataFrame:
    """The k most-installed apps of each driver by lenient installs (NULL last)."""
    ranked = df.withColumn("_installs", installs_lenient("realInstalls"))
    order = [F.col("_installs").desc_nulls_last(), F.col("src_order").asc()]
    return top_k_per_group(ranked, "motivational_driver", order, k).drop("_installs")


def first_per_group(df: DataFrame, group: str = "motivational_driver",
                    per_group: int = 50, order_col: str = "src_order") -> DataFrame:
    """The first ``per_group`` rows of each group in crawl order."""
    return top_k_per_group(df, group, [F.col(order_col).asc()], per_group)


def stratified_random_sample(df: DataFrame, group: str = "motivational_driver",
                             per_group: int = 50, seed: int = 42,
                             key: str = "OriginalID", tie: str = "src_order") -> DataFrame:
    """A seeded random sample of up to ``per_group`` rows of each group.

    Rows are ordered by a 64-bit hash of (seed, key), a pseudo-random
    permutation that depends only on the seed and the rows, never on the
    partitioning; the first ``per_group`` rows of each group are kept.
    """
    order = [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(tie).asc()]
    return top_k_per_group(df, group, order, per_group).drop("rank")
