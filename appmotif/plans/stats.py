"""Rankings, samples, distributions and summaries of the classified catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.operators import rank, stats
from appmotif.plans import reference_sql as R
from appmotif.plans.inputs import Inputs

TOP_INSTALLED_N = 10000
TOP_PER_DRIVER_K = 5
AUDIT_PER_GROUP = 50
SAMPLE_SEED = 42


def top_installed(spark: SparkSession, tables_dir: str, n: int = TOP_INSTALLED_N) -> DataFrame:
    """The n most-installed deduplicated apps: the set that gets embedded."""
    inp = Inputs(spark, tables_dir)
    return rank.top_installed(inp.unique_apps, n).select(
        "OriginalID", "rank", "installs_strict", "reviews")


TOP_INSTALLED_SQL = f"""
WITH {R.DEDUP},
p AS (SELECT OriginalID, {R.STRICT.format(c='realInstalls')} AS installs_strict, reviews, src_order
      FROM dedup),
r AS (SELECT *, row_number() OVER (ORDER BY installs_strict DESC, reviews DESC NULLS LAST,
                                   src_order) AS rk FROM p)
SELECT OriginalID, CAST(rk AS INTEGER) AS rank, installs_strict, reviews FROM r
WHERE rk <= {TOP_INSTALLED_N}"""


def top_per_driver(spark: SparkSession, tables_dir: str, k: int = TOP_PER_DRIVER_K) -> DataFrame:
    """The k most-installed apps of each driver by lenient installs."""
    inp = Inputs(spark, tables_dir)
    return rank.top_per_driver(inp.labelled, k).select(
        "motivational_driver", "rank", "OriginalID", "title", "genre", "realInstalls")


TOP_PER_DRIVER_SQL = f"""
WITH {R.LABELLED},
r AS (SELECT *, row_number() OVER (PARTITION BY motivational_driver
        ORDER BY {R.LENIENT.format(c='realInstalls')} DESC NULLS LAST, src_order) AS rk
      FROM labelled)
SELECT motivational_driver, CAST(rk AS INTEGER) AS rank, OriginalID, title, genre, realInstalls
FROM r WHERE rk <= {TOP_PER_DRIVER_K}"""


def audit_sample(spark: SparkSession, tables_dir: str, per_group: int = AUDIT_PER_GROUP) -> DataFrame:
    """The first apps of each driver in crawl order: the audit sample."""
    inp = Inputs(spark, tables_dir)
    return rank.first_per_group(inp.classified_apps, per_group=per_group).select(
        "motivational_driver", "rank", "OriginalID", "src_order")


AUDIT_SAMPLE_SQL = f"""
WITH {R.LABELLED},
r AS (SELECT *, row_number() OVER (PARTITION BY motivational_driver ORDER BY src_order) AS rk
      FROM labelled)
SELECT motivational_driver, CAST(rk AS INTEGER) AS rank, OriginalID, src_order
FROM r WHERE rk <= {AUDIT_PER_GROUP}"""


def random_audit_sample(spark: SparkSession, tables_dir: str, per_group: int = AUDIT_PER_GROUP,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded random sample of apps of each driver."""
    inp = Inputs(spark, tables_dir)
    return rank.stratified_random_sample(inp.classified_apps, per_group=per_group,
                                         seed=seed).select("motivational_driver", "OriginalID")


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated apps per psychographic class."""
    return stats.label_counts(Inputs(spark, tables_dir).classified_apps, "psychographic_class")


CLASS_DISTRIBUTION_SQL = f"""
WITH {R.LABELLED}
SELECT psychographic_class, count(*) AS n_apps FROM labelled GROUP BY psychographic_class"""


def driver_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated apps per motivational driver."""
    return stats.label_counts(Inputs(spark, tables_dir).classified_apps, "motivational_driver")


DRIVER_DISTRIBUTION_SQL = f"""
WITH {R.LABELLED}
SELECT motivational_driver, count(*) AS n_apps FROM labelled GROUP BY motivational_driver"""


def label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of apps per class and per driver."""
    return stats.label_shares(Inputs(spark, tables_dir).classified_apps)


LABEL_SHARES_SQL = f"""
WITH {R.LABELLED}
SELECT 'class' AS label_type, psychographic_class AS label, count(*) AS n_apps,
       100.0 * count(*) / (SELECT count(*) FROM labelled) AS pct
FROM labelled GROUP BY psychographic_class
UNION ALL
SELECT 'driver', motivational_driver, count(*), 100.0 * count(*) / (SELECT count(*) FROM labelled)
FROM labelled GROUP BY motivational_driver"""


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of apps decided by each rule."""
    return stats.rule_coverage(Inputs(spark, tables_dir).classified_apps)


RULE_COVERAGE_SQL = f"""
WITH {R.LABELLED}
SELECT classification_method, count(*) AS n_apps,
       count(*) / (SELECT count(*) FROM labelled)::DOUBLE AS share
FROM labelled GROUP BY classification_method"""


def genre_driver_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App counts by class, driver and genre with subtotals and a grand total."""
    return stats.genre_driver_rollup(Inputs(spark, tables_dir).labelled)


GENRE_DRIVER_ROLLUP_SQL = f"""
WITH {R.LABELLED}
SELECT CAST(grouping(psychographic_class) + grouping(motivational_driver) + grouping(genre) AS INTEGER)
         AS level,
       psychographic_class, motivational_driver, genre, count(*) AS n_apps
FROM labelled GROUP BY ROLLUP (psychographic_class, motivational_driver, genre)"""


def driver_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: apps, rated apps, mean rating and total reviews."""
    return stats.driver_quality_summary(Inputs(spark, tables_dir).labelled)


DRIVER_QUALITY_SUMMARY_SQL = f"""
WITH {R.LABELLED}
SELECT motivational_driver, count(*) AS n_apps, count(score) AS n_scored, avg(score) AS avg_score,
       CAST(COALESCE(sum(reviews), 0) AS BIGINT) AS total_reviews
FROM labelled GROUP BY motivational_driver"""


def installs_quantiles_by_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of lenient installs per driver."""
    return stats.installs_quantiles(Inputs(spark, tables_dir).labelled)


def stage_counts(spark: SparkSession, tables_dir: str, n: int = TOP_INSTALLED_N) -> DataFrame:
    """Rows loaded, unique after dedup, and embedded among the most-installed apps."""
    inp = Inputs(spark, tables_dir)
    top = F.broadcast(rank.top_installed(inp.unique_apps, n).select("OriginalID"))
    embedded = (inp.vectors.where(F.size("embedding") > 0).select("OriginalID")
                .join(top, "OriginalID"))

    def count(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(stage).alias("stage"), "n_rows")
    return reduce(DataFrame.unionByName, [count(inp.apps, "loaded"),
                                          count(inp.unique_apps, "unique"),
                                          count(embedded, "embedded")])


STAGE_COUNTS_SQL = f"""
WITH {R.DEDUP},
top AS (SELECT OriginalID FROM dedup
        ORDER BY {R.STRICT.format(c='realInstalls')} DESC, reviews DESC NULLS LAST, src_order
        LIMIT {TOP_INSTALLED_N})
SELECT 'loaded' AS stage, count(*) AS n_rows FROM apps
UNION ALL SELECT 'unique', count(*) FROM dedup
UNION ALL SELECT 'embedded', count(*) FROM top t JOIN app_vectors v ON t.OriginalID = v.OriginalID
  WHERE len(v.embedding) > 0"""


def driver_install_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps per driver and order of magnitude of lenient installs, with the share in the driver.

    installs_bucket is the number of decimal digits minus one (0 for 1-9,
    1 for 10-99, ...); apps with no count or a count below 1 fall in the
    NULL bucket.  It shows whether a driver's apps are mostly niche or
    mostly mass-market, which the top-k lists alone do not.
    """
    from pyspark.sql import Window
    from appmotif.functions.installs import installs_lenient
    inp = Inputs(spark, tables_dir)
    n = installs_lenient("realInstalls")
    bucket = F.when(n >= 1, F.length(n.cast("string")) - 1).cast("int")
    counts = (inp.labelled.withColumn("installs_bucket", bucket)
              .groupBy("motivational_driver", "installs_bucket").agg(F.count(F.lit(1)).alias("n_apps")))
    total = F.sum("n_apps").over(Window.partitionBy("motivational_driver"))
    return counts.withColumn("share", F.col("n_apps") / total)


DRIVER_INSTALL_BUCKETS_SQL = f"""
WITH {R.LABELLED},
b AS (SELECT motivational_driver,
             CASE WHEN {R.LENIENT.format(c='realInstalls')} >= 1
                  THEN CAST(length(CAST({R.LENIENT.format(c='realInstalls')} AS VARCHAR)) - 1 AS INTEGER)
             END AS installs_bucket
      FROM labelled),
c AS (SELECT motivational_driver, installs_bucket, count(*) AS n_apps FROM b GROUP BY 1, 2)
SELECT *, n_apps / sum(n_apps) OVER (PARTITION BY motivational_driver)::DOUBLE AS share FROM c"""
