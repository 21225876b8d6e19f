"""Stage-one jobs: load, deduplicate, parse, normalise and classify the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif import schemas
from appmotif.functions.installs import installs_lenient, installs_strict
from appmotif.functions.text import match_lower, match_raw
from appmotif.operators import classify as cl
from appmotif.operators import quality
from appmotif.operators.dedup import duplicate_keys
from appmotif.plans import reference_sql as R
from appmotif.plans.inputs import Inputs
from appmotif.session import job_dir
from appmotif.sources import published


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw catalog under its declared schema and publish it unchanged."""
    inp = Inputs(spark, tables_dir)
    root = job_dir(spark, tables_dir, "raw_apps")
    published.publish(inp.apps, root)
    return published.read_published(spark, root, schemas.APPS)


CATALOG_LOAD_SQL = "SELECT OriginalID, title, genre, categories, realInstalls, reviews, score, src_order FROM apps"


def dedup_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first crawl row of each package id, all eight columns unchanged."""
    return Inputs(spark, tables_dir).unique_apps


DEDUP_CATALOG_SQL = f"WITH {R.DEDUP} SELECT * FROM dedup"


def duplicate_app_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package ids found on more than one crawl row (NULL ids as one id)."""
    return duplicate_keys(Inputs(spark, tables_dir).apps)


DUPLICATE_APP_KEYS_SQL = """
SELECT OriginalID, count(*) AS n_rows, min(src_order) AS first_src_order,
       max(src_order) AS last_src_order
FROM apps GROUP BY OriginalID HAVING count(*) > 1"""


def installs_strict_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict install count of every crawl row."""
    return Inputs(spark, tables_dir).apps.select(
        "src_order", "realInstalls", installs_strict("realInstalls").alias("installs_strict"))


INSTALLS_STRICT_PARSE_SQL = (
    "SELECT src_order, realInstalls, " + R.STRICT.format(c="realInstalls")
    + " AS installs_strict FROM apps")


def installs_lenient_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient install count of every crawl row."""
    return Inputs(spark, tables_dir).apps.select(
        "src_order", "realInstalls", installs_lenient("realInstalls").alias("installs_lenient"))


INSTALLS_LENIENT_PARSE_SQL = (
    "SELECT src_order, realInstalls, " + R.LENIENT.format(c="realInstalls")
    + " AS installs_lenient FROM apps")


def installs_parse_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated apps whose strict and lenient install counts differ."""
    df = Inputs(spark, tables_dir).unique_apps.select(
        "OriginalID", "realInstalls",
        installs_strict("realInstalls").alias("installs_strict"),
        installs_lenient("realInstalls").alias("installs_lenient"))
    return df.where(~F.col("installs_strict").eqNullSafe(F.col("installs_lenient")))


INSTALLS_PARSE_DISAGREEMENT_SQL = f"""
WITH {R.DEDUP}, p AS (
  SELECT OriginalID, realInstalls, {R.STRICT.format(c='realInstalls')} AS installs_strict,
         {R.LENIENT.format(c='realInstalls')} AS installs_lenient FROM dedup)
SELECT * FROM p WHERE installs_strict IS DISTINCT FROM installs_lenient"""


def normalize_match_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching forms of title, genre and categories for every crawl row."""
    return Inputs(spark, tables_dir).apps.select(
        "src_order", match_lower("title").alias("title_match"),
        match_raw("genre").alias("genre_match"),
        match_lower("categories").alias("categories_match"))


def genre_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact genre-table label (or the fallback) of every deduplicated app."""
    inp = Inputs(spark, tables_dir)
    return cl.genre_lookup(inp.unique_apps, inp.taxonomy).select(
        "OriginalID", "genre", *cl.LABEL_COLUMNS)


GENRE_LOOKUP_SQL = f"""
WITH {R.DEDUP}
SELECT d.OriginalID, d.genre,
       COALESCE(g.psychographic_class, 'PRAGMATIC') AS psychographic_class,
       COALESCE(g.motivational_driver, 'Achievement') AS motivational_driver,
       CASE WHEN g.genre IS NOT NULL THEN 'deterministic_genre' ELSE 'default_fallback' END
         AS classification_method
FROM dedup d LEFT JOIN genre_taxonomy g ON d.genre = g.genre"""


def keyword_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning keyword group of every ambiguous-genre app, if any."""
    inp = Inputs(spark, tables_dir)
    return cl.keyword_refine(inp.unique_apps, inp.taxonomy)


KEYWORD_REFINE_SQL = f"""
WITH {R.DEDUP},
gated AS (SELECT * FROM dedup WHERE {R.GATE.format(g='genre')}),
hits AS (
  SELECT g.src_order, count(DISTINCT k.keyword) AS n,
         arg_min(k.motivational_driver, lpad(CAST(k.priority AS VARCHAR), 10, '0') || k.keyword) AS d,
         arg_min(k.classification_method, lpad(CAST(k.priority AS VARCHAR), 10, '0') || k.keyword) AS m
  FROM gated g JOIN keyword_rules k ON contains({R.TITLE_MATCH.format(t='g.title')}, k.keyword)
  GROUP BY g.src_order)
SELECT g.OriginalID, g.title, g.genre, CAST(COALESCE(h.n, 0) AS INTEGER) AS hit_keywords,
       h.d AS hit_driver, h.m AS hit_method
FROM gated g LEFT JOIN hits h ON g.src_order = h.src_order"""


def classify_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, driver and deciding rule of every deduplicated app."""
    return Inputs(spark, tables_dir).classified_apps


CLASSIFY_APPS_SQL = f"""
WITH {R.LABELLED}
SELECT OriginalID, src_order, psychographic_class, motivational_driver, classification_method
FROM labelled"""


def driver_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motivation, payoff and success metric of every app's driver."""
    inp = Inputs(spark, tables_dir)
    return cl.driver_attributes(inp.classified_apps, inp.taxonomy).select(
        "OriginalID", "motivational_driver", *cl.ATTRIBUTE_COLUMNS)


DRIVER_ATTRIBUTES_SQL = f"""
WITH {R.CATALOG}
SELECT OriginalID, motivational_driver, primary_motivation, emotional_payoff, success_metric
FROM catalog"""


def publish_catalog(inp: Inputs, root: str) -> str:
    """Validate the taxonomy, then publish the classified catalog under ``root``."""
    return published.publish(inp.catalog, root, key="OriginalID", check_first=True)


def classify_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-one job: dedup, classify, add attributes and publish the table."""
    inp = Inputs(spark, tables_dir)
    root = job_dir(spark, tables_dir, "classified_catalog")
    publish_catalog(inp, root)
    return published.read_published(spark, root, schemas.CLASSIFIED)


CLASSIFY_CATALOG_SQL = f"WITH {R.CATALOG} SELECT * FROM catalog"


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ids whose crawl rows would get different drivers."""
    inp = Inputs(spark, tables_dir)
    labelled = cl.classify(inp.apps, inp.taxonomy)
    return (labelled.groupBy("OriginalID")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("motivational_driver").alias("n_drivers"),
                 F.min_by("motivational_driver", "src_order").alias("kept_driver"))
            .where((F.col("n_rows") > 1) & (F.col("n_drivers") > 1)))


DUPLICATE_CONFLICTS_SQL = f"""
WITH {R.labels('apps', 'every_row')}
SELECT OriginalID, count(*) AS n_rows, count(DISTINCT motivational_driver) AS n_drivers,
       arg_min(motivational_driver, src_order) AS kept_driver
FROM every_row GROUP BY OriginalID
HAVING count(*) > 1 AND count(DISTINCT motivational_driver) > 1"""


def unmatched_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog genres unknown to the genre table, with their app counts."""
    inp = Inputs(spark, tables_dir)
    known = inp.taxonomy.lookup(inp.taxonomy.genres.select("genre").distinct(), "genre_taxonomy")
    unknown = inp.unique_apps.join(known, "genre", "left_anti")
    return (unknown.groupBy("genre").agg(F.count(F.lit(1)).alias("n_apps"))
            .withColumn("gated", cl.keyword_gate(F.col("genre"), inp.taxonomy)))


UNMATCHED_GENRES_SQL = f"""
WITH {R.DEDUP}
SELECT d.genre, count(*) AS n_apps, {R.GATE.format(g='d.genre')} AS gated
FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM genre_taxonomy g WHERE g.genre = d.genre)
GROUP BY d.genre"""


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title keyword: ambiguous-genre apps containing it, and those it decided.

    One aggregation pass computes two sums per keyword; the single result
    row is then unpivoted into one row per keyword.
    """
    inp = Inputs(spark, tables_dir)
    rules = inp.taxonomy.rules()
    gated = inp.labelled.where(cl.keyword_gate(F.col("genre"), inp.taxonomy))
    title = match_lower("title")
    aggs = []
    for i, r in enumerate(rules):
        has = title.contains(F.lit(r.keyword))
        aggs.append(F.sum(has.cast("long")).alias(f"t{i}"))
        aggs.append(F.sum((has & (F.col("classification_method") == r.classification_method))
                          .cast("long")).alias(f"d{i}"))
    sums = gated.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r.keyword).alias("keyword"),
                              F.lit(r.motivational_driver).alias("motivational_driver"),
                              F.coalesce(F.col(f"t{i}"), F.lit(0)).alias("n_titles"),
                              F.coalesce(F.col(f"d{i}"), F.lit(0)).alias("n_decided"))
                     for i, r in enumerate(rules)])
    return sums.select(F.inline(rows))


KEYWORD_HITS_SQL = f"""
WITH {R.LABELLED},
gated AS (SELECT * FROM labelled WHERE {R.GATE.format(g='genre')})
SELECT k.keyword, k.motivational_driver,
       count(g.src_order) AS n_titles,
       count(g.src_order) FILTER (WHERE g.classification_method = k.classification_method) AS n_decided
FROM keyword_rules k LEFT JOIN gated g ON contains({R.TITLE_MATCH.format(t='g.title')}, k.keyword)
GROUP BY k.keyword, k.motivational_driver"""


def taxonomy_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts of the three taxonomy tables."""
    return quality.taxonomy_report(Inputs(spark, tables_dir).unchecked_taxonomy)


_BAD = """(motivational_driver IS NULL OR motivational_driver NOT IN ('Achievement', 'Connection', 'Escape', 'Growth'){extra})"""
_BAD_CLASS = """ OR psychographic_class IS NULL OR psychographic_class NOT IN ('HEDONIC', 'PRAGMATIC')
 OR (psychographic_class = 'PRAGMATIC' AND motivational_driver <> 'Achievement')
 OR (psychographic_class = 'HEDONIC' AND motivational_driver = 'Achievement')"""


def _validate_sql(table: str, key: str, with_class: bool) -> str:
    bad = _BAD.format(extra=_BAD_CLASS if with_class else "")
    return f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
  count(*) - count(DISTINCT {key}) - max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS n_duplicate_keys,
  count(*) FILTER (WHERE {bad}) AS n_bad_labels FROM {table}"""


TAXONOMY_VALIDATE_SQL = "SELECT *, n_duplicate_keys = 0 AND n_bad_labels = 0 AS ok FROM (" + " UNION ALL ".join([
    _validate_sql("genre_taxonomy", "genre", True),
    _validate_sql("keyword_rules", "keyword", True),
    _validate_sql("driver_profiles", "motivational_driver", False)]) + ")"


def label_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency counts over the classified catalog."""
    return quality.label_consistency(Inputs(spark, tables_dir).catalog)


LABEL_CONSISTENCY_CHECK_SQL = f"""
WITH {R.CATALOG},
c AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE (psychographic_class = 'PRAGMATIC' AND motivational_driver <> 'Achievement')
                        OR (psychographic_class = 'HEDONIC' AND motivational_driver = 'Achievement'))
      AS n_class_mismatch,
    count(*) FILTER (WHERE psychographic_class IS NULL OR psychographic_class NOT IN ('HEDONIC', 'PRAGMATIC')
                        OR motivational_driver IS NULL
                        OR motivational_driver NOT IN ('Achievement', 'Connection', 'Escape', 'Growth'))
      AS n_bad_label,
    count(*) FILTER (WHERE coalesce(primary_motivation, '-') = '-' OR coalesce(emotional_payoff, '-') = '-'
                        OR coalesce(success_metric, '-') = '-') AS n_missing_attributes,
    count(*) - count(DISTINCT OriginalID) - max(CASE WHEN OriginalID IS NULL THEN 1 ELSE 0 END)
      AS n_duplicate_ids
  FROM catalog)
SELECT *, n_class_mismatch = 0 AND n_bad_label = 0 AND n_missing_attributes = 0
          AND n_duplicate_ids = 0 AS ok FROM c"""


def keyword_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where keyword priority decides: ambiguous-genre apps hit by several drivers' keywords.

    One row per (winning_driver, overridden_driver) with the number of apps
    whose title contains keywords of both, the winner being the driver of
    the first keyword tried.  Large counts show where reordering or
    narrowing the keyword groups would change many labels.
    """
    inp = Inputs(spark, tables_dir)
    title = match_lower("title")
    drivers = sorted({r.motivational_driver for r in inp.taxonomy.rules()})
    hit = {d: None for d in drivers}
    for r in inp.taxonomy.rules():
        c = title.contains(F.lit(r.keyword))
        hit[r.motivational_driver] = c if hit[r.motivational_driver] is None else hit[r.motivational_driver] | c
    hits = F.filter(F.array(*[F.when(hit[d], F.lit(d)) for d in drivers]), lambda x: x.isNotNull())
    gated = inp.unique_apps.where(cl.keyword_gate(F.col("genre"), inp.taxonomy)).select(
        cl.keyword_hit(title, inp.taxonomy).motivational_driver.alias("winning_driver"),
        hits.alias("_hits"))
    pairs = gated.where(F.size("_hits") >= 2).select(
        "winning_driver", F.explode("_hits").alias("overridden_driver"))
    return (pairs.where(F.col("overridden_driver") != F.col("winning_driver"))
            .groupBy("winning_driver", "overridden_driver").agg(F.count(F.lit(1)).alias("n_apps")))


KEYWORD_CONFLICTS_SQL = f"""
WITH {R.DEDUP},
gated AS (SELECT * FROM dedup WHERE {R.GATE.format(g='genre')}),
hits AS (SELECT g.src_order, k.motivational_driver,
                min(lpad(CAST(k.priority AS VARCHAR), 10, '0') || k.keyword) AS ord
         FROM gated g JOIN keyword_rules k ON contains({R.TITLE_MATCH.format(t='g.title')}, k.keyword)
         GROUP BY 1, 2),
win AS (SELECT src_order, arg_min(motivational_driver, ord) AS winner FROM hits GROUP BY 1
        HAVING count(*) >= 2)
SELECT w.winner AS winning_driver, h.motivational_driver AS overridden_driver, count(*) AS n_apps
FROM win w JOIN hits h ON w.src_order = h.src_order AND h.motivational_driver <> w.winner
GROUP BY 1, 2"""
