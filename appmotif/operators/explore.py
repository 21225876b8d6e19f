"""Map exploration and dashboard records over the published classified map.

These are the queries behind the dashboard: the points on the map, facet
filters, title search, the window around a hit, detail records, nearest
points on the map, cluster profiles, totals and the statistics record.
All are lazy DataFrame plans over the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmotif import schemas
from appmotif import taxonomy as tx
from appmotif.operators.classify import ATTRIBUTE_COLUMNS
from appmotif.operators.nearby import nearest_points
from appmotif.operators.rank import top_per_driver

ALL = "ALL"
UNKNOWN_INSTALLS = "Unknown"


def attach_coordinates(catalog: DataFrame, coords: DataFrame) -> DataFrame:
    """Adds embedding_x and embedding_y by app id; NULL where an app is unmapped."""
    return catalog.join(coords.select("OriginalID", "embedding_x", "embedding_y"),
                        "OriginalID", "left").select(*catalog.columns, "embedding_x", "embedding_y")


def mapped_rows(df: DataFrame) -> DataFrame:
    """Rows with both coordinates (all columns kept)."""
    return df.where(F.col("embedding_x").isNotNull() & F.col("embedding_y").isNotNull())


def map_points(df: DataFrame) -> DataFrame:
    """The dashboard's map points: 13 columns, both coordinates present."""
    return mapped_rows(df).select(*schemas.MAP_POINT_COLUMNS)


def facet_filter(df: DataFrame, psych: str = ALL, driver: str = ALL) -> DataFrame:
    """Rows matching the class and driver facets; ALL switches a facet off."""
    if psych != ALL:
        df = df.where(F.col("psychographic_class") == psych)
    if driver != ALL:
        df = df.where(F.col("motivational_driver") == driver)
    return df


def title_search(df: DataFrame, query: str) -> DataFrame:
    """The first row (by src_order) whose lower-cased title contains the query.

    The query is stripped of outer white space (tabs and newlines too) and
    lower-cased; an empty query finds nothing.
    """
    cols = ["OriginalID", "title", "embedding_x", "embedding_y"]
    q = (query or "").strip().lower()
    if not q:
        return df.select(*cols).limit(0)
    hits = df.where(F.lower(F.col("title")).contains(F.lit(q)))
    return hits.orderBy("src_order").limit(1).select(*cols)


def focus_window(points: DataFrame, hit: DataFrame, radius: float = 2.0) -> DataFrame:
    """Points within ``radius`` of the hit on both axes (the hit included).

    The hit is at most one row, so it is broadcast and the window is a
    range condition evaluated against it.
    """
    h = F.broadcast(hit.limit(1).select(F.col("embedding_x").alias("_hx"),
                                        F.col("embedding_y").alias("_hy")))
    cond = ((F.abs(F.col("embedding_x") - F.col("_hx")) <= radius)
            & (F.abs(F.col("embedding_y") - F.col("_hy")) <= radius))
    return points.join(h, cond, "inner").select("OriginalID", "title", "embedding_x", "embedding_y")


def app_details(points: DataFrame, ids: DataFrame) -> DataFrame:
    """Detail records of the chosen apps with display defaults for missing values."""
    chosen = points.join(ids.select("OriginalID").distinct(), "OriginalID", "left_semi")

    def text_or(c: str, default: str):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(default)).otherwise(F.col(c))
    return chosen.select(
        "OriginalID", "title", "genre",
        text_or("realInstalls", UNKNOWN_INSTALLS).alias("installs_text"),
        F.coalesce(F.col("reviews"), F.lit(0).cast("bigint")).alias("reviews"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        *[text_or(c, tx.MISSING_ATTRIBUTE).alias(c) for c in ATTRIBUTE_COLUMNS])


def nearest_on_map(points: DataFrame, k: int = 10) -> DataFrame:
    """Each point's k closest other points on the map (exact)."""
    xy = points.select(F.col("OriginalID").alias("id"), F.col("embedding_x").alias("x"), F.col("embedding_y").alias("y"))
    return nearest_points(xy, k).withColumnRenamed("id", "OriginalID")


def cluster_profile(points: DataFrame) -> DataFrame:
    """Per driver: share of the map, centroid and RMS distance to the centroid."""
    per = points.groupBy("motivational_driver").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("embedding_x").alias("centroid_x"), F.avg("embedding_y").alias("centroid_y"),
        F.sqrt(F.var_pop("embedding_x") + F.var_pop("embedding_y")).alias("rms_radius"))
    total = F.sum("n_points").over(Window.partitionBy())
    return per.select("motivational_driver", "n_points",
                      (F.col("n_points") / total).alias("map_share"),
                      "centroid_x", "centroid_y", "rms_radius")


def catalog_totals(df: DataFrame) -> DataFrame:
    """Total apps and apps with an x coordinate."""
    return df.agg(F.count(F.lit(1)).alias("total_apps"),
                  F.count("embedding_x").alias("visualized_apps"))


def dashboard_stats(df: DataFrame, k: int = 5) -> DataFrame:
    """The dashboard's statistics record as one row.

    Counts come from one grouping-sets aggregation and the top lists from a
    per-driver group limit; both give a few rows per label, which one last
    aggregation folds into the record.
    """
    counts = (df.groupingSets([["psychographic_class"], ["motivational_driver"], []],
                              "psychographic_class", "motivational_driver")
              .agg(F.count(F.lit(1)).alias("n"), F.count("embedding_x").alias("v"),
                   F.grouping_id().alias("gid")))
    top = top_per_driver(df, k).groupBy("motivational_driver").agg(
        F.sort_array(F.collect_list(F.struct("rank", "title", "genre", "realInstalls"))).alias("_l"))
    top = top.select(F.lit(-1).cast("long").alias("gid"), "motivational_driver",
                     F.transform("_l", lambda s: F.struct(s.title.alias("title"), s.genre.alias("genre"),
                                                          s.realInstalls.alias("realInstalls"))).alias("apps"))
    small = counts.select("gid", "psychographic_class", "motivational_driver", "n", "v",
                          F.lit(None).cast("array<struct<title:string,genre:string,realInstalls:string>>")
                          .alias("apps")).unionByName(top, allowMissingColumns=True)
    gid = F.col("gid")
    # grouping_id bits: class is the high bit, driver the low bit.
    by_class, by_driver, overall = gid == 1, gid == 2, gid == 3

    def entries(cond, key, value):
        return F.map_from_entries(F.filter(F.collect_list(F.when(cond, F.struct(key, value))),
                                           lambda e: e.isNotNull()))
    return small.agg(
        F.max(F.when(overall, F.col("n"))).alias("total_apps"),
        F.max(F.when(overall, F.col("v"))).alias("visualized_apps"),
        entries(by_class, F.col("psychographic_class"), F.col("n")).alias("class_distribution"),
        entries(by_driver, F.col("motivational_driver"), F.col("n")).alias("driver_distribution"),
        entries(gid == -1, F.col("motivational_driver"), F.col("apps")).alias("top_apps"),
    ).select(F.coalesce("total_apps", F.lit(0).cast("bigint")).alias("total_apps"),
             F.coalesce("visualized_apps", F.lit(0).cast("bigint")).alias("visualized_apps"),
             "class_distribution", "driver_distribution", "top_apps")

