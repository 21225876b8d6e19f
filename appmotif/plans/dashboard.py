"""Dashboard queries over a published classified map.

Each function takes the folder of a published classified-map table (the
table the batch job publishes, with coordinates) and fails with a clear
error when that table was never published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from appmotif import schemas
from appmotif.operators import explore as X
from appmotif.session import ship_package
from appmotif.sources import exports, published

TEST_QUERY = "chat"


def read_map(spark: SparkSession, root: str) -> DataFrame:
    """The published classified map (raises TableNotPublishedError if missing)."""
    ship_package(spark)
    return published.read_published(spark, root, schemas.MAPPED)


def map_points(spark: SparkSession, root: str, json_dir: str | None = None) -> DataFrame:
    """Every app with both coordinates, with labels and attributes.

    With ``json_dir``, the points are also written there as JSON records
    keeping NULL fields.
    """
    points = X.map_points(read_map(spark, root))
    if json_dir:
        exports.export_json(points, json_dir)
    return points


def stats_record(spark: SparkSession, root: str, json_dir: str | None = None) -> DataFrame:
    """The statistics record (optionally also written as JSON)."""
    record = X.dashboard_stats(read_map(spark, root))
    if json_dir:
        exports.export_json(record, json_dir)
    return record


def totals(spark: SparkSession, root: str) -> DataFrame:
    return X.catalog_totals(read_map(spark, root))


def facet(spark: SparkSession, root: str, psych: str = X.ALL, driver: str = X.ALL) -> DataFrame:
    return X.facet_filter(X.map_points(read_map(spark, root)), psych, driver)


def search(spark: SparkSession, root: str, query: str, psych: str = X.ALL,
           driver: str = X.ALL) -> DataFrame:
    visible = X.facet_filter(X.mapped_rows(read_map(spark, root)), psych, driver)
    return X.title_search(visible, query)


def focus(spark: SparkSession, root: str, query: str, radius: float = 2.0,
          psych: str = X.ALL, driver: str = X.ALL) -> DataFrame:
    hit = search(spark, root, query, psych, driver)
    visible = X.facet_filter(X.map_points(read_map(spark, root)), psych, driver)
    return X.focus_window(visible, hit, radius)


def details(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    points = X.map_points(read_map(spark, root))
    return X.app_details(points, points if ids is None else ids)


def nearest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return X.nearest_on_map(X.map_points(read_map(spark, root)), k)


def clusters(spark: SparkSession, root: str) -> DataFrame:
    return X.cluster_profile(X.map_points(read_map(spark, root)))


def csv_bundle(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the seven CSV exports of the published map; returns the joint export read back."""
    paths = exports.export_csv_bundle(read_map(spark, root), out_dir)
    return exports.read_csv(spark, paths["all"])
