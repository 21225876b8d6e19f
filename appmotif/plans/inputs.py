"""Lazily built inputs shared by the jobs: raw tables and the stage-one frames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from appmotif import schemas
from appmotif.operators import classify as cl
from appmotif.operators.dedup import dedup_first
from appmotif.operators.quality import require_valid_taxonomy
from appmotif.session import ship_package
from appmotif.sources.tables import catalog_scan, read_table, table_path
from appmotif.taxonomy import Taxonomy


class Inputs:
    """The tables of one input folder and the frames every job starts from."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def apps(self) -> DataFrame:
        return catalog_scan(self.spark, table_path(self.tables_dir, "apps"))

    @cached_property
    def unchecked_taxonomy(self) -> Taxonomy:
        return Taxonomy.from_tables(self.spark, self.tables_dir)

    @cached_property
    def taxonomy(self) -> Taxonomy:
        """The taxonomy; a job that asks for an invalid one stops here."""
        require_valid_taxonomy(self.unchecked_taxonomy)
        return self.unchecked_taxonomy

    @cached_property
    def unique_apps(self) -> DataFrame:
        """First crawl row per app id."""
        return dedup_first(self.apps)

    @cached_property
    def labelled(self) -> DataFrame:
        """Deduplicated rows with all eight columns plus the three labels."""
        return cl.classify(self.unique_apps, self.taxonomy)

    @cached_property
    def classified_apps(self) -> DataFrame:
        """Per app: id, src_order and the three labels.

        Only the columns that decide a label go through the dedup shuffle.
        """
        rows = dedup_first(self.apps.select("OriginalID", "title", "genre", "src_order"))
        return cl.classify(rows, self.taxonomy).select("OriginalID", "src_order", *cl.LABEL_COLUMNS)

    @cached_property
    def catalog(self) -> DataFrame:
        """The classified catalog (labels and driver attributes), unpublished."""
        return (cl.driver_attributes(self.labelled, self.taxonomy)
                .select(*schemas.CLASSIFIED_COLUMNS))

    @cached_property
    def vectors(self) -> DataFrame:
        return self.table("app_vectors")

    @cached_property
    def replies(self) -> DataFrame:
        return self.table("audit_replies")

    @cached_property
    def usage(self) -> DataFrame:
        return self.table("app_usage")
