"""Merging new crawl rows into a classified table.

The first crawl row of an app decides its labels, so a merge keeps, per
OriginalID (NULL ids as one id), the row with the smaller src_order.  That
rule is associative, commutative and idempotent: merging batches in any
order, or the same batch twice, gives the same table as a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from appmotif import schemas
from appmotif.operators import classify as cl
from appmotif.operators.dedup import dedup_first
from appmotif.taxonomy import Taxonomy


def classify_rows(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Classified catalog rows of a raw crawl batch (first row per id)."""
    labelled = cl.classify(dedup_first(raw.select(*schemas.APPS.names)), taxonomy)
    return cl.driver_attributes(labelled, taxonomy).select(*schemas.CLASSIFIED_COLUMNS)


def merge(existing: DataFrame, batch: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """``existing`` classified rows merged with the raw crawl ``batch``."""
    both = existing.select(*schemas.CLASSIFIED_COLUMNS).unionByName(classify_rows(batch, taxonomy))
    return dedup_first(both).select(*schemas.CLASSIFIED_COLUMNS)
