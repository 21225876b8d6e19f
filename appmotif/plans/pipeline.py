"""The whole batch job: classify, embed, project, audit and publish.

    scan -> dedup -> classify -> attributes -+- top n -> embed -> PCA -> t-SNE -> join back
                                             |      -> classified map table + CSV exports
                                             +- sample -> prompt -> reply -> parse -> audit log

Model outputs (embedding and audit replies) come from stored replies and
from the optional live backends; new replies are stored before use, so a
rerun reuses them.  Stage tables are written once and read back, which
also cuts the lineage of the iterative layout.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmotif import schemas
from appmotif.operators import embedding as E
from appmotif.operators import explore as X
from appmotif.operators import tsne, upsert
from appmotif.operators.inference import ReplyStore
from appmotif.operators.projection import pca_reduce
from appmotif.plans import audit as audit_plans
from appmotif.plans import embed as embed_plans
from appmotif.plans.inputs import Inputs
from appmotif.session import job_dir
from appmotif.sources import exports, published

log = logging.getLogger(__name__)


class RunReport:
    """Rows and elapsed seconds of each stage of one run.

    Rows are counted in what a stage has written, which Spark reads from the files' footers.
    """

    SCHEMA = "stage string, n_rows long, elapsed_seconds double"

    def __init__(self) -> None:
        self.started = self.before = time.monotonic()
        self.rows: list[tuple[str, int, float]] = []

    def done(self, stage: str, n_rows: int) -> None:
        """Note a stage that began when the one before it ended."""
        now = time.monotonic()
        self.rows.append((stage, n_rows, now - self.before))
        self.before = now
        log.info("stage %s: %s rows in %.1f s", *self.rows[-1])

    def total(self, n_rows: int) -> None:
        self.before = self.started
        self.done("total", n_rows)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, self.SCHEMA)


def coordinates(inp: Inputs, stage_dir: str, embed_backend=None, max_iter: int = embed_plans.TSNE_ITER,
                embedded: Callable[[int], None] = lambda n_rows: None) -> DataFrame:
    """t-SNE coordinates of the embedded most-installed apps.

    ``embedded`` is told the number of apps with a usable reply, live ones included, once all are stored.
    """
    spark = inp.spark
    requests = embed_plans.requests_frame(inp)
    if embed_backend is not None:
        store = ReplyStore(spark, f"{stage_dir}/../embedding_store", "value", E.VECTOR)
        replies = E.resume_embeddings(requests, inp.vectors, store, embed_backend)
    else:
        replies = E.stored_replies(requests, inp.vectors)
    E.valid(replies).write.parquet(f"{stage_dir}/vectors")
    vectors = spark.read.parquet(f"{stage_dir}/vectors")
    embedded(vectors.count())
    vectors = vectors.where(F.size("embedding") == E.EMBEDDING_DIM)
    pca = pca_reduce(vectors, k=embed_plans.PCA_K).projected
    pca.write.parquet(f"{stage_dir}/pca")
    pca = spark.read.parquet(f"{stage_dir}/pca")
    n = pca.count()
    if n < 3:
        return spark.createDataFrame([], "OriginalID string, embedding_x double, embedding_y double")
    edges = embed_plans._knn_edges(pca, embed_plans.KNN_K)
    edges.write.parquet(f"{stage_dir}/knn")
    aff = tsne.affinities(spark.read.parquet(f"{stage_dir}/knn"), n, embed_plans.PERPLEXITY)
    aff.write.parquet(f"{stage_dir}/affinities")
    coords = tsne.layout(tsne.start_positions(pca), spark.read.parquet(f"{stage_dir}/affinities"),
                         max_iter=max_iter)
    coords.write.parquet(f"{stage_dir}/coordinates")
    return spark.read.parquet(f"{stage_dir}/coordinates")


def run_pipeline(spark: SparkSession, tables_dir: str, out_root: str, embed_backend=None,
                 audit_backend=None, max_iter: int = embed_plans.TSNE_ITER) -> dict[str, str]:
    """Run the whole job over ``tables_dir``, publishing under ``out_root``.

    Returns the locations of the published map table, the audit log, the
    CSV exports and the run's report (stage, n_rows, elapsed_seconds).
    """
    report = RunReport()
    inp = Inputs(spark, tables_dir)
    run = uuid.uuid4().hex[:12]
    stage_dir = f"{out_root}/stages/{run}"
    catalog = inp.catalog
    catalog.write.parquet(f"{stage_dir}/catalog")
    catalog = spark.read.schema(schemas.CLASSIFIED).parquet(f"{stage_dir}/catalog")
    report.done("classify", catalog.count())
    coords = coordinates(inp, stage_dir, embed_backend, max_iter, lambda n_rows: report.done("embed", n_rows))
    mapped = X.attach_coordinates(catalog, coords)
    report.done("project", mapped.where("embedding_x IS NOT NULL AND embedding_y IS NOT NULL").count())
    audit_root = f"{out_root}/audit"
    store = ReplyStore(spark, f"{audit_root}/reply_store", "value", T.StringType())
    published.publish(audit_plans.audit_log_frame(inp, store, audit_backend),
                      f"{audit_root}/audit_log", key="OriginalID")
    report.done("audit", published.read_published(spark, f"{audit_root}/audit_log").count())
    map_root = f"{out_root}/classified_map"
    published.publish(mapped, map_root, key="OriginalID")
    export_dir = f"{out_root}/exports/{run}"
    on_map = published.read_published(spark, map_root, schemas.MAPPED)
    exports.export_csv_bundle(on_map, export_dir)
    report.done("publish", on_map.count())
    report.total(inp.apps.count())
    report_root = f"{out_root}/run_report"
    published.publish(report.frame(spark), report_root)
    return {"classified_map": map_root, "audit_log": f"{audit_root}/audit_log",
            "exports": export_dir, "run_report": report_root}


def publish_classified_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch job; returns the published classified map."""
    out = run_pipeline(spark, tables_dir, job_dir(spark, tables_dir, "pipeline"))
    return published.read_published(spark, out["classified_map"], schemas.MAPPED)


def batch_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole batch job; returns rows and elapsed seconds of each stage and of the whole run."""
    out = run_pipeline(spark, tables_dir, job_dir(spark, tables_dir, "pipeline"))
    return published.read_published(spark, out["run_report"])


def upsert_catalog(spark: SparkSession, table_root: str, batch: DataFrame,
                   taxonomy) -> DataFrame:
    """Merge a raw crawl batch into the published classified table at ``table_root``.

    The merged table is committed as a new snapshot of the same table;
    readers switch to it in one step.
    """
    existing = published.read_published(spark, table_root, schemas.CLASSIFIED)
    published.publish(upsert.merge(existing, batch, taxonomy), table_root, key="OriginalID",
                      check_first=True)
    return published.read_published(spark, table_root, schemas.CLASSIFIED)
