"""Embedding, PCA, neighbour graphs and the t-SNE map of the most-installed apps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.functions.text import embedding_text as text_of
from appmotif.operators import embedding as E
from appmotif.operators import neighbors as N
from appmotif.operators import rank
from appmotif.operators import tsne
from appmotif.operators.inference import OfflineBackend, ReplyStore
from appmotif.operators.projection import pca_reduce as _pca
from appmotif.plans import reference_sql as R
from appmotif.plans.inputs import Inputs
from appmotif.plans.stats import TOP_INSTALLED_N
from appmotif.session import checkpoint_dir, job_dir
from appmotif.taxonomy import FALLBACK_METHOD

log = logging.getLogger(__name__)

PCA_K = 10
PERPLEXITY = 30.0
KNN_K = int(3 * PERPLEXITY)
SIMILAR_K = 10
TSNE_ITER = 1000


def requests_frame(inp: Inputs, n: int = TOP_INSTALLED_N) -> DataFrame:
    """(OriginalID, text) of the apps to embed: the n most-installed ones."""
    top = rank.top_installed(inp.unique_apps, n)
    return top.select("OriginalID", text_of("title", "genre").alias("text"))


def embedding_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text sent to the embedding service for each app to embed."""
    return requests_frame(Inputs(spark, tables_dir))


EMBEDDING_TEXT_SQL = f"""
WITH {R.DEDUP},
top AS (SELECT * FROM dedup
        ORDER BY {R.STRICT.format(c='realInstalls')} DESC, reviews DESC NULLS LAST, src_order
        LIMIT {TOP_INSTALLED_N})
SELECT OriginalID, 'App Name: ' || COALESCE(title, 'None') || ' | Category: ' || COALESCE(genre, 'None')
       AS text FROM top"""


def embed_frame(inp: Inputs) -> DataFrame:
    """One stored embedding-service reply per app to embed (NULL: failed call)."""
    return E.stored_replies(requests_frame(inp), inp.vectors)


def embed_top_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One embedding reply per app to embed, a failure confined to its row."""
    return embed_frame(Inputs(spark, tables_dir))


def valid_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the successful embedding replies."""
    return E.valid(embed_frame(Inputs(spark, tables_dir)))


def vector_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, lengths, non-finite values and unknown apps among stored vectors."""
    inp = Inputs(spark, tables_dir)
    return E.quality_report(inp.vectors, inp.apps)


VECTOR_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE embedding IS NULL) AS n_null,
       count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 0) AS n_empty,
       count(*) FILTER (WHERE len(embedding) = 768) AS n_full,
       count(*) FILTER (WHERE len(embedding) > 0 AND len(embedding) <> 768) AS n_other_length,
       count(*) FILTER (WHERE len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0)
         AS n_non_finite,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM apps a WHERE a.OriginalID = v.OriginalID))
         AS n_unknown_app
FROM app_vectors v"""


def _full_vectors(inp: Inputs) -> DataFrame:
    return E.valid(embed_frame(inp)).where(F.size("embedding") == E.EMBEDDING_DIM)


def pca_result(inp: Inputs, k: int = PCA_K):
    # The valid vectors are at most n rows; checkpointing them cuts the
    # lineage so the fits and the projection do not recompute the ranking.
    vectors = _full_vectors(inp)
    checkpoint_dir(inp.spark)
    return _pca(vectors.checkpoint(), k=k)


def pca_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten centred principal components of each valid 768-element embedding."""
    return pca_result(Inputs(spark, tables_dir)).projected


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance and variance ratio of each principal component."""
    res = pca_result(Inputs(spark, tables_dir))
    rows = [(i + 1, v, (v / res.total_variance) if res.total_variance else None)
            for i, v in enumerate(res.variances)]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")


def _knn_edges(pca: DataFrame, k: int) -> DataFrame:
    nn = N.exact_knn(pca, "OriginalID", "pca", k)
    return nn.select(F.col("_id").alias("OriginalID"), F.col("_nid").alias("neighbor_id"),
                     F.col("_rank").cast("int").alias("rank"), F.col("_score").alias("distance"))


def knn_graph(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    """Exact nearest-neighbour graph of the reduced vectors."""
    return _knn_edges(pca_reduce(spark, tables_dir), k)


def _affinities(inp: Inputs, perplexity: float = PERPLEXITY):
    pca = pca_result(inp).projected.checkpoint()
    n = pca.count()
    edges = _knn_edges(pca, int(3 * perplexity)).checkpoint()
    return pca, n, tsne.affinities(edges, n, perplexity)


def tsne_affinities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric neighbour affinities at perplexity 30."""
    return _affinities(Inputs(spark, tables_dir))[2]


def _reduced_and_layout(inp: Inputs, max_iter: int = TSNE_ITER):
    """The reduced vectors, their affinities and the layout."""
    pca, n, aff = _affinities(inp)
    aff = aff.checkpoint()
    if n < 3:
        empty = "OriginalID string, embedding_x double, embedding_y double"
        return pca, aff, inp.spark.createDataFrame([], empty)
    return pca, aff, tsne.layout(tsne.start_positions(pca), aff, max_iter=max_iter)


def tsne_coordinates(inp: Inputs, max_iter: int = TSNE_ITER) -> DataFrame:
    """2-D t-SNE positions of the embedded apps (NULL-free; empty below three apps)."""
    return _reduced_and_layout(inp, max_iter)[2]


def tsne_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimised 2-D positions at perplexity 30 over 1,000 iterations."""
    return tsne_coordinates(Inputs(spark, tables_dir))


def layout_quality(spark: SparkSession, tables_dir: str, k: int = SIMILAR_K) -> DataFrame:
    """Per driver: how much the t-SNE map keeps drivers and neighbourhoods together.

    Compares each app's k nearest map neighbours with its driver and with its
    k nearest neighbours in the ten reduced dimensions, so a change to the
    layout settings can be judged by whether drivers still form regions and
    local structure survives the projection.
    """
    inp = Inputs(spark, tables_dir)
    pca, _, coords = _reduced_and_layout(inp)
    drivers = inp.classified_apps.select("OriginalID", "motivational_driver")
    return tsne.neighbourhood_quality(coords, pca, drivers, k)


def tsne_quality(spark: SparkSession, tables_dir: str, max_iter: int = TSNE_ITER) -> DataFrame:
    """Each mapped app's position and part of the layout's KL divergence.

    The total is logged and added to the history of runs (``tsne_history``), so that it shows whether the
    optimiser still converges as the catalog grows.
    """
    _, edges, coords = _reduced_and_layout(Inputs(spark, tables_dir), max_iter)
    parts = tsne.divergence(coords, edges).checkpoint()
    run = parts.agg(F.current_timestamp().alias("finished_at"), F.count(F.lit(1)).alias("n_apps"),
                    F.coalesce(F.sum("kl"), F.lit(0.0)).alias("kl")).checkpoint()
    run.write.mode("append").parquet(job_dir(spark, tables_dir, "tsne_history"))
    log.info("KL divergence of the layout: %s", run.first()["kl"])
    return parts


def tsne_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each run of ``tsne_quality`` ended, its apps and its KL divergence."""
    return spark.read.schema("finished_at timestamp, n_apps long, kl double").parquet(job_dir(spark, tables_dir, "tsne_history"))


def _usable_vectors(inp: Inputs) -> DataFrame:
    """Stored vectors of full length, all finite and not all zero."""
    return inp.vectors.where((F.size("embedding") == E.EMBEDDING_DIM) & ~E.non_finite(F.col("embedding"))
                             & F.exists("embedding", lambda x: x != 0))


def similar_apps(spark: SparkSession, tables_dir: str, k: int = SIMILAR_K) -> DataFrame:
    """For every embedded app, its most similar apps by cosine similarity."""
    nn = N.exact_knn(_usable_vectors(Inputs(spark, tables_dir)), "OriginalID", "embedding", k, metric="cosine")
    return nn.select(F.col("_id").alias("OriginalID"), F.col("_rank").cast("int").alias("rank"),
                     F.col("_nid").alias("similar_id"), F.col("_score").alias("cosine"))


def fallback_label_suggestions(spark: SparkSession, tables_dir: str, k: int = SIMILAR_K) -> DataFrame:
    """A driver for each embedded app that no rule labelled, voted by the most similar labelled apps."""
    inp = Inputs(spark, tables_dir)
    checkpoint_dir(spark)
    apps = (_usable_vectors(inp).select("OriginalID", "embedding")
            .join(inp.classified_apps.drop("src_order"), "OriginalID").checkpoint())
    labelled = apps.where(F.col("classification_method") != FALLBACK_METHOD)
    nearest = N.nearest_among(apps.where(F.col("classification_method") == FALLBACK_METHOD), labelled,
                              "OriginalID", "embedding", k, metric="cosine")
    votes = (nearest.join(labelled.select(F.col("OriginalID").alias("_nid"), "motivational_driver"), "_nid")
             .groupBy("_id", "motivational_driver")
             .agg(F.count(F.lit(1)).cast("int").alias("n"), F.min(F.struct("_rank", "_nid", "_score")).alias("best")))
    # Most votes first; of equal ones the driver whose best app ranks first.
    return votes.groupBy("_id").agg(
        F.max(F.struct("n", (-F.col("best._rank")).alias("r"), "motivational_driver")).alias("top"), F.min("best").alias("best")).select(
        F.col("_id").alias("OriginalID"), F.col("top.motivational_driver").alias("suggested_driver"),
        F.col("top.n").alias("n_votes"), F.col("best._nid").alias("nearest_id"), F.col("best._score").alias("nearest_cosine"))


def embed_resume(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Restartable embedding of the most-installed apps, reusing stored replies."""
    inp = Inputs(spark, tables_dir)
    store = ReplyStore(spark, job_dir(spark, tables_dir, "embedding_store"), "value", E.VECTOR)
    return E.resume_embeddings(requests_frame(inp), inp.vectors, store,
                               backend or OfflineBackend())


_EMBED_BASE = f"""
WITH {R.DEDUP},
top AS (SELECT * FROM dedup
        ORDER BY {R.STRICT.format(c='realInstalls')} DESC, reviews DESC NULLS LAST, src_order
        LIMIT {TOP_INSTALLED_N}),
replies AS (SELECT t.OriginalID, v.embedding FROM top t LEFT JOIN app_vectors v
            ON t.OriginalID = v.OriginalID)"""

EMBED_TOP_APPS_SQL = _EMBED_BASE + "\nSELECT * FROM replies"
VALID_EMBEDDINGS_SQL = _EMBED_BASE + "\nSELECT * FROM replies WHERE len(embedding) > 0"


def embedding_driver_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each embedded app's rule driver from its vector; 20% held out."""
    from appmotif.operators.classifier import driver_classifier
    inp = Inputs(spark, tables_dir)
    labelled = (inp.vectors.where(F.size("embedding") == E.EMBEDDING_DIM)
                .join(inp.classified_apps.select("OriginalID", "motivational_driver"), "OriginalID"))
    checkpoint_dir(spark)
    return driver_classifier(labelled.checkpoint())


def approx_knn_graph(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    """Approximate nearest-neighbour graph of the reduced vectors, from neighbours of neighbours."""
    pca = pca_reduce(spark, tables_dir).checkpoint()
    nn = N.approx_knn(pca, "OriginalID", "pca", k)
    return nn.select(F.col("_id").alias("OriginalID"), F.col("_nid").alias("neighbor_id"),
                     F.col("_rank").cast("int").alias("rank"), F.col("_score").alias("distance"))


FALLBACK_LABEL_SUGGESTIONS_SQL = f"""
WITH {R.LABELLED},
v AS (SELECT l.OriginalID, l.motivational_driver, l.classification_method = 'default_fallback' AS open, CAST(a.embedding AS DOUBLE[]) AS e
      FROM labelled l JOIN app_vectors a ON a.OriginalID = l.OriginalID
      WHERE len(a.embedding) = {E.EMBEDDING_DIM} AND list_bool_and(list_transform(a.embedding, lambda x: x IS NOT NULL AND isfinite(x)))
        AND list_bool_or(list_transform(a.embedding, lambda x: x <> 0))),
pairs AS (SELECT q.OriginalID, p.OriginalID AS other, p.motivational_driver AS driver, list_cosine_similarity(q.e, p.e) AS cosine
          FROM v q JOIN v p ON q.open AND NOT p.open),
near AS (SELECT *, row_number() OVER (PARTITION BY OriginalID ORDER BY cosine DESC, other) AS rk FROM pairs QUALIFY rk <= {SIMILAR_K}),
votes AS (SELECT OriginalID, driver, count(*) AS n, min(rk) AS best FROM near GROUP BY 1, 2),
top AS (SELECT OriginalID, driver, n FROM votes QUALIFY row_number() OVER (PARTITION BY OriginalID ORDER BY n DESC, best) = 1)
SELECT t.OriginalID, t.driver AS suggested_driver, CAST(t.n AS INTEGER) AS n_votes, r.other AS nearest_id, r.cosine AS nearest_cosine
FROM top t JOIN near r ON r.OriginalID = t.OriginalID AND r.rk = 1"""
