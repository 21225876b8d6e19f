"""Embedding replies: lookup of stored vectors, resumable requests, quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmotif.operators.inference import ReplyStore, latest_by_key, store_answers

EMBEDDING_DIM = 768
VECTOR = T.ArrayType(T.FloatType())


def non_finite(vec: Column) -> Column:
    """True when some element is NULL, NaN or infinite."""
    return F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _replies(recorded: DataFrame, ids: DataFrame, store: ReplyStore | None) -> DataFrame:
    known = recorded.select("OriginalID", F.col("embedded_at").alias("answered_at"),
                            F.col("embedding").alias("value"))
    if store is not None:
        known = known.unionByName(store.read())
    return known.join(ids, "OriginalID", "left_semi")


def stored_replies(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """One reply per requested app: its stored vector, NULL when none was stored.

    The request set is bounded (the top-n apps), so it is broadcast and the
    vector table is filtered by it before anything is shuffled.
    """
    ids = F.broadcast(requests.select("OriginalID"))
    latest = latest_by_key(_replies(recorded, ids, None), "OriginalID", "value", "answered_at")
    return ids.join(latest, "OriginalID", "left").select(
        "OriginalID", F.col("value").alias("embedding"))


def valid(df: DataFrame) -> DataFrame:
    """Successful replies only: a non-NULL vector with at least one element."""
    return df.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0))


def resume_embeddings(requests: DataFrame, recorded: DataFrame, store: ReplyStore,
                      backend) -> DataFrame:
    """Restartable embedding of ``requests`` (OriginalID, text).

    An app with a non-empty recorded or stored vector is done and keeps it.
    Every other app is sent to the backend once per run; each answer, NULL
    for a failed call, is stored before it is read.  Answers are stored in
    batches, so a stopped run loses at most one batch; a restart asks only
    for the rest, and retries apps whose stored reply is NULL or empty.
    """
    ids = F.broadcast(requests.select("OriginalID"))
    good = valid(_replies(recorded, ids, store).withColumnRenamed("value", "embedding"))
    todo = requests.join(good.select("OriginalID"), "OriginalID", "left_anti")
    store_answers(todo, backend, "text", store, keep_missing=True)
    done = latest_by_key(valid(_replies(recorded, ids, store).withColumnRenamed("value", "embedding"))
                         .withColumnRenamed("embedding", "value"),
                         "OriginalID", "value", "answered_at")
    return ids.join(done, "OriginalID", "left").select(
        "OriginalID", F.col("value").alias("embedding"))


def quality_report(vectors: DataFrame, catalog_ids: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One row of counts over all stored vectors."""
    known = catalog_ids.where(F.col("OriginalID").isNotNull()).select("OriginalID").distinct()
    flagged = vectors.join(known.withColumn("_known", F.lit(True)), "OriginalID", "left")
    e = F.col("embedding")
    n = F.size(e)
    return flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(e.isNull()).alias("n_null"),
        F.count_if(e.isNotNull() & (n == 0)).alias("n_empty"),
        F.count_if(n == dim).alias("n_full"),
        F.count_if((n > 0) & (n != dim)).alias("n_other_length"),
        F.count_if(F.coalesce(non_finite(e), F.lit(False))).alias("n_non_finite"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown_app"))
