import datetime as dt

from pyspark.sql import functions as F

from appmotif.operators import embedding as E
from appmotif.operators.inference import CallableBackend, OfflineBackend, ReplyStore


def test_resume_reuses_stored_vectors_and_retries_failures(spark, scratch):
    def _flaky(text):
        # Made-up embedding service: fails for texts containing "bad".
        if "bad" in text:
            return None
        return [float(len(text)), 1.0]

    t = dt.datetime(2026, 1, 1)
    requests = spark.createDataFrame([("a", "alpha"), ("b", "bad one"), ("c", "gamma"), ("d", "delta")],
                                     "OriginalID string, text string")
    recorded = spark.createDataFrame(
        [("a", t, [9.0, 9.0]), ("c", t, []), ("x", t, [1.0, 1.0])],
        "OriginalID string, embedded_at timestamp_ntz, embedding array<float>")
    store = ReplyStore(spark, f"{scratch}/store", "value", E.VECTOR)
    first = {r["OriginalID"]: r["embedding"] for r in
             E.resume_embeddings(requests, recorded, store, CallableBackend(_flaky)).collect()}
    assert first == {"a": [9.0, 9.0], "b": None, "c": [5.0, 1.0], "d": [5.0, 1.0]}
    calls = store.read().count()
    assert calls == 3
    # A rerun with no service keeps every stored vector and only retries "b".
    second = {r["OriginalID"]: r["embedding"] for r in
              E.resume_embeddings(requests, recorded, store, OfflineBackend()).collect()}
    assert second == first
    assert store.read().count() == calls + 1
    assert store.read().where(F.col("OriginalID") == "a").count() == 0


def test_stored_replies_keep_failures_in_their_row(spark):
    t = dt.datetime(2026, 1, 1)
    requests = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "z")], "OriginalID string, text string")
    recorded = spark.createDataFrame([("a", t, []), ("q", t, [1.0])],
                                     "OriginalID string, embedded_at timestamp_ntz, embedding array<float>")
    got = {r["OriginalID"]: r["embedding"] for r in E.stored_replies(requests, recorded).collect()}
    assert got == {"a": [], "b": None, None: None}
    assert E.valid(E.stored_replies(requests, recorded)).count() == 0


def test_a_stopped_run_keeps_its_finished_batches(spark, scratch):
    import pytest

    from appmotif.operators.inference import store_answers

    class StopsAtThirdBatch(ReplyStore):
        written = 0

        def append(self, replies):
            self.written += 1
            if self.written == 3:
                raise RuntimeError("stopped")
            super().append(replies)

    requests = spark.createDataFrame([(f"app{i}", "text") for i in range(60)], "OriginalID string, text string")
    backend, path = CallableBackend(lambda text: [1.0]), f"{scratch}/store"
    with pytest.raises(RuntimeError):
        store_answers(requests, backend, "text", StopsAtThirdBatch(spark, path, "value", E.VECTOR), at_once=15)
    store = ReplyStore(spark, path, "value", E.VECTOR)
    before = store.read().count()
    assert 0 < before < 60
    recorded = spark.createDataFrame([], "OriginalID string, embedded_at timestamp_ntz, embedding array<float>")
    assert E.resume_embeddings(requests, recorded, store, backend).where("embedding IS NOT NULL").count() == 60
    assert store.read().count() == 60
