"""Batch model inference: embedding and text-generation backends on executors.

A backend is a picklable object with ``open()`` returning a client whose
``__call__(texts: list[str]) -> list`` answers one batch.  Calls run in
``mapInPandas``: each task opens one client and sends its rows in batches,
with up to ``concurrency`` requests in flight, so throughput scales with
partitions times concurrency.  A failure is confined to its row.

Model outputs are stored once in an append-only reply store and read back
before any later stage uses them: Spark may recompute a partition (an
action, a lost executor, a retried task), and a stored reply is the only
way to be sure every stage sees the same answer.  Reruns request only the
rows that have no usable stored reply.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import math
import time
import urllib.request
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from appmotif.session import checkpoint_dir

log = logging.getLogger(__name__)

MODEL_ERROR_PREFIX = "LLM error: "


class OfflineBackend:
    """No model service: every request goes unanswered (``None``).

    Used when only recorded replies are available; unanswered rows keep
    no reply and can be requested by a later run with a live backend.
    """

    def open(self):
        return lambda texts: [None] * len(texts)


class CallableBackend:
    """Wraps a picklable per-text function ``fn(text) -> value``."""

    def __init__(self, fn, concurrency: int = 8):
        self.fn, self.concurrency = fn, concurrency

    def open(self):
        fn, n = self.fn, self.concurrency

        def call(texts):
            with ThreadPoolExecutor(max_workers=max(1, n)) as pool:
                return list(pool.map(fn, texts))
        return call


def _post_json(url: str, payload: dict, timeout: float) -> dict:
    req = urllib.request.Request(url, data=json.dumps(payload).encode(),
                                 headers={"Content-Type": "application/json"})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode())


class HttpEmbeddingBackend(CallableBackend):
    """An embedding service taking ``{model, prompt}`` and answering ``{embedding}``.

    A failed or timed-out call gives NULL for its row; there are no retries.
    """

    def __init__(self, url: str = "http://localhost:11434/api/embeddings",
                 model: str = "nomic-embed-text", timeout: float = 10.0,
                 concurrency: int = 16):
        def embed(text):
            try:
                return _post_json(url, {"model": model, "prompt": text}, timeout).get("embedding")
            except Exception:
                return None
        super().__init__(embed, concurrency)


class HttpGenerateBackend(CallableBackend):
    """A text-generation service taking ``{model, prompt, stream, options}``.

    The reply field ``response`` is stripped; a failure becomes the text
    'LLM error: <message>', which is parsed like any other reply.
    """

    def __init__(self, url: str = "http://localhost:11434/api/generate",
                 model: str = "gemma4:e4b", timeout: float = 30.0,
                 temperature: float = 0.1, concurrency: int = 8):
        def generate(prompt):
            try:
                body = {"model": model, "prompt": prompt, "stream": False,
                        "options": {"temperature": temperature}}
                return str(_post_json(url, body, timeout).get("response", "")).strip()
            except Exception as exc:
                return f"{MODEL_ERROR_PREFIX}{exc}"
        super().__init__(generate, concurrency)


def call_backend(requests: DataFrame, backend, text_col: str, value_col: str,
                 value_type: T.DataType, key: str = "OriginalID",
                 batch_rows: int = 64, keep_missing: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """One backend answer per request row: (key, value, answered_at).

    Rows the backend leaves unanswered (``None``) are dropped unless
    ``keep_missing`` (then they are kept with a NULL value, recording a
    failed call); errors the backend turns into values are kept as values.
    """
    schema = T.StructType([T.StructField(key, T.StringType()),
                           T.StructField(value_col, value_type),
                           T.StructField("answered_at", T.TimestampNTZType())])

    def run(batches):
        client = backend.open()
        for pdf in batches:
            for lo in range(0, len(pdf), batch_rows):
                part = pdf.iloc[lo:lo + batch_rows]
                try:
                    values = client(part[text_col].tolist())
                except Exception:
                    values = [None] * len(part)
                now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                out = pd.DataFrame({key: part[key].tolist(), value_col: values,
                                    "answered_at": [now] * len(part)})
                if not keep_missing:
                    out = out[out[value_col].notna()]
                if len(out):
                    yield out
    # Requests often come from a global top-n, which leaves them in one
    # partition; spread them so calls run in parallel across executors.
    parts = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return requests.select(key, text_col).repartition(parts, key).mapInPandas(run, schema)


class ReplyStore:
    """Append-only table of model replies: (key, value, answered_at)."""

    def __init__(self, spark: SparkSession, path: str, value_col: str, value_type: T.DataType,
                 key: str = "OriginalID"):
        self.spark, self.path, self.key = spark, path, key
        self.value_col, self.value_type = value_col, value_type
        self.schema = T.StructType([T.StructField(key, T.StringType()),
                                    T.StructField(value_col, value_type),
                                    T.StructField("answered_at", T.TimestampNTZType())])

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def append(self, replies: DataFrame) -> None:
        replies.select(*self.schema.names).write.mode("append").parquet(self.path)


def store_answers(requests: DataFrame, backend, text_col: str, store: ReplyStore,
                  keep_missing: bool = False, at_once: int = 1000) -> None:
    """Send every request to the backend and store the answers batch by batch.

    Each batch of about ``at_once`` requests is one write.  A run that stops
    keeps the batches it has finished, so a restart asks only for the rest.
    """
    checkpoint_dir(requests.sparkSession)
    # Fixed before the first write: what is missing must not change with the store.
    todo = requests.select(store.key, text_col).checkpoint()
    total, done, began = todo.count(), 0, time.monotonic()
    batches = math.ceil(total / at_once)
    for batch in range(batches):
        part = todo.where(F.pmod(F.xxhash64(store.key), F.lit(batches)) == batch)
        store.append(call_backend(part, backend, text_col, store.value_col, store.value_type, keep_missing=keep_missing))
        done += part.count()
        log.info("%d of %d requests answered, %.1f a second", done, total, done / max(time.monotonic() - began, 1e-9))


def latest_by_key(df: DataFrame, key: str, value: str, at: str) -> DataFrame:
    """Per key, the value with the latest ``at`` (equal times: smallest value)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {at})")
    best = F.min(F.struct((-micros).alias("_t"), F.col(value).alias("_v"))).alias("_b")
    return df.groupBy(key).agg(best).select(key, F.col("_b._v").alias(value))
