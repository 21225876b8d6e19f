"""Streaming classification of catalog rows, keeping the first crawl row per app.

The stream keeps, in its checkpointed state, the smallest-src_order row
seen for every OriginalID (NULL ids as one id).  Each batch appends the
rows whose first crawl row changed, classified and with their driver
attributes, to an append-only change log; the classified table is the
first row per id of that log.  A row that arrives after a later crawl of
the same id replaces it, and a re-run batch only repeats rows the log
already holds, so a restart neither loses nor repeats an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from appmotif import schemas
from appmotif.operators import classify as cl
from appmotif.operators.dedup import dedup_first
from appmotif.taxonomy import Taxonomy


def catalog_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schemas.APPS).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(source_dir)


def start_classify(stream: DataFrame, taxonomy: Taxonomy, log_dir: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    others = [c for c in schemas.APPS.names if c not in ("OriginalID", "src_order")]
    first = stream.groupBy("OriginalID").agg(
        F.min(F.struct("src_order", *others)).alias("_f"))
    rows = first.select("OriginalID", *[F.col(f"_f.{c}").alias(c) for c in others + ["src_order"]])

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = cl.driver_attributes(cl.classify(batch, taxonomy), taxonomy)
        (labelled.select(*schemas.CLASSIFIED_COLUMNS).withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").parquet(log_dir))

    writer = (rows.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_classified(spark: SparkSession, log_dir: str) -> DataFrame:
    log = spark.read.schema(schemas.CLASSIFIED).parquet(log_dir)
    return dedup_first(log).select(*schemas.CLASSIFIED_COLUMNS)
