"""License scan by diagonal voting.

The rolling word 2-gram hashes of every text are joined with the positions those 2-grams have in a
small table of license phrases.  A hit votes for the diagonal `text position - phrase position`; a
phrase that stands in the text word for word fills one diagonal.  Hits of a reworded notice spread
over neighbouring diagonals, which are merged into one span and verified by the share of the phrase
they cover and by the length of the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmotif.llm.words import ALPHANUMERIC, ragged, slices, split_words, window_hashes
from appmotif.session import ship_package

#: Phrases whose every occurrence counts, and the label each gives.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

#: Longer wordings, which may be reworded a little, and the label each gives.
NOTICES = [
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu general public license version 2", "gpl-2.0"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("apache license version 2 0", "apache-2.0"),
    ("mozilla public license version 2 0", "mpl-2.0"),
    ("cc by nc 4 0", "cc-by-nc-4.0"),
    ("cc by sa 4 0", "cc-by-sa-4.0"),
    ("creative commons attribution 4 0 international license", "cc-by-4.0"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files to deal in the software without restriction", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license "
     "as published by the free software foundation", "gpl"),
]

_GRAM = 2
#: Diagonals at most so far apart belong to one reworded occurrence.
_NEAR = 2


def _template_rows(phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> list[tuple]:
    rows = []
    for number, (phrase, label) in enumerate(phrases + notices):
        grams = window_hashes(split_words(pa.array([phrase]), ALPHANUMERIC, lower=True).hash, _GRAM)
        if not 1 <= len(grams) <= 64:
            raise ValueError(f"a phrase needs 2 to 65 words: {phrase!r}")
        rows += [(int(g), number, number < len(phrases), label, len(grams), at)
                 for at, g in enumerate(grams.view(np.int64))]
    return rows


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its id, number of words and rolling 2-gram hashes."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part["text"], ALPHANUMERIC, lower=True)
            counts = np.diff(words.first)
            grams = np.zeros(len(words.hash), np.int64)
            rolled = window_hashes(words.hash, _GRAM)
            grams[: len(rolled)] = rolled.view(np.int64)
            inner = np.ones(len(grams), dtype=bool)  # the last word of a text starts no 2-gram
            inner[words.first[1:][counts > 0] - 1] = False
            yield pa.record_batch([part["id"], pa.array(counts, pa.int64()),
                                   ragged(grams[inner], np.maximum(counts - 1, 0), pa.int64())],
                                  ["id", "n_words", "grams"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  coverage: float = 0.8) -> DataFrame:
    """License phrases and notices of every text.

    Words are runs of letters, digits and non-ASCII characters after A-Z are lower-cased.  Returns
    one row per id: the id, n_words, n_base (places where a phrase stands word for word), first_word
    and last_word (smallest and largest such word position from 0, or null), base_labels (of phrases),
    labels (of phrases and of notices covered to at least `coverage`), both distinct, sorted and
    comma-joined, and score, the best coverage of any phrase or notice (0 if nothing was hit).

    Null and empty texts have no words and no labels.  Repeated rows give one row; other columns of
    `docs` play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    templates = spark.createDataFrame(
        _template_rows(phrases, notices),
        "gram long, template int, exact boolean, label string, size int, at int")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_grams, f"id {dict(docs.dtypes)[id_col]}, n_words long, grams array<long>")
            .select("id", "n_words", F.posexplode_outer("grams").alias("pos", "gram")))
    # The phrase table is fixed by the arguments, a few hundred rows.  The first 2-gram of a text
    # stays without a hit too, so that every text keeps a row.
    hits = (rows.join(F.broadcast(templates), "gram", "left")
            .where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
            .repartition("id"))
    diagonals = (hits.withColumn("start", F.col("pos") - F.col("at"))
                 .groupBy("id", "template", "start")
                 .agg(F.max("n_words").alias("n_words"), F.first("exact").alias("exact"),
                      F.first("label").alias("label"), F.first("size").alias("size"),
                      F.expr("bit_or(shiftleft(1L, at))").alias("seen"),
                      F.min("pos").alias("from"), F.max("pos").alias("to")))
    by_start = Window.partitionBy("id", "template").orderBy("start")
    spans = (diagonals
             .withColumn("apart", (F.col("start") - F.lag("start").over(by_start) > _NEAR).cast("int"))
             .withColumn("span", F.sum(F.coalesce("apart", F.lit(0))).over(by_start))
             .groupBy("id", "template", "span")
             .agg(F.max("n_words").alias("n_words"), F.first("exact").alias("exact"),
                  F.first("label").alias("label"),
                  F.expr("bit_count(bit_or(seen)) / first(size)").alias("covered"),
                  (F.max("to") - F.min("from") + 1 <= 1.5 * F.first("size") + _NEAR).alias("compact"),
                  F.expr("count_if(bit_count(seen) = size)").alias("whole"),
                  F.expr("min(start) filter (where bit_count(seen) = size)").alias("first"),
                  F.expr("max(start) filter (where bit_count(seen) = size)").alias("last")))
    base = F.col("exact") & (F.col("whole") > 0)
    found = base | (~F.col("exact") & (F.col("covered") >= coverage) & (F.col("compact") | (F.col("whole") > 0)))

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (spans.groupBy("id")
            .agg(F.max("n_words").alias("n_words"),
                 F.coalesce(F.sum(F.when(base, F.col("whole"))), F.lit(0)).cast("long").alias("n_base"),
                 F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("last"))).cast("long").alias("last_word"),
                 joined(base).alias("base_labels"), joined(found).alias("labels"),
                 F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"))
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
