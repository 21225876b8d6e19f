"""Near-duplicate texts: a self-join on the Jaccard similarity of word 5-gram sets.

1. Every text gets MinHash band hashes; band and row counts follow from the wanted recall.  Equal texts
   collapse to one representative before anything else is shuffled.
2. Representatives meet on band hashes.  Each bucket only links its members to its smallest id, so a
   large group gives as many links as members.  Connected buckets make a group of candidates.
3. Each text is sent to its group once, and there the full 5-gram sets of all pairs are compared.  Large
   groups are compared in blocks of bounded size; only counts and a spanning set of links leave a task.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.llm.words import mixed, ragged, slices, split_words, window_hashes
from appmotif.session import checkpoint_dir, ship_package

GRAM = 5
#: Texts of one group that are compared with each other or with another block in one task.
BLOCK = 1000


def choose_bands(threshold: float, recall: float, most_hashes: int = 200) -> tuple[int, int]:
    """Bands and rows per band with which a pair at the threshold meets with probability `recall`.

    More rows give fewer chance meetings, so the most rows that `most_hashes` allow are taken.
    """
    best = None
    for rows in range(1, 20):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if best is None or bands * rows <= most_hashes:
            best = bands, rows
    return best


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word 5-grams of all texts, and how many each text has.

    A text of one to four words has a single gram, all its words.
    """
    words = split_words(column)
    counts = np.diff(words.first)
    whole = np.maximum(counts - GRAM + 1, np.minimum(counts, 1))
    rolled = np.zeros(len(words.hash), np.uint64)
    long = window_hashes(words.hash, GRAM)
    rolled[: len(long)] = long
    for text in np.flatnonzero((counts > 0) & (counts < GRAM)):
        rolled[words.first[text]] = window_hashes(words.hash[words.first[text] : words.first[text + 1]], counts[text])[0]
    at = np.arange(len(rolled)) - np.repeat(words.first[:-1], counts)
    return rolled[at < np.repeat(whole, counts)], whole


def band_hashes(hashes: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band hashes of every text that has a gram, one row each."""
    filled = counts > 0
    starts = (np.cumsum(counts) - counts)[filled]
    draw = np.random.default_rng(11)
    turns = draw.integers(0, 1 << 63, (bands, rows, 2), dtype=np.uint64)
    out = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        total = np.full(len(starts), band, np.uint64)
        for flip, factor in turns[band]:
            total = mixed(total + np.minimum.reduceat((hashes ^ flip) * (factor | np.uint64(1)), starts))
        out[:, band] = total
    return out


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written to the shared folder and read again, so that no plan grows from round to round."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges (a, b): id and component, its smallest id.

    In every round each node joins whichever of itself and its neighbours comes first in an order drawn for
    that round, and the graph shrinks to the joined nodes.  That halves a chain whatever its ids, so rounds
    grow with the logarithm of the nodes.
    """
    folder = f"{checkpoint_dir(edges.sparkSession)}/components-{uuid.uuid4().hex}"
    edges = _stored(edges.where("a != b").distinct(), folder)
    found = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    draw = 0
    while not edges.isEmpty():
        drawn = lambda node: F.struct(F.xxhash64(F.lit(draw), node).alias("order"), F.col(node).alias("node"))
        both = edges.unionAll(edges.select("b", "a"))
        joined = _stored(both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
                         .select(F.col("a").alias("node"), F.least(drawn("a"), "first")["node"].alias("to")), folder)
        found = _stored(found.join(joined, F.col("component") == F.col("node"), "left")
                        .select("id", F.coalesce("to", "component").alias("component")), folder)
        first = joined.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        second = joined.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        edges = _stored(edges.join(first, "a").join(second, "b").where("to_a != to_b")
                        .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), folder)
        draw += 1
    smallest = found.groupBy("component").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "component").select("id", F.col("smallest").alias("component"))


def similar(column: pa.Array, threshold: float) -> np.ndarray:
    """Which pairs of texts have gram sets of at least this Jaccard similarity."""
    hashes, counts = grams(column)
    texts = len(counts)
    _, inverse, shared = np.unique(hashes, return_inverse=True, return_counts=True)
    cells = np.unique(np.repeat(np.arange(texts), counts) * len(shared) + inverse)
    text, gram = cells // max(len(shared), 1), cells % max(len(shared), 1)
    sizes = np.bincount(text, minlength=texts)
    common = np.zeros((texts, texts), np.float32)
    order = np.argsort(gram, kind="stable")
    order = order[shared[gram[order]] > 1]
    renamed = np.unique(gram[order], return_inverse=True)[1]
    for low in range(0, int(renamed[-1]) + 1 if len(renamed) else 0, 4096):
        part = slice(*np.searchsorted(renamed, [low, low + 4096]))
        holds = np.zeros((texts, 4096), np.float32)
        holds[text[order[part]], renamed[part] - low] = 1
        common += holds @ holds.T
    return (common >= threshold * (sizes[:, None] + sizes - common) - 1e-6) & (common > 0)


def _compare(threshold: float):
    """Compare one cell of a group: all texts of a block, or those of one block with another's."""

    def compare(cell: pa.Table) -> pa.Table:
        ids, copies = cell["id"].combine_chunks(), cell["copies"].to_numpy()
        linked = similar(cell["text"].combine_chunks(), threshold)
        block = cell["block"].to_numpy()
        if (block != block[0]).any():
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        order = np.argsort(np.array(ids.to_pylist(), dtype=object), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        label, before = place.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
            label = np.minimum(label, label[order[label]])
        return pa.table({"id": ids, "links": pa.array(linked @ copies), "other": ids.take(pa.array(order[label]))})

    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and number of links of every text.

    Two texts are linked if their sets of word 5-grams have a Jaccard similarity of at least `threshold`;
    a pair right at the threshold is found with probability `recall`, a closer one more surely.  Returns
    one row per row of `docs`: the id, class_id (the smallest id among the texts that links connect) and
    n_links (other rows linked to this one, exact copies included).

    A text of under five words has one gram, all its words.  Null texts and texts without words have none:
    they link to nothing and are a class of their own.  Ids must be unique; rows that repeat an id count
    as copies of each other.  Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    bands, rows = choose_bands(threshold, recall)
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.unhex(F.md5(text_col)).alias("copy"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, counts = grams(part["text"])
                filled = pa.array(np.flatnonzero(counts > 0))
                if len(filled):
                    signed = band_hashes(hashes, counts, bands, rows).view(np.int64)
                    yield pa.record_batch([part["id"].take(filled), part["copy"].take(filled),
                                           ragged(signed.ravel(), np.full(len(filled), bands), pa.int64())], ["id", "copy", "bands"])

    distinct = (texts.mapInArrow(sign, f"id {kind}, copy binary, bands array<long>")
                .groupBy("copy").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                .checkpoint())
    buckets = distinct.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a != last").select("band", "a")
    groups = components(buckets.join(shared, "band").select("a", F.col("id").alias("b")))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(distinct.select("id", "copies"), "id").join(sizes, "component")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .join(texts.select("id", "text"), "id")
               # A block meets itself and every other block of its group.
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                       "id", "copies", "block", "text"))
    compared = (members.groupBy("component", "low", "high")
                .applyInArrow(_compare(threshold), f"id {kind}, links long, other {kind}").checkpoint())
    classes = components(compared.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.select("copy", "id", "copies").join(links, "id", "left").join(classes, "id", "left")
             .select("copy", F.coalesce("component", "id").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (texts.select("id", "copy").join(known, "copy", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, without those similar to one of a smaller id."""
    kept = near_duplicates(docs, id_col=id_col, text_col=text_col).where(F.col("class_id") != F.col(id_col)).select(id_col)
    return docs.join(kept, id_col, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
