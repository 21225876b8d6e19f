"""Benchmark decontamination by template matching.

Numbers, capitalised words (names) and units become typed placeholders, so a benchmark question that
was copied with other names and quantities still has the template of the original.  Windows of five
template words are hashed and joined with those of the benchmark.  Hits are collected per document,
benchmark item and diagonal; along a diagonal each value of a placeholder in the item must stand for
one value in the document, otherwise the match is chance.  A document is contaminated by an item when
consistent diagonals hold enough of the item's windows, or when one holds a long run of its very words.
As capitals tell names from other words, windows of plain lower-cased words are matched beside the
templates; they find copies in other case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.llm.words import ALPHANUMERIC, Words, slices, split_words, window_hashes
from appmotif.session import ship_package

#: Words that stand for a unit of measure after a quantity.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds "
         "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours "
         "day days week weeks month months year years dollar dollars euro euros cent cents percent degrees "
         "mph kmh hz khz mhz ghz kb mb gb tb w kw v a").split()

#: Words in a window.
WINDOW = 5
#: A window with fewer plain words than this is all placeholders and says nothing.
_PLAIN = 3
#: Consecutive words of an item that count as a leak, whatever share of the item they are.
VERBATIM = 13
#: Benchmark windows sent to the tasks at once; a larger benchmark is matched in several blocks.
BLOCK = 500_000

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
#: Keeps the hashes of lower-cased windows apart from those of templates.
_LOWERED = np.uint64(0x5851F42D4C957F2D)
_UNIT_HASHES = np.sort(split_words(pa.array([" ".join(UNITS)]), ALPHANUMERIC).hash)


def _templates(words: Words) -> np.ndarray:
    """The hash of every word, or the placeholder of its type."""
    if not len(words.hash):
        return words.hash
    digits = np.concatenate([[0], np.cumsum((words.data >= 48) & (words.data <= 57))])
    number = digits[words.end] - digits[words.start] == words.end - words.start
    lead = words.data[words.start]
    second = words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    # Capitals: A-Z, and the two-byte letters from À to Þ.
    capital = ((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = np.isin(words.hash, _UNIT_HASHES)
    unit[1:] &= number[:-1]
    unit[0] = False
    return np.select([number, capital, unit], [_NUMBER, _NAME, _UNIT], words.hash)


def _windows(part: pa.RecordBatch, lowered: bool) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words and templates of a batch, and the positions and template hashes of its usable windows.

    With `lowered`, the lower-cased words stand for themselves.
    """
    words = split_words(part["text"], ALPHANUMERIC, lower=lowered)
    codes = words.hash if lowered else _templates(words)
    hashes = window_hashes(codes, WINDOW)
    if lowered:
        hashes ^= _LOWERED
    plain = np.concatenate([[0], np.cumsum(codes > _UNIT)])
    at = np.arange(len(hashes))
    owner = words.owner
    usable = (owner[: len(hashes)] == owner[WINDOW - 1 :]) & (plain[at + WINDOW] - plain[at] >= _PLAIN)
    return words, codes, at[usable], hashes[usable]


def _rows(part, lowered: bool, words, codes, at, hashes, slots: bool) -> pa.RecordBatch:
    """One row per window: id, whether lower-cased, position in the text, template hash, and the words.

    With `slots`, only the words of placeholders are kept; a lower-cased window keeps all.
    """
    owner, inside = words.owner[at], at[:, None] + np.arange(WINDOW)
    values = words.hash[inside].view(np.int64).ravel()
    mask = (codes[inside] > _UNIT).ravel() if slots and not lowered else None
    values = pa.array(values, pa.int64(), mask=mask)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW), values)
    return pa.record_batch([part["id"].take(pa.array(owner)), pa.array(np.full(len(at), lowered)),
                            pa.array(at - words.first[owner], pa.int64()), pa.array(hashes.view(np.int64)), lists],
                           ["id", "lowered", "pos", "template", "words"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            for lowered in (False, True):
                yield _rows(part, lowered, *_windows(part, lowered), slots=True)


def _finder(wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the windows whose template is among the broadcast, sorted hashes."""

    def find(batches):
        known = wanted.value
        # One bit per value of a hash's low bits rules out nearly all windows before the search.
        bits = np.zeros(1 << 24, dtype=bool)
        bits[known & np.uint64((1 << 24) - 1)] = True
        for batch in batches:
            for part in slices(batch):
                for lowered in (False, True):
                    words, codes, at, hashes = _windows(part, lowered)
                    maybe = np.flatnonzero(bits[hashes & np.uint64((1 << 24) - 1)])
                    maybe = maybe[np.isin(hashes[maybe], known)]
                    if len(maybe):
                        yield _rows(part, lowered, words, codes, at[maybe], hashes[maybe], slots=False)

    return find


def _longest_run(starts: Column) -> Column:
    """Most consecutive words that windows with these start positions cover."""
    number = lambda n: F.lit(n).cast("long")

    def add(seen: Column, at: Column) -> Column:
        start = F.when(at <= seen["to"], seen["start"]).otherwise(at)
        return F.struct(start.alias("start"), (at + WINDOW).alias("to"), F.greatest(seen["most"], at + WINDOW - start).alias("most"))

    nothing = F.struct(number(0).alias("start"), number(-1).alias("to"), number(0).alias("most"))
    return F.aggregate(F.array_sort(starts), nothing, add, lambda seen: seen["most"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", coverage: float = 0.8) -> DataFrame:
    """Benchmark items that documents hold, verbatim or with other names, numbers and units.

    Returns one row per contaminated document and item: the document's id, the item's id, covered (the
    share of the item's distinct template windows found), first_word (where the first hit stands, in words
    from 0), renamed (placeholder values that differ from the item's) and verbatim (the longest run of the
    item's very words, in any case).  Either covered is at least
    `coverage` or verbatim at least VERBATIM.

    Null and empty texts match nothing, nor do items without a usable window (under five words, or
    mostly names and numbers).  Rows that repeat an id count as one text.  Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, item_kind = dict(docs.dtypes)[id_col], dict(benchmark.dtypes)[item_col]
    fields = "id {}, lowered boolean, pos long, template long, words array<long>"
    index = (benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
             .mapInArrow(_index, fields.format(item_kind))
             .withColumnsRenamed({"id": "item", "pos": "item_pos", "words": "slots"}))
    sizes = index.groupBy("item", "lowered").agg(F.count_distinct("template").alias("size"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = max(1, -(-index.count() // BLOCK))
    hits = None
    for block in range(blocks):
        part = index.where(F.pmod(F.hash("template"), F.lit(blocks)) == block)
        known = part.select("template").distinct().toPandas()["template"].to_numpy(np.int64).view(np.uint64)
        found = (texts.mapInArrow(_finder(spark.sparkContext.broadcast(np.sort(known))), fields.format(kind))
                 .join(part.drop("lowered"), "template"))
        hits = found if hits is None else hits.unionByName(found)
    pairs = F.zip_with("slots", "words", lambda s, w: F.when(s.isNotNull(), F.struct(s.alias("s"), w.alias("w"))))
    same = F.forall(F.zip_with("slots", "words", lambda s, w: s.isNull() | (s == w)), lambda x: x)
    diagonals = (hits.groupBy("id", "item", "lowered", (F.col("pos") - F.col("item_pos")).alias("diagonal"))
                 .agg(F.collect_set("template").alias("templates"), F.min("pos").alias("first"),
                      _longest_run(F.collect_set(F.when(same, F.col("pos")))).alias("verbatim"),
                      F.array_compact(F.array_distinct(F.flatten(F.collect_set(pairs)))).alias("pairs")))
    # Repeated values must keep their counterpart; one in ten may be a slip.
    values = F.size(F.array_distinct(F.transform("pairs", lambda p: p["s"])))
    return (diagonals.where((F.size("pairs") <= 1.1 * values) | (F.col("verbatim") >= VERBATIM))
            .groupBy("id", "item", "lowered")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("templates")))).alias("found"),
                 F.min("first").alias("first_word"), F.max("verbatim").alias("verbatim"),
                 F.sum(F.size(F.filter("pairs", lambda p: p["s"] != p["w"]))).alias("renamed"))
            .join(F.broadcast(sizes) if blocks == 1 else sizes, ["item", "lowered"])
            .withColumn("covered", F.col("found") / F.col("size"))
            .where((F.col("covered") >= coverage) | (F.col("verbatim") >= VERBATIM))
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max("covered").alias("covered"), F.min("first_word").alias("first_word"),
                 F.max("renamed").alias("renamed"), F.max("verbatim").alias("verbatim")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
