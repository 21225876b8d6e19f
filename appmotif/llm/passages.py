"""Removal of passages that an earlier document has, with FM-indexes.

A window of 50 words that stands in two documents has the same smallest 12-word hash in both.  Texts are
cut into segments of neighbouring windows that share this hash, and segments go to the shard their hash
names, so equal windows always meet in one shard.  Segments whose hash only one document has leave first,
and equal segments are sent once, for the earliest document.

Each shard builds a compressed FM-index of its segments: the Burrows-Wheeler transform of the word
sequence in a wavelet matrix of packed bits.  The segments are then streamed through it from right to
left.  Backward search extends a match for as long as an earlier document holds it, which gives the
matching statistics, and every match of 50 words or more is an interval to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.llm.words import _BASE, Words, mixed, ragged, slices, split_words, window_hashes
from appmotif.session import checkpoint_dir, ship_package

#: Words in a passage that counts.
WINDOW = 50
#: Words in the hashes that name a segment's shard.
_GRAM = 12
#: Windows in a segment, at most.
_LONGEST = 64
#: Segments in the index of one task.
BLOCK = 4000

_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def segments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of all texts: first word, number of windows, name (smallest hash) and hash of the words."""
    nothing = np.zeros(0, np.int64)
    low, span, wide = window_hashes(words.hash, _GRAM), 1, WINDOW - _GRAM + 1
    if len(low) < wide:
        return nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64)
    while 2 * span <= wide:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[: len(low) - (wide - span)], low[wide - span :])
    windows = np.flatnonzero(words.owner[: len(low)] == words.owner[WINDOW - 1 :])
    if not len(windows):
        return nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64)
    low, owner = low[windows], words.owner[windows]
    fresh = np.concatenate([[True], (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])])
    at = np.arange(len(windows))
    fresh |= (at - np.maximum.accumulate(np.where(fresh, at, 0))) % _LONGEST == 0
    begin = np.flatnonzero(fresh)
    count = np.diff(np.append(begin, len(windows)))
    start = windows[begin]
    powers = np.cumprod(np.full(len(words.hash), _BASE, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * powers)])
    inverse = np.cumprod(np.full(len(words.hash), _INVERSE, np.uint64))
    content = mixed((total[start + count + WINDOW - 1] - total[start]) * inverse[start] + count.astype(np.uint64))
    return start, count, low[begin], content


class PackedBits:
    """Bits in 64-bit words with a running count, for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first `at` bits are set."""
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & mask)


class WordIndex:
    """FM-index of word sequences that finds matches held by an earlier owner."""

    def __init__(self, sequences: np.ndarray, starts: np.ndarray, owners: np.ndarray):
        """sequences: all word hashes, one sequence after the other; owners: a number for each sequence."""
        lengths = np.diff(np.append(starts, len(sequences)))
        symbols = np.unique(sequences, return_inverse=True)[1] + 1
        self.starts = starts + np.arange(len(starts))  # a 0 ends each sequence
        self.text = np.zeros(len(sequences) + len(starts), np.int64)
        self.text[np.arange(len(sequences)) + np.repeat(np.arange(len(starts)), lengths)] = symbols
        self.lengths, self.owners = lengths, owners
        order = self._suffixes()
        counts = np.bincount(self.text)
        self.smaller = np.cumsum(counts) - counts
        self._build_matrix(self.text[order - 1])
        held = np.repeat(owners, lengths + 1)[order].astype(np.int32)
        self.least = [held]  # least owner among the next 1, 2, 4, .. suffixes
        while 2 ** len(self.least) <= len(held):
            last, step = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _suffixes(self) -> np.ndarray:
        """Suffix array by prefix doubling, sorted by more words than a match needs."""
        rank, size = self.text.copy(), 1
        while True:
            after = np.zeros(len(rank), np.int64)
            after[: max(0, len(rank) - size)] = rank[size:]
            keys = rank * (len(rank) + 1) + after
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            size *= 2
            if size > _LONGEST + WINDOW or rank[order[-1]] == len(order) - 1:
                return order

    def _build_matrix(self, transform: np.ndarray) -> None:
        self.levels = []
        for level in reversed(range(max(1, int(transform.max()).bit_length()))):
            bits = transform >> level & 1
            self.levels.append((level, PackedBits(bits), int(len(bits) - bits.sum())))
            transform = np.concatenate([transform[bits == 0], transform[bits == 1]])
        symbols = np.arange(len(self.smaller))
        self.origin = np.zeros(len(symbols), np.int64)
        self.origin = self._rank(symbols, np.zeros(len(symbols), np.int64))

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the first `at` places of the transform."""
        place = at
        for level, bits, zeros in self.levels:
            ones = bits.ones(place)
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place - self.origin[symbol]

    def _earlier(self, low: np.ndarray, high: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Whether a suffix in low:high belongs to an owner below `owner`."""
        found = np.zeros(len(low), bool)
        size = np.frexp((high - low).astype(np.float64))[1] - 1  # -1 for none
        for step in np.unique(size[size >= 0]):
            which = np.flatnonzero(size == step)
            table = self.least[step]
            least = np.minimum(table[low[which]], table[high[which] - 2**step])
            found[which] = least < owner[which]
        return found

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence, from and to of all maximal matches of WINDOW words or more with an earlier owner."""
        found = []
        active = np.flatnonzero(self.lengths >= WINDOW)
        end = self.lengths[active].copy()
        at, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), len(self.text))
        while len(active):
            symbol = self.text[self.starts[active] + at - 1]
            new_low = self.smaller[symbol] + self._rank(symbol, low)
            new_high = self.smaller[symbol] + self._rank(symbol, high)
            longer = self._earlier(new_low, new_high, self.owners[active])
            at, low, high = at - longer, np.where(longer, new_low, low), np.where(longer, new_high, high)
            stopped = ~longer | (at == 0)
            whole = stopped & (end - at >= WINDOW)
            if whole.any():
                found.append((active[whole], at[whole], end[whole]))
            # Next comes the last window that no match so far has decided.
            end = np.where(whole, at + WINDOW - 1, np.where(stopped, end - 1, end))
            low, high, at = np.where(stopped, 0, low), np.where(stopped, len(self.text), high), np.where(stopped, end, at)
            left = end >= WINDOW
            active, end, at, low, high = active[left], end[left], at[left], low[left], high[left]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of every text."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part["text"])
            start, count, name, content = segments(words)
            owner = words.owner[start]
            yield pa.record_batch([part["id"].take(pa.array(owner)), pa.array(name.view(np.int64)), pa.array(content.view(np.int64)),
                                   pa.array(start - words.first[owner], pa.int64()), pa.array(count, pa.int64())],
                                  ["id", "name", "content", "start", "windows"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the segments that each text is the first to have."""
    for batch in batches:
        for part in slices(batch):
            words, lists = split_words(part["text"]), part["chosen"]
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            chosen = lists.flatten()
            size = chosen.field("windows").to_numpy() + WINDOW - 1
            start = words.first[owner] + chosen.field("start").to_numpy()
            inside = np.arange(int(size.sum())) + np.repeat(start - np.cumsum(size) + size, size)
            yield pa.record_batch([part["id"].take(pa.array(owner)), chosen.field("name"), chosen.field("content"),
                                   ragged(words.hash[inside].view(np.int64), size, pa.int64())], ["id", "name", "content", "words"])


def _search(cell: pa.Table) -> pa.Table:
    """Index the segments of a shard and stream them through the index."""
    lists = cell["words"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    owners = np.unique(cell["id"].to_numpy(), return_inverse=True)[1]
    index = WordIndex(lists.flatten().to_numpy(), np.cumsum(sizes) - sizes, owners)
    which, low, high = index.matches()
    return pa.table({"name": cell["name"].take(pa.array(which)), "content": cell["content"].take(pa.array(which)),
                     "low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, removed words and the remaining text's SHA-256, given the intervals to remove."""
    for batch in batches:
        texts, rows = batch["text"].cast(pa.binary()), []
        for i in range(batch.num_rows):
            words = (texts[i].as_py() or b"").split()
            total = len(words)
            if "lost" in batch.schema.names:
                lost = np.zeros(total + 1, np.int64)
                spans = batch["lost"][i].values
                np.add.at(lost, spans.field("low").to_numpy(), 1)
                np.add.at(lost, spans.field("high").to_numpy(), -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(lost[:-1]) == 0)]
            rows.append((total, total - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        total, removed, digest = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
                              ["id", "n_words", "n_removed", "kept_sha256"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Texts with words that stand in a 50-word window of a text with a smaller id.

    Returns (id, text, lost) with the word intervals to remove in `lost` (from `low` to before `high`), and
    all texts as (id, text).  Words are runs of anything but ASCII white space.  Ids must be whole numbers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    cut = texts.mapInArrow(_cut, "id long, name long, content long, start long, windows long")
    shared = cut.groupBy("name").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("name")
    live = cut.join(shared, "name").checkpoint()

    first = live.groupBy("name", "content").agg(F.min(F.struct("id", "start", "windows")).alias("first")).checkpoint()
    chosen = (first.select("first.*", "name", "content").groupBy("id")
              .agg(F.collect_list(F.struct("start", "windows", "name", "content")).alias("chosen")))
    # A copy of a whole segment is one match from end to end; the first text's own matches come from the index.
    copies = live.join(first, ["name", "content"])
    lost_whole = copies.where("id > first.id").select("id", F.col("start").alias("low"), (F.col("start") + F.col("windows") + WINDOW - 1).alias("high"))

    touched = texts.join(live.select("id").distinct().join(chosen, "id", "left"), "id").checkpoint()
    sizes = first.groupBy("name").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    shards = max(1, first.count() // BLOCK)
    members = (touched.where("chosen is not null").mapInArrow(_read, "id long, name long, content long, words array<long>")
               .join(sizes, "name")
               # A segment name with very many segments has a shard of its own, compared block by block.
               .withColumn("shard", F.when(F.col("blocks") > 1, F.col("name")).otherwise(F.pmod(F.xxhash64("name"), F.lit(shards))))
               .withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("shard", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "id", "name", "content", "words"))
    found = members.groupBy("shard", "a", "b").applyInArrow(_search, "name long, content long, low long, high long")
    lost_part = (copies.where("id = first.id").join(found, ["name", "content"])
                 .select("id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))
    lost = lost_whole.unionAll(lost_part).groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("lost"))
    return touched.select("id", "text").join(lost, "id"), texts


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removing passages of earlier texts leaves of every text.

    A window is 50 consecutive words of one text.  Each word that lies in a window which a text with a
    smaller id has too is removed; windows are judged on the input, not on what is left.  Returns one row
    per row of `docs`: the id, n_words, n_removed and kept_sha256 (lower-case hex; the kept words joined by
    one space, as UTF-8).  Null and empty texts have no words.  Ids must be unique whole numbers; copies of
    a row count as one text.  Other columns play no part.
    """
    changed, texts = repeated_passages(docs, id_col, text_col)
    fields = "id long, n_words long, n_removed long, kept_sha256 string"
    changed = changed.mapInArrow(_digest, fields).select("id", F.col("n_removed").alias("removed"), F.col("kept_sha256").alias("kept")).distinct()
    return (texts.mapInArrow(_digest, fields).join(changed, "id", "left")
            .select(F.col("id").cast(dict(docs.dtypes)[id_col]).alias(id_col), "n_words", F.coalesce("removed", "n_removed").alias("n_removed"),
                    F.coalesce("kept", "kept_sha256").alias("kept_sha256")))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
