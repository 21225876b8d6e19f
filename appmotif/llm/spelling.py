"""Spelling variants: words one edit apart, and the far more common word each may stand for.

1. Every task counts the words of its whole texts; the counts add up over the corpus.
2. If two words are one edit apart, the longer one can be cut into three parts of which the shorter one
   has the two without the edit.  So words meet in groups of equal length and equal two of three parts.
   Groups over a limit are compared in blocks, one pair of blocks per cell.
3. A cell's words form a padded matrix of code points, compared in tiles.  Two words are one edit apart
   where common prefix and suffix together reach the longer length minus one.  Only counts and the best
   neighbour of every word leave a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmotif.session import checkpoint_dir, ship_package

#: Runs of Latin letters, and the two signs among their code points.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 3
#: Words of a group that are compared with each other or with another block in one cell.
BLOCK = 4096
#: Rows and code points of a matrix that is compared with another at once.
TILE, TILE_CODES = 256, 1 << 24
#: Distinct words a task counts before it passes them on.
COUNTED = 1 << 20


def lowered(word: str) -> str:
    """The word with A-Z lower-cased, other letters as they are."""
    return word.encode().lower().decode()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(map(lowered, counts), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(WORD.findall(text.as_py() or ""))
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct word of all whole texts and how often it occurs (word, n); null texts have none."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _matrix(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, one row each, filled up with zeros on the right."""
    codes = np.frombuffer("".join([w.ljust(width, "\0") for w in words]).encode("utf-32-le"), np.uint32)
    return codes.astype(np.min_scalar_type(int(codes.max()))).reshape(len(words), width)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading columns every row of `left` shares with every row of `right`."""
    same = np.ones((len(left), len(right)), bool)
    total = np.zeros(same.shape, np.min_scalar_type(left.shape[1]))
    for column in range(left.shape[1]):
        same &= left[:, column, None] == right[:, column]
        if not same.any():
            break
        total += same
    return total


def single_edits(words: list[str], cell: np.ndarray, part: np.ndarray, size: int, crossing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of words one edit apart whose edit lies in the part that their cell leaves open.

    Words have `size` characters or one less; at least one of a pair has `size`.  Cells are runs of equal
    values.  `crossing` is the word's block where the cell compares two blocks, so that pairs within one are
    left out, and differs within every other cell.
    """
    lengths = np.array([len(w) for w in words])
    step = max(1, min(TILE, TILE_CODES // size))
    last = np.searchsorted(cell, cell, side="right")  # cells come in ascending order
    starts = range(0, len(words), step)
    found = [np.zeros((2, 0), np.int64)]
    codes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def both_ways(at: int) -> tuple[np.ndarray, np.ndarray]:
        if at not in codes:
            rows = words[at : at + step]
            codes[at] = _matrix(rows, size), _matrix([w[::-1] for w in rows], size)
        return codes[at]

    for low in starts:
        mine = slice(low, min(low + step, len(words)))
        for high in range(low, int(last[mine.stop - 1]), step):
            other = slice(high, min(high + step, len(words)))
            prefix = _common(both_ways(low)[0], both_ways(high)[0])
            near = prefix.astype(np.int64) + _common(both_ways(low)[1], both_ways(high)[1]) >= size - 1
            near &= cell[mine, None] == cell[other]
            i, j = np.nonzero(near)
            at = prefix[i, j].astype(np.int64)
            i, j = i + low, j + high
            # A pair may meet in two cells; it counts where its first difference lies in the open part.
            ours = (i < j) & (np.maximum(lengths[i], lengths[j]) == size) & (crossing[i] != crossing[j])
            ours &= (at >= size * part[i] // PARTS) & (at < size * (part[i] + 1) // PARTS)
            found.append(np.stack([i[ours], j[ours]]))
        codes.pop(low, None)
    return tuple(np.concatenate(found, axis=1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each cell; rows come sorted by size and cell, and a cell may reach over batches."""
    waiting: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes, words = table["size"].to_numpy(), table["word"].combine_chunks()
        cell, part, block = (table[name].to_numpy() for name in ("cell", "part", "block"))
        crossing = np.where(table["crossing"].to_numpy(zero_copy_only=False), block, np.arange(len(block)))
        # Words alone in their cell have nobody to meet.
        alone = np.ones(len(cell) + 1, bool)
        alone[1:-1] = (cell[1:] != cell[:-1]) | (sizes[1:] != sizes[:-1])
        kept = np.flatnonzero(~(alone[:-1] & alone[1:]))
        for size in np.unique(sizes[kept]):
            rows = kept[sizes[kept] == size]
            i, j = single_edits(words.take(pa.array(rows)).to_pylist(), cell[rows], part[rows], int(size), crossing[rows])
            if not len(i):
                continue
            one, two = rows[np.concatenate([i, j])], rows[np.concatenate([j, i])]
            near = pa.table({"word": words.take(pa.array(one)), "near": words.take(pa.array(two)),
                             "n": table["n"].take(pa.array(two))})
            near = near.sort_by([("word", "ascending"), ("n", "descending"), ("near", "ascending")])
            best = near.group_by("word", use_threads=False).aggregate([([], "count_all"), ("n", "first"), ("near", "first")])
            yield from best.select(["word", "count_all", "n_first", "near_first"]).rename_columns(
                ["word", "n_near", "near_n", "near"]).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch["cell"].to_numpy()
        cut = int(np.flatnonzero(cells == cells[-1])[0]) if cells[0] != cells[-1] else 0
        if cut or (waiting and waiting[-1]["cell"][-1].as_py() != cells[0]):
            yield from pairs(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from pairs(pa.Table.from_batches(waiting))


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """For every word with a near one: word, n_near, and near and near_n, its most frequent near word.

    `words` has distinct words of at least three characters and their counts n.  Two words are near if they
    differ by exactly one inserted, deleted or replaced character.  Ties go to the first in code-point order.
    """
    length = F.length("word")
    size, part = F.col("size"), F.col("part")
    start, end = F.floor(size * part / PARTS).cast("int"), F.floor(size * (part + 1) / PARTS).cast("int")
    grouped = (words.withColumn("size", F.explode(F.array(length, length + 1)))
               .withColumn("part", F.explode(F.array(*map(F.lit, range(PARTS)))))
               .select("word", "n", "size", "part",
                       F.xxhash64("size", "part", F.substring("word", F.lit(1), start), F.right("word", size - end)).alias("group")))
    # At most one row per `block` rows, so that Spark can mostly broadcast them.
    large = (grouped.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > block)
             .select("group", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    cells = (grouped.join(large, "group", "left")
             .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
             # A block meets itself and every other block of its group.
             .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("word", "n", "size", "part", "block", (F.col("block") != F.col("with")).alias("other"),
                     F.xxhash64("group", F.least("block", "with"), F.greatest("block", "with")).alias("cell"),
                     F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
             .select("word", "n", "size", "part", "block", (F.col("low") != F.col("high")).alias("crossing"), "cell"))
    return (cells.repartition("cell").sortWithinPartitions("cell", "size")
            .mapInArrow(_compare, "word string, n_near long, near_n long, near string")
            .groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: word and root of all rows (word, form) that have a form.

    Every round doubles the steps taken, and a form is far more frequent than its word, so a few rounds do.
    """
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                          F.col("further").isNotNull().alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        steps = moved.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_n: int = 2, ratio: int = 10,
                      text_col: str = "text") -> DataFrame:
    """Group the words of all texts by the spelling they are variants of.

    Words are runs of Latin letters, A-Z lower-cased, of at least `least_length` (three or more) code points
    that occur `least_n` times or more.  Returns for each word: form, its most frequent near word (one insertion,
    deletion or replacement away; ties to the first in code-point order) if that is at least `ratio` times as
    frequent, else null; root, the last word on the way from form to form, or the word itself; n, how often
    it occurs; n_near, its near words; form_n, the form's n or null.

    Null and empty texts have no words; repeated rows count each time.  Other columns play no part.
    """
    if least_length < PARTS or ratio < 2:
        raise ValueError("words need three letters, and a form must be more frequent than its word")
    checkpoint_dir(docs.sparkSession)
    words = (count_words(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_n))
             .checkpoint())
    common = F.col("near_n") >= ratio * F.col("n")
    known = (words.join(near_words(words), "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near")).alias("form"),
                     F.when(common, F.col("near_n")).alias("form_n")).checkpoint())
    return (known.join(last_forms(known), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
