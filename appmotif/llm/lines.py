"""Removal of repeated runs of lines, with a suffix array over line ids.

All texts together are one sequence of line ids.  Its suffixes are ranked by their first lines, and each
round doubles how many: the ranks of a suffix and of the one where its lines end rank both together.  (Up to
`min_lines` the two overlap, so that every shorter length has its own round.)  Suffixes that share a rank form
an interval of the suffix array whose longest common prefix has at least that many lines.  A suffix that
shares its rank with no other leaves at once, and the rounds end when none is left: a repeated run of a
thousand lines takes eleven.

The first suffix of an interval keeps its lines and the others are later copies, if the interval's prefix has
`min_lines` lines, or fewer lines that hold `min_words` words.  The copies of a text that overlap or adjoin
add up to its maximal repeated runs.  So long repeated paragraphs go, and short common lines stay.

Only DataFrame operations are used.  Each round's ranks are written to the shared folder, so a lost
executor can't renumber them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmotif.llm.quality import let, words_of
from appmotif.session import checkpoint_dir

_SPACE = " \t\u000b\f\r"


def _bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.btrim(line, F.lit(_SPACE))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written to the shared folder and read again, so that no plan grows from round to round."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _ranked(suffixes: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Suffixes that share their keys with another one, ranked in the order of the keys.

    `first` is the earliest suffix of each rank.
    """
    shared = _stored(suffixes.groupBy(*keys)
                     .agg(F.min(F.struct("id", "pos")).alias("first"), F.max(F.struct("id", "pos")).alias("last"))
                     .where("first < last").orderBy(*keys)
                     .select(*[F.col(k).alias(f"_{k}") for k in keys], "first", F.monotonically_increasing_id().alias("rank")),
                     folder)
    matching = [F.col(k) == F.col(f"_{k}") for k in keys]
    return _stored(suffixes.join(shared, matching).select("id", "pos", "line_words", "words", "rank", "first"), folder)


def _extended(suffixes: DataFrame, ahead: int) -> DataFrame:
    """Suffixes with their own rank and that of the suffix `ahead` lines later, where both are shared.

    `words` adds up the lines of both; it is right for one line ahead, and only used there.
    """
    after = suffixes.select(F.col("id").alias("_id"), (F.col("pos") - ahead).alias("_pos"), F.col("rank").alias("after"),
                            F.col("words").alias("_words"))
    return (suffixes.join(after, (F.col("id") == F.col("_id")) & (F.col("pos") == F.col("_pos")))
            .select("id", "pos", "line_words", (F.col("line_words") + F.col("_words")).alias("words"),
                    F.col("rank").alias("before"), "after")
            .dropDuplicates(["id", "pos"]))


def _joined_up(copies: DataFrame) -> DataFrame:
    """Stretches of lines (id, pos, size), with those that overlap or adjoin made one."""
    in_order = Window.partitionBy("id").orderBy("pos", "size")
    reached = F.max(F.col("pos") + F.col("size")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.withColumn("new", F.coalesce(F.col("pos") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "run").agg(F.min("pos").alias("pos"), F.max(F.col("pos") + F.col("size")).alias("end"))
            .select("id", "pos", (F.col("end") - F.col("pos")).alias("size")))


def repeated_lines(docs: DataFrame, min_lines: int = 3, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 50) -> DataFrame:
    """The maximal runs of lines that are later copies: id, pos of the first line, and size in lines.

    A copy has `min_lines` lines, or fewer that hold at least `min_words` words.  Lines are compared without
    the white space around them; blank lines don't count, and `pos` numbers the others from 0 within each text.
    """
    folder = f"{checkpoint_dir(docs.sparkSession)}/lines-{uuid.uuid4().hex}"
    lines = F.filter(F.transform(F.split(text_col, "\n"), _bare), lambda line: line != "")
    hashed = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.size(words_of(x)).alias("words")))
    suffixes = (docs.select(F.col(id_col).alias("id"), F.posexplode(hashed).alias("pos", "x"))
                .select("id", "pos", "x.line", F.col("x.words").alias("line_words"), "x.words"))
    suffixes, size, copies = _ranked(suffixes, ["line"], folder), 1, []
    while not copies or not suffixes.isEmpty():
        later = suffixes.where(F.struct("id", "pos") != F.col("first"))
        long_enough = later if size >= min_lines else later.where(F.col("words") >= min_words)
        copies.append(long_enough.select("id", "pos", F.lit(size).alias("size")))
        ahead = size if size >= min_lines else 1
        suffixes, size = _ranked(_extended(suffixes, ahead), ["before", "after"], folder), size + ahead
    return _joined_up(reduce(DataFrame.unionAll, copies))


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 50) -> DataFrame:
    """All rows and columns of `docs`, with later copies of repeated line runs cut out of the text.

    A run is at least `min_lines` consecutive lines, or fewer that hold at least `min_words` words, that
    occur elsewhere in any text; blank lines aren't counted.  The copy in the smallest id (and, within a
    text, the first) stays.  Other texts, null and empty ones too, stay as they are.  A text that was one
    repeated run becomes empty.  Ids must be unique; rows that repeat an id count as one text.
    """
    runs = (repeated_lines(docs, min_lines, id_col, text_col, min_words)
            .groupBy("id").agg(F.collect_list(F.struct("pos", "size")).alias("_runs")).withColumnRenamed("id", "_id"))
    lines = F.split(text_col, "\n")
    everything = lambda x: F.sequence(F.lit(0), F.size(x) - 1)

    def cut(split: Column) -> Column:
        """Join the lines whose number among those with text isn't in a later copy."""
        filled = F.filter(everything(split), lambda i: _bare(split[i]) != "")
        lost = F.flatten(F.transform("_runs", lambda p: F.sequence(p["pos"], p["pos"] + p["size"] - 1)))
        return let(filled, lambda at: F.array_join(F.transform(
            F.array_except(everything(split), F.transform(lost, lambda p: at[p])), lambda i: split[i]), "\n"))

    return (docs.join(runs, F.col(id_col) == F.col("_id"), "left")
            .withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(let(lines, cut)))
            .select(docs.columns))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs, and how many characters it lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", F.length("text").alias("before"))
    return drop_repeated_lines(docs).select("doc_id", "text", (F.col("before") - F.length("text")).alias("n_removed"))
