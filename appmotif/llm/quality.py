"""Quality rules: a few counts per document, and how much it reads like trusted text.

Word 1-grams and 2-grams are hashed into buckets.  Two multinomials over the buckets, one of trusted
documents and one of the whole corpus, give each bucket a log-likelihood ratio.  A document's score is
the mean ratio of its n-grams.

Scores depend on how full the buckets are.  What fills them is the trusted text: an n-gram that it lacks
scores low only while its bucket is free of trusted n-grams.  So the number of buckets follows from the
trusted n-grams, and the threshold from the scores of labelled documents that are not among the trusted.
Everything is an expression over the text, so no text is shuffled and no Python reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.session import checkpoint_dir

#: Trusted n-grams per bucket, at most, until there are MOST_BUCKETS.
FILL = 64
#: Fewest and most buckets; every task holds a float for each.  Beyond the most, only the threshold adapts.
LEAST_BUCKETS, MOST_BUCKETS = 1 << 16, 1 << 20
#: Buckets put together at once.
_CHUNK = 1 << 10
#: Added to every bucket's count, as a share of the mean count.
SMOOTHING = 1 / 30
#: Trusted documents that the target multinomial is built from, at most.
TRUSTED = 20_000
#: One in so many documents marked as good is held out of the trusted ones.
HELD_OUT = 5

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words `[^\\x20\\x09-\\x0D]+` of a text; none if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{_SPACE}]+"), lambda w: w != "")


def _positions(size: Column, width: int) -> Column:
    """Start positions of the windows of `width` words."""
    return F.when(size >= width, F.sequence(F.lit(0), size - width)).otherwise(F.array().cast("array<int>"))


def _buckets(words: Column, buckets: int) -> Column:
    """Buckets of all 1-grams and 2-grams; `buckets` is a power of two."""
    bucket = lambda *parts: F.xxhash64(*parts).bitwiseAND(buckets - 1).cast("int")
    return F.concat(F.transform(words, lambda w: bucket(w)),
                    F.transform(_positions(F.size(words), 2), lambda i: bucket(words[i], words[i + 1])))


def _mean_ratio(words: Column, weights: Column, buckets: int) -> Column:
    """Mean log-likelihood ratio of all n-grams; 0 without words."""
    return let(_buckets(words, buckets), lambda grams: F.aggregate(grams, F.lit(0.0), lambda total, bucket: total + weights[bucket])
               / F.greatest(F.size(grams), F.lit(1)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that the text has twice or more."""
    window = lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    starts = _positions(F.size(words), 3)

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: ((i > 0) & (ordered[F.greatest(i - 1, F.lit(0))]["h"] == x["h"]))
                         | ((i < F.size(ordered) - 1) & (ordered[F.least(i + 1, F.size(ordered) - 1)]["h"] == x["h"])))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
        add = lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(at, seen["to"])).alias("n"), (at + 3).alias("to"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda x: x["i"])), nothing, add, lambda seen: seen["n"])

    # Few texts repeat a window, and only they need the positions.
    hashes = F.transform(starts, window)
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)))


def bucket_count(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> int:
    """The power of two that leaves at most FILL trusted n-grams per bucket, within the limits."""
    grams = (docs.join(F.broadcast(trusted.select(F.col(id_col).alias("_id"))), F.col(id_col) == F.col("_id"), "left_semi")
             .agg(F.sum(2 * F.size(words_of(F.col(text_col))))).first()[0] or 0)
    return min(MOST_BUCKETS, max(LEAST_BUCKETS, 1 << (grams // FILL).bit_length()))


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """One row with the log-likelihood ratio of every bucket: trusted documents against all documents."""
    counts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(trusted.select(F.col(id_col).alias("id"), F.lit(True).alias("trusted"))), "id", "left")
              .select("trusted", F.explode(let(words_of(F.col("text")), lambda words: _buckets(words, buckets))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")))
    # Every bucket has its place in the array, whether or not an n-gram fell into it.
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("raw"), F.lit(0).alias("target"))
    sums = [F.sum("raw").alias("raw"), F.sum("target").alias("target")]
    whole = (counts.unionByName(every).groupBy("bucket").agg(*sums)
             .groupBy(F.floor(F.col("bucket") / _CHUNK).alias("chunk"))
             .agg(*sums, F.array_sort(F.collect_list(F.struct("bucket", "raw", "target"))).alias("part"))
             .agg(F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"),
                  F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts")))
    # Counts relative to the mean count of a bucket.
    share = lambda count, total: F.log(buckets * count / F.greatest(total, F.lit(1)) + SMOOTHING)
    ratio = lambda b: (share(b["target"], F.col("n_target")) - share(b["raw"], F.col("n_raw"))).cast("float")
    return whole.select(F.when(F.col("n_target") > 0, F.flatten(F.transform("parts", lambda p: F.transform(p["part"], ratio))))
                        .otherwise(F.array_repeat(F.lit(0.0).cast("float"), buckets)).alias("weights"))


def _held_out() -> Column:
    return F.pmod(F.xxhash64("_id", F.lit("held out")), F.lit(HELD_OUT)) == 0


def trusted_documents(labels: DataFrame, id_col: str = "doc_id", quality_col: str = "quality") -> DataFrame:
    """Ids of at most TRUSTED documents that people marked as good and that aren't held out, the same ones on every run."""
    return (labels.where(F.col(quality_col) == 1).select(F.col(id_col).alias("_id")).distinct().where(~_held_out())
            .orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED).withColumnRenamed("_id", id_col))


def held_out_documents(labels: DataFrame, id_col: str = "doc_id", quality_col: str = "quality") -> DataFrame:
    """Ids of labelled documents that are never trusted, and whether they are good: all bad ones and some good ones."""
    return (labels.where(F.col(quality_col).isNotNull())
            .select(F.col(id_col).alias("_id"), (F.col(quality_col) == 1).alias("good")).distinct()
            .where(~F.col("good") | _held_out()).withColumnRenamed("_id", id_col))


def best_threshold(scores: list[tuple[float, int, int]]) -> float | None:
    """The score that best parts good from bad documents, given (score, good, bad) counts.

    It has the largest difference between the shares of good and of bad documents at or above it, and lies
    halfway to the next lower score.  None if either kind is missing.
    """
    scores = sorted(scores)
    n_good, n_bad = sum(x[1] for x in scores), sum(x[2] for x in scores)
    if not n_good or not n_bad:
        return None
    best, threshold, gain = 0.0, scores[0][0] - 1, 0.0
    for (below, good, bad), (score, _, _) in zip(scores, scores[1:]):
        gain += bad / n_bad - good / n_good
        if gain > best:
            best, threshold = gain, (below + score) / 2
    return threshold


def measure_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    held_out: DataFrame | None = None) -> DataFrame:
    """Rows of `docs` with all their columns and a struct `quality`, which replaces a column of that name.

    Its fields are n_words, word_chars (code points in words), n_symbols (of `#*$%&|<>`), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in 3-word windows found twice or
    more), base_failed (under 50 words, or over half of them repeated), score (the mean log-likelihood
    ratio) and kept (not base_failed, and a score that speaks for a good document).

    `held_out` has ids of documents outside `trusted` and whether they are `good`; their scores set the
    threshold.  Without both kinds among those that pass the base rules, the base rules alone decide.
    Null and empty texts have no words, so they fail.  Without a trusted document every score is 0.
    """
    checkpoint_dir(docs.sparkSession)
    buckets = bucket_count(docs, trusted, id_col, text_col)
    weights = bucket_weights(docs, trusted, id_col, text_col, buckets).checkpoint()
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Patterns pass over whole runs of characters; translate looks up every single one.
    without = lambda characters: F.length(F.regexp_replace(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    measures = let(F.struct(words_of(text).alias("words"), F.col("_weights").alias("weights")), lambda x: F.struct(
        F.size(x["words"]).alias("n_words"), _repeated_words(x["words"]).alias("repeated"),
        _mean_ratio(x["words"], x["weights"], buckets).alias("score")))
    verdict = lambda m: (m["n_words"] >= 50) & (100 * m["repeated"] <= 50 * m["n_words"])
    threshold = None
    if held_out is not None:
        judged = (docs.select(F.col(id_col).alias("_id"), F.col(text_col))
                  .join(F.broadcast(held_out.select(F.col(id_col).alias("_id"), "good")), "_id")
                  .withColumn("_weights", weights.scalar())
                  .select("good", let(measures, lambda m: F.when(verdict(m), F.round(m["score"], 3))).alias("score")))
        counts = judged.groupBy("score").agg(F.count_if("good"), F.count_if(~F.col("good"))).collect()
        threshold = best_threshold([tuple(r) for r in counts if r.score is not None])
    good = lambda m: verdict(m) if threshold is None else verdict(m) & (m["score"] >= threshold)
    return docs.withColumn("_weights", weights.scalar()).withColumn("quality", let(measures, lambda m: F.struct(
        m["n_words"].cast("long").alias("n_words"), without(f"[{_SPACE}]+").cast("long").alias("word_chars"),
        without(f"[^{_SYMBOLS}]+").cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        m["repeated"].cast("long").alias("n_repeat_words"), (~verdict(m)).alias("base_failed"),
        m["score"].alias("score"), good(m).alias("kept")))).drop("_weights")


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              held_out: DataFrame | None = None) -> DataFrame:
    """The documents, all columns unchanged, that pass the quality rules."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                      F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    judged = None if held_out is None else held_out.withColumnRenamed(id_col, "id")
    return (measure_quality(own, trusted.select(F.col(id_col).alias("id")), "id", "text", judged)
            .where("quality.kept").select("doc.*"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return measure_quality(docs, trusted_documents(labels), held_out=held_out_documents(labels)).select("doc_id", "quality.*")
