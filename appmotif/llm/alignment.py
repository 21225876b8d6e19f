"""Align the tokens that two tokenizers give the same texts.

1. Texts are cut into units, a run of spaces and what follows it, at whose ends both tokenizers end a
   token.  Every task encodes each distinct unit once.
2. Where both end a token, a group ends.  Groups are found by pointer jumping: every token points to the
   overlapping token that reaches farthest right, and doubling these steps leads each to its group's last.
3. Tokens of one group are linked.  How many documents link a pair of ids is counted over the corpus; the
   most widespread pairs are shipped to the tasks that score documents, all others are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from appmotif.llm.pieces import gathered
from appmotif.llm.tokens import pretoken_starts
from appmotif.llm.words import ragged, run_hashes, slices, text_bytes
from appmotif.session import checkpoint_dir, ship_package

#: Bytes of text whose units are encoded together.
BATCH_BYTES = 4 << 20
#: Distinct units a task remembers between batches; beyond that it starts anew.
REMEMBERED = 1_000_000
#: Pairs of ids whose counts every task holds, at most.
SHIPPED = 1 << 20


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Bytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.decimal = [str(i) for i in range(len(tokens))]

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.data[gathered(self.start[ids], self.length[ids])]


def last_of_group(ends: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of two segmentations of the same bytes, the token that ends their group.

    Tokens are given by their ascending ends; the first segmentation's come first in the numbering.  Every
    token points to the overlapping one that ends farthest right, itself included; where two end together,
    to the first segmentation's.  Steps are doubled until they lead nowhere new.
    """
    first, second = np.arange(len(ends)), np.arange(len(other_ends)) + len(ends)
    # The other segmentation's token over a token's last byte is the one that reaches farthest.
    over = np.searchsorted(other_ends, ends)
    farther = np.append(other_ends, 0)[over] > ends
    next_ = np.concatenate([np.where(farther, over + len(ends), first), np.searchsorted(ends, other_ends)])
    while not np.array_equal(further := next_[next_], next_):
        next_ = further
    return next_[first], next_[second]


class Aligner:
    """Aligned units of a byte-level BPE and a SentencePiece BPE model, each worked out once."""

    def __init__(self, stated: str, model: bytes):
        self.one = Tokenizer.from_str(stated)
        self.one.encode_special_tokens = True
        self.two = sentencepiece.SentencePieceProcessor(model_proto=model)
        symbols, vocabulary = _byte_symbols(), self.one.get_vocab(with_added_tokens=False)
        tokens = [b""] * self.one.get_vocab_size()
        for token, i in vocabulary.items():
            tokens[i] = bytes(symbols.get(c, 63) for c in token)
        self.one_bytes = _Bytes(tokens)
        pieces = [self.two.id_to_piece(i) for i in range(self.two.get_piece_size())]
        if self.two.normalize("a  b ") != "▁a▁▁b▁" or any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("only SentencePiece models that keep spaces and put them first in a piece are supported")
        self.two_bytes = _Bytes([bytes([int(p[3:5], 16)]) if self.two.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)])
        self.lone_space = [self.two.piece_to_id("▁")]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.shown: list[str] = []
        #: Per unit: whether both give back its bytes, tokens of each, groups, links, distinct pairs.
        self.sums = np.zeros((0, 6), np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pair_start = np.zeros(0, np.int64)

    def units(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Numbers of distinct units, given in ascending order of their hashes."""
        if len(self.hashes) > REMEMBERED:
            self.forget()
        found = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, 0)[found] == hashes
        known &= found < len(self.hashes)
        if not known.all():
            new = np.flatnonzero(~known)
            numbers = len(self.sums) + np.arange(len(new))
            self._add(data, starts[new], ends[new])
            self.hashes = np.insert(self.hashes, found[new], hashes[new])
            self.at = np.insert(self.at, found[new], numbers)
            found = np.searchsorted(self.hashes, hashes)
        return self.at[found]

    def _add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        one = [e.ids for e in self.one.encode_batch_fast(texts, add_special_tokens=False)]
        # The model puts the first space itself.
        two = [ids or self.lone_space for ids in self.two.encode([t[1:] for t in texts], num_threads=1)]
        n = np.array([[len(ids) for ids in one], [len(ids) for ids in two]])
        ids = [np.array([i for u in side for i in u], np.int64) for side in (one, two)]
        unit = [np.repeat(np.arange(len(texts)), count) for count in n]
        lengths, whole, good = ends - starts, data[gathered(starts, ends - starts)], np.ones(len(texts), bool)
        for side, known in enumerate((self.one_bytes, self.two_bytes)):
            size = np.bincount(unit[side], known.length[ids[side]], len(texts)).astype(np.int64)
            good &= size == lengths
            mine = good[unit[side]]
            same = known.of(ids[side][mine]) == whole[gathered((np.cumsum(lengths) - lengths)[good], lengths[good])]
            where = np.flatnonzero(good)[np.repeat(np.arange(good.sum()), lengths[good])]
            good[where[~same]] = False
        # What a unit gives back otherwise has no tokens.
        mine = [good[u] for u in unit]
        ids, unit = [i[m] for i, m in zip(ids, mine)], [u[m] for u, m in zip(unit, mine)]
        last = last_of_group(np.cumsum(self.one_bytes.length[ids[0]]), np.cumsum(self.two_bytes.length[ids[1]]))
        # Groups end in a token of the first kind, so their last tokens number them in order.
        names, group = np.unique(np.concatenate(last), return_inverse=True)
        group = [group[: len(ids[0])], group[len(ids[0]) :]]
        unit_of_group = unit[0][names]
        members = [np.bincount(g, minlength=len(names)) for g in group]
        per_unit = lambda weights=None: np.bincount(unit_of_group, weights, len(texts)).astype(np.int64)
        sums = np.stack([good, per_unit(members[0]), per_unit(members[1]), per_unit(), per_unit(members[0] * members[1])], axis=1)
        # Equal tokens of a group count together, so that a long group gives no more pairs than it has ids.
        kinds = [np.unique(g * len(known.length) + i, return_counts=True)
                 for g, i, known in zip(group, ids, (self.one_bytes, self.two_bytes))]
        (a, a_times), (b, b_times) = kinds
        a_group, b_group = a // len(self.one_bytes.length), b // len(self.two_bytes.length)
        partners = np.bincount(b_group, minlength=len(names))
        with_b = gathered((np.cumsum(partners) - partners)[a_group], partners[a_group])
        with_a = np.repeat(np.arange(len(a)), partners[a_group])
        pairs = a[with_a] % len(self.one_bytes.length) * len(self.two_bytes.length) + b[with_b] % len(self.two_bytes.length)
        pair_counts = np.bincount(unit_of_group[a_group[with_a]], minlength=len(texts))
        self.pair_start = np.concatenate([self.pair_start, len(self.pairs) + np.cumsum(pair_counts) - pair_counts])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.times = np.concatenate([self.times, a_times[with_a] * b_times[with_b]])
        self.sums = np.concatenate([self.sums, np.column_stack([sums, pair_counts])])
        self.shown += self._shown([ids[0].tolist(), ids[1].tolist()], members, per_unit().tolist())

    def _shown(self, ids: list[list[int]], members: list[np.ndarray], groups: list[int]) -> list[str]:
        """Every unit's groups as text, such as `1,2|3;4|5`."""
        one, two = ([known.decimal[i] for i in side] for side, known in zip(ids, (self.one_bytes, self.two_bytes)))
        a = b = 0
        written = []
        for n, m in zip(members[0].tolist(), members[1].tolist()):
            written.append(",".join(one[a : a + n]) + "|" + ",".join(two[b : b + m]))
            a, b = a + n, b + m
        at, out = 0, []
        for n in groups:
            out.append(";".join(written[at : at + n]))
            at += n
        return out


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sums of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights


def _align(column: pa.Array, aligner: Aligner) -> list[pa.Array]:
    """Counts, digest and distinct linked pairs of every text."""
    rows = len(column)
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    filled = np.flatnonzero(sizes > 0)
    sums, digests = np.zeros((rows, 4), np.int64), [""] * rows
    counts, pairs, times = np.zeros(rows, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(filled):
        texts = column.take(pa.array(filled)).cast(pa.large_string())
        data, offsets = text_bytes(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        starts = pretoken_starts(data, offsets)
        starts = starts[data[starts] == 32]
        ends = np.append(starts[1:], len(data))
        distinct, index, inverse = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        unit = aligner.units(distinct, data, starts[index], ends[index])[inverse]
        cuts = np.searchsorted(starts, offsets)
        owner = np.repeat(np.arange(len(filled)), np.diff(cuts))
        good = np.bincount(owner, aligner.sums[unit, 0] == 0, len(filled)) == 0
        for k in range(4):
            sums[filled, k] = np.bincount(owner, aligner.sums[unit, k + 1], len(filled)) * good
        numbers = unit.tolist()
        for text in np.flatnonzero(good).tolist():
            shown = ";".join([aligner.shown[u] for u in numbers[cuts[text] : cuts[text + 1]]])
            digests[filled[text]] = hashlib.sha256(shown.encode()).hexdigest()
        keep = good[owner]
        each, often = _summed(owner[keep] * len(aligner.sums) + unit[keep], np.ones(int(keep.sum()), np.int64))
        text, unit = each // len(aligner.sums), each % len(aligner.sums)
        n = aligner.sums[unit, 5]
        at = gathered(aligner.pair_start[unit], n)
        span = len(aligner.one_bytes.length) * len(aligner.two_bytes.length)
        linked, times = _summed(np.repeat(text, n) * span + aligner.pairs[at], np.repeat(often, n) * aligner.times[at])
        pairs = linked % span
        counts[filled] = np.bincount(linked // span, minlength=len(filled))
    return [*(pa.array(sums[:, k]) for k in range(4)), pa.array(digests, pa.string()),
            ragged(pairs, counts, pa.int64()), ragged(times, counts, pa.int64())]


def _most_common(pairs: DataFrame, most: int) -> float:
    """The least level of documents per pair at which there are at most `most` pairs."""
    total, least = 0, float("inf")
    # At most eight levels for each doubling.
    for row in sorted(pairs.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row.level
    return least


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, shipped: int = SHIPPED,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a SentencePiece BPE model (B) in every whole text.

    Both encode a space and the text, special strings as plain text.  Offsets where tokens of both end cut
    them into groups, and all A-B pairs within a group are linked.  Returns one row per row of `docs`: the
    id, n_a, n_b, n_groups, n_links; n_best, links whose pair of ids is linked in the most documents among
    those of its A id, ties included; count_sum, the documents of the pair summed over links; and
    groups_sha256, the SHA-256 of the groups written as `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no tokens: zeros
    and an empty digest.  Repeated rows count as documents of their own.  Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = f"{checkpoint_dir(spark)}/alignment-{uuid.uuid4().hex}"
    with open(tokenizer_path, encoding="utf-8") as file:
        stated = json.load(file)
    split = stated.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or stated.get("normalizer"):
        raise ValueError("only byte-level BPE without normaliser and prefix space is supported")
    stated["truncation"] = stated["padding"] = None
    with open(model_path, "rb") as file:
        models = spark.sparkContext.broadcast((json.dumps(stated), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        aligner = Aligner(*models.value)
        for batch in batches:
            for part in slices(batch, size=BATCH_BYTES):
                yield pa.record_batch([part["id"], *_align(part["text"], aligner)],
                                      ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    kind = dict(docs.dtypes)[id_col]
    counted = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(align, f"{counted}, pairs array<long>, times array<long>").write.parquet(f"{folder}/texts"))
    aligned = spark.read.parquet(f"{folder}/texts")

    pieces = sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size()
    widespread = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
                  .withColumn("a", F.floor(F.col("pair") / pieces)))
    widespread.write.parquet(f"{folder}/counts")
    widespread = spark.read.parquet(f"{folder}/counts")
    most = widespread.groupBy("a").agg(F.max("docs").alias("most"))
    (widespread.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"),
                                       F.floor(8 * F.log2("docs")).cast("int").alias("level"))
     .write.parquet(f"{folder}/pairs"))
    known = spark.read.parquet(f"{folder}/pairs")
    level = F.lit(_most_common(known, shipped))
    common = known.where(F.col("level") >= level).select("pair", "docs", "best").orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "docs", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, per_pair, best = table.value
        for batch in batches:
            counts = pc.list_value_length(batch["pairs"]).to_numpy(zero_copy_only=False)
            mine, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            owner = np.repeat(np.arange(len(counts)), counts)
            at = np.searchsorted(pair, mine)
            here = np.append(pair, -1)[at] == mine
            total = lambda x: np.add.reduceat(np.append(x, 0), np.minimum(np.cumsum(counts) - counts, len(x))) * (counts > 0)
            per, top = np.zeros(len(mine), np.int64), np.zeros(len(mine), np.int64)
            per[here], top[here] = (per_pair[at[here]] * times[here]), (best[at[here]] * times[here])
            left = np.bincount(owner[~here], minlength=len(counts))
            yield pa.record_batch([*(batch[c] for c in names), pa.array(total(top)), pa.array(total(per)),
                                   ragged(mine[~here], left, pa.int64()), ragged(times[~here], left, pa.int64())],
                                  [*names, "n_best", "count_sum", "pairs", "times"])

    names = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    (aligned.withColumn("row", F.monotonically_increasing_id()).select(*names, "pairs", "times")
     .mapInArrow(score, f"row long, {counted}, n_best long, count_sum long, pairs array<long>, times array<long>")
     .write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    rest = (scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(known.where(F.col("level") < level), "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("times") * F.col("docs")).alias("more")))
    added = lambda total, more: (F.col(total) + F.coalesce(more, F.lit(0))).alias(total)
    return (scored.join(rest, "row", "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", added("n_best", "more_best"),
                    added("count_sum", "more"), "groups_sha256"))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligned tokens of every document under byte_bpe_50k and piece_bpe_32k of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
