"""SentencePiece encoding and decoding by suffix-array matching.

The texts of a batch are normalised as the model asks and cut into words (a run of spaces and what
follows it), across which no piece of the vocabulary reaches.  The distinct words of the batch are
concatenated and indexed with a suffix array.  A binary search finds the range of suffixes that start
with each piece, which is every place where the piece stands: the edges of the segmentation graph.
Edges are sorted by position and relaxed in the order in which the model merges pieces, each joining
two neighbouring symbols where it still can.  Characters that no piece covers become byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.llm.words import ragged, run_hashes, slices, text_bytes
from appmotif.session import ship_package

_SPACE = "▁".encode()
#: Bytes of text whose distinct words share a suffix array.
BATCH_BYTES = 12 << 20


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes starts[i] .. starts[i] + lengths[i] - 1 of all i, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def _keys(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as a big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + len(data)]
    return keys


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the suffixes' first `depth` bytes at least, by prefix doubling."""
    order = np.argsort(keys := _keys(data), kind="stable")
    done = 8
    while True:
        ordered = keys[order]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        if done >= depth or rank[order[-1]] == len(data):
            return order
        following = np.zeros(len(data), np.int64)
        following[: max(0, len(data) - done)] = rank[done:]
        keys = rank * (len(data) + 1) + following
        order = np.argsort(keys, kind="stable")
        done *= 2


class Vocabulary:
    """Pieces of a SentencePiece BPE model as arrays, in the order in which they merge."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        text = [self.model.id_to_piece(i).encode() for i in range(size)]
        self.byte_ids = np.full(256, self.model.unk_id(), np.int32)
        plain = []
        for i, piece in enumerate(text):
            if self.model.is_byte(i):
                text[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[text[i][0]] = i
            elif self.model.is_control(i) or self.model.is_unused(i):
                text[i] = b""
            elif self.model.is_unknown(i):
                text[i] = " ⁇ ".encode()
            else:
                plain.append(i)
                if _SPACE in piece.lstrip(_SPACE):
                    raise ValueError("pieces with a space after other characters are not supported")
        # Decoding a piece gives its bytes, with spaces for the space symbols.
        shown = [t.replace(_SPACE, b" ") for t in text]
        self.length = np.array([len(t) for t in shown])
        self.start = np.cumsum(self.length) - self.length
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        # Single characters are there before anything merges.
        plain.sort(key=lambda i: (len(text[i].decode()) > 1, -self.model.get_score(i), i))
        self.ids = np.array(plain, np.int32)
        self.sizes = np.array([len(text[i]) for i in plain])
        self.single = np.array([len(text[i].decode()) == 1 for i in plain])
        self.depth = -(-int(self.sizes.max()) // 8) * 8
        pad = lambda fill: np.array([np.frombuffer(text[i].ljust(self.depth, fill), ">u8") for i in plain], np.uint64)
        self.low, self.high = pad(b"\x00"), pad(b"\xff")

    def _bound(self, keys: np.ndarray, order: np.ndarray, patterns: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of all patterns: how many suffixes come before each, or before and at it."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(order), np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at, less, tied = order[middle], np.zeros(len(open_), bool), np.ones(len(open_), bool)
            for k in range(patterns.shape[1]):
                mine = np.where(at + 8 * k < len(keys), keys[np.minimum(at + 8 * k, len(keys) - 1)], np.uint64(0))
                want = patterns[open_, k]
                less |= tied & (mine < want)
                tied &= mine == want
                if not tied.any():
                    break
            right = less | tied if after else less
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    def segment(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that start at `starts` and fill `data`, and how many each word has."""
        order, keys = suffix_array(data, self.depth), _keys(data)
        froms = self._bound(keys, order, self.low, after=False)
        tos = self._bound(keys, order, self.high, after=True)
        # next_[p]: where the symbol that starts at p ends; 0 if none starts there.
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        next_ = np.zeros(len(data) + 1, np.int64)
        next_[chars] = np.append(chars[1:], len(data))
        # A word's first symbol never joins the symbol before it.
        first = np.zeros(len(data) + 1, bool)
        first[starts] = True
        ids = np.full(len(data), -1, np.int32)
        for piece in np.flatnonzero(tos > froms):
            places, size = order[froms[piece] : tos[piece]], self.sizes[piece]
            if self.single[piece]:
                ids[places] = self.ids[piece]
                continue
            second = next_[places]
            fits = (second > 0) & (next_[second] == places + size) & ~first[second]
            if not fits.any():
                continue
            places = np.sort(places[fits])
            second = next_[places]
            if len(places) > 1 and (chained := places[1:] == second[:-1]).any():
                # Of overlapping edges the leftmost is taken, then every other one.
                run = np.arange(len(places))
                run -= np.maximum.accumulate(np.where(np.concatenate([[True], ~chained]), run, 0))
                places, second = places[run % 2 == 0], second[run % 2 == 0]
            next_[places] = places + size
            next_[second] = 0
            ids[places] = self.ids[piece]
        symbols = np.flatnonzero(next_[:-1])
        unknown = symbols[ids[symbols] < 0]
        loose = gathered(unknown, next_[unknown] - unknown)
        ids[loose] = self.byte_ids[data[loose]]
        kept = np.zeros(len(data), bool)
        kept[symbols] = True
        kept[loose] = True
        return ids[kept], np.add.reduceat(kept.astype(np.int64), starts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        normal = pa.array(self.model.normalize(texts) if texts else [], pa.large_string())
        data, offsets = text_bytes(normal)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(3, np.uint8)])
        space = (padded[3:-3] == _SPACE[0]) & (padded[4:-2] == _SPACE[1]) & (padded[5:-1] == _SPACE[2])
        cut = space.copy()
        cut[3:] &= ~space[:-3]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(data)))
        _, index, inverse = np.unique(run_hashes(data, starts, starts + lengths), return_index=True, return_inverse=True)
        distinct = data[gathered(starts[index], lengths[index])]
        ids, counts = self.segment(distinct, np.cumsum(lengths[index]) - lengths[index])
        before = np.cumsum(counts) - counts
        ids = ids[gathered(before[inverse], counts[inverse])]
        ends = np.concatenate([[0], np.cumsum(counts[inverse])])[np.searchsorted(starts, offsets)]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of consecutive runs of ids, without the space that encoding puts in front."""
        lengths = self.length[ids]
        data = self.shown[gathered(self.start[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        keep = np.ones(len(data), bool)
        filled = np.flatnonzero(np.diff(ends))
        keep[ends[filled][data[ends[filled]] == 32]] = False
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        text = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep].tobytes())])
        try:
            return text.cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that are no UTF-8
            return pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()])


def _shipped(spark: SparkSession, model_path: str) -> Callable[[], Vocabulary]:
    """A function that gives tasks the vocabulary, read once on the driver and built once per task."""
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    return lambda: Vocabulary(model.value)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with a SentencePiece BPE model.

    Returns one row per row of `docs`: the id, pieces (ids as the library gives them, without begin or
    end), n_pieces, and round_trip, whether decoding the ids gives the text back.  Null and empty texts
    have no pieces; round_trip is true for both.  Other columns play no part.
    """
    vocabulary = _shipped(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary()
        for batch in batches:
            for part in slices(batch, size=BATCH_BYTES):
                texts = part["text"].fill_null("")
                ids, counts = known.encode(texts.to_pylist())
                same = pc.equal(known.decode(ids, counts), texts.cast(pa.string()))
                yield pa.record_batch([part["id"], ragged(ids, counts, pa.int32()), pa.array(counts), same],
                                      ["id", "pieces", "n_pieces", "round_trip"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {dict(docs.dtypes)[id_col]}, pieces array<int>, n_pieces long, round_trip boolean")
            .withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """The id and text of every row of piece ids; null ids decode to an empty text."""
    vocabulary = _shipped(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary()
        for batch in batches:
            counts = pc.list_value_length(batch["pieces"]).fill_null(0).to_numpy(zero_copy_only=False)
            ids = batch["pieces"].flatten().to_numpy(zero_copy_only=False)
            yield pa.record_batch([batch["id"], known.decode(ids, counts)], ["id", "text"])

    return (encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
            .mapInArrow(decode, f"id {dict(encoded.dtypes)[id_col]}, text string")
            .withColumnRenamed("id", id_col))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, with the model piece_bpe_32k of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "piece_bpe_32k.model"))
