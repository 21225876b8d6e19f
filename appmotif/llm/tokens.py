"""Token counts from pre-token frequencies.

Byte-level BPE never merges across pre-tokens, so a text has as many tokens as its pre-tokens have
together.  Each task hashes the pre-tokens of a batch of whole texts, counts the pieces of every
distinct one once with the tokenizer, joins these counts to the frequencies per document and sums.
No ids are kept and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from appmotif.llm.words import run_hashes, slices, text_bytes
from appmotif.session import ship_package

#: Piece counts a task remembers between batches; beyond that it starts anew.
REMEMBERED = 2_000_000


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens start: at each text, and at a space or line break after a visible character.

    A pre-token here is white space with the word that follows it.  After a character that could be
    white space outside ASCII no cut is made, which only makes a pre-token longer.
    """
    before = np.concatenate([np.zeros(4, np.uint8), data])
    one, two, three, four = (before[4 - k : len(before) - k] for k in (1, 2, 3, 4))
    visible = (one > 32) & (one < 127)
    visible |= (one >= 128) & (((two >= 0xC3) & (two < 0xE0)) | (three == 0xE0) | (three >= 0xE4) | (four >= 0xF0))
    cut = ((data == 32) | (data == 10)) & visible
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceCounts:
    """Pieces per distinct pre-token, looked up by hash."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Piece counts of distinct pre-tokens, given in ascending order of their hashes."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        counts = np.zeros(len(hashes), np.int64)
        counts[~new] = self.counts[at[~new]]
        if new.any():
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            counts[new] = [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            if len(self.hashes) + new.sum() > REMEMBERED:
                self.hashes, self.counts = hashes, counts
            else:
                self.hashes = np.insert(self.hashes, at[new], hashes[new])
                self.counts = np.insert(self.counts, at[new], counts[new])
        return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text under a byte-level BPE tokenizer file of the tokenizers library.

    Returns one row per row of `docs`: the id, n_bytes (UTF-8), n_tokens as the library counts them
    without added begin, end or other special tokens (special strings inside a text count as the library
    takes them), and over_limit (more than `limit` tokens).  Null texts count as empty: no bytes, no
    tokens.  Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        stated = json.load(file)
    split = stated.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or stated.get("normalizer"):
        raise ValueError("only byte-level BPE without normaliser and prefix space is supported")
    stated["truncation"] = stated["padding"] = None
    shipped = spark.sparkContext.broadcast(json.dumps(stated))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        pieces = PieceCounts(Tokenizer.from_str(shipped.value))
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                totals = np.zeros(part.num_rows, np.int64)
                if len(data):
                    starts = pretoken_starts(data, offsets)
                    ends = np.append(starts[1:], len(data))
                    distinct, index, inverse = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
                    each = pieces.of(distinct, data, starts[index], ends[index])[inverse]
                    totals = np.diff(np.concatenate([[0], np.cumsum(each)])[np.searchsorted(starts, offsets)])
                yield pa.record_batch([part["id"], pa.array(np.diff(offsets)), pa.array(totals), pa.array(totals > limit)],
                                      ["id", "n_bytes", "n_tokens", "over_limit"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {dict(docs.dtypes)[id_col]}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_col))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under byte_bpe_50k of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
