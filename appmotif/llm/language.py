"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word byte by byte in both directions and gives every position a probability
for each language.  A text's probabilities pool those of all its positions.  It is trained in NumPy by
backpropagation through time on a bounded sample of labelled texts.  Tasks run the network once per
distinct word and weight the result with the word's frequency in each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmotif.llm.words import slices, split_words
from appmotif.session import ship_package

#: Words are runs of ASCII letters and non-ASCII characters.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
UNKNOWN = "und"
#: Longer words are read in parts of so many bytes.
LONGEST = 32
#: Words whose scores a task remembers between batches.
REMEMBERED = 1_000_000


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z and the two-byte capitals À-Þ in lower case."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    second = np.zeros(len(data), bool)
    second[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[second] += 32
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one per reading direction, under a softmax at every position."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        small = lambda *shape: (draw.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        # Per direction: input weights by byte, recurrent weights; columns are update, reset, candidate.
        self.weights = {"in0": small(256, 3 * hidden), "re0": small(hidden, 3 * hidden),
                        "in1": small(256, 3 * hidden), "re1": small(hidden, 3 * hidden),
                        "out": small(2 * hidden, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, words: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States at all positions of words of one length, position first."""
        h, w_in, w_re = self.hidden, self.weights["in" + way], self.weights["re" + way]
        state = np.zeros((len(words), h), np.float32)
        states = np.empty((words.shape[1], len(words), h), np.float32)
        for t in range(words.shape[1]):
            given, recurrent = w_in[words[:, t]], state @ w_re
            gates = _sigmoid(given[:, : 2 * h] + recurrent[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(given[:, 2 * h :] + reset * recurrent[:, 2 * h :])
            if keep is not None:
                keep.append((state, update, reset, candidate, recurrent[:, 2 * h :]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def _log_probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        scores = np.concatenate([ahead, back[::-1]], axis=2) @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))

    def score(self, words: np.ndarray) -> np.ndarray:
        """Per word of one length, the sum over its positions of each language's log-probability."""
        return self._log_probabilities(self._read(words, "0"), self._read(words[:, ::-1], "1")).sum(axis=0)

    def _unread(self, words: np.ndarray, way: str, kept: list, wrong: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, given the loss gradient of its states."""
        h, w_re = self.hidden, self.weights["re" + way]
        g_in, g_re = np.zeros_like(self.weights["in" + way]), np.zeros_like(w_re)
        later = np.zeros((len(words), h), np.float32)
        for t in reversed(range(words.shape[1])):
            state, update, reset, candidate, recurrent = kept[t]
            later = later + wrong[t]
            of_candidate = later * (1 - update) * (1 - candidate**2)
            of_update = later * (state - candidate) * update * (1 - update)
            of_reset = of_candidate * recurrent * reset * (1 - reset)
            np.add.at(g_in, words[:, t], np.concatenate([of_update, of_reset, of_candidate], axis=1))
            through = np.concatenate([of_update, of_reset, of_candidate * reset], axis=1)
            g_re += state.T @ through
            later = later * update + through @ w_re.T
        return {"in" + way: g_in, "re" + way: g_re}

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
        kept: tuple[list, list] = ([], [])
        turned = words[:, ::-1]
        ahead, back = self._read(words, "0", kept[0]), self._read(turned, "1", kept[1])
        wrong = np.exp(self._log_probabilities(ahead, back))
        wrong[:, np.arange(len(words)), labels] -= 1
        wrong /= wrong.shape[0] * wrong.shape[1]
        both = np.concatenate([ahead, back[::-1]], axis=2)
        of_states = wrong @ self.weights["out"].T
        return {"out": np.einsum("twh,twl->hl", both, wrong), "bias": wrong.sum(axis=(0, 1)),
                **self._unread(words, "0", kept[0], of_states[:, :, : self.hidden]),
                **self._unread(turned, "1", kept[1], of_states[::-1, :, self.hidden :])}

    def train(self, batches: list[tuple[np.ndarray, np.ndarray]], rounds: int, rate: float = 0.01) -> None:
        """Adam over batches of equally long words."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        draw, step, steps = np.random.default_rng(0), 0, rounds * len(batches)
        for _ in range(rounds):
            for i in draw.permutation(len(batches)):
                step += 1
                for k, g in self.gradients(*batches[i]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def _parts(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte runs cut into parts of at most LONGEST bytes: the run, start and end of each part."""
    counts = -(-(end - start) // LONGEST)
    run = np.repeat(np.arange(len(start)), counts)
    part = start[run] + LONGEST * (np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts))
    return run, part, np.minimum(part + LONGEST, end[run])


def _by_length(start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of each length: their numbers, and the indexes of their bytes as a matrix."""
    for length in np.unique(end - start):
        which = np.flatnonzero(end - start == length)
        yield which, start[which, None] + np.arange(length)


def train_network(texts: list[str], labels: list[str], words_per_language: int = 12_000, rounds: int = 6) -> ByteNetwork:
    """Fit the network on words drawn from labelled texts."""
    languages = sorted(set(labels))
    network = ByteNetwork(languages)
    draw = np.random.default_rng(3)
    words = split_words(pa.array(texts, pa.large_string()), LETTERS)
    run, start, end = _parts(words.start, words.end)
    label = np.searchsorted(languages, labels)[words.owner[run]]
    chosen = [draw.permutation(np.flatnonzero(label == i))[:words_per_language] for i in range(len(languages))]
    chosen = draw.permutation(np.concatenate(chosen)) if chosen else np.zeros(0, int)
    data, batches = folded(words.data), []
    for which, inside in _by_length(start[chosen], end[chosen]):
        for i in range(0, len(which), 256):
            batches.append((data[inside[i : i + 256]], label[chosen[which[i : i + 256]]]))
    if batches:
        network.train(batches, max(rounds, 600 // len(batches)))  # small samples need more rounds
    return network


class _WordScores:
    """Scores of distinct words, remembered by hash."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(network.languages)))

    def of(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Scores of distinct words, given in ascending order of their hashes."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        scores = np.zeros((len(hashes), self.scores.shape[1]))
        scores[~new] = self.scores[at[~new]]
        fresh = np.flatnonzero(new)
        run, start, end = _parts(start[fresh], end[fresh])
        for which, bytes_at in _by_length(start, end):
            for i in range(0, len(which), 4096):
                np.add.at(scores, fresh[run[which[i : i + 4096]]], self.network.score(data[bytes_at[i : i + 4096]]))
        if len(self.hashes) + len(fresh) > REMEMBERED:
            self.hashes, self.scores = hashes, scores
        else:
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.scores = np.insert(self.scores, at[new], scores[new], axis=0)
        return scores


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, allowed: Column,
                    per_language: int, longest: int) -> pd.DataFrame:
    """At most `per_language` allowed texts of each language, cut to `longest` characters, for training."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (docs.where(allowed & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("id"))
    # At most per_language ids for each language, so small enough to broadcast.
    texts = docs.where(allowed & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, longest).alias("text"))
    return texts.join(F.broadcast(chosen), "id", "left_semi").orderBy("id").toPandas()


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 300, longest: int = 5000) -> DataFrame:
    """Predict the language of every whole text from its text alone.

    The network learns from texts with a language whose crc32 of the id, as text, modulo 3 is not 1: at most
    `per_language` for each language, the first `longest` characters of each.  Returns one row per row of
    `docs`: the id, held_out (the remainder is 1, so the text was never learned from), lang_pred (`und` for
    null texts, texts without a letter, and when there is nothing to learn from) and score, the share of
    the predicted language in the pooled probabilities (0 for `und`).  Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held_out = F.crc32(F.col(id_col).cast("string")) % 3 == 1
    sample = labelled_sample(docs, id_col, text_col, lang_col, ~held_out, per_language, longest)
    shipped = spark.sparkContext.broadcast(train_network(sample["text"].tolist(), sample["lang"].tolist()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shipped.value
        known, names = _WordScores(network), np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part["text"], LETTERS)
                best, share = np.full(len(words), len(names) - 1), np.zeros(len(words))
                if len(words.hash) and len(names) > 1:
                    distinct, index, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
                    scores = known.of(distinct, folded(words.data), words.start[index], words.end[index])
                    totals = np.stack([np.bincount(words.owner, column[inverse], len(words)) for column in scores.T], axis=1)
                    letters = np.bincount(words.owner, words.end - words.start, len(words))
                    pooled = np.exp(totals / np.maximum(letters, 1)[:, None])
                    pooled /= pooled.sum(axis=1, keepdims=True)
                    best, share = pooled.argmax(axis=1), pooled.max(axis=1)
                    ascii_letters = np.concatenate([[0], np.cumsum(LETTERS[words.data] & (words.data < 128))])
                    doubtful = np.diff(ascii_letters[words.text_start]) == 0
                    for i in np.flatnonzero(doubtful):  # letters outside ASCII, or only signs and marks
                        if not any(c.isalpha() for c in part["text"][int(i)].as_py() or ""):
                            best[i], share[i] = len(names) - 1, 0
                yield pa.record_batch([part["id"], part["held_out"], pa.array(names[best], pa.string()), pa.array(share)],
                                      ["id", "held_out", "lang_pred", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
            .mapInArrow(predict, f"id {dict(docs.dtypes)[id_col]}, held_out boolean, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
