import os
import zlib

import numpy as np

from appmotif.llm.language import ByteNetwork, document_languages, identify_languages


def test_gradients_match_differences():
    network = ByteNetwork(["a", "b", "c"], hidden=3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    words, labels = np.array([[97, 98, 99], [98, 98, 97]], np.uint8), np.array([2, 0])

    def loss():
        both = network._log_probabilities(network._read(words, "0"), network._read(words[:, ::-1], "1"))
        return -both[:, np.arange(2), labels].mean()

    for name, gradient in network.gradients(words, labels).items():
        flat = network.weights[name].reshape(-1)
        for i in np.argsort(-np.abs(gradient.reshape(-1)))[:5]:
            before, step = flat[i], 1e-2
            flat[i] = before + step
            up = loss()
            flat[i] = before - step
            down = loss()
            flat[i] = before
            assert abs((up - down) / (2 * step) - gradient.reshape(-1)[i]) < 1e-3


def test_held_out_accuracy(spark, mid_dir):
    langs = {r.doc_id: (r.lang, r.text) for r in spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).collect()}
    rows = document_languages(spark, mid_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == langs[r.doc_id][0] for r in rows if r.held_out]
    assert np.mean(held) > 0.97


def test_odd_texts(spark):
    english, german = "the house is by the river and the garden", "das Haus steht an dem Fluss und der Garten"
    texts = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(40)]
    odd = [(100, None, "en"), (101, "", None), (102, "123 — ¿? …", "de"), (103, "der Fluss " * 20000, None),
           (104, "h" * 9000, None), (105, "ß", None)]
    docs = spark.createDataFrame([(*r, "x") for r in texts + odd + odd[:1]], "doc_id long, text string, lang string, score string")
    rows = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(rows[i].lang_pred == lang for i, _, lang in texts) and rows[103].lang_pred == "de"
    assert [rows[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and rows[105].lang_pred in ("en", "de")
    assert identify_languages(docs.where("doc_id < 0")).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", docs.lang.substr(9, 9)).where("lang is null")).collect()} <= {"und"}
