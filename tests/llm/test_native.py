"""Quality rules and line removal against plain Python."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from appmotif.llm import lines
from appmotif.llm.lines import document_lines, drop_repeated_lines, repeated_lines
from appmotif.llm.quality import best_threshold, document_quality, keep_good, measure_quality
from brute import words


def base_counts(text):
    found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    windows = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated), failed)


def without_later_runs(texts, size, min_words=50):
    """texts by id, in the order of the ids."""
    seen, lost = set(), {key: set() for key in texts}
    for key in sorted(texts):
        split = [line.strip(" \t\v\f\r") for line in (texts[key] or "").split("\n")]
        filled = [i for i, line in enumerate(split) if line]
        lines = [split[i] for i in filled]
        for n in range(1, size + 1):
            for p in range(len(lines) - n + 1):
                window = tuple(lines[p : p + n])
                if window in seen and (n == size or len(words(" ".join(window))) >= min_words):
                    lost[key].update(filled[p : p + n])
                seen.add(window)
    return {key: text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in lost[key])
            for key, text in texts.items()}


@pytest.fixture(scope="module")
def documents(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "documents.parquet")
    return {r.doc_id: r.text for r in spark.read.parquet(path).collect()}


ODD = {1: None, 2: "", 3: " \n\t", 4: "a b c a b c", 5: "# $ é\x0b日本 |\n|\n|\n |", 6: "x y z " * 20000, 7: "a a a a a",
       8: " ".join(f"w{i}" for i in range(60)), 9: "b a b a b c\r\nq"}


def test_quality_counts(spark, small_dir, documents):
    docs = spark.createDataFrame([(k, v, "x", 1) for k, v in [*ODD.items(), (4, ODD[4])]],
                                 "doc_id long, text string, quality string, id int")
    nobody = spark.createDataFrame([], "doc_id long")
    rows = measure_quality(docs, nobody).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert tuple(row.quality)[:6] == base_counts(ODD[row.doc_id]) and row.quality.score == 0
    kept = keep_good(docs, nobody)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [8]
    assert keep_good(docs.where("doc_id < 0"), nobody).count() == 0
    rows = {r.doc_id: r for r in document_quality(spark, small_dir).collect()}
    assert {k: tuple(r)[1:7] for k, r in rows.items()} == {k: base_counts(t) for k, t in documents.items()}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_agrees_with_labels(spark, data_root, size):
    tables = os.path.join(data_root, size)
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    judged = document_quality(spark, tables).join(labels, "doc_id").where("not base_failed")
    row = judged.agg(F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("int"))).alias("good"),
                     F.avg(F.when(F.col("quality") == 0, F.col("kept").cast("int"))).alias("bad")).first()
    assert row.good > 0.99 and row.bad < 0.1


def test_threshold_parts_good_from_bad():
    assert best_threshold([(0.1, 5, 0), (-0.3, 0, 4), (-0.1, 6, 0)]) == pytest.approx(-0.2)
    assert best_threshold([(0.1, 90, 1), (-0.1, 9, 0), (-0.2, 1, 8)]) == pytest.approx(-0.15)
    assert best_threshold([(0.1, 5, 0)]) is None and best_threshold([]) is None


def test_line_runs(spark, small_dir, documents):
    texts = {1: None, 2: "", 3: "a\nb\nc\nd", 4: "x\n a\n\nb \nc\ny", 5: "a\nb\nz", 6: "r\nr\nr\nr\nr\nr", 7: "b\nc\ny",
             8: "\n".join(map(str, range(30000))), 9: "q\n" + "\n".join(map(str, range(100, 20000))), 10: "a\nb\nc\nd"}
    docs = spark.createDataFrame([(k, v, "x", 1, 2) for k, v in texts.items()],
                                 "doc_id long, text string, rank string, id int, pos int")
    done = drop_repeated_lines(docs)
    assert done.columns == docs.columns
    for size in (1, 2, 3, 5):
        got = {r.doc_id: r.text for r in drop_repeated_lines(docs, size).collect()}
        assert got == without_later_runs(texts, size)
    assert drop_repeated_lines(docs.where("doc_id < 0")).count() == 0
    twice = drop_repeated_lines(docs.where("doc_id = 3").unionAll(docs.where("doc_id = 3")))
    assert twice.count() == 2
    got = {r.doc_id: r.text for r in document_lines(spark, small_dir).collect()}
    assert got == without_later_runs(documents, 3)


def test_long_runs_of_few_lines(spark):
    long, half = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(25))
    texts = {1: f"a\n{long}\nb", 2: f"c\n {long}\nd", 3: f"{half}\n\n{half} x\ne", 4: f"f\n{half}\n{half} x", 5: f"{half}\ng\na"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == texts | {2: "c\nd", 4: "f"} == without_later_runs(texts, 3)


def test_long_runs_take_few_rounds(spark, monkeypatch):
    ranked, rounds = lines._ranked, []
    monkeypatch.setattr(lines, "_ranked", lambda *given: rounds.append(given) or ranked(*given))
    run = [f"line {i}" for i in range(1000)]
    texts = {1: run, 2: ["x", *run, "y", *run[:5]], 3: run[900:] + run[:2] + ["z"] + run[1:4]}
    docs = spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()], "doc_id long, text string")
    got = sorted(tuple(r) for r in repeated_lines(docs.unionAll(docs)).collect())
    assert got == [(2, 1, 1000), (2, 1002, 5), (3, 0, 100), (3, 103, 3)]
    assert len(rounds) <= 12
