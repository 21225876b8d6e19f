"""Near-duplicate classes and repeated passages against plain Python."""

import hashlib
import os
import random

import numpy as np
import pytest

from appmotif.llm import near, passages
from brute import words


def gram_set(text):
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def classes_and_links(texts, threshold=0.8):
    sets = {key: gram_set(text) for key, text in texts.items()}
    links = {key: {other for other in texts if other != key and sets[key] and sets[other]
                   and len(sets[key] & sets[other]) >= threshold * len(sets[key] | sets[other])} for key in texts}
    found = {}
    for key in sorted(texts):
        todo = [key]
        while todo:
            if (at := todo.pop()) not in found:
                found[at] = key
                todo += links[at]
    return {key: (found[key], len(links[key])) for key in texts}


def without_passages(texts, size=50):
    seen, out = {}, {}
    for key in texts:
        found = words(texts[key])
        for i in range(len(found) - size + 1):
            window = tuple(found[i : i + size])
            seen[window] = min(key, seen.get(window, key))
    for key in texts:
        found = words(texts[key])
        lost = {i + k for i in range(len(found) - size + 1) if seen[tuple(found[i : i + size])] < key for k in range(size)}
        kept = " ".join(w for i, w in enumerate(found) if i not in lost)
        out[key] = (len(found), len(lost), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def made_up():
    """Texts made up for the test: copies, edited copies and shared passages among random words."""
    draw = random.Random(5)
    word = lambda: "w%d" % draw.randrange(5000)
    base = [word() for _ in range(300)]
    passage = " ".join(word() for _ in range(70))
    texts = {1: None, 2: "", 3: "three small words", 4: "three small words", 5: " \n ", 6: "x " * 9000, 7: "x " * 100}
    for key in range(10, 60):
        edited = list(base)
        for _ in range(key % 12):
            edited[draw.randrange(300)] = word()
        texts[key] = " ".join(edited)
    for key in range(60, 80):
        texts[key] = " ".join(word() for _ in range(key)) + "\n" + passage + "\t" + " ".join(word() for _ in range(90 - key))
    texts[80] = passage + " " + passage
    texts[81] = " ".join(passage.split()[:49])
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(k, v, "x", 1, 2) for k, v in texts.items()],
                                 "doc_id long, text string, copy string, id int, name int")


def test_near_duplicates(spark, made_up, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 20)  # several blocks in the large group
    docs = frame(spark, made_up)
    rows = near.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == classes_and_links(made_up) and len(rows) == len(made_up)
    kept = near.keep_one_of_each(docs)
    expected = [key for key, (own, _) in classes_and_links(made_up).items() if key == own]
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == expected
    assert near.near_duplicates(docs.where("doc_id < 0")).count() == 0
    assert near.near_duplicates(docs.where("doc_id = 10").unionAll(docs.where("doc_id = 10"))).count() == 2


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = near.choose_bands(threshold, 0.999)
        assert 1 - (1 - threshold**rows) ** bands >= 0.999 and bands * rows <= 200


def test_passages(spark, made_up, monkeypatch):
    docs = frame(spark, made_up)
    for block in (4000, 8):
        monkeypatch.setattr(passages, "BLOCK", block)
        rows = passages.drop_repeated_passages(docs).collect()
        assert len(rows) == len(made_up)
        assert {r.doc_id: tuple(r)[1:] for r in rows} == without_passages(made_up)
    assert passages.drop_repeated_passages(docs.where("doc_id < 0")).count() == 0
    assert passages.drop_repeated_passages(docs.where("doc_id = 80").unionAll(docs.where("doc_id = 80"))).count() == 2


def test_index_finds_earlier_matches():
    draw = np.random.default_rng(2)
    sequences = [draw.integers(0, 2, 80) for _ in range(30)] + [np.zeros(90, int)] * 2
    sequences[9][5:65] = sequences[3][10:70]
    sizes = np.array([len(s) for s in sequences])
    index = passages.WordIndex(np.concatenate(sequences), np.cumsum(sizes) - sizes, np.arange(32))
    found = sorted(zip(*(x.tolist() for x in index.matches())))
    assert (31, 0, 90) in found and {f[0] for f in found} == {9, 31}
    (_, low, high), = [f for f in found if f[0] == 9]
    assert low <= 5 and high >= 65


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    rows = passages.document_passages(spark, small_dir).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == without_passages(texts)
    rows = near.document_near_duplicates(spark, small_dir).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == classes_and_links(texts)


def test_long_chain_of_versions(spark, monkeypatch):
    """Each text shares enough with the next one only; the ids rise along the chain."""
    written, stored = [], near._stored
    monkeypatch.setattr(near, "_stored", lambda rows, folder: written.append(folder) or stored(rows, folder))
    flow = ["w%d" % i for i in range(5 * 1000 + 60)]
    texts = {i: " ".join(flow[5 * i : 5 * i + 60]) for i in range(1000)}
    rows = near.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == 1000 and {r.class_id for r in rows} == {0}
    assert {r.n_links for r in rows} == {1, 2}
    for folder in set(written):
        assert written.count(folder) < 3 * 20
