import os

from appmotif.llm.decontaminate import document_leaks, drop_leaks, find_leaks

QUESTION = ("Alice buys 12 apples and 7 pears at the market near Paris and then Alice walks 3 miles home "
            "before selling half of the fruit")
# Made up for the test: the same question with other names and quantities.
REPARAMETERISED = ("bob buys 15 apples", QUESTION.replace("Alice", "Bruno").replace("12", "40").replace("Paris", "Lyon"))
INCONSISTENT = QUESTION.replace("Alice buys", "Bruno buys").replace("then Alice", "then Carla").replace("7", "12")


def test_small_rows(spark):
    texts = {1: None, 2: "", 3: QUESTION, 4: "Some words first. " + REPARAMETERISED[1] + " and more", 5: REPARAMETERISED[0],
             6: "plain words that have nothing to do with the market at all, not even 12 apples",
             7: " ".join(QUESTION.split()[:9]), 8: "w " * 50000 + QUESTION, 9: INCONSISTENT}
    docs = spark.createDataFrame([(k, v, "a", "b") for k, v in texts.items()] + [(3, QUESTION, "a", "b")],
                                 "doc_id long, text string, template string, item string")
    items = spark.createDataFrame([(10, QUESTION), (11, "too short"), (12, None), (13, "A B C D E F G H")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert sorted(found) == [(3, 10), (4, 10), (8, 10)]
    assert found[3, 10].renamed == 0 and found[4, 10].renamed == 3 and found[8, 10].first_word == 50000
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6, 7, 9]
    assert find_leaks(docs, items.where("item_id > 99")).count() == 0
    assert find_leaks(docs.where("doc_id > 99"), items).count() == 0


def test_documents(spark, small_dir):
    read = lambda name: spark.read.parquet(os.path.join(small_dir, name)).collect()
    items = {r.item_id: r.text for r in read("benchmark.parquet")}
    whole = {(r.doc_id, i) for r in read("documents.parquet") for i, text in items.items() if text in (r.text or "")}
    found = {(r.doc_id, r.item_id) for r in document_leaks(spark, small_dir).collect()}
    assert whole and whole <= found and len(found) <= len(whole) + 2


def test_long_verbatim_part(spark):
    # Made up for the test: an item of 57 words, and parts of it.
    item = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(57)]
    docs = spark.createDataFrame([(1, "before " + " ".join(item[10:50]) + " after"), (2, " ".join(item[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.verbatim) for r in find_leaks(docs, items).collect()] == [(1, 40)]


def test_copies_in_other_case(spark):
    texts = {1: QUESTION.lower(), 2: "Before. " + QUESTION.upper() + " AFTER", 3: QUESTION.title(), 4: " ".join(QUESTION.lower().split()[:9])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in find_leaks(docs, spark.createDataFrame([(10, QUESTION)], "item_id long, text string")).collect()}
    assert sorted(found) == [1, 2, 3] and {r.covered for r in found.values()} == {1.0}
    assert found[2].first_word == 1 and found[1].verbatim == len(QUESTION.split())
