import os

from appmotif.llm.licenses import PHRASES, document_licenses, scan_licenses
from brute import license_words, phrase_places


def check(rows, texts):
    assert sorted(rows) == sorted(texts)
    for key, text in texts.items():
        row, places, labels = rows[key], [], set()
        for phrase, label in PHRASES:
            if at := phrase_places(text, phrase):
                places += at
                labels.add(label)
        assert row.n_words == len(license_words(text))
        assert row.n_base == len(places)
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) | set() and 0 <= row.score <= 1


def test_odd_texts(spark):
    texts = {
        1: None, 2: "", 3: "Apache", 4: "APACHE-Licenseé apache license", 5: "MIT  License, mit\nlicense",
        6: "cc cc by by cc by", 7: "Licensed under CC BY-NC 4.0.", 8: "İ mit license " * 3,
        9: "Permission is hereby granted, free of charge, to any person obtaining a copy of this program "
           "and associated documentation files, to deal in the software without restriction",
        10: "word " * 30000 + "gnu general public license",
    }
    docs = spark.createDataFrame([(k, v, "x", 0) for k, v in texts.items()] + [(5, texts[5], "x", 0)],
                                 "doc_id long, text string, gram string, id int")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    check(rows, texts)
    assert rows[7].labels == "cc-by,cc-by-nc-4.0" and rows[9].labels == "mit" and rows[9].n_base == 0
    assert scan_licenses(docs.where("doc_id < 0")).count() == 0


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    check({r.doc_id: r for r in document_licenses(spark, small_dir).collect()}, texts)
