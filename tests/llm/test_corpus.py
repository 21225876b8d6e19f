"""The whole corpus preparation, stage by stage, on texts made up for the test."""

import numpy as np

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    """Every stage gets its own faults to remove; odd rows don't stop it."""
    draw = np.random.default_rng(3)
    vocabulary = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in ("ra", "ne", "sto", "lin", "ked")]
    prose = lambda n: " ".join(draw.choice(vocabulary, n))
    item, copied, shared = prose(40), prose(200), "\n".join(prose(20) for _ in range(4))
    texts = {1: prose(120), 2: prose(300), 3: None, 4: "", 5: "too short", 6: copied, 7: copied + " more",
             8: f"{prose(80)} {item} {prose(80)}", 9: f"{prose(90)}\n{shared}", 10: f"{shared}\n{prose(90)}"}
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "line_dedup":
            cut = {r.doc_id: r.text for r in docs.collect()}
    assert kept["quality_rules"] == kept["line_dedup"] == {1, 2, 6, 7, 8, 9, 10}
    assert cut[9] == texts[9] and cut[10] == texts[10].split("\n")[-1]
    assert len(kept["near_duplicates"] & {6, 7}) == 1 and kept["near_duplicates"] >= {1, 2, 8, 9, 10}
    assert kept["decontamination"] == kept["encoding"] == kept["near_duplicates"] - {8}
