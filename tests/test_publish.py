import os

import pytest

from appmotif import schemas
from appmotif.sources import exports, published


def _mapped_rows(spark):
    # Made-up rows with text that is hard to round-trip through CSV.
    texts = ['say "hi", then', "line1\nline2", "\ttabbed\t", "  outer  ", "İstanbul Σ", "", None,
             'Time spent / "Flow"', "a,b,c", "cr\r\nlf"]
    rows = []
    for i, t in enumerate(texts):
        rows.append((f"id{i}", t, t, t, t, i if i % 3 else None, 1.5 if i % 2 else None, i,
                     "HEDONIC" if i % 2 else "PRAGMATIC", "Escape" if i % 2 else "Achievement",
                     t, t, t, "m", float(i) / 3 if i % 4 else None, -float(i) if i % 4 else None))
    return spark.createDataFrame(rows, schemas.MAPPED)


def test_publish_replaces_and_refuses_duplicates(spark, scratch):
    root = f"{scratch}/table"
    with pytest.raises(published.TableNotPublishedError):
        published.read_published(spark, root)
    df = _mapped_rows(spark)
    published.publish(df, root, key="OriginalID")
    published.publish(df.limit(3), root, key="OriginalID")
    assert published.read_published(spark, root, schemas.MAPPED).count() == 3
    with pytest.raises(published.DuplicateKeyError):
        published.publish(df.unionByName(df.limit(1)), root, key="OriginalID")
    assert published.read_published(spark, root, schemas.MAPPED).count() == 3


def test_keys_checked_first_leave_no_files(spark, scratch):
    df = _mapped_rows(spark)
    with pytest.raises(published.DuplicateKeyError):
        published.publish(df.unionByName(df.limit(1)), f"{scratch}/new", key="OriginalID", check_first=True)
    assert not os.path.exists(f"{scratch}/new")
    published.publish(df, f"{scratch}/new", key="OriginalID", check_first=True)
    assert published.read_published(spark, f"{scratch}/new").count() == df.count()


def test_csv_bundle_round_trips_text(spark, scratch):
    df = _mapped_rows(spark)
    paths = exports.export_csv_bundle(df, f"{scratch}/csv")
    back = {r["OriginalID"]: r for r in exports.read_csv(spark, paths["all"]).collect()}
    for r in df.collect():
        b = back[r["OriginalID"]]
        for c in schemas.EXPORT_COLUMNS:
            want = r[c]
            if want == "":
                want = None
            assert b[c] == want, (c, r[c], b[c])
    assert paths == {name: f"{scratch}/csv/{name}" for name in (
        "all", "hedonic", "pragmatic", "achievement", "connection", "escape", "growth")}
    rows = {name: exports.read_csv(spark, path).count() for name, path in paths.items()}
    assert rows["hedonic"] + rows["pragmatic"] == rows["achievement"] + rows["escape"] == df.count()
    header = spark.read.text(paths["escape"]).first()["value"]
    assert header.split(",") == schemas.EXPORT_COLUMNS
