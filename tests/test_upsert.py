import itertools

from appmotif import schemas
from appmotif.operators.upsert import classify_rows, merge


def _batches(spark):
    # Made-up crawl rows: ids repeated within and across batches, NULL ids,
    # and repeats whose later row would get a different driver.
    rows = [
        ("a", "Chess Trainer", "Board", None, "1,000+", 5, 4.1, 7),
        ("a", "Chess Chat", "Social", None, "10", 1, 3.0, 2),
        ("b", "Workout Log", "Health & Fitness", "Health", "500", 9, 4.8, 11),
        (None, "Nameless", "Tools", None, None, None, None, 5),
        ("c", "Tarot Cards", "Entertainment", None, "70", 0, None, 0),
        ("a", "Chess Club", "Board", None, "99", 3, 2.5, 4),
        (None, "Other Nameless", "Puzzle", None, "3", 1, 1.0, 1),
        ("d", None, None, None, "", None, None, 9),
        ("b", "Workout Game", "Arcade", None, "1", 0, 0.0, 3),
        ("c", "Tarot Daily", "Lifestyle", None, "80", 2, 3.3, 8),
        ("e", "Budget Planner", "Finance", None, "12,345", 40, 4.0, 6),
        ("d", "Dating Sim", "Simulation", None, "5", 5, 5.0, 10),
    ]
    parts = [rows[0::3], rows[1::3], rows[2::3]]
    return [spark.createDataFrame(p, schemas.APPS) for p in parts]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_in_any_order_equals_full_rebuild(spark, taxonomy):
    batches = _batches(spark)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = _rows(classify_rows(everything, taxonomy))
    assert len(want) == 6
    for order in itertools.permutations(range(3)):
        table = classify_rows(batches[order[0]], taxonomy)
        for i in order[1:]:
            table = merge(table, batches[i], taxonomy)
        assert _rows(table) == want, order


def test_merging_a_batch_again_changes_nothing(spark, taxonomy):
    batches = _batches(spark)
    table = merge(classify_rows(batches[0], taxonomy), batches[1], taxonomy)
    once = _rows(table)
    assert _rows(merge(table, batches[1], taxonomy)) == once
    assert _rows(merge(table, batches[0], taxonomy)) == once
