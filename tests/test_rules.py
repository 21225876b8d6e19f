import pytest
from pyspark.sql import functions as F

from appmotif import schemas
from appmotif import taxonomy as tx
from appmotif.functions.installs import installs_lenient, installs_strict
from appmotif.operators import classify as cl
from appmotif.operators.dedup import dedup_first, duplicate_keys
from appmotif.operators.quality import require_valid_taxonomy

import reference as ref

INSTALL_CASES = ["1000", " 12 ", "+5", "-3", "1,000+", "12.9", "1e3", "10M", "n/a", "1_000", "",
                 None, "99999999999999999999", " 500 ", "+", "-", "1,995+", "\t7\n", "٣"]


def test_install_parsers_match_their_rules(spark):
    df = spark.createDataFrame([(v,) for v in INSTALL_CASES], "v string")
    got = df.select("v", installs_strict("v").alias("s"), installs_lenient("v").alias("l")).collect()
    for r in got:
        assert r["s"] == ref.strict(r["v"]), r["v"]
        assert r["l"] == ref.lenient(r["v"]), r["v"]
    by = {r["v"]: (r["s"], r["l"]) for r in got}
    assert by["1,000+"] == (0, 1000) and by["12.9"] == (0, 12) and by["10M"] == (0, 10)
    assert by[None] == (0, None) and by["+5"] == (5, 5) and by["1e3"] == (0, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.APPS)


def _genres_and_rules(taxonomy):
    genres = {r["genre"]: (r["psychographic_class"], r["motivational_driver"])
              for r in taxonomy.genres.collect()}
    rules = sorted((r.asDict() for r in taxonomy.keyword_rules.collect()),
                   key=lambda r: (r["priority"], r["keyword"]))
    return genres, rules


def test_classify_matches_reference_on_odd_titles(spark, taxonomy):
    # Made-up catalog rows covering substring hits, gates and casing.
    titles = ["Glove Shop", "Clock Pro", "Updating Tool", "İCON Pack", "ΣΟΦΙΑ chat", None, "",
              "Mega Game Love", "Workout File", "plain", "  friend  ", "TAROT\tcards"]
    genres = ["Tools", "Lifestyle", "Personalization", "NULL", "", None, "tools", "Puzzle ",
              "Puzzle", "Dating Sim", "Dating", "Educational", "Education", "Unknown Genre"]
    rows, i = [], 0
    for t in titles:
        for g in genres:
            rows.append((f"id{i}", t, g, None, "10", 1, 4.0, i))
            i += 1
    out = cl.classify(_rows(spark, rows), taxonomy).collect()
    gmap, rules = _genres_and_rules(taxonomy)
    for r in out:
        want = ref.classify(r["title"], r["genre"], gmap, rules)
        assert (r["psychographic_class"], r["motivational_driver"], r["classification_method"]) == want
        assert (r["psychographic_class"] == "PRAGMATIC") == (r["motivational_driver"] == "Achievement")


def test_every_genre_and_keyword(spark, taxonomy):
    gmap, rules = _genres_and_rules(taxonomy)
    assert len(gmap) == 122 and len(rules) == 48
    rows = [(f"g{i}", "x", g, None, None, None, None, i) for i, g in enumerate(sorted(gmap))]
    rows += [(f"k{i}", f"My {r['keyword'].upper()}z", "Lifestyle", None, None, None, None, 1000 + i)
             for i, r in enumerate(rules)]
    out = {r["OriginalID"]: r for r in cl.classify(_rows(spark, rows), taxonomy).collect()}
    for i, g in enumerate(sorted(gmap)):
        r = out[f"g{i}"]
        want = ref.classify("x", g, gmap, rules)
        assert (r["psychographic_class"], r["motivational_driver"], r["classification_method"]) == want
    for i, rule in enumerate(rules):
        assert out[f"k{i}"]["classification_method"] == ref.classify(
            f"My {rule['keyword'].upper()}z", "Lifestyle", gmap, rules)[2]


def test_classify_plan_has_no_python_and_no_shuffle(spark, taxonomy):
    df = cl.classify(_rows(spark, [("a", "chat", "Tools", None, None, None, None, 1)]), taxonomy)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_dedup_keeps_first_row_and_one_null_id(spark):
    rows = [("a", "t3", "g", None, None, None, None, 3), ("a", "t1", "g", None, None, None, None, 1),
            (None, "n2", "g", None, None, None, None, 2), (None, "n0", "g", None, None, None, None, 0),
            ("A", "t9", "g", None, None, None, None, 9), ("a ", "t5", "g", None, None, None, None, 5)]
    df = _rows(spark, rows).repartition(3)
    out = {r["OriginalID"]: r["title"] for r in dedup_first(df).collect()}
    assert out == {"a": "t1", None: "n0", "A": "t9", "a ": "t5"}
    twice = dedup_first(dedup_first(df))
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, dedup_first(df).collect()), key=repr)
    keys = {r["OriginalID"]: (r["n_rows"], r["first_src_order"], r["last_src_order"])
            for r in duplicate_keys(df).collect()}
    assert keys == {"a": (2, 1, 3), None: (2, 0, 2)}


def test_dedup_does_not_depend_on_partitioning(spark, small_dir):
    from appmotif.sources.tables import catalog_scan, table_path
    apps = catalog_scan(spark, table_path(small_dir, "apps"))
    a = sorted(map(tuple, dedup_first(apps.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, dedup_first(apps.repartition(7, "title")).collect()), key=repr)
    assert a == b


def test_catalog_scan_fails_on_schema_mismatch(spark, scratch):
    import pytest
    from appmotif.sources.tables import SchemaMismatchError, catalog_scan
    bad = spark.createDataFrame([("a", "t", "g", "c", "1", "many", 1.0, 1)],
                                "OriginalID string, title string, genre string, categories string, "
                                "realInstalls string, reviews string, score double, src_order long")
    bad.write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatchError):
        catalog_scan(spark, f"{scratch}/bad")


def test_jobs_stop_on_an_invalid_taxonomy(spark, small_dir, scratch):
    import pytest

    from appmotif.plans import catalog, stats
    from appmotif.taxonomy import InvalidTaxonomyError

    for name in ("apps", "genre_taxonomy", "keyword_rules", "driver_profiles"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "genre_taxonomy":  # made up for the test: a misspelt driver
            table = table.replace("Escape", "Escpe", "motivational_driver")
        table.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(InvalidTaxonomyError):
        stats.driver_distribution(spark, scratch)
    assert not all(r.ok for r in catalog.taxonomy_validate(spark, scratch).collect())


def test_taxonomy_of_any_size(spark, taxonomy):
    """20,000 made-up genres are looked up like the few of the real table."""
    genres = spark.range(20000).selectExpr("concat('g', id) AS genre", "'HEDONIC' AS psychographic_class",
                                           "'Escape' AS motivational_driver")
    apps = spark.createDataFrame([("a", "t", "g19999"), ("b", "t", "none")], "OriginalID string, title string, genre string")
    large = tx.Taxonomy(genres, taxonomy.keyword_rules, taxonomy.driver_profiles)
    require_valid_taxonomy(large)
    got = {r.OriginalID: r.motivational_driver for r in cl.classify(apps, large).collect()}
    assert got == {"a": "Escape", "b": "Achievement"}
    twice = tx.Taxonomy(genres.unionAll(genres.limit(1)), taxonomy.keyword_rules, taxonomy.driver_profiles)
    with pytest.raises(tx.InvalidTaxonomyError):
        cl.classify(apps, twice)
