from pyspark.sql import functions as F

from appmotif.functions.verdict import parse_verdict
from appmotif.operators import audit as A
from appmotif.sources.tables import read_table

import reference as ref

# Made-up model replies covering the parse cases.
ODD_REPLIES = [
    '{"psychographic": "hedonic", "motivational_driver": "Escape", "reasoning": "x"}',
    'x {"psychographic": 5} y', '{"psychographic": null}', '{"a":1} or {"b":2}',
    "{'psychographic': 'A'}", '{"psychographic": "A", "psychographic": "B"}', "} {",
    "no braces", "", "LLM error: timed out", '{"motivational_driver": [1, 2]}',
    '{"psychographic": "p", "motivational_driver": 5, "reasoning": null}',
    '[{"psychographic": "p"}]', '{"psychographic": "straße"}', '{"a":1}, {"b":2}',
    'Here:\n```json\n{\n "psychographic": "pragmatic",\n "motivational_driver": "Achievement"\n}\n```',
    '{"psychographic": " HEDONIC ", "motivational_driver": " Escape", "reasoning": ""}',
    '{"psychographic": "X", "reasoning": {"k": true}}', "{" + "y" * 300,
]


def _check(rows):
    for r in rows:
        want = ref.parse(r["reply"])
        got = (r["outcome"], r["llm_psychographic"], r["llm_driver"], r["llm_reasoning"])
        if want[0] == "exception":
            assert got[:3] == want[:3] and got[3].startswith("Exception: "), r["reply"]
        else:
            assert got == want, r["reply"]


def test_parse_matches_reference_on_odd_replies(spark):
    df = spark.createDataFrame([(r,) for r in ODD_REPLIES], "reply string")
    _check(df.select("reply", parse_verdict(F.col("reply")).alias("v")).select("reply", "v.*").collect())


def test_parse_matches_reference_on_recorded_replies(spark, mid_dir):
    replies = read_table(spark, mid_dir, "audit_replies").select("reply").distinct()
    _check(replies.select("reply", parse_verdict(F.col("reply")).alias("v")).select("reply", "v.*").collect())


def test_latest_reply_and_agreement(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    replies = spark.createDataFrame([
        ("a", t0, '{"psychographic": "HEDONIC", "motivational_driver": "Escape"}'),
        ("a", t0 + dt.timedelta(hours=1), "zzz"),
        ("a", t0 + dt.timedelta(hours=1), "LLM error: timed out"),
        ("b", t0, '{"psychographic": "pragmatic", "motivational_driver": "Achievement"}')],
        "OriginalID string, replied_at timestamp_ntz, reply string")
    latest = {r["OriginalID"]: r["reply"] for r in A.latest_replies(replies).collect()}
    assert latest == {"a": "LLM error: timed out",
                      "b": '{"psychographic": "pragmatic", "motivational_driver": "Achievement"}'}
    labels = spark.createDataFrame([("a", "HEDONIC", "Escape"), ("b", "PRAGMATIC", "Achievement")],
                                   "OriginalID string, psychographic_class string, motivational_driver string")
    log = A.parse_replies(A.latest_replies(replies), labels)
    rate = A.agreement_rate(log).first()
    assert (rate["n_audited"], rate["n_matched"], rate["n_error"]) == (2, 1, 1)
    assert rate["agreement_pct"] == 50.0
    empty = A.agreement_rate(log.limit(0)).first()
    assert empty["agreement_pct"] is None
    outcomes = {r["outcome"]: (r["n_replies"], r["n_model_errors"])
                for r in A.outcome_counts(log).collect()}
    assert outcomes == {"unparseable": (1, 1), "exception": (0, 0), "parsed": (1, 0)}


def test_prompt_contains_labels_and_none(spark):
    df = spark.createDataFrame([("com.x", None, "Tools", "PRAGMATIC", "Achievement")],
                               "OriginalID string, title string, genre string, "
                               "psychographic_class string, motivational_driver string")
    p = A.audit_prompts(df).first()["prompt"]
    for s in ["HEDONIC", "PRAGMATIC", "Achievement", "Connection", "Escape", "Growth", "None",
              "Tools", "com.x", "psychographic", "motivational_driver", "reasoning"]:
        assert s in p


def test_generated_replies_are_stored_and_reused(spark, scratch):
    from pyspark.sql import types as T
    from appmotif.operators.inference import CallableBackend, ReplyStore
    prompts = spark.createDataFrame([("a", "p1"), ("b", "p2"), ("c", "p3")], "OriginalID string, prompt string")
    recorded = spark.createDataFrame([("a", None, "old")], "OriginalID string, replied_at timestamp_ntz, reply string")
    store = ReplyStore(spark, f"{scratch}/store", "value", T.StringType())
    backend = CallableBackend(lambda text: "reply to " + text)
    first = {r["OriginalID"]: r["reply"] for r in A.generate_replies(prompts, recorded, store, backend).collect()}
    assert first == {"a": "old", "b": "reply to p2", "c": "reply to p3"}
    assert store.read().count() == 2
    A.generate_replies(prompts, recorded, store, backend).collect()
    assert store.read().count() == 2


def test_text_after_the_object_is_an_error(spark):
    # Made-up replies whose first and last brace enclose more than one JSON object.
    replies = ['[{"psychographic": "A"}] or [{"psychographic": "B"}]', '{"psychographic": "A"}] text }']
    rows = spark.createDataFrame([(r,) for r in replies], "reply string").select(parse_verdict(F.col("reply")).alias("v"))
    assert [r.v.llm_psychographic for r in rows.collect()] == ["ERROR", "ERROR"]


def test_taxonomy_revision(spark, mid_dir):
    from collections import Counter, defaultdict

    from appmotif.plans import audit, catalog
    verdict = {r.OriginalID: r.llm_driver for r in audit.parse_audit_verdicts(spark, mid_dir).collect()}
    genre = {r.OriginalID: r.genre for r in catalog.dedup_catalog(spark, mid_dir).collect()}
    apps, votes = defaultdict(list), defaultdict(Counter)
    for r in catalog.classify_apps(spark, mid_dir).collect():
        if r.classification_method in ("deterministic_genre", "default_fallback") and genre[r.OriginalID] is not None:
            apps[genre[r.OriginalID]].append(r.motivational_driver)
            if r.OriginalID is not None and verdict.get(r.OriginalID) in ("Achievement", "Connection", "Escape", "Growth"):
                votes[genre[r.OriginalID]][verdict[r.OriginalID]] += 1
    rows = audit.taxonomy_revision(spark, mid_dir).collect()
    assert {r.genre for r in rows} == set(apps) and len(rows) == len(apps)
    for r in rows:
        named, total = votes[r.genre].most_common(1)[0] if votes[r.genre] else (None, 0), sum(votes[r.genre].values())
        wanted = named[0] if total >= 5 and 2 * named[1] > total else apps[r.genre][0]
        assert (r.current_driver, r.n_apps, r.n_verdicts) == (apps[r.genre][0], len(apps[r.genre]), total)
        assert r.n_agree == votes[r.genre][r.current_driver] and r.proposed_driver == wanted
        assert r.proposed_class == ("PRAGMATIC" if wanted == "Achievement" else "HEDONIC")
        assert r.n_relabelled == (r.n_apps if wanted != r.current_driver else 0)
