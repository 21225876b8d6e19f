"""Model audit of the rule labels: prompts, replies, verdicts and agreement.

A sample of apps is shown to a language model together with the label
definitions and the labels the rules gave them; the model answers with a
JSON verdict.  Agreement between the two is a consistency check (the
prompt shows the current labels, so it is not an independent accuracy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmotif import taxonomy as tx
from appmotif.functions import verdict as V
from appmotif.functions.text import none_text
from appmotif.operators.inference import ReplyStore, latest_by_key, store_answers


def audit_prompt(title: Column, genre: Column, app_id: Column, klass: Column,
                 driver: Column) -> Column:
    """The audit prompt for one app; missing values print as 'None'."""
    classes = ", ".join(tx.CLASSES)
    drivers = ", ".join(tx.DRIVERS)
    return F.concat(
        F.lit("You review how mobile apps are labelled by why people use them.\n"
              f"Psychographic class, one of: {classes}. HEDONIC apps are used for "
              "enjoyment, PRAGMATIC apps to get a task done.\n"
              f"Motivational driver, one of: {drivers}. Achievement means getting "
              "things done, Connection means being with other people, Escape means "
              "fun and distraction, Growth means building a skill or habit.\n\n"
              "App title: "), none_text(title),
        F.lit("\nStore genre: "), none_text(genre),
        F.lit("\nPackage id: "), none_text(app_id),
        F.lit("\nCurrent labels: class "), none_text(klass),
        F.lit(", driver "), none_text(driver),
        F.lit("\n\nAnswer with one JSON object with the keys \"psychographic\", "
              "\"motivational_driver\" and \"reasoning\" (one sentence)."))


def audit_prompts(sample: DataFrame) -> DataFrame:
    """(OriginalID, prompt) for sampled apps carrying title, genre and labels."""
    return sample.select("OriginalID", audit_prompt(
        F.col("title"), F.col("genre"), F.col("OriginalID"),
        F.col("psychographic_class"), F.col("motivational_driver")).alias("prompt"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per app, the reply with the latest replied_at (ties: the smallest text)."""
    return latest_by_key(replies.withColumnRenamed("replied_at", "answered_at"),
                         "OriginalID", "reply", "answered_at")


def generate_replies(prompts: DataFrame, recorded: DataFrame, store: ReplyStore | None,
                     backend=None) -> DataFrame:
    """The reply in force for each prompted app: (OriginalID, reply).

    ``recorded`` holds replies already received (OriginalID, replied_at,
    reply).  Only prompts without a recorded or stored reply go to the
    backend; its answers are appended to the store before anything reads
    them, so a rerun reuses them.  Apps that end with no reply are left out.
    """
    ids = prompts.select("OriginalID")
    known = recorded.select("OriginalID", F.col("replied_at").alias("answered_at"), "reply")
    if store is not None:
        known = known.unionByName(store.read().withColumnRenamed("value", "reply"))
    known = known.join(ids, "OriginalID", "left_semi")
    if backend is not None and store is not None:
        missing = prompts.join(known.select("OriginalID"), "OriginalID", "left_anti")
        store_answers(missing, backend, "prompt", store)
        known = (recorded.select("OriginalID", F.col("replied_at").alias("answered_at"), "reply")
                 .unionByName(store.read().withColumnRenamed("value", "reply"))
                 .join(ids, "OriginalID", "left_semi"))
    return latest_by_key(known, "OriginalID", "reply", "answered_at")


def parse_replies(replies: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict columns of each reply, compared with the rule labels (NULL if none)."""
    parsed = replies.withColumn("_v", V.parse_verdict(F.col("reply")))
    joined = parsed.join(labels.select("OriginalID", "psychographic_class", "motivational_driver"),
                         "OriginalID", "left")
    return joined.select(
        "OriginalID", "reply", F.col("_v.outcome").alias("outcome"),
        "psychographic_class", "motivational_driver",
        F.col("_v.llm_psychographic").alias("llm_psychographic"),
        F.col("_v.llm_driver").alias("llm_driver"),
        F.col("_v.llm_reasoning").alias("llm_reasoning"),
        V.audit_matched(F.col("_v.llm_psychographic"), F.col("_v.llm_driver"),
                        F.col("psychographic_class"), F.col("motivational_driver"))
        .alias("audit_matched"))


def agreement_rate(log: DataFrame) -> DataFrame:
    """n_audited, n_matched, n_error and the unrounded agreement percentage."""
    out = log.agg(F.count(F.lit(1)).alias("n_audited"),
                  F.count_if(F.col("audit_matched") == 1).alias("n_matched"),
                  F.count_if(F.col("llm_psychographic") == V.ERROR_LABEL).alias("n_error"))
    return out.withColumn("agreement_pct", F.try_divide(
        F.lit(100.0) * F.col("n_matched"), F.col("n_audited").cast("double")))


def confusion(log: DataFrame) -> DataFrame:
    return log.groupBy("motivational_driver", "llm_driver").agg(F.count(F.lit(1)).alias("n_apps"))


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Replies per parse outcome, with model-error replies; every outcome appears."""
    is_err = F.coalesce(F.col("reply").startswith(V.MODEL_ERROR_PREFIX), F.lit(False))
    aggs = []
    for i, o in enumerate(V.OUTCOMES):
        hit = F.col("outcome") == o
        aggs += [F.count_if(hit).alias(f"n{i}"), F.count_if(hit & is_err).alias(f"e{i}")]
    sums = parsed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"n{i}").alias("n_replies"),
                              F.col(f"e{i}").alias("n_model_errors"))
                     for i, o in enumerate(V.OUTCOMES)])
    return sums.select(F.inline(rows))
