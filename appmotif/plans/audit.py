"""Audit jobs: prompts, model replies, parsed verdicts, agreement and the audit log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmotif import schemas
from appmotif.functions.verdict import parse_verdict
from appmotif.operators import audit as A
from appmotif.operators import rank
from appmotif.operators.classify import classify
from appmotif.operators.dedup import dedup_first
from appmotif.operators.inference import ReplyStore
from appmotif.plans import reference_sql as R
from appmotif.plans.inputs import Inputs
from appmotif.plans.stats import AUDIT_PER_GROUP
from appmotif.session import checkpoint_dir, job_dir
from appmotif.sources import published
from appmotif.taxonomy import DRIVERS, FALLBACK_METHOD, GENRE_METHOD, PRAGMATIC_DRIVER

log = logging.getLogger(__name__)


def _sample(inp: Inputs, per_group: int = AUDIT_PER_GROUP) -> DataFrame:
    # At most per_group rows per driver, and the drivers are a handful of
    # labels, so the sample is small enough to broadcast.
    return F.broadcast(rank.first_per_group(inp.labelled, per_group=per_group))


def audit_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit prompt of each sampled app."""
    return A.audit_prompts(_sample(Inputs(spark, tables_dir)))


def _replies(inp: Inputs, store: ReplyStore | None = None, backend=None) -> DataFrame:
    prompts = A.audit_prompts(_sample(inp))
    return A.generate_replies(prompts, inp.replies, store, backend)


def llm_audit_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model reply in force for each sampled app (recorded replies)."""
    return _replies(Inputs(spark, tables_dir))


LLM_AUDIT_REPLIES_SQL = f"""
WITH {R.LABELLED},
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY motivational_driver ORDER BY src_order) AS rk
                     FROM labelled) WHERE rk <= {AUDIT_PER_GROUP}),
r AS (SELECT OriginalID, reply,
             row_number() OVER (PARTITION BY OriginalID ORDER BY replied_at DESC, reply) AS rn
      FROM audit_replies)
SELECT s.OriginalID, r.reply FROM s JOIN r ON s.OriginalID = r.OriginalID AND r.rn = 1"""


def parse_audit_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed verdict of every app's latest reply, compared with the rule labels."""
    inp = Inputs(spark, tables_dir)
    parsed = A.parse_replies(A.latest_replies(inp.replies), inp.classified_apps)
    return parsed.select("OriginalID", "llm_psychographic", "llm_driver", "llm_reasoning",
                         "audit_matched")


def audit_log_frame(inp: Inputs, store: ReplyStore | None = None, backend=None) -> DataFrame:
    """The audit log rows: sampled apps with a reply, their verdict and match flag."""
    sample = _sample(inp)
    parsed = A.parse_replies(_replies(inp, store, backend), inp.classified_apps)
    log_rows = sample.select("OriginalID", "title", "genre").join(
        parsed.drop("reply", "outcome"), "OriginalID")
    return log_rows.select(*schemas.AUDIT_LOG_COLUMNS)


def audit_job(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """Audit branch: sample, obtain verdicts, parse, compare and publish the log.

    Recorded replies are reused; with a live ``backend`` only sampled apps
    without a reply are requested, and the answers are stored before use.
    """
    inp = Inputs(spark, tables_dir)
    root = job_dir(spark, tables_dir, "audit")
    store = ReplyStore(spark, f"{root}/reply_store", "value", T.StringType())
    published.publish(audit_log_frame(inp, store, backend), f"{root}/audit_log", key="OriginalID")
    audit_log = published.read_published(spark, f"{root}/audit_log", schemas.AUDIT_LOG)
    rate = A.agreement_rate(audit_log).first()
    log.info("audit agreement: %s of %s matched (%s%%), %s errors", rate["n_matched"],
             rate["n_audited"], rate["agreement_pct"], rate["n_error"])
    return audit_log


def audit_agreement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of audited apps where the model agrees with both rule labels."""
    return A.agreement_rate(audit_log_frame(Inputs(spark, tables_dir)))


def audit_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule drivers against model drivers over the audited sample."""
    return A.confusion(audit_log_frame(Inputs(spark, tables_dir)))


def audit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model replies by parse outcome, with the model-error replies among them."""
    inp = Inputs(spark, tables_dir)
    parsed = A.latest_replies(inp.replies).withColumn("outcome", parse_verdict(F.col("reply")).outcome)
    return A.outcome_counts(parsed)


def taxonomy_revision(spark: SparkSession, tables_dir: str, least_verdicts: int = 5) -> DataFrame:
    """What the audit verdicts say about each genre's driver, with a proposed driver.

    The driver that more than half of a genre's verdicts name is proposed if
    there are at least ``least_verdicts``.  The proposed genre table is
    published next to the job's other tables; the current one stays as it is.
    """
    inp = Inputs(spark, tables_dir)
    rows = dedup_first(inp.apps.select("OriginalID", "title", "genre", "src_order"))
    apps = classify(rows, inp.taxonomy).where(
        F.col("classification_method").isin(GENRE_METHOD, FALLBACK_METHOD) & F.col("genre").isNotNull())
    verdicts = parse_audit_verdicts(spark, tables_dir).where(F.col("llm_driver").isin(*DRIVERS))
    votes = (apps.join(verdicts.select("OriginalID", "llm_driver"), "OriginalID").groupBy("genre", "llm_driver")
             .agg(F.count(F.lit(1)).alias("n")).groupBy("genre")
             .agg(F.sum("n").alias("n_verdicts"), F.max(F.struct("n", "llm_driver")).alias("top"),
                  F.map_from_entries(F.collect_list(F.struct("llm_driver", "n"))).alias("by")))
    changed = (F.col("n_verdicts") >= least_verdicts) & (2 * F.col("top.n") > F.col("n_verdicts"))
    out = (apps.groupBy("genre").agg(F.first("motivational_driver").alias("current_driver"), F.count(F.lit(1)).alias("n_apps"))
           .join(votes, "genre", "left")
           .withColumn("proposed_driver", F.when(changed, F.col("top.llm_driver")).otherwise(F.col("current_driver")))
           .select("genre", "current_driver", "n_apps", F.coalesce("n_verdicts", F.lit(0)).alias("n_verdicts"),
                   F.coalesce(F.col("by")[F.col("current_driver")], F.lit(0)).alias("n_agree"), "proposed_driver",
                   F.when(F.col("proposed_driver") == PRAGMATIC_DRIVER, "PRAGMATIC").otherwise("HEDONIC").alias("proposed_class"),
                   F.when(F.col("proposed_driver") != F.col("current_driver"), F.col("n_apps")).otherwise(0).alias("n_relabelled")))
    checkpoint_dir(spark)
    out = out.checkpoint()
    new = out.where("n_relabelled > 0").select("genre", F.col("proposed_class").alias("_class"), F.col("proposed_driver").alias("_driver"))
    table = inp.taxonomy.genres.join(new, "genre", "full").select(
        "genre", F.coalesce("_class", "psychographic_class").alias("psychographic_class"),
        F.coalesce("_driver", "motivational_driver").alias("motivational_driver"))
    published.publish(table, job_dir(spark, tables_dir, "proposed_genre_taxonomy"), key="genre")
    return out
