from pyspark.sql import functions as F

from appmotif import schemas
from appmotif.operators.embedding import EMBEDDING_DIM
from appmotif.operators.inference import CallableBackend
from appmotif.plans import pipeline, stats
from appmotif.sources import published


def test_report_counts_what_the_run_wrote(spark, small_dir, scratch):
    """The stored vectors leave some apps out; a made-up live backend answers for those."""
    dimensions = EMBEDDING_DIM
    live = CallableBackend(lambda text: [float(len(text) % 7 + i % 3) for i in range(dimensions)])
    plain = pipeline.run_pipeline(spark, small_dir, f"{scratch}/plain", max_iter=5)
    out = pipeline.run_pipeline(spark, small_dir, f"{scratch}/live", embed_backend=live, max_iter=5)
    report = {r["stage"]: r for r in published.read_published(spark, out["run_report"]).collect()}
    counts = {r["stage"]: r["n_rows"] for r in stats.stage_counts(spark, small_dir).collect()}
    stored = {r["stage"]: r["n_rows"] for r in published.read_published(spark, plain["run_report"]).collect()}
    on_map = published.read_published(spark, out["classified_map"], schemas.MAPPED)
    assert set(report) == {"classify", "embed", "project", "audit", "publish", "total"}
    assert report["total"]["n_rows"] == counts["loaded"] and report["classify"]["n_rows"] == counts["unique"]
    assert report["publish"]["n_rows"] == on_map.count() == counts["unique"]
    assert stored["embed"] == counts["embedded"] < report["embed"]["n_rows"]
    assert report["project"]["n_rows"] == on_map.where(F.col("embedding_x").isNotNull()).count()
    assert report["audit"]["n_rows"] == published.read_published(spark, out["audit_log"]).count()
    seconds = {stage: r["elapsed_seconds"] for stage, r in report.items()}
    assert all(0 <= s <= seconds["total"] for s in seconds.values()) and seconds["total"] > 0
