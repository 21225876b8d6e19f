import datetime as dt
import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from appmotif import schemas
from appmotif.operators import usage as U


def _usage(spark):
    # Made-up telemetry: replays, NULL time, an unknown id, case variants and a late event.
    t = dt.datetime(2026, 1, 1, 10, 0, 0)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 7, "chat", t, t + dt.timedelta(seconds=5), Decimal("10.00")),
        (1, 7, "chat", t, t + dt.timedelta(seconds=5), Decimal("10.00")),
        (2, 8, "chat", t + h, t + h, Decimal("5.50")),
        (3, 7, "game", t, t + 3 * h, Decimal("2.25")),
        (4, 9, "game", t + 24 * h, t + 24 * h - dt.timedelta(seconds=3), None),
        (5, 9, "Chat", t, t, Decimal("1.00")),
        (6, 9, None, t, t, Decimal("4.00")),
        (7, 8, "tool", t + 24 * h, t + 25 * h, Decimal("3.00")),
        (8, 8, "tool", t + 48 * h, t + 48 * h, Decimal("0.00")),
    ]
    return spark.createDataFrame(rows, schemas.APP_USAGE)


def _classified(spark):
    return spark.createDataFrame(
        [("chat", 1, "HEDONIC", "Connection", "m"), ("game", 2, "HEDONIC", "Escape", "m"),
         ("tool", 3, "PRAGMATIC", "Achievement", "m"), ("idle", 4, "HEDONIC", "Growth", "m")],
        "OriginalID string, src_order long, psychographic_class string, "
        "motivational_driver string, classification_method string")


def _counted_pandas(spark):
    u = _usage(spark).toPandas().drop_duplicates("event_id")
    c = _classified(spark).toPandas()[["OriginalID", "motivational_driver"]]
    m = u.merge(c, on="OriginalID")
    m = m[m.active_seconds.notna()].copy()
    m["usage_date"] = pd.to_datetime(m.ts).dt.date
    m["active_seconds"] = m.active_seconds.astype(float)
    return m, c


def test_attention_gap_matches_pandas(spark):
    events = U.distinct_events(_usage(spark))
    got = {(r["usage_date"], r["motivational_driver"]): r for r in
           U.attention_gap(events, _classified(spark)).collect()}
    m, c = _counted_pandas(spark)
    catalog = c.groupby("motivational_driver").size() / len(c)
    for day, g in m.groupby("usage_date"):
        total = g.active_seconds.sum()
        for d in catalog.index:
            share = g[g.motivational_driver == d].active_seconds.sum() / total if total else 0.0
            r = got[(day, d)]
            assert math.isclose(r["time_share"], share, abs_tol=1e-12)
            assert math.isclose(r["gap"], share - catalog[d], abs_tol=1e-12)
    assert len(got) == m.usage_date.nunique() * len(catalog)


def test_totals_affinity_orphans_and_lateness(spark):
    events = U.distinct_events(_usage(spark))
    classified = _classified(spark)
    tot = {r["motivational_driver"]: r for r in U.attention_gap_total(events, classified).collect()}
    assert tot["Growth"]["active_seconds"] == Decimal("0.00")
    assert tot["Connection"]["active_seconds"] == Decimal("15.50")
    assert math.isclose(sum(r["time_share"] for r in tot.values()), 1.0)
    aff = {r["user_id"]: r for r in U.user_driver_affinity(events, classified).collect()}
    assert aff[7]["top_driver"] == "Connection" and math.isclose(aff[7]["escape_share"], 2.25 / 12.25)
    assert aff[8]["total_seconds"] == Decimal("8.50")
    orphans = {r["OriginalID"]: (r["n_events"], r["n_users"], r["active_seconds"])
               for r in U.orphan_apps(events, classified).collect()}
    assert orphans == {"Chat": (1, 1, Decimal("1.00")), None: (1, 1, Decimal("4.00"))}
    late = {r["usage_date"]: r for r in U.late_arrivals(events).collect()}
    d0 = dt.date(2026, 1, 1)
    assert (late[d0]["n_events"], late[d0]["n_late"], late[d0]["n_before"]) == (5, 1, 0)
    assert late[dt.date(2026, 1, 2)]["n_before"] == 1


def test_top_apps_and_heavy_hitters(spark):
    events = U.distinct_events(_usage(spark))
    top = U.top_apps_by_active_time(events, _classified(spark), 1).collect()
    assert {(r["motivational_driver"], r["OriginalID"], r["n_users"]) for r in top} == {
        ("Connection", "chat", 2), ("Escape", "game", 1), ("Achievement", "tool", 1)}
    hh = {r["OriginalID"]: r["approx_events"] for r in U.heavy_hitters(events, 0.2).collect()}
    assert hh == {"chat": 2, "game": 2, "tool": 2}


def test_approximate_users_and_quantiles_within_bounds(spark, mid_dir):
    from appmotif.plans import usage as plans
    from appmotif.plans.inputs import Inputs
    inp = Inputs(spark, mid_dir)
    approx = plans.daily_active_users_approx(spark, mid_dir).toPandas()
    ev = inp.usage.dropDuplicates(["event_id"]).join(U.app_drivers(inp.classified_apps), "OriginalID")
    exact = (ev.groupBy(F.to_date("ts").alias("usage_date"), "motivational_driver")
             .agg(F.count_distinct("user_id").alias("n")).toPandas())
    m = approx.merge(exact, on=["usage_date", "motivational_driver"])
    assert len(m) == len(exact) == len(approx)
    rel = (m.approx_users - m.n).abs() / m.n
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15
    q = plans.active_time_quantiles(spark, mid_dir).collect()
    vals = ev.where(F.col("active_seconds").isNotNull()).toPandas()
    for r in q:
        v = sorted(vals[vals.motivational_driver == r["motivational_driver"]].active_seconds)
        n = len(v)
        assert r["n_events"] == n
        for name, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_quantiles_are_group_values_of_the_exact_rank(spark):
    # Made-up telemetry: one app with 1,000 intervals, another driver with a single one.
    rows = [(i, "chat", Decimal(i % 250)) for i in range(1000)] + [(5000, "game", Decimal("7.25"))]
    events = spark.createDataFrame(rows, "event_id long, OriginalID string, active_seconds decimal(12,2)")
    got = {r.motivational_driver: tuple(r)[1:] for r in U.active_time_quantiles(events, _classified(spark)).collect()}
    assert got["Connection"] == (1000, Decimal("124.00"), Decimal("224.00"), Decimal("247.00"))
    assert got["Escape"] == (1, *[Decimal("7.25")] * 3)


def test_plans_read_only_needed_columns(spark, small_dir):
    from appmotif.plans import stats, usage

    def scans(df, table):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [line for line in plan.splitlines() if "FileScan" in line and table in line]

    scan, = scans(usage.attention_gap(spark, small_dir), "app_usage")
    assert "user_id" not in scan and "ingested_at" not in scan
    scan, = scans(stats.driver_distribution(spark, small_dir), "apps.parquet")
    assert "title" in scan and "genre" in scan and "reviews" not in scan and "categories" not in scan
