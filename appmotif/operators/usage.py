"""Usage telemetry analytics: attention by driver, users, lateness, orphans.

Telemetry is by far the largest input and it is skewed: one messaging app
holds about a tenth of all events and a dozen popular apps about 28%.  The
operators therefore follow one pattern:

1. replayed events (whole-row copies) are removed with a hash aggregation
   over the event columns (partial aggregation; event ids spread evenly);
2. events are pre-aggregated per (day, app), (app, user) or similar keys
   *before* meeting the app dimension, so the join sees one row per key
   instead of one per event and a hot app cannot overload one join task;
3. the small joined result is aggregated per driver.

Exact distinct users are counted from (key, user) pre-aggregates; the
approximate variants merge HyperLogLog sketches built per (day, app).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmotif import taxonomy as tx

SECONDS = "decimal(22,2)"


def distinct_events(usage: DataFrame) -> DataFrame:
    """One row per event_id.

    A replay repeats its whole row, so removing identical rows removes the
    replays.  ``distinct`` groups on the columns themselves, which Spark
    runs as a hash aggregation with map-side combining (a by-key
    ``dropDuplicates`` keeps the other columns in a buffer and falls back
    to a sort-based aggregation).
    """
    return usage.distinct()


def with_usage_date(events: DataFrame) -> DataFrame:
    return events.withColumn("usage_date", F.to_date("ts"))


def app_drivers(classified: DataFrame) -> DataFrame:
    """App dimension: OriginalID to driver (one row per classified app)."""
    return classified.where(F.col("OriginalID").isNotNull()).select(
        "OriginalID", "motivational_driver")


def driver_catalog_share(classified: DataFrame) -> DataFrame:
    """Per driver present in the catalog: its share of all classified apps."""
    counts = classified.groupBy("motivational_driver").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return counts.select("motivational_driver",
                         (F.col("_n").cast("double") / total).alias("catalog_share"))


def _drivers_present(classified: DataFrame) -> list[str]:
    """Drivers occurring in the catalog: a handful of labels, read to the driver."""
    rows = (classified.select("motivational_driver").distinct()
            .limit(tx.MAX_CONFIG_ROWS + 1).collect())
    if len(rows) > tx.MAX_CONFIG_ROWS:
        raise tx.TaxonomyTooLargeError("too many distinct drivers in the catalog")
    return sorted(r[0] for r in rows if r[0] is not None) + (
        [None] if any(r[0] is None for r in rows) else [])


def daily_app_seconds(events: DataFrame) -> DataFrame:
    """Counted seconds per (usage_date, OriginalID); NULL active time is not counted."""
    return (with_usage_date(events).where(F.col("active_seconds").isNotNull())
            .groupBy("usage_date", "OriginalID")
            .agg(F.sum("active_seconds").alias("active_seconds")))


def daily_driver_seconds(events: DataFrame, classified: DataFrame) -> DataFrame:
    """Counted seconds per (usage_date, driver) for drivers with usage that day."""
    per_app = daily_app_seconds(events).join(app_drivers(classified), "OriginalID")
    return (per_app.groupBy("usage_date", "motivational_driver")
            .agg(F.sum("active_seconds").cast(SECONDS).alias("active_seconds")))


def daily_time_share(events: DataFrame, classified: DataFrame) -> DataFrame:
    """Per (day with counted usage, driver in the catalog): time and catalog shares.

    Every catalog driver gets a row on every day, with share 0 when it had
    no counted time; the drivers are a few labels, expanded per day with a
    literal array rather than a join.
    """
    drivers = _drivers_present(classified)
    days = daily_driver_seconds(events, classified).groupBy("usage_date").agg(
        F.sum("active_seconds").cast("double").alias("_day_total"),
        F.map_from_entries(F.collect_list(F.struct("motivational_driver", "active_seconds"))).alias("_seconds"))
    grid = days.select("usage_date", "_day_total", "_seconds",
                       F.explode(F.array(*[F.lit(d) for d in drivers])).alias("motivational_driver"))
    joined = grid.join(F.broadcast(driver_catalog_share(classified)), "motivational_driver", "left")
    # A day whose counted time is all zero gives every driver share 0.
    seconds = F.col("_seconds")[F.col("motivational_driver")].cast("double")
    share = F.coalesce(F.try_divide(seconds, F.col("_day_total")), F.lit(0.0))
    return joined.select("usage_date", "motivational_driver", share.alias("time_share"),
                         F.coalesce(F.col("catalog_share"), F.lit(0.0)).alias("catalog_share"))


def attention_gap(events: DataFrame, classified: DataFrame) -> DataFrame:
    out = daily_time_share(events, classified)
    return out.withColumn("gap", F.col("time_share") - F.col("catalog_share"))


def attention_gap_total(events: DataFrame, classified: DataFrame) -> DataFrame:
    """Over the whole period: each driver's share of time against its catalog share."""
    per_app = (events.where(F.col("active_seconds").isNotNull())
               .groupBy("OriginalID").agg(F.sum("active_seconds").alias("active_seconds")))
    sums = (per_app.join(app_drivers(classified), "OriginalID")
            .groupBy("motivational_driver").agg(F.sum("active_seconds").alias("active_seconds")))
    out = (driver_catalog_share(classified).join(sums, "motivational_driver", "left")
           .withColumn("active_seconds",
                       F.coalesce(F.col("active_seconds"), F.lit(0)).cast(SECONDS)))
    total = F.sum("active_seconds").over(Window.partitionBy()).cast("double")
    return out.select("motivational_driver", "active_seconds",
                      F.try_divide(F.col("active_seconds").cast("double"), total).alias("time_share"),
                      "catalog_share").withColumn("gap", F.col("time_share") - F.col("catalog_share"))


def share_moving_average(shares: DataFrame, days: int = 7) -> DataFrame:
    """Adds avg_7d: mean time_share over the driver's rows in the trailing window."""
    w = (Window.partitionBy("motivational_driver")
         .orderBy(F.unix_date("usage_date")).rangeBetween(-(days - 1), 0))
    return shares.select("usage_date", "motivational_driver", "time_share",
                         F.avg("time_share").over(w).alias("avg_7d"))


def top_apps_by_active_time(events: DataFrame, classified: DataFrame, k: int = 10) -> DataFrame:
    """The k apps with the most counted time in each driver, with distinct users."""
    counted = events.where(F.col("active_seconds").isNotNull())
    per_user = counted.groupBy("OriginalID", "user_id").agg(
        F.sum("active_seconds").alias("_s"))
    per_app = per_user.groupBy("OriginalID").agg(
        F.sum("_s").cast(SECONDS).alias("active_seconds"),
        F.count(F.lit(1)).alias("n_users"))
    w = Window.partitionBy("motivational_driver").orderBy(
        F.col("active_seconds").desc(), F.col("OriginalID").asc())
    return (per_app.join(app_drivers(classified), "OriginalID")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("motivational_driver", "rank", "OriginalID", "active_seconds", "n_users"))


def user_driver_affinity(events: DataFrame, classified: DataFrame) -> DataFrame:
    """Per user: total counted time, its split across the four drivers, top driver."""
    counted = events.where(F.col("active_seconds").isNotNull())
    per_app = counted.groupBy("user_id", "OriginalID").agg(F.sum("active_seconds").alias("_s"))
    per_driver = (per_app.join(app_drivers(classified), "OriginalID")
                  .groupBy("user_id", "motivational_driver").agg(F.sum("_s").alias("_s")))
    seconds = {d: F.sum(F.when(F.col("motivational_driver") == d, F.col("_s"))) for d in tx.DRIVERS}
    out = per_driver.groupBy("user_id").agg(
        F.sum("_s").cast(SECONDS).alias("total_seconds"),
        *[s.alias(f"_{d}") for d, s in seconds.items()],
        # Most seconds first; equal seconds go to the alphabetically first driver.
        F.min(F.struct(-F.col("_s"), F.col("motivational_driver"))).alias("_top"))
    total = F.col("total_seconds").cast("double")
    shares = [F.when(total != 0, F.coalesce(F.col(f"_{d}").cast("double"), F.lit(0.0)) / total)
              .alias(f"{d.lower()}_share") for d in tx.DRIVERS]
    return out.select("user_id", "total_seconds", *shares,
                      F.col("_top.motivational_driver").alias("top_driver"))


def late_arrivals(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of ts: events, late events, events stamped before ts, largest delay."""
    delay = F.expr("timestampdiff(MICROSECOND, ts, ingested_at)") / F.lit(1e6)
    return (with_usage_date(events).withColumn("_delay", delay)
            .groupBy("usage_date").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.sum((F.col("_delay") > late_after_seconds).cast("long")).alias("n_late"),
                F.sum((F.col("ingested_at") < F.col("ts")).cast("long")).alias("n_before"),
                F.max("_delay").cast("double").alias("max_delay_seconds")))


def orphan_apps(events: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Telemetry app ids matching no catalog id exactly (NULL ids as one group)."""
    per_user = events.groupBy("OriginalID", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("active_seconds").alias("_s"))
    known = catalog_ids.where(F.col("OriginalID").isNotNull()).select("OriginalID").distinct()
    orphans = per_user.join(known, "OriginalID", "left_anti")
    return orphans.groupBy("OriginalID").agg(
        F.sum("_n").alias("n_events"), F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast(SECONDS).alias("active_seconds"))


def daily_active_users_approx(usage: DataFrame, classified: DataFrame,
                              lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per (day, driver) from merged HLL sketches.

    Distinct users are not changed by replays, so no event dedup is needed:
    one sketch per (day, app) is built with partial aggregation, joined to
    the app dimension, and the sketches of a driver's apps are merged.
    """
    sketches = (with_usage_date(usage).groupBy("usage_date", "OriginalID")
                .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_sk")))
    merged = (sketches.join(app_drivers(classified), "OriginalID")
              .groupBy("usage_date", "motivational_driver")
              .agg(F.hll_union_agg("_sk").alias("_sk")))
    return merged.select("usage_date", "motivational_driver",
                         F.hll_sketch_estimate("_sk").alias("approx_users"))


def active_time_quantiles(events: DataFrame, classified: DataFrame) -> DataFrame:
    """Event count and p50, p90 and p99 of active time per driver.

    Events are counted per app and duration before they meet the app
    dimension.  The quantiles come from running counts over a driver's
    distinct durations, whose number levels off as events grow.
    """
    counts = (events.where(F.col("active_seconds").isNotNull())
              .groupBy("OriginalID", "active_seconds").agg(F.count(F.lit(1)).alias("_n"))
              .join(app_drivers(classified), "OriginalID")
              .groupBy("motivational_driver", "active_seconds").agg(F.sum("_n").alias("_n")))
    driver = Window.partitionBy("motivational_driver")
    ranked = (counts.withColumn("_upto", F.sum("_n").over(driver.orderBy("active_seconds")))
              .withColumn("_total", F.sum("_n").over(driver)))
    return ranked.groupBy("motivational_driver").agg(
        F.max("_total").alias("n_events"),
        *[F.min(F.when(F.col("_upto") >= F.ceil(q * F.col("_total")), F.col("active_seconds")))
          .cast("decimal(12,2)").alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Apps holding more than ``min_share`` of all distinct events with an app id.

    Counts per app are exact (a hash aggregation with map-side combine over
    at most one row per app and partition), so the reported counts carry no
    sketch error.  The total is a scalar subquery over the same per-app
    counts, so no step gathers the per-app rows into one task.
    """
    per_app = (events.where(F.col("OriginalID").isNotNull())
               .groupBy("OriginalID").agg(F.count(F.lit(1)).alias("approx_events")))
    total = per_app.agg(F.sum("approx_events")).scalar()
    return per_app.where(F.col("approx_events") > F.lit(min_share) * total)
