"""How users move between drivers: by platform, over weeks and within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmotif.operators import usage as U
from appmotif.plans import reference_sql as R
from appmotif.plans.inputs import Inputs
from appmotif.session import checkpoint_dir

SESSION_GAP_MINUTES = 30


def _inputs(spark: SparkSession, tables_dir: str, *columns: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """App drivers, distinct events with a known active time, and device registrations."""
    inp = Inputs(spark, tables_dir)
    checkpoint_dir(spark)
    drivers = inp.classified_apps.select("OriginalID", "motivational_driver").checkpoint()
    events = U.distinct_events(inp.usage.select("event_id", "OriginalID", "active_seconds", *columns))
    return drivers, events.where("active_seconds IS NOT NULL"), inp.table("device_registrations")


def platform_attention_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, platform and driver: share of active time against share of the catalog.

    A registration holds from its time until the user's next one, so each
    event meets at most one; usage before a user's first is 'unknown'.
    """
    drivers, events, devices = _inputs(spark, tables_dir, "user_id", "ts")
    periods = (devices.groupBy("user_id", "registered_at").agg(F.max_by("platform", "registration_id").alias("platform"))
               .withColumn("until", F.lead("registered_at").over(Window.partitionBy("user_id").orderBy("registered_at")))
               .withColumnRenamed("user_id", "_user"))
    during = ((F.col("user_id") == F.col("_user")) & (F.col("ts") >= F.col("registered_at"))
              & (F.col("until").isNull() | (F.col("ts") < F.col("until"))))
    per_app = (events.join(periods, during, "left")
               .groupBy(F.to_date("ts").alias("usage_date"), F.coalesce("platform", F.lit("unknown")).alias("platform"), "OriginalID")
               .agg(F.sum("active_seconds").alias("s")))
    per_driver = (per_app.join(U.app_drivers(drivers), "OriginalID")
                  .groupBy("usage_date", "platform", "motivational_driver").agg(F.sum("s").alias("s")))
    # A handful of drivers, so every day and platform gets a row for each of them.
    catalog = U.driver_catalog_share(drivers)
    every = catalog.agg(F.collect_list(F.struct("motivational_driver", "catalog_share"))).scalar()
    days = (per_driver.groupBy("usage_date", "platform")
            .agg(F.sum("s").cast("double").alias("total"), F.map_from_entries(F.collect_list(F.struct("motivational_driver", "s"))).alias("by"))
            .select("*", every.alias("every")).select("*", F.explode("every").alias("d")))
    seconds = F.coalesce(F.col("by")[F.col("d.motivational_driver")].cast("double"), F.lit(0.0))
    return days.select("usage_date", "platform", "d.*", F.try_divide(seconds, F.col("total")).alias("time_share")).select(
        "usage_date", "platform", "motivational_driver", "time_share", "catalog_share",
        (F.col("time_share") - F.col("catalog_share")).alias("gap"))


PLATFORM_ATTENTION_GAP_SQL = f"""
WITH {R.COUNTED_EVENTS},
drivers AS (SELECT motivational_driver, count(*)::DOUBLE / (SELECT count(*) FROM labelled) AS catalog_share
            FROM labelled GROUP BY 1),
placed AS (SELECT c.event_id, any_value(c.usage_date) AS usage_date, any_value(c.motivational_driver) AS motivational_driver,
                  any_value(c.active_seconds) AS active_seconds,
                  COALESCE(arg_max({{'p': d.platform}}, (d.registered_at, d.registration_id)).p, 'unknown') AS platform
           FROM counted c LEFT JOIN device_registrations d ON d.user_id = c.user_id AND d.registered_at <= c.ts
           GROUP BY c.event_id),
days AS (SELECT usage_date, platform, sum(active_seconds) AS total FROM placed GROUP BY 1, 2),
sums AS (SELECT usage_date, platform, motivational_driver, sum(active_seconds) AS s FROM placed GROUP BY 1, 2, 3)
SELECT y.usage_date, y.platform, r.motivational_driver,
       CASE WHEN y.total <> 0 THEN COALESCE(s.s, 0)::DOUBLE / y.total::DOUBLE END AS time_share, r.catalog_share,
       CASE WHEN y.total <> 0 THEN COALESCE(s.s, 0)::DOUBLE / y.total::DOUBLE END - r.catalog_share AS gap
FROM days y CROSS JOIN drivers r LEFT JOIN sums s ON s.usage_date = y.usage_date AND s.platform = y.platform
  AND s.motivational_driver = r.motivational_driver"""


def driver_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and starting week: how many of its new users come back in each later week."""
    drivers, events, _ = _inputs(spark, tables_dir, "user_id", "ts")
    day = F.to_date("ts")
    monday = F.date_sub(day, F.weekday(day))
    weeks = (events.groupBy("OriginalID", "user_id", monday.alias("week")).agg(F.count(F.lit(1)))
             .join(U.app_drivers(drivers), "OriginalID").select("motivational_driver", "user_id", "week").distinct())
    user = Window.partitionBy("motivational_driver", "user_id")
    active = (weeks.withColumn("cohort_week", F.min("week").over(user))
              .groupBy("motivational_driver", "cohort_week", "week").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    last = active.agg(F.max("week")).scalar()
    since = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = (active.groupBy("motivational_driver", "cohort_week")
               .agg(F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("n"))).alias("cohort_size"),
                    F.map_from_entries(F.collect_list(F.struct(since, "n"))).alias("by"))
               .withColumn("last", last)
               .withColumn("weeks_since", F.explode(F.sequence(F.lit(0), F.floor(F.datediff("last", "cohort_week") / 7).cast("int")))))
    n_active = F.coalesce(F.col("by")[F.col("weeks_since")], F.lit(0))
    return cohorts.select("motivational_driver", "cohort_week", "weeks_since", "cohort_size", n_active.alias("n_active"),
                          (n_active / F.col("cohort_size")).alias("retention"))


DRIVER_COHORT_RETENTION_SQL = f"""
WITH {R.COUNTED_EVENTS},
weeks AS (SELECT DISTINCT motivational_driver, user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM counted),
joined AS (SELECT *, min(week) OVER (PARTITION BY motivational_driver, user_id) AS cohort_week FROM weeks),
sizes AS (SELECT motivational_driver, cohort_week, count(DISTINCT user_id) AS cohort_size FROM joined GROUP BY 1, 2),
grid AS (SELECT s.*, CAST(unnest(range(0, (SELECT max(week) FROM weeks) - cohort_week + 1, 7)) / 7 AS INTEGER) AS weeks_since FROM sizes s),
counts AS (SELECT g.motivational_driver, g.cohort_week, g.weeks_since, g.cohort_size, count(j.user_id) AS n_active
           FROM grid g LEFT JOIN joined j ON j.motivational_driver = g.motivational_driver AND j.cohort_week = g.cohort_week
             AND j.week - j.cohort_week = 7 * g.weeks_since GROUP BY ALL)
SELECT *, n_active / cohort_size::DOUBLE AS retention FROM counts"""


def driver_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the next app used within a session serves another driver.

    A session ends when a user's next event starts more than half an hour later.
    """
    drivers, events, _ = _inputs(spark, tables_dir, "user_id", "ts")
    user = Window.partitionBy("user_id").orderBy("ts", "event_id")
    pairs = (events.join(U.app_drivers(drivers), "OriginalID")
             .select(F.col("motivational_driver").alias("from_driver"), F.lead("motivational_driver").over(user).alias("to_driver"),
                     F.timestamp_diff("MICROSECOND", F.col("ts"), F.lead("ts").over(user)).alias("gap"))
             .where(F.col("gap") <= SESSION_GAP_MINUTES * 60_000_000))
    counts = pairs.groupBy("from_driver", "to_driver").agg(F.count(F.lit(1)).alias("n_transitions"))
    return counts.withColumn("share", F.col("n_transitions") / F.sum("n_transitions").over(Window.partitionBy("from_driver")))


DRIVER_TRANSITIONS_SQL = f"""
WITH {R.COUNTED_EVENTS},
pairs AS (SELECT motivational_driver AS from_driver, lead(motivational_driver) OVER w AS to_driver, lead(ts) OVER w - ts AS gap
          FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT from_driver, to_driver, count(*) AS n_transitions FROM pairs WHERE gap <= INTERVAL {SESSION_GAP_MINUTES} MINUTE GROUP BY 1, 2)
SELECT *, n_transitions / (sum(n_transitions) OVER (PARTITION BY from_driver))::DOUBLE AS share FROM n"""
