"""Usage telemetry jobs: attention by driver, users, lateness and orphan ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from appmotif.operators import usage as U
from appmotif.plans import reference_sql as R
from appmotif.plans.inputs import Inputs
from appmotif.session import checkpoint_dir


class _Dimension:
    """The app dimension of one usage job, classified once and materialised.

    Usage jobs use the classified catalog several times (join dimension,
    driver list, catalog shares); writing its two needed columns once to
    the checkpoint folder means the catalog is deduplicated and classified
    in a single pass per job.
    """

    def __init__(self, inp: Inputs):
        checkpoint_dir(inp.spark)
        self.classified_apps = inp.classified_apps.select(
            "OriginalID", "motivational_driver").checkpoint()
        self.usage = inp.usage
        self.apps = inp.apps


def _counted(spark: SparkSession, tables_dir: str, *columns: str):
    """The app dimension and the distinct events, of which only ``columns`` are read."""
    dim = _Dimension(Inputs(spark, tables_dir))
    return dim, U.distinct_events(dim.usage.select("event_id", *columns))


def attention_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and driver: share of active time against share of the catalog."""
    inp, events = _counted(spark, tables_dir, "OriginalID", "ts", "active_seconds")
    return U.attention_gap(events, inp.classified_apps)


_DRIVER_SHARES = """drivers AS (
  SELECT motivational_driver, count(*)::DOUBLE / (SELECT count(*) FROM labelled) AS catalog_share
  FROM labelled GROUP BY motivational_driver)"""

_DAILY_SHARES = f"""{R.COUNTED_EVENTS},
{_DRIVER_SHARES},
sums AS (SELECT usage_date, motivational_driver, sum(active_seconds) AS s FROM counted GROUP BY 1, 2),
days AS (SELECT usage_date, sum(s) AS total FROM sums GROUP BY 1),
shares AS (
  SELECT d.usage_date, r.motivational_driver,
         COALESCE(CAST(s.s AS DOUBLE) / CAST(d.total AS DOUBLE), 0.0) AS time_share,
         r.catalog_share
  FROM days d CROSS JOIN drivers r
  LEFT JOIN sums s ON s.usage_date = d.usage_date AND s.motivational_driver = r.motivational_driver)"""

ATTENTION_GAP_SQL = f"""
WITH {_DAILY_SHARES}
SELECT usage_date, motivational_driver, time_share, catalog_share, time_share - catalog_share AS gap
FROM shares"""


def attention_gap_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the whole period: each driver's time share against its catalog share."""
    inp, events = _counted(spark, tables_dir, "OriginalID", "active_seconds")
    return U.attention_gap_total(events, inp.classified_apps)


ATTENTION_GAP_TOTAL_SQL = f"""
WITH {R.COUNTED_EVENTS},
{_DRIVER_SHARES},
sums AS (SELECT motivational_driver, sum(active_seconds) AS s FROM counted GROUP BY 1)
SELECT r.motivational_driver, CAST(COALESCE(s.s, 0) AS DECIMAL(22,2)) AS active_seconds,
       CAST(COALESCE(s.s, 0) AS DOUBLE) / (SELECT CAST(sum(active_seconds) AS DOUBLE) FROM counted)
         AS time_share,
       r.catalog_share,
       CAST(COALESCE(s.s, 0) AS DOUBLE) / (SELECT CAST(sum(active_seconds) AS DOUBLE) FROM counted)
         - r.catalog_share AS gap
FROM drivers r LEFT JOIN sums s ON s.motivational_driver = r.motivational_driver"""


def driver_share_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily time share per driver with its trailing seven-day average."""
    inp, events = _counted(spark, tables_dir, "OriginalID", "ts", "active_seconds")
    return U.share_moving_average(U.daily_time_share(events, inp.classified_apps))


DRIVER_SHARE_MOVING_AVG_SQL = f"""
WITH {_DAILY_SHARES}
SELECT usage_date, motivational_driver, time_share,
       avg(time_share) OVER (PARTITION BY motivational_driver ORDER BY usage_date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7d
FROM shares"""


def top_apps_by_active_time(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The apps with the most active time in each driver."""
    inp, events = _counted(spark, tables_dir, "OriginalID", "user_id", "active_seconds")
    return U.top_apps_by_active_time(events, inp.classified_apps, k)


TOP_APPS_BY_ACTIVE_TIME_SQL = f"""
WITH {R.COUNTED_EVENTS},
per_app AS (SELECT OriginalID, motivational_driver, sum(active_seconds) AS s,
                   count(DISTINCT user_id) AS n_users FROM counted GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY motivational_driver ORDER BY s DESC, OriginalID) AS rk
      FROM per_app)
SELECT motivational_driver, CAST(rk AS INTEGER) AS rank, OriginalID,
       CAST(s AS DECIMAL(22,2)) AS active_seconds, n_users
FROM r WHERE rk <= 10"""


def user_driver_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: how active time splits across the four drivers."""
    inp, events = _counted(spark, tables_dir, "OriginalID", "user_id", "active_seconds")
    return U.user_driver_affinity(events, inp.classified_apps)


USER_DRIVER_AFFINITY_SQL = f"""
WITH {R.COUNTED_EVENTS},
per AS (SELECT user_id, motivational_driver, sum(active_seconds) AS s FROM counted GROUP BY 1, 2),
u AS (SELECT user_id, sum(s) AS total,
             sum(s) FILTER (WHERE motivational_driver = 'Achievement') AS a,
             sum(s) FILTER (WHERE motivational_driver = 'Connection') AS c,
             sum(s) FILTER (WHERE motivational_driver = 'Escape') AS e,
             sum(s) FILTER (WHERE motivational_driver = 'Growth') AS g,
             first(motivational_driver ORDER BY s DESC, motivational_driver) AS top_driver
      FROM per GROUP BY user_id)
SELECT user_id, CAST(total AS DECIMAL(22,2)) AS total_seconds,
  CASE WHEN total <> 0 THEN CAST(COALESCE(a, 0) AS DOUBLE) / CAST(total AS DOUBLE) END AS achievement_share,
  CASE WHEN total <> 0 THEN CAST(COALESCE(c, 0) AS DOUBLE) / CAST(total AS DOUBLE) END AS connection_share,
  CASE WHEN total <> 0 THEN CAST(COALESCE(e, 0) AS DOUBLE) / CAST(total AS DOUBLE) END AS escape_share,
  CASE WHEN total <> 0 THEN CAST(COALESCE(g, 0) AS DOUBLE) / CAST(total AS DOUBLE) END AS growth_share,
  top_driver
FROM u"""


def usage_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: events that arrived late or stamped before their start."""
    _, events = _counted(spark, tables_dir, "ts", "ingested_at")
    return U.late_arrivals(events)


USAGE_LATE_ARRIVALS_SQL = """
WITH events AS (SELECT DISTINCT * FROM app_usage)
SELECT CAST(ts AS DATE) AS usage_date, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 3600000000) AS n_late,
       count(*) FILTER (WHERE ingested_at < ts) AS n_before,
       max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM events GROUP BY 1"""


def usage_orphan_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry app ids that match no catalog app, with their volume."""
    inp, events = _counted(spark, tables_dir, "OriginalID", "user_id", "active_seconds")
    return U.orphan_apps(events, inp.apps)


USAGE_ORPHAN_APPS_SQL = """
WITH events AS (SELECT DISTINCT * FROM app_usage)
SELECT e.OriginalID, count(*) AS n_events, count(DISTINCT e.user_id) AS n_users,
       CAST(COALESCE(sum(e.active_seconds), 0) AS DECIMAL(22,2)) AS active_seconds
FROM events e WHERE NOT EXISTS (SELECT 1 FROM apps a WHERE a.OriginalID = e.OriginalID)
GROUP BY e.OriginalID"""


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct daily users per driver."""
    dim = _Dimension(Inputs(spark, tables_dir))
    return U.daily_active_users_approx(dim.usage, dim.classified_apps)


def active_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of time per usage interval for each driver."""
    inp, events = _counted(spark, tables_dir, "OriginalID", "active_seconds")
    return U.active_time_quantiles(events, inp.classified_apps)


def heavy_hitter_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps that each take more than one percent of all telemetry events."""
    _, events = _counted(spark, tables_dir, "OriginalID")
    return U.heavy_hitters(events)


HEAVY_HITTER_APPS_SQL = """
WITH events AS (SELECT DISTINCT * FROM app_usage WHERE OriginalID IS NOT NULL),
per_app AS (SELECT OriginalID, count(*) AS approx_events FROM events GROUP BY 1)
SELECT * FROM per_app WHERE approx_events > 0.01 * (SELECT count(*) FROM events)"""
