"""Shared pieces of the DuckDB reference SQL used to test the jobs.

Each job module keeps its own reference query as a top-level constant
named after the query; the common table expressions they start from are
defined here once.  The SQL reads the input tables as views named after
them (apps, genre_taxonomy, ...).

DuckDB lower-cases 'İ' to a plain 'i', while Spark (and Unicode default
casing) gives 'i' plus a combining dot, so the matching text replaces it
first.
"""

TITLE_MATCH = "lower(replace(coalesce({t}, ''), 'İ', 'i' || chr(775)))"

GATE = "({g} IS NULL OR {g} IN ('', 'NULL', 'Lifestyle', 'Personalization', 'Tools'))"

DEDUP = """dedup AS (
  SELECT OriginalID, title, genre, categories, realInstalls, reviews, score, src_order
  FROM (SELECT *, row_number() OVER (PARTITION BY OriginalID ORDER BY src_order) AS rn_
        FROM apps)
  WHERE rn_ = 1)"""

STRICT = ("COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') "
          "AS BIGINT), 0)")
LENIENT = ("CASE WHEN {c} IS NULL THEN NULL ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract("
           "replace(replace({c}, '+', ''), ',', ''), '^\\s*(-?[0-9]+)', 1), '') AS BIGINT), 0) END")


def labels(src: str, out: str) -> str:
    """CTEs labelling every row of ``src`` into ``out`` (keyed by src_order)."""
    order = "lpad(CAST(k.priority AS VARCHAR), 10, '0') || k.keyword"
    return f"""{out}_lookup AS (
  SELECT b.*, g.genre IS NOT NULL AS g_found_, g.psychographic_class AS g_class_,
         g.motivational_driver AS g_driver_
  FROM {src} b LEFT JOIN genre_taxonomy g ON b.genre = g.genre),
{out}_hit AS (
  SELECT b.src_order,
         arg_min(k.psychographic_class, {order}) AS h_class_,
         arg_min(k.motivational_driver, {order}) AS h_driver_,
         arg_min(k.classification_method, {order}) AS h_method_
  FROM {src} b JOIN keyword_rules k
    ON contains({TITLE_MATCH.format(t='b.title')}, k.keyword)
  WHERE {GATE.format(g='b.genre')}
  GROUP BY b.src_order),
{out} AS (
  SELECT l.* EXCLUDE (g_found_, g_class_, g_driver_),
    COALESCE(h.h_class_, CASE WHEN l.g_found_ THEN l.g_class_ ELSE 'PRAGMATIC' END)
      AS psychographic_class,
    COALESCE(h.h_driver_, CASE WHEN l.g_found_ THEN l.g_driver_ ELSE 'Achievement' END)
      AS motivational_driver,
    COALESCE(h.h_method_, CASE WHEN l.g_found_ THEN 'deterministic_genre'
                               ELSE 'default_fallback' END) AS classification_method
  FROM {out}_lookup l LEFT JOIN {out}_hit h ON l.src_order = h.src_order)"""


LABELLED = DEDUP + ",\n" + labels("dedup", "labelled")

CATALOG = LABELLED + """,
catalog AS (
  SELECT c.OriginalID, c.title, c.genre, c.categories, c.realInstalls, c.reviews, c.score,
         c.src_order, c.psychographic_class, c.motivational_driver,
         COALESCE(p.primary_motivation, '-') AS primary_motivation,
         COALESCE(p.emotional_payoff, '-') AS emotional_payoff,
         COALESCE(p.success_metric, '-') AS success_metric,
         c.classification_method
  FROM labelled c LEFT JOIN driver_profiles p ON c.motivational_driver = p.motivational_driver)"""

# Counted usage: one row per distinct event whose app is a classified app
# (exact id match) and whose active time is known, with the app's driver.
COUNTED_EVENTS = LABELLED + """,
events AS (SELECT DISTINCT * FROM app_usage),
counted_any AS (
  SELECT e.*, CAST(e.ts AS DATE) AS usage_date, l.motivational_driver
  FROM events e JOIN labelled l ON e.OriginalID = l.OriginalID),
counted AS (SELECT * FROM counted_any WHERE active_seconds IS NOT NULL)"""
