"""Rule classification: genre table, title keywords, driver attributes.

Every app gets a psychographic class (HEDONIC or PRAGMATIC), a motivational
driver and the name of the rule that decided it:

1. an exact, case-sensitive genre-table lookup ('deterministic_genre'),
   or PRAGMATIC / Achievement ('default_fallback') for unknown genres;
2. for ambiguous genres only, the lower-cased title is searched for every
   keyword as a plain substring; the hit with the smallest priority
   overrides the label and the method, even if the label is unchanged.

The whole classification is one join against the genre table (a broadcast
hash join unless that table is large) plus one projection: the keyword rules are compiled into a CASE
expression, so no Python runs per row.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmotif import taxonomy as tx
from appmotif.functions.text import match_lower

LABEL_COLUMNS = ["psychographic_class", "motivational_driver", "classification_method"]
ATTRIBUTE_COLUMNS = ["primary_motivation", "emotional_payoff", "success_metric"]


def keyword_gate(genre: Column, taxonomy: tx.Taxonomy) -> Column:
    """True where title keywords may decide the label."""
    return genre.isNull() | genre.isin(*taxonomy.gate_genres)


def _rule_groups(taxonomy: tx.Taxonomy):
    """Consecutive rules with the same outcome, in the order they are tried."""
    key = lambda r: (r.priority, r.motivational_driver, r.psychographic_class,
                     r.classification_method)
    return [(k, [r.keyword for r in group])
            for k, group in groupby(taxonomy.rules(), key=key)]


def keyword_hit(title_match: Column, taxonomy: tx.Taxonomy) -> Column:
    """Struct (class, driver, method) of the winning keyword group, or NULL."""
    expr = None
    for (_, driver, klass, method), words in _rule_groups(taxonomy):
        cond = None
        for w in words:
            c = title_match.contains(F.lit(w))
            cond = c if cond is None else (cond | c)
        value = F.struct(F.lit(klass).alias("psychographic_class"),
                         F.lit(driver).alias("motivational_driver"),
                         F.lit(method).alias("classification_method"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None).cast(
            "struct<psychographic_class:string,motivational_driver:string,"
            "classification_method:string>")
    return expr


def keyword_hit_count(title_match: Column, taxonomy: tx.Taxonomy) -> Column:
    """Number of distinct keywords found in the matching title."""
    words = sorted({r.keyword for r in taxonomy.rules()})
    if not words:
        return F.lit(0)
    total = None
    for w in words:
        c = title_match.contains(F.lit(w)).cast("int")
        total = c if total is None else total + c
    return total


def _genre_table(taxonomy: tx.Taxonomy) -> DataFrame:
    g = taxonomy.genres.select(F.col("genre").alias("_genre"),
                               F.col("psychographic_class").alias("_genre_class"),
                               F.col("motivational_driver").alias("_genre_driver"))
    return taxonomy.lookup(g, "genre_taxonomy", key="_genre")


def genre_lookup(df: DataFrame, taxonomy: tx.Taxonomy, genre_col: str = "genre") -> DataFrame:
    """Adds class, driver and method from the exact genre lookup or the fallback."""
    g = _genre_table(taxonomy)
    joined = df.join(g, F.col(genre_col) == F.col("_genre"), "left")
    found = F.col("_genre").isNotNull()
    return (joined
            .withColumn("psychographic_class",
                        F.when(found, F.col("_genre_class")).otherwise(F.lit(tx.FALLBACK_CLASS)))
            .withColumn("motivational_driver",
                        F.when(found, F.col("_genre_driver")).otherwise(F.lit(tx.FALLBACK_DRIVER)))
            .withColumn("classification_method",
                        F.when(found, F.lit(tx.GENRE_METHOD)).otherwise(F.lit(tx.FALLBACK_METHOD)))
            .drop("_genre", "_genre_class", "_genre_driver"))


def keyword_refine(df: DataFrame, taxonomy: tx.Taxonomy) -> DataFrame:
    """Ambiguous-genre rows with their keyword hit count and winning group."""
    title_match = match_lower("title")
    hit = keyword_hit(title_match, taxonomy)
    return (df.where(keyword_gate(F.col("genre"), taxonomy))
            .select("OriginalID", "title", "genre",
                    keyword_hit_count(title_match, taxonomy).cast("int").alias("hit_keywords"),
                    hit.motivational_driver.alias("hit_driver"),
                    hit.classification_method.alias("hit_method")))


def classify(df: DataFrame, taxonomy: tx.Taxonomy) -> DataFrame:
    """Adds psychographic_class, motivational_driver and classification_method."""
    looked_up = genre_lookup(df, taxonomy)
    hit = F.when(keyword_gate(F.col("genre"), taxonomy),
                 keyword_hit(match_lower("title"), taxonomy))
    out = looked_up.withColumn("_hit", hit)
    for c in LABEL_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(f"_hit.{c}"), F.col(c)))
    return out.drop("_hit")


def driver_attributes(df: DataFrame, taxonomy: tx.Taxonomy) -> DataFrame:
    """Adds the driver's motivation, payoff and success metric ('-' if none)."""
    p = taxonomy.driver_profiles.select(
        F.col("motivational_driver").alias("_driver"),
        *[F.col(c).alias(f"_{c}") for c in ATTRIBUTE_COLUMNS])
    p = taxonomy.lookup(p, "driver_profiles", key="_driver")
    joined = df.join(p, F.col("motivational_driver") == F.col("_driver"), "left")
    for c in ATTRIBUTE_COLUMNS:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_{c}"), F.lit(tx.MISSING_ATTRIBUTE)))
    return joined.drop("_driver", *[f"_{c}" for c in ATTRIBUTE_COLUMNS])
