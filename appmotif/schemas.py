"""Declared schemas of the inputs and published tables."""

from pyspark.sql import types as T

APPS = T.StructType([
    T.StructField("OriginalID", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("realInstalls", T.StringType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("src_order", T.LongType()),
])

GENRE_TAXONOMY = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("psychographic_class", T.StringType()),
    T.StructField("motivational_driver", T.StringType()),
])

KEYWORD_RULES = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("motivational_driver", T.StringType()),
    T.StructField("psychographic_class", T.StringType()),
    T.StructField("classification_method", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

DRIVER_PROFILES = T.StructType([
    T.StructField("motivational_driver", T.StringType()),
    T.StructField("primary_motivation", T.StringType()),
    T.StructField("emotional_payoff", T.StringType()),
    T.StructField("success_metric", T.StringType()),
])

APP_VECTORS = T.StructType([
    T.StructField("OriginalID", T.StringType()),
    T.StructField("embedded_at", T.TimestampNTZType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

AUDIT_REPLIES = T.StructType([
    T.StructField("OriginalID", T.StringType()),
    T.StructField("replied_at", T.TimestampNTZType()),
    T.StructField("reply", T.StringType()),
])

APP_USAGE = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("OriginalID", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("active_seconds", T.DecimalType(12, 2)),
])

DEVICE_REGISTRATIONS = T.StructType([
    T.StructField("registration_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("device_model", T.StringType()),
])

TABLES = {
    "apps": APPS,
    "genre_taxonomy": GENRE_TAXONOMY,
    "keyword_rules": KEYWORD_RULES,
    "driver_profiles": DRIVER_PROFILES,
    "app_vectors": APP_VECTORS,
    "audit_replies": AUDIT_REPLIES,
    "app_usage": APP_USAGE,
    "device_registrations": DEVICE_REGISTRATIONS,
}

# Column order of the classified catalog (the published table keeps
# src_order so that row order survives; CSV exports leave it out).
CLASSIFIED_COLUMNS = [
    "OriginalID", "title", "genre", "categories", "realInstalls", "reviews",
    "score", "src_order", "psychographic_class", "motivational_driver",
    "primary_motivation", "emotional_payoff", "success_metric",
    "classification_method",
]
MAPPED_COLUMNS = CLASSIFIED_COLUMNS + ["embedding_x", "embedding_y"]
EXPORT_COLUMNS = [c for c in MAPPED_COLUMNS if c != "src_order"]
MAP_POINT_COLUMNS = [
    "OriginalID", "title", "genre", "realInstalls", "reviews", "score",
    "psychographic_class", "motivational_driver", "primary_motivation",
    "emotional_payoff", "success_metric", "embedding_x", "embedding_y",
]
AUDIT_LOG_COLUMNS = [
    "OriginalID", "title", "genre", "psychographic_class",
    "motivational_driver", "llm_psychographic", "llm_driver",
    "llm_reasoning", "audit_matched",
]

CLASSIFIED = T.StructType(
    [APPS[c] for c in APPS.names] + [
        T.StructField(c, T.StringType()) for c in CLASSIFIED_COLUMNS[8:]])
MAPPED = T.StructType(list(CLASSIFIED.fields) + [
    T.StructField("embedding_x", T.DoubleType()),
    T.StructField("embedding_y", T.DoubleType()),
])
AUDIT_LOG = T.StructType(
    [T.StructField(c, T.StringType()) for c in AUDIT_LOG_COLUMNS[:-1]]
    + [T.StructField("audit_matched", T.IntegerType())])
