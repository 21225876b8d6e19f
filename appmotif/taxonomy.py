"""The rule taxonomy: genre table, keyword rules and driver profiles.

The taxonomy is configuration, held as three DataFrames.  Their sizes are
counted before anything is broadcast or compiled into an expression.  The
genre table and the driver profiles may have any size: large ones are
joined the way Spark sees fit.  Too many keyword rules fail loudly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.sources.tables import read_table

# The two classes and the four drivers a label may take.
CLASSES = ("HEDONIC", "PRAGMATIC")
DRIVERS = ("Achievement", "Connection", "Escape", "Growth")
# The driver that is PRAGMATIC; every other driver is HEDONIC.
PRAGMATIC_DRIVER = "Achievement"

# Genres whose apps are also searched for title keywords (besides a NULL
# genre): the ambiguous store genres, the empty text and the text 'NULL'.
KEYWORD_GATE_GENRES = ("", "NULL", "Lifestyle", "Personalization", "Tools")

# Label and method given to a genre the genre table does not know.
FALLBACK_CLASS = "PRAGMATIC"
FALLBACK_DRIVER = "Achievement"
FALLBACK_METHOD = "default_fallback"
GENRE_METHOD = "deterministic_genre"

# Shown for a driver attribute when the driver has no profile.
MISSING_ATTRIBUTE = "-"

# Largest table that is broadcast or compiled into an expression.
MAX_CONFIG_ROWS = 10_000


class TaxonomyTooLargeError(ValueError):
    """A taxonomy table is larger than a configuration table may be."""


class InvalidTaxonomyError(ValueError):
    """A taxonomy table failed validation."""


@dataclass
class KeywordRule:
    keyword: str
    motivational_driver: str
    psychographic_class: str
    classification_method: str
    priority: int


@dataclass
class Taxonomy:
    genres: DataFrame
    keyword_rules: DataFrame
    driver_profiles: DataFrame
    gate_genres: tuple[str, ...] = KEYWORD_GATE_GENRES
    _rules: list[KeywordRule] | None = field(default=None, repr=False)
    # Rows of the tables whose keys are known to be unique.
    sizes: dict[str, int] = field(default_factory=dict, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Taxonomy":
        return cls(read_table(spark, tables_dir, "genre_taxonomy"),
                   read_table(spark, tables_dir, "keyword_rules"),
                   read_table(spark, tables_dir, "driver_profiles"))

    def rules(self) -> list[KeywordRule]:
        """Keyword rules in the order they are tried: priority, then keyword.

        The rules table is configuration (a few dozen rows); it is read to
        the driver once, after a size check, and compiled into a CASE
        expression.
        """
        if self._rules is None:
            rows = self.keyword_rules.limit(MAX_CONFIG_ROWS + 1).collect()
            if len(rows) > MAX_CONFIG_ROWS:
                raise TaxonomyTooLargeError(
                    f"keyword_rules has more than {MAX_CONFIG_ROWS} rows")
            rules = [KeywordRule(r["keyword"], r["motivational_driver"],
                                 r["psychographic_class"],
                                 r["classification_method"], int(r["priority"]))
                     for r in rows]
            rules.sort(key=lambda r: (r.priority, r.keyword))
            self._rules = rules
        return self._rules

    def lookup(self, df: DataFrame, name: str, key: str | None = None) -> DataFrame:
        """``df`` for a lookup join, marked for broadcast if it is configuration-sized.

        With ``key``, the table must also hold each key once, so the join can
        never multiply catalog rows.  Tables that were validated are not read
        again for this.
        """
        n = self.sizes.get(name)
        if n is None:
            stats = df.agg(
                F.count(F.lit(1)).alias("n"),
                (F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("k")
                if key else F.lit(None).alias("k")).first()
            n = stats["n"]
            if key:
                if n and stats["k"] != n:
                    raise InvalidTaxonomyError(f"{name} holds a {key} value more than once")
                self.sizes[name] = n
        return F.broadcast(df) if n <= MAX_CONFIG_ROWS else df
