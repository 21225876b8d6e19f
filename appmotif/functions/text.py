"""Text forms used for matching, embedding and prompting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_lower(c: Column | str) -> Column:
    """Lower-cased by Unicode default rules, NULL as ''.

    Spark's ``lower`` follows the Unicode default full case mapping
    ('İ' becomes 'i' plus a combining dot, a final sigma becomes 'ς').
    """
    return F.coalesce(F.lower(_col(c)), F.lit(""))


def match_raw(c: Column | str) -> Column:
    """Unchanged, NULL as '' (no trimming, no case change)."""
    return F.coalesce(_col(c), F.lit(""))


def none_text(c: Column | str) -> Column:
    """The value as text, with NULL printed as 'None'."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def embedding_text(title: Column | str = "title", genre: Column | str = "genre") -> Column:
    """The text sent to the embedding service for one app."""
    return F.concat(F.lit("App Name: "), none_text(title),
                    F.lit(" | Category: "), none_text(genre))
