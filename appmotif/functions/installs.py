"""The two install-count parsers.

The catalog stores install counts as text ('12345', '1,000+', '10M', ...).
Two readings are in use and they deliberately disagree:

* the strict reading picks the most-installed apps to embed: only a whole
  string holding an integer counts, anything else is 0;
* the lenient reading ranks apps on the dashboard: plus signs and commas
  are removed and the leading integer is taken, so '1,000+' is 1000.

Both are plain column expressions, so they run inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole string: optional sign and ASCII digits, with outer white space.
_STRICT = r"^(?U)\s*([+-]?[0-9]+)\s*$"
# Leading integer after optional white space and an optional minus sign.
_LENIENT = r"^\s*(-?[0-9]+)"


def _to_long(text: Column) -> Column:
    return text.try_cast("bigint")


def installs_strict(col: Column | str) -> Column:
    """Whole-string integer install count, 0 otherwise (never NULL)."""
    col = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(col, _STRICT, 1)
    return F.coalesce(_to_long(F.nullif(digits, F.lit(""))), F.lit(0).cast("bigint"))


def installs_lenient(col: Column | str) -> Column:
    """Leading integer after removing '+' and ','; 0 if none; NULL stays NULL."""
    col = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(F.translate(col, "+,", ""), _LENIENT, 1)
    value = F.coalesce(_to_long(F.nullif(digits, F.lit(""))), F.lit(0).cast("bigint"))
    return F.when(col.isNull(), F.lit(None).cast("bigint")).otherwise(value)
