"""Parsing the auditor's free-text replies into verdict columns.

A reply is free text with (hopefully) one JSON object inside it.  The text
from the first '{' to the last '}' is taken and must be exactly one strict
JSON object (double quotes, unique keys, nothing after it).  Parsing uses
Spark's VARIANT functions, so it runs inside the JVM without Python:

* the slice is one JSON value with nothing after it only when both
  '[' + slice + ']' parses as an array of exactly one element and
  '{"v":' + slice + '}' parses too (text after the closing bracket of the
  first would be ignored);
* ``schema_of_variant`` then tells an object from other values, and a
  string field from a number, an array or a JSON null (``VOID``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_LABEL = "ERROR"
UNPARSEABLE_PREFIX = "Unparseable response: "
EXCEPTION_PREFIX = "Exception: "
MODEL_ERROR_PREFIX = "LLM error:"

OUTCOME_UNPARSEABLE = "unparseable"
OUTCOME_EXCEPTION = "exception"
OUTCOME_PARSED = "parsed"
OUTCOMES = (OUTCOME_UNPARSEABLE, OUTCOME_EXCEPTION, OUTCOME_PARSED)


def _field(obj: Column, name: str) -> tuple[Column, Column]:
    """(value variant, its schema) of a top-level field; both NULL if absent."""
    v = F.try_variant_get(obj, f"$.{name}", "variant")
    return v, F.schema_of_variant(v)


def _as_text(v: Column, schema: Column) -> Column:
    """A field as text: strings as given, JSON null as NULL, others as JSON text."""
    return (F.when(v.isNull(), F.lit(""))
            .when(schema == "VOID", F.lit(None).cast("string"))
            .when(schema == "STRING", F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def parse_verdict(reply: Column) -> Column:
    """Struct (outcome, llm_psychographic, llm_driver, llm_reasoning) of a reply."""
    start = F.instr(reply, "{")
    last = F.instr(F.reverse(reply), "}")
    end = F.length(reply) - last + 1
    missing = F.coalesce((start == 0) | (last == 0), F.lit(True))
    sliced = F.when(end >= start, F.substring(reply, start, end - start + 1)).otherwise(F.lit(""))
    wrapped = F.try_parse_json(F.concat(F.lit("["), sliced, F.lit("]")))
    one = F.coalesce(F.schema_of_variant(wrapped).startswith("ARRAY<"), F.lit(False)) & (
        F.coalesce(F.size(F.try_variant_get(wrapped, "$", "array<variant>")), F.lit(0)) == 1)
    one &= F.try_parse_json(F.concat(F.lit('{"v":'), sliced, F.lit("}"))).isNotNull()
    obj = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = one & F.coalesce(F.schema_of_variant(obj).startswith("OBJECT<"), F.lit(False))
    psy, psy_schema = _field(obj, "psychographic")
    psy_ok = psy.isNull() | F.coalesce(psy_schema == "STRING", F.lit(False))
    drv, drv_schema = _field(obj, "motivational_driver")
    rsn, rsn_schema = _field(obj, "reasoning")

    def verdict(outcome, klass, driver, reasoning):
        return F.struct(F.lit(outcome).alias("outcome"), klass.alias("llm_psychographic"),
                        driver.alias("llm_driver"), reasoning.alias("llm_reasoning"))

    err = F.lit(ERROR_LABEL)
    return (F.when(missing, verdict(OUTCOME_UNPARSEABLE, err, err,
                                    F.concat(F.lit(UNPARSEABLE_PREFIX),
                                             F.coalesce(F.substring(reply, 1, 100), F.lit("")))))
            .when(~is_object, verdict(OUTCOME_EXCEPTION, err, err,
                                      F.lit(EXCEPTION_PREFIX + "reply is not one strict JSON object")))
            .when(~psy_ok, verdict(OUTCOME_EXCEPTION, err, err,
                                   F.lit(EXCEPTION_PREFIX + "psychographic is not a string")))
            .otherwise(verdict(OUTCOME_PARSED,
                               F.when(psy.isNull(), F.lit("")).otherwise(
                                   F.upper(F.variant_get(psy, "$", "string"))),
                               _as_text(drv, drv_schema), _as_text(rsn, rsn_schema))))


def audit_matched(llm_class: Column, llm_driver: Column, rule_class: Column,
                  rule_driver: Column) -> Column:
    """1 when both model labels equal the rule labels exactly, else 0."""
    same = F.coalesce((llm_class == rule_class) & (llm_driver == rule_driver), F.lit(False))
    return same.cast("int")
