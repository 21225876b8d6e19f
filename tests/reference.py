"""Plain-Python statements of the rules, used as brute-force references."""

from __future__ import annotations

import json
import re

GATE = {None, "", "NULL", "Lifestyle", "Personalization", "Tools"}


def strict(v):
    if v is None:
        return 0
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", v)
    if not m:
        return 0
    x = int(m.group(1))
    return x if -2**63 <= x < 2**63 else 0


def lenient(v):
    if v is None:
        return None
    m = re.match(r"\s*(-?[0-9]+)", v.replace("+", "").replace(",", ""))
    if not m:
        return 0
    x = int(m.group(1))
    return x if -2**63 <= x < 2**63 else 0


def classify(title, genre, genres: dict, rules: list):
    """(class, driver, method) of one app; rules sorted by (priority, keyword)."""
    if genre in genres:
        klass, driver = genres[genre]
        method = "deterministic_genre"
    else:
        klass, driver, method = "PRAGMATIC", "Achievement", "default_fallback"
    if genre in GATE:
        t = (title or "").lower()
        for r in rules:
            if r["keyword"] in t:
                return r["psychographic_class"], r["motivational_driver"], r["classification_method"]
    return klass, driver, method


def _strict_object(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def bad_constant(c):
        raise ValueError(c)
    return json.loads(text, object_pairs_hook=pairs, parse_constant=bad_constant)


def parse(reply):
    """(outcome, class, driver, reasoning) of one reply."""
    start, end = reply.find("{"), reply.rfind("}")
    if start == -1 or end == -1:
        return ("unparseable", "ERROR", "ERROR", "Unparseable response: " + reply[:100])
    try:
        obj = _strict_object(reply[start:end + 1])
        if not isinstance(obj, dict):
            raise ValueError("not an object")
        if "psychographic" in obj and not isinstance(obj["psychographic"], str):
            raise ValueError("not a string")
    except ValueError:
        return ("exception", "ERROR", "ERROR", "Exception: ")

    def text(key):
        if key not in obj:
            return ""
        v = obj[key]
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))
    return ("parsed", obj.get("psychographic", "").upper(), text("motivational_driver"),
            text("reasoning"))
