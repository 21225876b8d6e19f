"""Plain Python versions of what the operators compute, for small inputs."""

import re


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def license_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def phrase_places(text, phrase):
    found, parts = license_words(text), phrase.split()
    return [i for i in range(len(found)) if found[i : i + len(parts)] == parts]
