"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive and tags negative; how much depends on the
tag, and for words on the element they stand in.  The weights come from labelled pages: those that mark
their article themselves.  One linear scan finds the contiguous region with the highest sum.  Elements
that never hold article text (menus, forms, scripts, adverts, notices, comments) are left out before.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmotif.llm.words import slices
from appmotif.session import ship_package

#: Labelled pages that the weights are fitted on, at most.
LABELLED = 200

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no markup.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp"}
#: Elements that hold no article text.
_APART = _RAW | {"head", "nav", "aside", "footer", "form", "button", "select", "template", "svg", "dialog", "menu", "object"}
#: Words in class, id or role that mark such an element.
_MARKS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo "
             "cookie cookies disqus footer menu modal nav navigation navbar newsletter notice popup promo promotion related "
             "share sharing sidebar social sponsor sponsored subscribe".split())
#: Elements that stand within a line of text; all others end a block.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
              "time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
#: Of the marks, those that also rule out an article element.
_COMMENT = {"comment", "comments", "disqus"}
#: First words of names that tell of a page's layout, such as `no-sidebar`, and words that tell of a picture.
_LAYOUT, _PICTURE = {"has", "is", "no", "with", "without"}, {"figure", "image", "img", "photo", "picture"}
#: Elements whose end tag may be missing: a list item ends with the next one or its list, a paragraph with any block.
_OPEN_ENDED = {"li", "p"}


class Weights:
    """Scores of words by the element they stand in, and of tags by name."""

    def __init__(self, words: dict[str, float] | None = None, tags: dict[str, float] | None = None):
        self.words, self.tags = words or {}, tags or {}

    def word(self, element: str) -> float:
        return self.words.get(element, 1.0)

    def tag(self, name: str) -> float:
        return self.tags.get(name, -0.3)


def _apart(name: str, attributes: str, in_article: bool) -> bool:
    if name in _APART or name == "header" and not in_article:
        return True
    if name in ("main", "body", "html"):
        return False
    marks = _COMMENT if name == "article" else _MARKS
    found = (part for match in _NAMES.finditer(attributes) for part in match.groups() if part)
    for label in " ".join(found).lower().split():
        words = re.split(r"[_-]+", label)
        if not marks.isdisjoint(words) and words[0] not in _LAYOUT and _PICTURE.isdisjoint(words):
            return True
    return False


def _ends(skipped: str, kind: str, name: str, lists: int) -> bool:
    """Whether a tag ends a skipped list item or paragraph; `lists` counts the lists open within it."""
    if skipped == "p":
        return name not in _INLINE and name not in _VOID
    return not lists and (name == "li" or kind == "/" and name in ("ul", "ol", "menu"))


def _tokens(page: str) -> list[tuple[str, str, str, int]]:
    """Tags (kind `<` or `/`, name, attributes, end) and texts (kind ``, text, nothing, end) in order."""
    found, at, last = [], 0, page.rfind(">")
    while at < len(page):
        if at > last:  # no tag ends here any more
            found.append(("", page[at:], "", len(page)))
            break
        match = _TOKEN.match(page, at)
        at = match.end()
        if match[2]:
            name = match[2].lower()
            found.append((match[1] or "<", name, match[3], at))
            if name in _RAW and not match[1]:
                close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
                if close:
                    at = close.start()
        elif match[0] == "<" or match[0][0] != "<":
            found.append(("", match[0], "", at))
    return found


def events(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """What is left of a page once elements without article text are gone.

    Gives (text, element it stands in, inside the article, nothing) and ("", tag, inside, / or <).
    """
    tokens = _tokens(page)
    closes = Counter(name for kind, name, _, _ in tokens if kind == "/")
    element, article, skipping, depth = "body", 0, "", 0
    for kind, name, attributes, _ in tokens:
        if kind == "/":
            closes[name] -= 1
        if skipping in _OPEN_ENDED:
            if not kind or not _ends(skipping, kind, name, depth):
                if name in ("ul", "ol", "menu") and kind:
                    depth += 1 if kind == "<" else -1
                continue
            closed, skipping = (kind, name) == ("/", skipping), ""
            if closed:
                continue
        elif skipping:
            if kind and name == skipping:
                depth += 1 if kind == "<" else -1
                if not depth:
                    skipping = ""
            continue
        if not kind:
            yield name, element, article > 0, ""
            continue
        if kind == "<" and name not in _VOID and _apart(name, attributes, article > 0):
            if name in _OPEN_ENDED:
                skipping, depth = name, 0
            elif closes[name] > 0:  # an element that is never closed hides nothing
                skipping, depth = name, 1
            continue
        yield "", name, article > 0, kind
        if name in _ARTICLE:
            article = max(0, article + (1 if kind == "<" else -1))
        if name not in _INLINE and name not in _VOID:
            element = name if kind == "<" else "body"


def fit_weights(pages: list[str]) -> Weights:
    """Log-likelihood ratios of words and tags inside and outside the articles of labelled pages."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for text, name, article, kind in events(page):
            key = (bool(text), name)
            (inside if article and not (kind and name in _ARTICLE) else outside)[key] += len(text.split()) if text else 1
    ratio = lambda key: math.log((inside[key] + 0.5) / (outside[key] + 0.5))
    keys = {*inside, *outside}
    # Words never count against a region and tags never for it.
    return Weights({name: max(0.1, ratio((True, name))) for is_word, name in keys if is_word},
                   {name: min(-0.1, ratio((False, name))) for is_word, name in keys if not is_word})


def main_text(page: str | None, weights: Weights) -> str:
    """Text of the best region: references decoded, white space collapsed, blocks joined by a space."""
    parts, total, start, best = [], 0.0, 0, (0.0, 0, 0)
    for text, name, _, kind in events(page or ""):
        if text:
            text = html.unescape(text)
            total += weights.word(name) * len(text.split())
            parts.append(text)
        else:
            total += weights.tag(name)
            parts.append("" if name in _INLINE else " ")
        if total > best[0]:
            best = total, start, len(parts)
        if total <= 0:
            total, start = 0.0, len(parts)
    return " ".join("".join(parts[best[1] : best[2]]).split())


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    The weights are fitted on at most LABELLED pages that have an article or main element, the same ones on
    every run; without any, fixed weights apply.  Returns one row per row of `pages`: id, url, text (empty
    if the page has none; null and empty pages too) and n_chars, its code points.  Broken markup is read as
    far as it goes.  Other columns play no part.
    """
    spark = pages.sparkSession
    ship_package(spark)
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("text"))
    # Ids are chosen first, so that only the chosen pages leave their tasks.
    chosen = (own.where(F.col("text").rlike("(?i)<(article|main)[\\s>]")).select("id")
              .orderBy(F.xxhash64("id"), "id").limit(LABELLED))
    labelled = own.join(F.broadcast(chosen), "id", "left_semi").dropDuplicates(["id"]).select("text").collect()
    weights = fit_weights([row.text for row in labelled])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [main_text(page, weights) for page in part["text"].to_pylist()]
                yield pa.record_batch([part["id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                      ["id", "url", "text", "n_chars"])

    return (own.mapInArrow(extract, f"id {dict(own.dtypes)['id']}, url {dict(own.dtypes)['url']}, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
