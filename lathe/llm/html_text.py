"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of tags and words.  Words score positive and tags negative; the contiguous run with the
highest sum is the content region, found in one linear scan.  The weights are learned from pages that label
their own content with an ``article`` or ``main`` element: words weigh more under elements that occur mostly
inside it, and tags cost more the oftener they occur outside.  The scan decides on every page; where its region
begins or ends inside a labelled element, the rest of that element comes along.  Elements that are never content (menus,
headers and footers of the page, sidebars, notices, adverts, forms, scripts, comments) are left out by name
wherever they stand, and containers also by class or role.  Ids count only outside articles, since inside they are
anchors of headings and sections.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.arrow_text import map_batches
from lathe.sources.tables import read_table

#: Elements whose text is never part of an article.
LEFT_OUT = {"script", "style", "noscript", "template", "head", "title", "nav", "aside", "footer", "form", "button",
            "select", "textarea", "input", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
         "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
         "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
         "tfoot", "thead", "tr", "ul", "caption", "search"}
#: Elements that only hold others; headings, paragraphs and spans are text whatever their class.
CONTAINERS = {"center", "details", "div", "dl", "fieldset", "figure", "header", "ol", "section", "table", "td", "ul"}
#: Words that mark what is not the article, where a class, id or role has no other words than these and HOLDERS.
MARKS = {"ad", "ads", "adsense", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
         "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr",
         "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
         "promotion", "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "social",
         "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
HOLDERS = {"", "area", "bar", "block", "bottom", "box", "buttons", "container", "content", "global", "inner", "left", "links",
           "list", "main", "media", "outer", "page", "posts", "primary", "right", "secondary", "section", "site", "slot",
           "top", "unit", "wrap", "wrapper"}

#: Thai, Lao, Burmese, Khmer, kana and Han characters, which are written without spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORDS = re.compile(rf"[{_UNSPACED}]{{1,2}}|[^\s{_UNSPACED}]+")

_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(?P<close>/)?(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
    r"""|</?[a-zA-Z][^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)


@dataclass
class ContentWeights:
    """Gain of a word by the element around it, and cost of a tag by its name."""

    gains: dict[str, float] = field(default_factory=dict)
    costs: dict[str, float] = field(default_factory=dict)
    other_gain: float = 1.0
    other_cost: float = 1.0


def _attributes(rest: str) -> dict[str, str]:
    """Attributes by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_marked(label: str, in_article: bool) -> bool:
    """Whether one name of a class, id or role says that its element is not the article."""
    words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", label).lower())) - HOLDERS
    return bool(words) and words <= (MARKS if in_article else MARKS | {"header"})


def _is_left_out(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    if name in LEFT_OUT or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    if "hidden" in attributes or _NO_DISPLAY.search(attributes.get("style", "")):
        return True
    labels = ("class", "role") if in_article else ("class", "role", "id")
    return name in CONTAINERS and any(_is_marked(x, in_article) for k in labels for x in attributes.get(k, "").split())


def tokens(html: str) -> list[tuple[str, str, str, int]]:
    """The page as ``(kind, element, text, label)`` in order.

    ``kind`` is ``tag`` (element: its name) or ``text`` (element: the innermost open one; left-out text is not
    listed).  ``label`` numbers the labelled element around the token: the outermost ``article`` (above 0), else the
    ``main`` element (below 0), else 0.  Wrongly nested and unclosed elements end with the element around them.
    """
    out: list[tuple[str, str, str, int]] = []
    stack: list[tuple[str, bool, int]] = []  # name, left out, label
    at = labels = 0

    def text(end: int) -> None:
        if end > at and not (stack and stack[-1][1]):
            out.append(("text", stack[-1][0] if stack else "", html[at:end], stack[-1][2] if stack else 0))

    while found := _MARKUP.search(html, at):
        text(found.start())
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        skipped, label = stack[-1][1:] if stack else (False, 0)
        if found["close"]:
            level = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if level is not None:
                skipped = stack[level][1]
                del stack[level:]
        else:
            # A block ends an open paragraph, an item the item before it.
            if name in BLOCK and stack and any(s[0] == "p" for s in stack[-8:]):
                level = max(k for k in range(len(stack)) if stack[k][0] == "p")
                if not any(s[0] in BLOCK for s in stack[level + 1:]):
                    del stack[level:]
            elif name in ("li", "tr", "td", "th", "dd", "dt", "option") and stack and stack[-1][0] == name:
                stack.pop()
            skipped, label = stack[-1][1:] if stack else (False, 0)
            attributes = _attributes(found["rest"]) if found["rest"] else {}
            if name == "article" and label <= 0:
                labels += 1
                label = labels
            elif not label and (name == "main" or attributes.get("role", "").lower() == "main"):
                labels += 1
                label = -labels
            if name not in VOID:
                gone = skipped or _is_left_out(name, attributes, label != 0)
                if name in RAW:
                    end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                    continue
                stack.append((name, gone, label))
                skipped = gone
        if not skipped:
            out.append(("tag", name, "", label))
    text(len(html))
    return out


def count_words(text: str) -> int:
    """Words between white space; where a script has no spaces, two characters count as a word."""
    return len(text.split()) if text.isascii() else sum(1 for _ in _WORDS.finditer(text))


def _scores(page: list[tuple[str, str, str, int]], weights: ContentWeights) -> list[float]:
    return [-weights.costs.get(name, weights.other_cost) if kind == "tag"
            else weights.gains.get(name, weights.other_gain) * count_words(text) for kind, name, text, _ in page]


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and end index of the run with the highest positive sum; the earliest and longest on ties."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for k, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, k
        total += score
        if total > best or total == best > 0 and region[0] == start:
            best, region = total, (start, k + 1)
    return region


def main_text(html: str | None, weights: ContentWeights) -> str:
    """The article's blocks, one a line, with references decoded and white space collapsed."""
    page = tokens(html or "")
    scores = _scores(page, weights)
    start, end = best_region(scores)
    words = [k for k in range(start, end) if scores[k] > 0]
    if words:
        # A labelled element that the region cuts through comes along whole.
        first, last = page[words[0]][3], page[words[-1]][3]
        if first:
            start = min(start, next(k for k, token in enumerate(page) if token[3] == first))
        if last:
            end = max(end, next(k for k in range(len(page), 0, -1) if page[k - 1][3] == last))
    blocks, now = [], []
    for kind, name, text, _ in page[start:end]:
        if kind == "text":
            now.append(text)
        elif name in BLOCK:
            blocks.append("".join(now))
            now = []
        elif name in ("br", "td", "th", "img"):
            now.append(" ")
    blocks.append("".join(now))
    lines = (" ".join(unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def fit_weights(pages: DataFrame, max_pages: int = 2_000, max_names: int = 1_000) -> ContentWeights:
    """Learn from about ``max_pages`` pages that label their content, and keep the ``max_names`` commonest elements' weights.

    Pages are chosen by their hash, below a threshold that follows from their number, so no page leaves its task.
    Copies of a page are chosen together.  Without labelled pages every word gains 1 and every tag costs 1.
    """
    labelled = pages.where(F.lower("html").rlike(r"<(article|main)[\s>]")).select("html")
    share = min(1.0, max_pages / max(labelled.count(), 1))
    labelled = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen: Counter = Counter()
        for html in batch.column("html"):
            for kind, name, text, label in tokens(html.as_py()):
                seen[kind, name, label != 0] += count_words(text) if kind == "text" else 1
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.string()),
             pa.array([k[2] for k in seen], pa.bool_()), pa.array(list(seen.values()), pa.int64())],
            ["kind", "name", "inside", "n"])

    rows = (map_batches(labelled, count, "kind string, name string, inside boolean, n long")
            .groupBy("kind", "name").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                                         F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside"))
            .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind", "name").limit(max_names).collect())
    weights = ContentWeights()
    for kind, name, inside, outside in rows:
        share = (inside + 1) / (inside + outside + 2)
        if kind == "text":
            weights.gains[name] = float(np.clip(2 * share, 0.05, 2.0))
        else:
            weights.costs[name] = float(np.clip(-4 * np.log(share), 0.05, 8.0))
    return weights


def extract_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """``pages`` with ``text`` (empty if there is none) and ``n_chars`` in place of ``html``."""
    kept = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]
    names = [f.name for f in kept]

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html.as_py(), weights) for html in batch.column("html")]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            [*names, "text", "n_chars"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string, n_chars long"])
    return map_batches(pages.select(*names, "html"), extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, fit_weights(pages))
