"""Main text of web pages, found by deducing each host's page template.

A page is a tree of elements.  Elements whose occurrence vectors over a host's
pages are equal, that is, which occur equally often on every page, belong
together: they are an equivalence class.  A class that many pages share is part
of the template.  The path of an element tells what it is nested in, so the
classes nest into one template, whose slots hold what varies from page to page.

The vectors are compared by a sum of hashes, so a host's pages are never
brought together.  Text blocks that recur on many different pages of a host are
template too, and removed outside article elements.  Each page's main text comes from the slot that holds
it.  What varies from page to page without being the article, such as adverts
and readers' comments, is told by its element or name.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagpulse.llm.texts import map_texts
from tagpulse.sources.workspace import materialize

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
NAMED = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|[\s"'])hidden(?:[\s=]|$)|display\s*:\s*none""", re.I)
# Content of these is not markup, and never text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol",
    "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
ARTICLES = {"article", "main"}
FURNITURE = {"aside", "button", "dialog", "footer", "head", "menu", "nav", "select", "svg", "object"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
# Words that may stand beside one of those in a name, as in "site-header" or "comments-list".
PLACES = {
    "area", "bar", "block", "bottom", "box", "container", "global", "inner", "item", "items", "left", "links", "list", "main", "outer", "page", "panel",
    "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
}
WHOLE = ""  # the region that holds every block


def _is_furniture(tag: str, attributes: str, inside: set[str]) -> bool | None:
    """True for a menu and the like, None if only the element's name or a form says so."""
    if tag in FURNITURE or (tag == "header" and not inside & ARTICLES) or HIDDEN.search(attributes):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in " ".join("".join(m) for m in NAMED.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        known = FURNITURE_NAMES if inside & ARTICLES else FURNITURE_NAMES | {"header"}
        if words & known and words <= known | PLACES:
            return None
    return None if tag == "form" else False


def read_page(source: str) -> tuple[list[tuple[str, str]], Counter]:
    """Text blocks outside menus and the like, each with the path of its container, and how often each path opens.

    An element that only its name or a form marks stays if it holds most of the page's text and no article stands beside it.
    """
    blocks: list[tuple[str, str, frozenset[int], bool]] = []  # path, text, doubtful elements around it, inside an article
    opened: Counter = Counter()
    stack: list[tuple[str, str, bool, frozenset[int]]] = []  # tag, path of the container, inside furniture, doubtful elements
    text: list[str] = []
    doubtful = 0

    def close_block() -> None:
        words = " ".join("".join(text).split())
        if words and not (stack and stack[-1][2]):
            blocks.append((stack[-1][1], words, stack[-1][3], any(s[0] in ARTICLES for s in stack)) if stack else (WHOLE, words, frozenset(), False))
        text.clear()

    at = 0
    while at < len(source):
        tag = TAG.search(source, at)
        text.append(html.unescape(source[at : tag.start() if tag else len(source)]))
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        attributes = tag[3] or tag[6] or ""
        if tag[1] or tag[4]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                if name in BLOCKS or any(s[0] in BLOCKS for s in stack[depth:]) or stack[-1][2] or len(stack[-1][3]) > (len(stack[depth - 1][3]) if depth else 0):
                    close_block()
                del stack[depth:]
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*+>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if name in BLOCKS:
            close_block()
            # A new block ends an open paragraph, with what was left open in it.
            start = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p" or stack[i][0] in CONTAINERS), None)
            if start is not None and stack[start][0] == "p":
                del stack[start:]
        if name in VOID or attributes.endswith("/") and name not in BLOCKS:
            text.append(" " if name == "br" else "")
            continue
        path, furniture, around = (stack[-1][1], stack[-1][2], stack[-1][3]) if stack else (WHOLE, False, frozenset())
        marked = furniture or _is_furniture(name, attributes, {s[0] for s in stack})
        if marked is not False and not furniture:
            close_block()
        if marked is None:
            doubtful += 1
            around = around | {doubtful}
        if name in CONTAINERS and not marked:
            path = f"{path}/{name}" + "".join("." + w for w in sorted({"".join(m).lower() for m in NAMED.findall(attributes)}))
            opened[path] += 1
        stack.append((name, path, bool(marked), around))
    close_block()

    total, inside, articles = sum(len(b[1]) for b in blocks), Counter(), Counter()
    for _, words, around, in_article in blocks:
        inside.update(dict.fromkeys(around, len(words)))
        articles.update(dict.fromkeys([*around, 0], in_article))
    dropped = {e for e, size in inside.items() if 2 * size <= total or articles[0] > articles[e]}
    return [(path, words) for path, words, around, _ in blocks if not around & dropped], opened


def block_mark(text: str) -> int:
    """A signed 64-bit hash by which a text block is recognised on other pages."""
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def host_templates(pages: DataFrame, share: float = 0.1, constant_share: float = 0.3) -> DataFrame:
    """``host, slots, constants``: what the pages of a host have in common.

    ``slots`` are container paths that occur once a page in a class that enough of
    the host's pages share: at least ``share`` of them, and two pages.  ``constants`` mark the
    text blocks on at least ``constant_share`` of the host's different pages, and three.
    A host thus has a bounded number of either, and copies of a page count once.
    """

    def make(texts: list[str]) -> dict[str, list]:
        read = [read_page(t) for t in texts]
        marks = [sorted({block_mark(text) for _, text in blocks}) for blocks, _ in read]
        return {
            "paths": [[{"path": p, "times": n} for p, n in opened.items()] for _, opened in read],
            "blocks": marks,
            "content": [block_mark(" ".join(map(str, m))) for m in marks],
        }

    seen = map_texts(pages, ["host", "page_id"], "paths array<struct<path:string,times:int>>, blocks array<long>, content long", make, text="html")
    seen = materialize(seen)
    different = seen.groupBy("host", "content").agg(F.first("blocks").alias("blocks"))
    counts = different.groupBy("host").agg(F.count("*").alias("pages"))
    recurring = different.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").agg(F.count("*").alias("n")).filter("n >= 3")
    constants = recurring.join(counts, "host").filter(F.col("n") >= constant_share * F.col("pages")).groupBy("host").agg(F.collect_list("block").alias("constants"))
    seen = seen.select("host", "page_id", F.explode("paths").alias("p")).select("host", "page_id", "p.*")
    vectors = seen.groupBy("host", "path").agg(
        F.count("*").alias("n_pages"), F.max("times").alias("most"),
        F.sum(F.xxhash64("page_id", "times").cast("decimal(38,0)")).alias("vector"),
    )
    classes = vectors.groupBy("host", "vector", "n_pages").agg(F.collect_set(F.when(F.col("most") == 1, F.col("path"))).alias("members"))
    sizes = vectors.groupBy("host").agg(F.max("n_pages").alias("pages"))
    valid = classes.join(sizes, "host").filter((F.col("n_pages") >= 2) & (F.col("n_pages") >= share * F.col("pages")))
    slots = valid.groupBy("host").agg(F.flatten(F.collect_list("members")).alias("slots"))
    return slots.join(constants, "host", "full")


def _in_article(path: str) -> bool:
    return any(part.split(".")[0] in ARTICLES for part in path.split("/"))


def main_text(source: str, slots: set[str], constants: set[int] = frozenset(), holds: float = 0.9) -> str:
    """Blocks of the template slot with the page's text, joined by empty lines.

    Constant blocks outside article elements go first, unless they are most of the
    page: then it is one of many near copies.  Of the host's slots found on the page, an article element is
    chosen if it has more than half of the text, or else the innermost one that
    ``holds`` most of it.  A page that fits no template is read by the containers it opens
    once itself, and gives all its blocks if none of them will do.
    """
    blocks, opened = read_page(source)
    varying = [b for b in blocks if block_mark(b[1]) not in constants or _in_article(b[0])]
    if 2 * sum(len(t) for _, t in varying) > sum(len(t) for _, t in blocks):
        blocks = varying
    sizes = {s: sum(len(t) for p, t in blocks if p == s or p.startswith(s + "/")) for s in opened}
    total = sum(len(t) for _, t in blocks)
    fitting = [s for s in slots if sizes.get(s)] or [s for s, times in opened.items() if times == 1 and sizes[s]]
    articles = [s for s in fitting if s.rsplit("/", 1)[-1].split(".")[0] in ARTICLES and 2 * sizes[s] > total]
    largest = [s for s in fitting if sizes[s] >= holds * total]
    slot = max(articles, key=lambda s: (sizes[s], s)) if articles else max(largest, key=lambda s: (s.count("/"), s), default=WHOLE)
    return "\n\n".join(t for p, t in blocks if p == slot or p.startswith(slot + "/") or slot == WHOLE)


@F.pandas_udf(StringType())
def _extract(pages: pd.Series, slots: pd.Series, constants: pd.Series) -> pd.Series:
    known = ((set() if x is None else set(x) for x in column) for column in (slots, constants))
    return pd.Series([main_text(h or "", *host) for h, *host in zip(pages, *known)], dtype=object)


def extract_main_text(pages: DataFrame, share: float = 0.1) -> DataFrame:
    """``page_id, url, text`` of every page (``page_id, url, html``); text is "" where there is none.

    Pages without a readable host share one template.  A null page is empty.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    source = pages.select("page_id", "url", "html", host.alias("host"))
    templates = materialize(host_templates(source, share))
    return source.join(templates, "host", "left").select("page_id", "url", _extract("html", "slots", "constants").alias("text"))
