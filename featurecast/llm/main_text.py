"""Main text of web pages, by the containers that a host's pages agree on.

Each page names the container that holds its article, judging by how much
plain text its containers have. Pages of one host share a layout, so these
names, tag and class paths without numbers, are votes: Spark adds them up per
host, weighted by text, and every page is then read again at its host's winning
path. A page where that would leave out plain text of its own container keeps to
its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.tables import store

#: Comments, opening tags of elements without readable text, other tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe|object|math)(?![a-z0-9:-])([^>]*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*+)([^<>]*+)>"
    r"|<[!?][^>]*+>", re.IGNORECASE | re.DOTALL)
#: Browsers show nothing behind these if they are never closed.
RAW = {"script", "style", "textarea", "iframe"}
#: What a head may hold; any other element, or text, ends it.
HEAD_TAGS = set("head title meta link base basefont bgsound".split())
ATTRIBUTE = re.compile(r"([a-z-]++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"']++))", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
#: What an opening tag ends, up to the nearest of the elements after the bar.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NOISE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
#: Parts of class names and ids of elements beside the article.
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs comment comments disqus replies reply respond footer masthead cookie cookies "
    "consent gdpr notice notices alert newsletter subscribe signup share sharing social related recommended popup "
    "modal overlay pagination pager widget toolbar login search form hidden".split())
#: With one of these, a class name describes the layout and not the element.
LAYOUT_WORDS = {"no", "has", "with", "without", "is", "open"}
#: The same if the name ends in one of these: "sidebar-layout", but not "article-comments".
LAYOUT_ENDS = {"main", "content", "article", "page", "layout"}
#: Noise words that an article's own parts may be named for, as in "social-history" ...
TOPIC_WORDS = set("ad ads alert banner cookie cookies form login menu notice notices promotion related search share sharing "
                  "social sponsor".split())
#: ... unless all other words of the name only say what kind of element it is.
ELEMENT_WORDS = set("area articles bar block body bottom box button buttons container group icon icons inner item items left "
                    "link links list message outer panel post posts right row section slot small stories story text title "
                    "top unit wrap wrapper".split())


def _noise(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in NOISE_TAGS or tag == "header" and not inside_article:
        return True
    if not attributes.strip():
        return False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if (found.get("role", "").lower() in NOISE_ROLES or found.get("aria-hidden", "").lower() == "true"
            or re.search(r"display\s*:\s*none", found.get("style", "")) or re.search(r"(?:^|\s)hidden(?:\s|$)", attributes)):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name in f"{found.get('class', '')} {found.get('id', '')}".split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        noise = NOISE_WORDS.intersection(words)
        if not noise or LAYOUT_WORDS.intersection(words) or words[-1] in LAYOUT_ENDS:
            continue
        if not inside_article or noise - TOPIC_WORDS or not set(words) - NOISE_WORDS - ELEMENT_WORDS:
            return True
    return False


def _step(tag: str, attributes: str) -> str:
    """One step of a path: the tag and its classes, without numbers."""
    found = next((m for m in ATTRIBUTE.finditer(attributes) if m[1].lower() == "class"), None)
    names = (found[2] or found[3] or found[4] or "").split() if found else []
    return ".".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names} - {""})])


def read_tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, name, slash of a closing tag, and attributes of all markup; the name is empty where no tag counts.

    Elements without readable text are one piece of markup. Where one is never
    closed, only its tag is, unless browsers hide all that follows.
    """
    at, unclosed = 0, set()
    while found := MARKUP.search(page, at):
        at, skipped = found.end(), (found[1] or "").lower()
        if skipped and not (skipped in ("svg", "math") and found[2].endswith("/")) and skipped not in unclosed:
            end = re.compile(rf"</{skipped}\s*+>", re.IGNORECASE).search(page, at)
            if end or skipped in RAW:
                at = end.end() if end else len(page)
            else:
                unclosed.add(skipped)
        yield found.start(), at, (found[4] or found[7] or "").lower(), found[3] or found[6] or "", found[5] or found[8] or ""


def read_blocks(page: str) -> Iterator[tuple[tuple[tuple[int, str], ...], str, int]]:
    """Every block of text outside of noise: its containers (number and path, outermost first), text, linked characters."""
    stack: list[tuple[str, bool]] = []  # open elements, and whether they are or lie in noise
    containers: list[tuple[int, int, str]] = [(0, 0, "body")]  # depth in the stack, number, path
    pieces: list[str] = []
    linked, links, number, at = 0, 0, 0, 0

    def block():
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        out = (tuple((n, path) for _, n, path in containers), text, linked)
        pieces.clear()
        linked = 0
        return out

    def close(depth: int) -> None:
        del stack[depth:]
        while len(containers) > 1 and containers[-1][0] > depth:
            containers.pop()

    for start, end, tag, closing, attributes in chain(read_tags(page), [(len(page), len(page), "", "", "")]):
        if stack and stack[-1][0] == "head" and page[at:start].strip():
            close(len(stack) - 1)
        if not (stack and stack[-1][1]):
            text = page[at:start]
            pieces.append(text)
            linked += len(text) if links else 0
        at = end
        if not tag:
            continue
        if not closing and (tag == "body" or tag not in HEAD_TAGS and stack and stack[-1][0] == "head"):
            close(next((i for i, (name, _) in enumerate(stack) if name == "head"), len(stack)))
        if tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag == "br":
                pieces.append(" ")
            continue
        if pieces:
            yield block()
        links = 0
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID or tag in ("html", "body"):
            continue
        ends, until = ENDS.get(tag, ({"p"}, CONTAINERS | {"li", "td", "th", "blockquote"}))
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ends:
                close(depth)
                break
            if stack[depth][0] in until:
                break
        in_noise = bool(stack) and stack[-1][1]
        in_article = any(t == "article" for t, _ in stack)
        stack.append((tag, in_noise or tag == "head" or _noise(tag, attributes, in_article)))
        if tag in CONTAINERS:
            number += 1
            containers.append((len(stack), number, f"{containers[-1][2]}/{_step(tag, attributes)}"))
    if pieces:
        yield block()


def plain_length(text: str, linked: int) -> int:
    """Characters of plain text in a block; blocks that are mostly links have none."""
    return max(0, len(text) - 2 * linked)


def best_container(page: str | None) -> tuple[str, int]:
    """Path of the container that holds the article, and its characters of plain text.

    An ``article`` or ``main`` element with two fifths of the page's plain text
    wins; else the innermost container that has all of it, so that only links and
    notices are left outside.
    """
    plain: dict[tuple[int, str], int] = {}
    for containers, text, linked in read_blocks(page or ""):
        for container in containers:
            plain[container] = plain.get(container, 0) + plain_length(text, linked)
    total = max(plain.values(), default=0)
    if not total:
        return "body", 0
    named = {c: n for c, n in plain.items() if re.match(r"(?:article|main)\b", c[1].rsplit("/", 1)[-1]) and n >= 0.4 * total}
    if named:
        best = max(named, key=lambda c: (named[c], c[0]))
    else:
        best = max(c for c, n in plain.items() if n == total)
    return best[1], plain[best]


def text_at(page: str | None, path: str | None) -> str:
    """Blocks inside the containers with this path.

    The page's own best container is read instead if it lies inside of those, or
    if they lack plain text of it.
    """
    own, _ = best_container(page)
    blocks = [(text, linked, {p for _, p in containers}) for containers, text, linked in read_blocks(page or "") if text]
    if not path or own.startswith(f"{path}/") or any(own in paths and path not in paths and plain_length(text, linked) for text, linked, paths in blocks):
        path = own
    return "\n\n".join(text for text, _, paths in blocks if path in paths)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url and text, with blocks joined by two line feeds.

    ``pages`` needs page_id, url and html; other columns are ignored. Null and
    empty pages, and pages without text, give empty text. Pages without a url
    vote together. Repeated rows are all returned.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            yield pd.DataFrame([best_container(t) for t in series], columns=["path", "size"])

    def read(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in columns:
            yield pd.Series([text_at(t, p) for t, p in zip(texts, paths)], dtype=object)

    judged = pages.select(host.alias("host"), F.pandas_udf(judge, "path string, size long")("html").alias("best"))
    votes = judged.groupBy("host", "best.path").agg(F.sum("best.size").alias("votes"))
    winners = store(votes.where("votes > 0").groupBy("host").agg(F.max(F.struct("votes", "path")).alias("won"))
                    .select("host", F.col("won.path").alias("path")), "host_paths")
    return (pages.select("page_id", "url", "html", host.alias("host")).join(winners, "host", "left")
            .select("page_id", "url", F.pandas_udf(read, "string")("html", "path").alias("text")))
