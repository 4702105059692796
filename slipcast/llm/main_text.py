"""Main text of web pages by tag-path ratios.

Every text block of a page belongs to a tag path, the chain of its open elements with their
classes. Blocks of an article share few paths and carry long, punctuated text; menus and notices
use other paths with short text. The paths' text and punctuation ratios are smoothed over the page
order, fused into one score and thresholded; the containers of the paths above the threshold are
the content, and all their blocks are kept in page order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A quote opens a value only right after the equals sign; anywhere else it is a character like others.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>]*)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，]")

#: Elements whose content is not markup; it ends only at their own end tag.
RAW = {"script", "style", "noscript", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
VOID = {"br", "hr", "img", "input", "meta", "link", "base", "area", "col", "embed", "source", "track", "wbr", "param"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr", "img",
}
#: An opening element of the key ends an open element of the value, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "template", "svg", "canvas", "object", "audio", "video", "map"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog",
    "discussion", "disqus", "footer", "form", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "notification", "overlay", "pager", "pagination", "popup", "promo", "promotion",
    "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor",
    "sponsored", "subscribe", "subscription", "teaser", "toolbar", "warning", "widget",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT_NAMES = {"article", "main", "content", "story", "post", "entry"}
#: Share of the page's best score that a path needs to count as content.
THRESHOLD = 0.25
#: Weights of a block's neighbours, in page order, when scores are smoothed.
KERNEL = np.array([0.1, 0.2, 0.4, 0.2, 0.1])


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links; 0 in marked content, where headings and references may be links throughout
    content: bool  # inside an element marked as article or main content


class Element(NamedTuple):
    tag: str
    label: str
    skipped: bool
    content: bool
    marked: bool  # as content, but for pages whose html or body element alone is marked


def attributes(tag: str) -> dict[str, str]:
    """The attributes between a tag's name and its end; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, a, b, c in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), a or b or c)
    return found


def _parts(names: list[str]) -> set[str]:
    """The words that class names, ids or roles consist of."""
    return {p.lower() for n in names for p in re.split(r"[-_:]+|(?<=[a-z])(?=[A-Z])", n)}


def _is_boilerplate(name: str, names: list[str], ids: list[str], marked: bool) -> bool:
    """Whether its class names, roles or ids tell that an element is no content.

    Ids of headings, and all ids inside marked content, name topics ("related-work"), so they do not
    count. Inside marked content a part of a class name may tell how the text looks or behaves
    ("share-enabled"), so only whole names count.
    """
    if name in ("html", "body", "article", "main"):
        return False
    if marked:
        return any(n.lower() in BOILERPLATE_NAMES for n in names)
    return bool(_parts(names if name in HEADINGS else names + ids) & BOILERPLATE_NAMES)


def text_blocks(html: str) -> list[Block]:
    """The page's non-empty text blocks outside boilerplate elements, with entities decoded and white space joined."""
    blocks: list[Block] = []
    stack = [Element("", "", False, False, False)]
    pieces: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        if pieces and (text := " ".join("".join(pieces).split())):
            blocks.append(Block(tuple(e.label for e in stack[1:]), text, linked, stack[-1].content))
        pieces.clear()
        linked = 0

    def close(tags: set[str]) -> None:
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in tags:
                flush()
                del stack[at:]
                return

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        end = tag.start() if tag else len(html)
        if end > at and not stack[-1].skipped:
            pieces.append(unescape(html[at:end]))
            linked += (end - at) * (in_link and not stack[-1].marked)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name == "a":
                in_link = False
            if name not in INLINE or stack[-1].tag == name:
                if name not in INLINE:
                    flush()
                close({name})
            continue
        if name in RAW:
            closing = re.compile(rf"</{name}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.I).search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if name in VOID:
            if name == "br":
                pieces.append(" ")
            elif name == "hr":
                flush()
            continue
        given = attributes(tag[3]) if tag[3] else {}
        names, ids = given.get("class", "").split() + given.get("role", "").split(), given.get("id", "").split()
        parts = _parts(names + ids)
        content = stack[-1].content or name in ("article", "main") or bool(parts & CONTENT_NAMES)
        # "post-comments" or "main-menu" marks no content.
        marked = stack[-1].marked or name in ("article", "main") or (
            name not in ("html", "body") and any((own := _parts([n])) & CONTENT_NAMES and not own & BOILERPLATE_NAMES for n in names + ids)
        )
        skipped = (
            stack[-1].skipped
            or name in BOILERPLATE_TAGS
            or _is_boilerplate(name, names, ids, marked)
            or ((name == "header" or "header" in parts) and not content)
            or "hidden" in given
            or bool(_NOT_SHOWN.search(given.get("style", "")))
        )
        if name in INLINE:
            in_link = in_link or name == "a"
            if not skipped or stack[-1].skipped:
                continue
        else:
            flush()
            close({"p"} if stack[-1].tag == "p" or name != "li" else set())
            if name in ENDS and stack[-1].tag in ENDS[name]:
                close(ENDS[name])
        if tag[3].endswith("/") and name not in INLINE and name in ("path", "rect", "use"):
            continue
        stack.append(Element(name, ".".join([name, *sorted(names + ids)]), skipped, content, marked))
    flush()
    return blocks


def content_paths(blocks: list[Block]) -> set[tuple[str, ...]]:
    """The tag paths whose smoothed and fused text and punctuation ratios pass the threshold."""
    length: dict[tuple[str, ...], float] = defaultdict(float)
    marks: dict[tuple[str, ...], float] = defaultdict(float)
    nodes: dict[tuple[str, ...], int] = defaultdict(int)
    for b in blocks:
        length[b.path] += len(b.text) - b.linked if b.linked < len(b.text) else 0
        marks[b.path] += len(_PUNCTUATION.findall(b.text))
        nodes[b.path] += 1
    ratios = np.array([[length[b.path] / nodes[b.path], marks[b.path] / nodes[b.path]] for b in blocks])
    padded = np.pad(ratios, ((2, 2), (0, 0)), mode="edge")
    smooth = sum(w * padded[i : i + len(blocks)] for i, w in enumerate(KERNEL))
    # The total text keeps one long notice from outweighing an article of many short paragraphs.
    fused = np.sqrt(smooth[:, 0] * (1 + smooth[:, 1])) * np.log1p([length[b.path] for b in blocks])
    fused *= [100.0 if b.content else 1.0 for b in blocks]
    best: dict[tuple[str, ...], float] = defaultdict(float)
    for b, score in zip(blocks, fused, strict=True):
        best[b.path] += score / nodes[b.path]
    limit = THRESHOLD * max(best.values())
    return {path for path, score in best.items() if score >= limit}


def main_text(html: str | None) -> str:
    """The page's article in one line; empty for a null, an empty page or one without text outside boilerplate."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    kept = content_paths(blocks)
    containers = {path[:-1] if len(path) > 1 else path for path in kept}

    def inside(b: Block) -> bool:
        if b.path in kept:
            return True
        return any(b.path[:n] in containers for n in range(len(b.path) + 1)) and b.linked * 2 <= len(b.text)

    return " ".join(b.text for b in blocks if inside(b))


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of each page, its main text and the text's length in code points.

    One row per input row, also for repeated, null and empty pages (their text is empty). Other
    columns of the input are ignored, whatever their names.
    """
    source = pages.select(*keep, pages[html].alias("__html"))
    schema = source.drop("__html").schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column("__html")]
            columns = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*keep, "text", "n_chars"])

    return source.mapInArrow(extract, schema)
