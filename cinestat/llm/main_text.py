"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their tag path, the names from the root to the node. Each path
gets two ratios: characters a node, and punctuation marks a node. Articles have long nodes
with much punctuation, menus short ones with none. The ratios are smoothed over
neighbouring paths in page order, fused into one score and cut at a threshold. The content
element is the article around the passing paths, or else the element that holds them and the
page's heading; its text is the page's text. Elements that never hold an article's text
(menus, forms, adverts, comments) have no part. Labels tell them, but a label is no proof: an
element with most of the page's text is read whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/<>]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.S,
)
LABEL = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements that start a new block of text.
BLOCK = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an opening tag of the same kind closes.
SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that never hold the main text.
APART = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark such elements.
APART_LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Class names and ids of a site's header; inside an article a header holds its title.
HEADER_LABELS = frozenset("header site-header page-header".split())
#: Elements that hold the whole page or an article; their labels describe its layout or topic.
WHOLE = frozenset("html body main article".split())
#: Labels of reader comments, which can outgrow the article.
COMMENT_LABEL = re.compile(r"\bcomments?\b")
#: Steps that a path keeps; deeper elements count as part of the last one.
DEPTH = 256
SMOOTHING = np.array([1.0, 2.0, 1.0]) / 4
THRESHOLD = 0.5


def _labels(attributes: str) -> list[str]:
    return " ".join(m[1].strip("\"'") for m in LABEL.finditer(attributes)).lower().split()


def _is_apart(name: str, labels: list[str], in_article: bool) -> bool:
    if name in WHOLE:
        return name == "article" and in_article and any(COMMENT_LABEL.search(x) for x in labels)
    if (name == "header" or not HEADER_LABELS.isdisjoint(labels)) and not in_article:
        return True
    # "has-sidebar" names the layout around a sidebar, not the sidebar.
    words = (w for label in labels if not label.startswith(("has-", "with-", "no-")) for w in re.split(r"[^a-z]+", label))
    return name in APART or not APART_LABELS.isdisjoint(words)


class _Open:
    """The open elements: their steps, the first set-apart one, and where each name stands."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.steps: list[str] = []
        self.apart: list[str | None] = []
        self.at: dict[str, list[int]] = defaultdict(list)

    def push(self, name: str, step: str, apart: str | None) -> None:
        self.at[name].append(len(self.names))
        self.names.append(name)
        self.steps.append(step)
        self.apart.append(apart)

    def close(self, name: str) -> None:
        """Close the innermost element of a name and all inside it."""
        if self.at[name]:
            depth = self.at[name][-1]
            while len(self.names) > depth:
                self.at[self.names.pop()].pop()
                self.steps.pop()
                self.apart.pop()


def text_nodes(html: str, trusted: frozenset[str] = frozenset()) -> Iterator[tuple[tuple[str, ...], int, str, str | None]]:
    """Tag path, block number and text of each node, and the outermost set-apart element around it.

    Path steps carry the element's number, so two elements of one name stay distinct.
    Elements in ``trusted`` are never set apart. Set-apart text is not decoded.
    """
    stack = _Open()
    at, block, opened = 0, 0, 0
    while at < len(html):
        tag = TOKEN.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        apart = stack.apart[-1] if stack.apart else None
        if text:
            yield tuple(stack.steps[:DEPTH]), block, text if apart else unescape(text), apart
        if not tag:
            return
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            yield tuple(stack.steps[:DEPTH]), block, " ", apart
        block += name in BLOCK
        if tag["close"]:
            stack.close(name)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^<>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID or tag["attributes"].endswith("/"):
            continue
        if name in BLOCK and stack.at["p"]:
            stack.close("p")
        elif name in SIBLING and stack.names and stack.names[-1] in SIBLING[name]:
            stack.close(stack.names[-1])
        opened += 1
        step = f"{name}#{opened}"
        apart = stack.apart[-1] if stack.apart else None
        if apart is None and step not in trusted:
            labels = _labels(tag["attributes"])
            if _is_apart(name, labels, bool(stack.at["article"] or stack.at["main"])):
                # A mark keeps elements apart whatever their size: their names are proof, and
                # readers may write more than the author.
                sure = name in APART or name == "header" or any(COMMENT_LABEL.search(x) for x in labels)
                apart = f"{step}!" if sure else step
        stack.push(name, step, apart)


def _page_nodes(html: str) -> list[tuple[tuple[str, ...], int, str]]:
    """Text nodes outside the set-apart elements."""
    trusted: frozenset[str] = frozenset()
    while True:
        nodes, sizes = list(text_nodes(html, trusted)), Counter()
        for _, _, text, apart in nodes:
            sizes[apart] += len(text.strip())
        (largest, size), *_ = sizes.most_common(1) or [(None, 0)]
        if largest is None or largest.endswith("!") or 2 * size <= sizes.total():
            return [(steps, block, text) for steps, block, text, apart in nodes if apart is None]
        trusted |= {largest}


def _content_element(nodes: list[tuple[tuple[str, ...], int, str]]) -> tuple[str, ...]:
    """Steps of the element that holds the article (see module docstring)."""
    paths: dict[tuple[str, ...], list[float]] = {}
    elements: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
    heading = None
    for steps, _, text in nodes:
        if text.strip():
            path = tuple(s.partition("#")[0] for s in steps)
            sums = paths.setdefault(path, [0, 0, 0])
            sums[0] += 1
            sums[1] += len(text)
            sums[2] += len(re.findall(r"[^\w\s]", text))
            elements.setdefault(path, []).append(steps)
            if heading is None and "h1" in path:
                heading = steps
    if not paths:
        return ()
    count, letters, marks = np.array(list(paths.values()), float).T
    ratios = [np.convolve(np.pad(x / count, 1, mode="edge"), SMOOTHING, mode="valid") for x in (letters, marks)]
    score = ratios[0] * (1 + ratios[1])
    passing = [e for path, s in zip(paths, score, strict=True) if s >= THRESHOLD * score.mean() for e in elements[path]]
    shared = commonprefix(passing)
    names = [s.partition("#")[0] for s in shared]
    for whole in ("article", "main"):
        if whole in names:
            return tuple(shared[: names.index(whole) + 1])
    if heading:
        shared = commonprefix([shared, heading])
    while shared and shared[-1].partition("#")[0] not in ("html", "body", "section", "div", "td"):
        shared = shared[:-1]
    return tuple(shared)


def main_text(html: str | None) -> str:
    """Text of a page's content element, one line a block; empty if there is none."""
    nodes = _page_nodes(html or "")
    content = _content_element(nodes)
    blocks: dict[int, list[str]] = {}
    for steps, block, text in nodes:
        if steps[: len(content)] == content:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Output, one row per
    input row, repeated rows too: page_id, url and text. Null, empty and text-free pages
    have an empty text. Pages cut off in the middle are read as far as they go.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return columns.mapInArrow(extract, "page_id long, url string, text string")
