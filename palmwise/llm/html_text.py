"""Main text of web pages by tag-path ratios.

Texts are grouped by the path of tags from the root to their block. Paths whose texts are long
and hold much punctuation are the article. The element that holds nearly all of it is the article's
own; headings, lists and short paragraphs are taken from there too, and from nowhere else. Elements
that never belong to an article (menus, footers, forms and the like) are left out by their tag; names
that are common for adverts, comments and such lower the score of what they hold.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements outside any article.
SKIPPED_TAGS = frozenset("head nav footer aside form button dialog menu".split())
#: Words in class names, ids and roles that are common outside articles. Layouts around an article use them too.
DOUBTFUL_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "footer menu nav navbar navigation newsletter notice notices popup promo related respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: An element's start also ends an open one of these, unless a list or table lies between.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
BLOCKS_CLOSE_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SCOPES = frozenset("ul ol dl table article section div body td th li dd".split())
#: Elements that a search for one to end must look at; it passes over all others.
LANDMARKS = SCOPES.union(*ENDS.values())
#: Headings, paragraphs and lists: blocks that belong to the element around them.
FLOW = frozenset("h1 h2 h3 h4 h5 h6 hgroup p li ul ol dl dt dd blockquote pre figure figcaption".split())
CELLS = frozenset("td th caption".split())
WHOLE_PAGE = frozenset({"", "html", "body"})
PUNCTUATION = re.compile(r"[.,;:!?。，]")


class Node:
    """An open or closed element; ``path`` numbers its path of tags within the page."""

    __slots__ = ("tag", "parent", "path", "skipped", "depth", "article", "block", "landmark", "doubt")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, path: int = 0, doubtful: bool = False):
        self.tag, self.parent, self.skipped, self.path = tag, parent, skipped, path
        self.depth = parent.depth + 1 if parent else 0
        #: The article element around this one, or else the main element.
        self.article: Node | None = self if tag == "article" or tag == "main" and not parent.article else parent and parent.article
        self.block: Node = parent.block if parent and tag in INLINE else self
        #: The innermost element with a doubtful name.
        self.doubt: Node | None = self if doubtful else parent and parent.doubt
        self.landmark = self if parent is None or tag in LANDMARKS else parent.landmark


def _is_skipped(tag: str, parent: Node) -> bool:
    return parent.skipped or tag in SKIPPED_TAGS or tag == "header" and not (parent.article and parent.article.tag == "article")


def _is_doubtful(tag: str, attrs: str) -> bool:
    if tag in WHOLE_PAGE or tag in {"main", "article"} or "=" not in attrs:
        return False
    return any(DOUBTFUL_NAMES.intersection(re.split(r"[\s_-]+", "".join(m.groups("")).lower())) for m in NAMES.finditer(attrs))


#: Element, text, and whether it starts a block.
Text = tuple[Node, str, bool]


class Page:
    """Elements of a page while it is read; ``node`` is the innermost open one."""

    def __init__(self):
        self.root = self.node = Node("", None, False)
        self.paths: dict[tuple[int, str], int] = {}
        self.n_open: dict[str, int] = defaultdict(int)

    def leave(self, outer: Node) -> None:
        """Close all elements inside ``outer``."""
        while self.node is not outer:
            self.n_open[self.node.tag] -= 1
            self.node = self.node.parent

    def open(self, tag: str, attrs: str) -> None:
        ends = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS_CLOSE_P else set())
        above, outer = self.node.landmark, self.node
        while ends and above.parent and (above.tag not in SCOPES or above.tag in ends):
            if above.tag in ends:
                outer = above.parent
            above = above.parent.landmark
        self.leave(outer)
        if tag not in VOID:
            path = self.paths.setdefault((outer.path, tag), len(self.paths) + 1)
            self.node = Node(tag, outer, _is_skipped(tag, outer), path, _is_doubtful(tag, attrs))
            self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if self.n_open[tag]:
            above = self.node
            while above.tag != tag:
                above = above.parent
            self.leave(above.parent)


def text_nodes(html: str) -> list[Text]:
    """All texts in page order, without those of skipped elements."""
    page = Page()
    found, at, fresh = [], 0, True

    def add(text: str) -> None:
        nonlocal fresh
        if text and not page.node.skipped:
            found.append((page.node, unescape(text) if "&" in text else text, fresh))
            fresh = False

    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        if tag := (m["tag"] or "").lower():
            fresh |= tag not in INLINE
            if m["close"]:
                page.close(tag)
            else:
                page.open(tag, m["attrs"])
    add(html[at:])
    return [x for x in found if x[0] is not page.root or x[1].strip()]


def name_weights(texts: list[Text]) -> dict[Node | None, float]:
    """What texts count by the innermost doubtful name around them: each name leaves a thousandth.

    The name of an element with most of the page's text does not count, unless there is an article or
    main element apart from it, or one with texts of similar length, as a post with many comments has.
    """
    held: dict[Node, int] = {}
    longest: dict[Node, int] = {}
    in_article: set[Node] = set()
    total = apart = 0
    for node, text, _ in texts:
        chars, doubt = len(text.strip()), node.doubt
        total += chars
        if node.article and not doubt:
            apart = max(apart, chars)
        while doubt and doubt not in held:
            held[doubt] = longest[doubt] = 0
            doubt = doubt.parent.doubt
        if node.doubt:
            held[node.doubt] += chars
            longest[node.doubt] = max(longest[node.doubt], chars)
            if node.article:
                in_article.add(node.doubt)
    inwards = sorted(held, key=lambda n: n.depth)
    for node in inwards[::-1]:
        if outer := node.parent.doubt:
            held[outer] += held[node]
            longest[outer] = max(longest[outer], longest[node])
            if node in in_article:
                in_article.add(outer)
    weights: dict[Node | None, float] = {None: 1.0}
    for node in inwards:
        counts = 2 * held[node] <= total or 4 * apart >= longest[node] or apart and node not in in_article
        weights[node] = weights[node.parent.doubt] * (0.001 if counts else 1)
    return weights


def path_scores(texts: list[Text], weights: dict[Node | None, float]) -> dict[tuple[int, float], float]:
    """Text and punctuation per text of each block's tag path and weight, smoothed with the paths beside it in page order.

    Smoothing lifts a path to twice its own score at most: a short text beside the article stays low.
    """
    size, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, text, _ in texts:
        if chars := len(text.strip()):
            path = node.block.path, weights[node.doubt]
            size[path] += chars
            marks[path] += len(PUNCTUATION.findall(text))
            count[path] += 1
    paths = list(size)
    fused = [p[1] * size[p] / count[p] * (1 + marks[p] / count[p]) for p in paths]
    last = len(paths) - 1
    return {p: min(2 * fused[i], (fused[max(0, i - 1)] + 2 * fused[i] + fused[min(last, i + 1)]) / 4) for i, p in enumerate(paths)}


def _own_element(content: list[Text]) -> Node:
    """The smallest element that holds four fifths of the article's text, or the article or main element around it."""
    held: dict[Node, int] = defaultdict(int)
    for node, text, _ in content:
        held[node.block] += len(text.strip())
    least = 0.8 * sum(held.values())
    levels: dict[int, set[Node]] = defaultdict(set)
    for node in held:
        levels[node.depth].add(node)
    depth = max(levels)
    while not (found := [n for n in levels[depth] if held[n] >= least]):
        for node in levels.pop(depth):
            held[node.parent] += held[node]
            levels[depth - 1].add(node.parent)
        depth -= 1
    own = found[0]
    if own.tag not in WHOLE_PAGE and any(node.block is own for node, _, _ in content) and own.parent.tag not in WHOLE_PAGE:
        own = own.parent
    while own.parent and own.tag in FLOW:
        own = own.parent
    return own.article or own


def main_text(html: str | None, threshold: float = 0.1) -> str:
    """The article of a page, with white space and breaks between blocks as single spaces; empty if there is none."""
    texts = text_nodes(html or "")
    weights = name_weights(texts)
    scores = path_scores(texts, weights)
    if not scores:
        return ""
    least = threshold * max(scores.values())
    chosen = {path for path, score in scores.items() if score >= least}
    own = _own_element([x for x in texts if (x[0].block.path, weights[x[0].doubt]) in chosen])
    least_weight = weights.get(own.doubt, 1.0)
    parts, inside = [], {own: True, None: False}
    for node, text, starts_block in texts:
        block, way = node.block, []
        above = block
        while above not in inside:
            way.append(above)
            above = above.parent
        # Outside any element of its own, an article has only what stands directly in the page.
        inside.update((x, inside[above] and (own.tag not in WHOLE_PAGE or x.tag in FLOW)) for x in way[::-1])
        if starts_block:
            parts.append(" ")
        weight = weights[node.doubt]
        if (block.path, weight) in chosen or inside[block] and weight >= least_weight and (block is own or block.tag in FLOW or block.tag in CELLS):
            parts.append(text)
    return " ".join("".join(parts).split())


def extract_text(pages: DataFrame, threshold: float = 0.1) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``; a null html gives an empty text.

    Paths that score at least ``threshold`` of a page's best path are the article.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), threshold) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
