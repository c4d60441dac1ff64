"""Main text of web pages by composite text density.

Every block element of a page gets a density: its characters per tag, lowered
by the share of characters that stand in links. The children's densities are
added up per element; the element with the largest sum lies in the article.
The smallest density on the path from it to the body is the threshold by which
other parts of the page belong to the article too.
"""

from __future__ import annotations

import heapq
import html as entities
import itertools
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|object|canvas)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>"
    r"|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "html head body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul button select option label video audio".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))
#: Elements that are never shown as text of the page.
UNSEEN = frozenset("head button select video audio".split())
#: Elements that rarely belong to an article.
FURNITURE = frozenset("nav aside footer form menu dialog fieldset".split())
ROLES = re.compile(r"navigation|banner|contentinfo|complementary|search|dialog|alert|menu", re.IGNORECASE)
#: Words of class and id names that mark menus, adverts and notices wherever they stand.
SURE_NAMES = (
    r"ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|aside|"
    r"footer|masthead|topbar|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w+|sign-?up|"
    r"login|share|sharing|social|related|recommend\w*|pagination|pager"
)
#: Words that mark furniture of the page, but can be a subject inside an article.
PAGE_NAMES = r"side|widget|toolbar|skip|search"


def _named(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE)


NAMES, ARTICLE_NAMES = _named(f"{SURE_NAMES}|{PAGE_NAMES}"), _named(SURE_NAMES)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
#: Whole class and id names of readers' comments; "comments-open" tells of an article that takes some.
READERS = re.compile(
    r"(?:^|\s)(?:(?:(?:post|article|entry|page|reader|user|blog)s?[_-]?)?comments?"
    r"(?:[_-]?(?:area|section|list|wrap\w*|container|thread|box|block|body|content))?|disqus\w*|replies|respond|responses)(?:$|\s)",
    re.IGNORECASE,
)
LINK = re.compile(r"\bhref\b", re.IGNORECASE)
#: Share of the page's unlinked text by which furniture is a frame around the article. Readers' comments can be
#: longer than the article, so theirs is higher.
FRAME, READERS_FRAME = 0.5, 0.9
#: An open element that a new one closes: what it may close, and what stops the search.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


class Element:
    """A block element with the characters and tags of its subtree.

    ``frame`` is 0, or for furniture the share of the page's text from which it is kept.
    ``plain`` counts unlinked characters, ``near`` those outside inner furniture, and
    ``marked`` those of them in article or main elements; ``articles`` counts these
    elements, ``around`` the ones that the element lies in, and ``holds`` tells of any inside.
    """

    __slots__ = (
        "around", "articles", "chars", "children", "density", "frame", "holds", "link_chars", "links", "marked", "name",
        "near", "parent", "plain", "skipped", "sum", "tags",
    )

    def __init__(self, name: str, parent: Element | None, skipped: bool, frame: float = 0.0):
        self.name, self.parent, self.skipped, self.frame = name, parent, skipped, frame
        self.children: list = []  # elements and finished strings
        self.chars = self.link_chars = self.links = 0
        self.plain = self.near = self.marked = self.articles = self.around = 0
        self.holds = False
        self.tags = 1
        self.density = self.sum = 0.0


def _furniture(name: str, attributes: str, within: Element) -> tuple[bool, float]:
    """Whether an element is unseen, and its ``frame``."""
    found = [(a[0].lower(), a[1] or a[2] or a[3]) for a in ATTRIBUTE.findall(attributes)] if attributes else []
    if name in UNSEEN:
        return True, 0.0
    if name not in ("html", "body", "article", "main"):
        if any(key == "hidden" or (key == "aria-hidden" and value.lower() == "true") for key, value in found):
            return True, 0.0
        if any(key in ("class", "id") and READERS.search(value) for key, value in found):
            return False, READERS_FRAME
    up = within
    while up is not None and up.name not in ARTICLES:
        up = up.parent
    if name in FURNITURE or (name == "header" and up is None):  # the header of an article holds its title
        return False, FRAME
    if name in ("html", "body", "article", "main"):
        return False, 0.0
    names = NAMES if up is None else ARTICLE_NAMES
    named = any((ROLES if key == "role" else names).search(value) for key, value in found)
    return False, FRAME if named else 0.0


def parse(page: str) -> Element:
    """The tree of block elements; a paragraph or list item left open ends where the next one starts."""
    root = node = Element("#page", None, False)
    text: list[str] = []
    link, at = None, 0  # the block that the open link began in

    def end_block():
        joined = " ".join(entities.unescape("".join(text)).split()) if text else ""
        text.clear()
        if joined:
            node.children.append(joined)

    def add(piece: str):
        if piece and not node.skipped:
            text.append(piece)
            n = len(piece.strip())
            node.chars += n
            if link is not None:
                node.link_chars += n

    for found in TOKEN.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        name = found[3]
        if name is None:
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "br":
                add(" ")
            elif name == "a":
                link = None if found[2] or not LINK.search(found[4]) else node
                node.links += link is not None
            continue
        end_block()
        if found[2]:
            up, ends = node, False
            while up.name not in (name, "#page"):
                ends |= up is link
                up = up.parent
            if up.name == name:
                node = up.parent
                if ends or up is link:  # a link left open ends with its block
                    link = None
            continue
        if node.name == "p":
            node = node.parent
        closed, stop = CLOSES.get(name, ((), ()))
        up = node
        while closed and up.name not in stop and up.parent is not None:
            if up.name in closed:
                node = up.parent
            up = up.parent
        unseen, frame = _furniture(name, found[4], node)
        child = Element(name, node, node.skipped or unseen, frame)
        node.children.append(child)
        if name not in VOID:
            node = child
    add(page[at:])
    end_block()
    return root


def _elements(root: Element) -> list[Element]:
    """All elements that are not skipped, parents first."""
    found = [root]
    for node in found:
        found += [c for c in node.children if isinstance(c, Element) and not c.skipped]
    return found


def _inner_furniture(node: Element) -> list[Element]:
    """The outermost furniture inside an element."""
    found, stack = [], [node]
    while stack:
        for child in stack.pop().children:
            if isinstance(child, Element) and not child.skipped:
                (found if child.frame else stack).append(child)
    return found


def skip_furniture(root: Element) -> None:
    """Mark the furniture of a page as skipped, but not what is a frame around its article.

    A frame holds an article or main element and more unlinked text than those
    outside furniture; or, if there is no such element beside it, most of the
    page's unlinked text. The largest furniture is judged first.
    """
    nodes = _elements(root)
    for node in reversed(nodes):
        own = node.chars - node.link_chars
        node.plain += own
        node.near += own
        if node.name in ARTICLES:
            node.holds, node.marked = True, node.near
            node.articles += node.near > 0
        up = node.parent
        if up is not None:
            up.plain += node.plain
            up.holds |= node.holds
            if not node.frame:
                up.near += node.near
                up.marked += node.marked
                up.articles += node.articles
    for node in nodes[1:]:
        up = node.parent
        node.around = up.around + (up.name in ARTICLES and up.near > 0)
    marked, articles = root.marked, root.articles
    order = itertools.count()
    waiting = [(-n.plain, next(order), n) for n in _inner_furniture(root)]
    heapq.heapify(waiting)
    while waiting:
        node = heapq.heappop(waiting)[2]
        if (articles == node.around and node.plain > node.frame * root.plain) or (
            node.holds and node.frame < READERS_FRAME and node.plain > marked
        ):
            marked += node.near if node.around else node.marked
            articles += node.articles
            for child in _inner_furniture(node):
                heapq.heappush(waiting, (-child.plain, next(order), child))
        else:
            node.skipped = True


def weigh(nodes: list[Element]) -> None:
    """Densities and their sums over the children; a string counts as a child with one tag."""
    for node in reversed(nodes):
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags
            up.links += node.links
    whole = nodes[0]
    link_share = whole.link_chars / max(1, whole.chars)
    for node in nodes:
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars * node.link_chars / plain + link_share * node.chars + math.e)
        ratio = node.chars / max(1, node.link_chars) * node.tags / max(1, node.links)
        node.density = node.chars / node.tags * math.log(max(ratio, 1.0) + math.e - 1) / base
    for node in nodes:
        own = max((len(c) for c in node.children if isinstance(c, str)), default=0)
        node.sum = own + sum(c.density for c in node.children if isinstance(c, Element) and not c.skipped)


def _lists_links(node: Element) -> bool:
    return node.links > 2 and node.link_chars > 0.7 * node.chars


def _texts(node: Element, article: Element | None, path: list[Element]) -> list[str]:
    """The blocks of ``node``, without lists of links unless these are in ``article``, to which ``path`` leads."""
    found, stack = [], [(node, False)]
    while stack:
        item, within = stack.pop()
        if isinstance(item, str):
            found.append(item)
        elif not item.skipped:
            within = within or item is article
            if within or item in path or not _lists_links(item):
                stack += [(c, within) for c in reversed(item.children)]
    return found


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, white space inside a block as one space."""
    if not page:
        return ""
    root = parse(page)
    skip_furniture(root)
    nodes = _elements(root)
    weigh(nodes)
    best = max(nodes, key=lambda n: n.sum)
    if not best.chars:
        return ""
    path = [best]
    while path[-1].parent is not None and path[-1].name != "body":
        path.append(path[-1].parent)
    # an article or main element around the best one is the author's own border
    marked = [n for n in path if n.name in ARTICLES]
    if marked:
        article = next((n for n in reversed(marked) if n.name == "article"), marked[-1])
        return "\n".join(_texts(marked[-1], article, path))
    threshold = min(n.density for n in path)
    siblings = best.parent.children if best.parent is not None else []
    beside = {id(c) for c in siblings if isinstance(c, str) or not (c.links or c.skipped)}  # short, but of one piece with it
    article = best if best.parent is not None and best.name not in ("html", "body") else None
    lines, stack = [], [path[-1]]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            if len(node) >= threshold or id(node) in beside:
                lines.append(node)
        elif node is best or id(node) in beside or (node not in path and node.density >= threshold) or (
            re.fullmatch("h[1-6]", node.name)
        ):
            lines += _texts(node, article, path)
        elif not node.skipped and (node in path or not _lists_links(node)):
            stack += reversed(node.children)
    return "\n".join(lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url`` and the main ``text`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out, unless they are a frame around the article. A null, empty or textless page gives an empty text;
    unclosed and misnested elements are closed as browsers do. Each input row
    gives one row.
    """
    return map_texts(
        pages.select(F.col("page_id").cast("bigint"), "url", "html"),
        lambda batch: {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": pa.array([main_text(p) for p in batch["html"].to_pylist()], pa.string()),
        },
        "page_id bigint, url string, text string",
        column="html",
    )
