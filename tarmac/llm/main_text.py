"""Main text of a web page, found by scoring the tree of its elements.

Every paragraph earns points for its length and its commas.  They pass to the elements around
it, less with each level, and an element's total is discounted by the share of its text that
lies in links.  The best container is kept.  If it lies in an article or main element, so is all
else in there that is not mostly links; if not, so is what stands beside it, by the same measure.
Menus, forms, adverts, notices, reader comments and the like are left out before that, but not an
element that holds the article and only has such a word in its class or id.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|title|annotation)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTES = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|\b(hidden)\b", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr object "
                   "math semantics mrow mi mn mo ms mtext mspace mstyle mpadded msup msub msubsup mfrac msqrt mroot "
                   "mover munder munderover mtable mtr mtd".split())
#: Elements that an opening tag of the same kind ends.
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that keep the points of text that stands in them directly.
CONTAINERS = frozenset("div section article main body td".split())
NEVER_TEXT = frozenset("nav aside form button footer menu dialog head".split())
#: Words in a class, id or role that mark what is not the article.
NOT_ARTICLE = frozenset(
    "nav navigation navbar menu sidebar footer ad ads advert adverts advertisement advertising banner promo "
    "promotion sponsor sponsored cookie cookies consent gdpr notice notices alert newsletter subscribe "
    "subscription signup login comment comments reply replies disqus share sharing social related recommended "
    "breadcrumb breadcrumbs popup modal overlay pagination pager widget toolbar complementary contentinfo "
    "search masthead hidden".split())
#: Those of them that mark what follows an article, and may be longer or hold articles of its own.
AFTERWARDS = frozenset("comment comments reply replies disqus related recommended".split())
#: Elements that hold sentences.  A name speaks against them only if all its words do: not "share-price".
SENTENCES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption".split())
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Elements nested deeper than this stand beside each other instead.
DEEPEST = 250
#: The share of the best container's score from which a sibling is kept even if it is mostly links.
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("tag", "inside", "parent", "children", "skipped", "words", "points", "depth")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, words: frozenset[str] = frozenset()):
        self.tag, self.parent, self.skipped, self.words = tag, parent, skipped, words
        self.inside = parent is not None and (parent.inside or parent.tag in ("article", "main"))
        self.children: list[Element | str] = []
        self.points = 0.0
        self.depth = parent.depth + 1 if parent is not None else 0


def _marks(tag: str, attributes: str, parent: Element) -> tuple[bool, frozenset[str]]:
    """Whether to skip an element, and the words in its class and id that speak against it."""
    if parent.skipped or tag in NEVER_TEXT:
        return True, frozenset()
    if tag == "header" and not (parent.inside or parent.tag in ("article", "main")):
        return True, frozenset()
    words: frozenset[str] = frozenset()
    if not attributes or tag in ("body", "html", "article", "main"):
        return False, words
    for name, a, b, c, hidden in ATTRIBUTES.findall(attributes):
        value, name = a or b or c, name.lower()
        if hidden or (name == "aria-hidden" and value == "true") or (
                name == "style" and "display:none" in value.replace(" ", "")):
            return True, words
        if name in ("class", "id", "role"):
            names = [{p.lower() for p in NAME_PARTS.findall(n)} for n in value.split()]
            found = NOT_ARTICLE & set().union(*(n for n in names if tag not in SENTENCES or n <= NOT_ARTICLE))
            if found and name == "role":
                return True, words
            words |= found
    return False, words


def parse(page: str) -> Element:
    """The page as a tree; unclosed and misplaced tags are mended as browsers do."""
    root = here = Element("html", None, False)
    at = 0
    for token in TOKENS.finditer(page):
        if token.start() > at:
            here.children.append(page[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if token["close"]:
            up = here
            while up is not None and up.tag != tag:
                up = up.parent
            if up is not None and up.parent is not None:
                here = up.parent
            continue
        if tag in VOID:
            here.children.append(" " if tag in INLINE else Element(tag, here, here.skipped))
            continue
        if tag not in INLINE:
            ended = ENDS_ITSELF.get(tag, ()) + ("p",)
            up = here
            while up.parent is not None and (up.tag in INLINE or up.tag in ended):
                if up.tag in ended:
                    here = up.parent
                up = up.parent
        child = Element(tag, here, *_marks(tag, token["attributes"], here))
        here.children.append(child)
        if not token["attributes"].endswith("/") and child.depth < DEEPEST:
            here = child
    if at < len(page):
        here.children.append(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", page[at:]))
    return root


def blocks(element: Element, wrappers: set[Element] | None = None) -> list[tuple[Element, str, int]]:
    """(element, text, characters in links) of every block of text, in page order.

    Of the elements with words that speak against them, only ``wrappers`` count, or all if it is None.
    """
    found: list[tuple[Element, str, int]] = []
    text: list[str] = []
    linked = 0

    def flush(owner: Element) -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((owner, joined, linked))
        text.clear()
        linked = 0

    def walk(e: Element, owner: Element, in_link: bool) -> None:
        nonlocal linked
        for child in e.children:
            if isinstance(child, str):
                text.append(child)
                linked += len(child) if in_link else 0
            elif child.skipped or (child.words and wrappers is not None and child not in wrappers):
                continue
            elif child.tag in INLINE:
                walk(child, owner, in_link or child.tag == "a")
            else:
                flush(owner)
                walk(child, child, in_link)
                flush(child)

    walk(element, element, False)
    flush(element)
    return found


def find_wrappers(root: Element) -> set[Element]:
    """Elements that hold an article or most of the paragraphs, whatever their class and id say.

    What follows an article may do so too; it must also hold the first block of the article.
    """
    found = blocks(root)
    paragraphs = any(owner.tag == "p" for owner, _, _ in found)
    held: dict[Element, int] = {}
    around_article: set[Element] = set()
    first, first_in_article, total = None, False, 0
    for owner, text, _ in found:
        n = len(text) if owner.tag == "p" or not paragraphs else 0
        total += n
        up, in_article = owner, False
        while up is not None:
            if up.words:
                held[up] = held.get(up, 0) + n
                if in_article:
                    around_article.add(up)
            in_article = in_article or up.tag in ("article", "main")
            up = up.parent
        if first is None and n or in_article and not first_in_article:
            first, first_in_article = owner, in_article
    around_first = set()
    while first is not None:
        around_first.add(first)
        first = first.parent
    return {e for e, n in held.items()
            if (e in around_article or 2 * n > total and (e.inside or not first_in_article))
            and (e in around_first or not e.words & AFTERWARDS)}


def extract(page: str | None) -> str:
    """The main text: blocks in page order, joined by an empty line; empty if there is none."""
    if not page:
        return ""
    root = parse(page)
    found = blocks(root, find_wrappers(root))
    if not found:
        return ""
    size: dict[Element, int] = {}
    links: dict[Element, int] = {}
    for owner, text, linked in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up, level = owner if owner.tag in CONTAINERS else owner.parent or owner, 1
        if up is not owner:
            size[owner] = size.get(owner, 0) + len(text)
            links[owner] = links.get(owner, 0) + linked
        while up is not None:
            up.points += points / level
            size[up] = size.get(up, 0) + len(text)
            links[up] = links.get(up, 0) + linked
            up, level = up.parent, level * 2
    score = {e: e.points * max(0.0, 1 - links[e] / size[e]) for e in size}
    best = max(score, key=score.__getitem__)  # of equals, the first on the page
    whole, up = None, best
    while up is not None:
        whole, up = up if up.tag in ("article", "main") else whole, up.parent
    kept = {best}
    for e in best.parent.children if best.parent else ():
        if isinstance(e, Element) and e in size and (
                score[e] >= SIBLING_SHARE * score[best]
                or e.tag == "p" and size[e] > 80 and links[e] < size[e] / 4
                or whole is None and links[e] <= size[e] / 2):
            kept.add(e)

    def within(e: Element | None, some: set[Element]) -> bool:
        while e is not None and e not in some:
            e = e.parent
        return e is not None

    def beside(owner: Element, text: str, linked: int) -> bool:
        # A title often links to its own page.
        return (linked <= len(text) / 2 or owner.tag == "h1") and (
            within(owner, {whole}) if whole else owner is best.parent)

    return "\n\n".join(text for owner, text, linked in found
                       if within(owner, kept) or beside(owner, text, linked))


def extract_pages(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in the string column ``into``.

    Null and empty pages, and pages without text, give an empty string.  A column named ``into``
    is replaced; all others stay.
    """
    udf = F.pandas_udf(lambda h: pd.Series([extract(x) for x in h], dtype=object), "string")
    return pages.withColumn(into, udf.asNondeterministic()("html"))
