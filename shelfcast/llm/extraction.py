"""Main text of web pages: build the element tree, score containers, keep the best one.

Every paragraph passes points for its length and commas to the elements
around it; a container's points are discounted by the share of its text that
sits in links. The best container is kept with those siblings that score as
article text too. Menus, adverts and other page furniture never score and
never appear in the result. Names and forms only hint at furniture: an element
that holds the page's own text stays, whatever it is called.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame

from shelfcast.llm.documents import text_function

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg select".split())
CODE = frozenset("script style".split())  # without an end tag, the rest of the page is theirs
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# start tags that end an open element of the named kinds
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}
# elements that such an end never reaches beyond
SCOPES = frozenset("body table ul ol dl td th div section article main".split())

FURNITURE_TAGS = frozenset("nav aside footer button input select menu dialog head".split())
# words of class, id and role attributes that mark page furniture
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside complementary contentinfo "
    "notice notices cookie cookies consent alert popup modal overlay form search login signup subscribe "
    "newsletter comment comments disqus replies reply respond share sharing social related recommended "
    "widget toolbar pagination pager skip".split()
)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
REACH = 50  # levels that a paragraph's points reach; beyond, its share is under 1 %


class Element:
    __slots__ = ("children", "furniture", "hinted", "links", "parent", "points", "size", "tag")

    def __init__(self, tag: str, parent: Element | None, furniture: bool = False, hinted: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.hinted = hinted  # only its names, or being a form, speak for furniture
        self.children: list[Element | str] = []
        self.points = 0.0
        self.size = self.links = 0  # characters of text, and those inside links


def is_furniture(tag: str, parent: Element | None) -> bool:
    if tag == "header":  # a heading block inside an article belongs to it
        while parent and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None
    return tag in FURNITURE_TAGS


def hints_at_furniture(tag: str, attributes: str) -> bool:
    if tag == "form":
        return True
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False
    return any(
        w.lower() in FURNITURE_WORDS for m in NAMES.finditer(attributes) for w in WORD.findall(m[1] or m[2] or m[3] or "")
    )


class Area:
    """The text of a hinted element (or the page) outside the hinted elements within it."""

    __slots__ = ("article", "element", "holds_article", "in_article", "open", "outer", "shown", "total")

    def __init__(self, element: Element, outer: Area | None, in_article: bool):
        self.element, self.outer, self.in_article = element, outer, in_article
        self.shown = self.total = 0  # characters outside links; total has those of inner areas too
        self.article = self.holds_article = False
        self.open = outer is None

    def is_wrapper(self) -> bool:
        """Whether the text around it is too little to be what the page is about."""
        around = self.outer
        if self.holds_article and not around.article and self.total > around.shown:
            return True
        most = 2 * self.total > around.total and self.total > 5 * around.shown
        return most and (self.in_article or not around.article)


def open_wrappers(root: Element) -> None:
    """Keep hinted elements that hold the page's own text; all others are furniture."""
    areas = [Area(root, None, False)]
    stack = [(root, areas[0], False, False)]
    while stack:
        node, area, in_article, in_link = stack.pop()
        for child in node.children:
            if isinstance(child, str):
                area.shown += 0 if in_link else len(child.strip())
            elif child.furniture:
                continue
            elif child.hinted and child.tag != "article":
                areas.append(Area(child, area, in_article))
                stack.append((child, areas[-1], False, in_link or child.tag == "a"))
            else:
                article = child.tag == "main" or (child.tag == "article" and not child.hinted)
                area.article |= article
                stack.append((child, area, in_article or article, in_link or child.tag == "a"))
    for area in reversed(areas):
        area.total += area.shown
        area.holds_article |= area.article
        if area.outer:
            area.outer.total += area.total
            area.outer.holds_article |= area.holds_article
    for area in areas[1:]:
        area.open = area.outer.open and area.is_wrapper()
        area.element.furniture = not area.open


def parse(page: str) -> Element:
    """The element tree of a page, with unclosed paragraphs, items and cells ended where HTML ends them."""
    root = at = Element("html", None)
    done, end, last = 0, len(page), page.rfind(">")
    unclosed = set()  # raw elements that no later tag ends
    while done < end:
        m = TOKEN.search(page, done) if done <= last else None
        if not m:
            at.children.append(page[done:])
            break
        if m.start() > done:
            at.children.append(page[done : m.start()])
        done = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            node = at
            while node and node.tag != tag:
                node = node.parent
            if node and node.parent:
                at = node.parent
            continue
        if tag in RAW:
            if m[3].endswith("/") or tag in unclosed:
                continue
            if close := re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, done):
                done = close.end()
            elif tag in CODE:
                done = end
            else:
                unclosed.add(tag)
            continue
        if tag == "html":
            continue
        closes = ENDS.get(tag, ("p",) if tag not in INLINE else ())
        node = at
        while closes and node.parent and node.tag not in closes and node.tag not in SCOPES:
            node = node.parent
        if node.tag in closes and node.parent:
            at = node.parent
        child = Element(tag, at, is_furniture(tag, at), hints_at_furniture(tag, m[3]))
        at.children.append(child)
        if tag not in VOID and not m[3].endswith("/"):
            at = child
    return root


def elements(root: Element) -> list[Element]:
    """All elements, each after its parent."""
    found = [root]
    for node in found:
        found += [c for c in node.children if isinstance(c, Element)]
    return found


def clean(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def blocks(top: Element) -> list[tuple[Element, str, int]]:
    """(block element, its text, characters of it in links) in page order, furniture left out."""
    found: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    linked: list[str] = []

    def flush(owner: Element) -> None:
        if parts and (text := clean(parts)):
            found.append((owner, text, len(clean(linked))))
        parts.clear()
        linked.clear()

    # (element, next child, block that its text belongs to, inside a link): no recursion, pages nest deeply
    stack = [(top, 0, top, False)]
    while stack:
        node, k, owner, in_link = stack.pop()
        if k == len(node.children):
            if node is owner:
                flush(owner)
            continue
        stack.append((node, k + 1, owner, in_link))
        child = node.children[k]
        if isinstance(child, str):
            parts.append(child)
            if in_link:
                linked.append(child)
        elif not child.furniture:
            if child.tag == "br":
                parts.append(" ")
            elif child.tag in INLINE:
                stack.append((child, 0, owner, in_link or child.tag == "a"))
            else:
                flush(owner)
                stack.append((child, 0, child, in_link))
    return found


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text of its own."""
    root = parse(page)
    open_wrappers(root)
    found = blocks(root)
    for owner, text, in_links in found:
        owner.size += len(text)
        owner.links += in_links
    for node in reversed(elements(root)):
        if node.parent:
            node.parent.size += node.size
            node.parent.links += node.links
    scored: dict[int, Element] = {}
    for owner, text, in_links in found:
        node, share = (owner.parent or owner), 1.0
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        level = 1
        while node and level <= REACH:
            node.points += points * share
            scored[id(node)] = node
            level += 1
            node, share = node.parent, 1 / level if level < 3 else 1 / (3 * level)
    if not scored:
        return ""
    value = lambda x: x.points * (1 - x.links / max(1, x.size))
    best = max(scored.values(), key=value)
    around = best
    while around and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best

    kept = {id(best)}
    if best.parent:
        for sibling in best.parent.children:
            if isinstance(sibling, Element) and sibling.tag not in ("article", "main") and sibling.size:
                density = sibling.links / sibling.size
                text_like = sibling.tag == "p" and (sibling.size > 80 and density < 0.25)
                if text_like or (id(sibling) in scored and value(sibling) >= max(10, 0.2 * value(best))):
                    kept.add(id(sibling))
    for node in elements(root):
        if node.parent and id(node.parent) in kept:
            kept.add(id(node))
    return "\n".join(text for owner, text, _ in found if id(owner) in kept)


def extract_texts(pages: list[str]) -> dict[str, list]:
    texts = [main_text(p) for p in pages]
    return {"text": texts, "n_chars": [len(t) for t in texts]}


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", content: str = "html") -> DataFrame:
    """Per page: key, url, main text and its length in code points. NULL or text-free pages give an empty text.

    Repeated rows get one answer each.
    """
    extract = text_function(extract_texts, "text string, n_chars long")
    return pages.select(key, url, extract(pages[content]).alias("_found")).select(key, url, "_found.*")
