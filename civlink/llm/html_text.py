"""The main text of a web page, found by composite text density.

Furniture that pages mark as such (menus, page headers and footers, sidebars, notices,
adverts, forms, reader comments, scripts) is left out; a class or id that sounds like
furniture does not count where most of the page's text stands under it. For every
other element the density is its characters outside links per tag. The element whose
children have the largest sum of densities holds the text. An article or main element
around it is taken whole, so short paragraphs are never lost. Without one, the text may
be spread over the page, and all of it is taken but what consists mostly of links, and
blocks beside the element found that are short against it and word a copyright or cookie notice.
Other articles belong to the text from half of the lowest density on the way from the
element found up to the page's body.

Each block becomes a line: character references are decoded, white space becomes single
spaces, empty blocks vanish. Defined results: NULL, empty and text-free pages give the
empty string; unclosed and misnested tags are repaired as browsers do for the usual
cases; text outside any tag counts as the body's.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not markup; it ends at their end tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "xmp", "noembed", "noframes"}
FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "video", "audio", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    *("address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset"),
    *("figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p"),
    *("pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"),
}
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup"}
# A start tag of the first kind ends an open element of the second, up to the nearest of the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Words in a class or id that hint at furniture; the weak ones only without a word that names text.
MARKS = {
    *("ad", "ads", "adslot", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion"),
    *("sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar"),
    *("footer", "comment", "comments", "disqus", "respond", "replies", "cookie", "cookies", "consent", "gdpr", "popup"),
    *("modal", "newsletter", "subscribe", "subscription", "signup", "login", "share", "sharing", "social", "related", "widget"),
}
# Texts by others, which can be longer than the page's own.
BY_OTHERS = {
    *("ad", "ads", "adslot", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored"),
    *("comment", "comments", "disqus", "respond", "replies"),
}
WEAK_MARKS = {"header", "masthead", "banner", "notice", "notices", "alert", "search"}
TEXT_MARKS = {"article", "content", "entry", "post", "story", "text", "title", "heading"}
# Words of names such as has-sidebar or comments-open, which do not say what the element is.
STATES = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled", "free"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "alertdialog", "menu", "menubar"}

# How site footers and cookie notices are worded.
NOTICE = re.compile(
    r"(?:©|\(c\)|\bcopyright\b)[\s©,]*(?:19|20)\d\d\b|\ball rights reserved\b|\balle rechte vorbehalten\b|\btous droits réservés\b"
    r"|\btodos los derechos reservados\b|\b(?:we|site|website|page) uses? cookies\b|\baccept (?:all )?cookies\b"
    r"|\bcookie (?:policy|settings|preferences)\b",
    re.IGNORECASE,
)


@dataclass
class Element:
    name: str
    parent: Element | None
    start: int
    end: int = 0
    tags: int = 1
    chars: int = 0
    link_chars: int = 0
    # Characters outside links, those in marked elements included, and how many are an article's own.
    held: int = 0
    held_by_article: int = 0
    in_article: bool = False
    marks: frozenset[str] = frozenset()
    children: list[Element] = field(default_factory=list)

    def density(self) -> float:
        return (self.chars - self.link_chars) / self.tags

    def mostly_links(self) -> bool:
        return self.link_chars > self.chars / 2


def _is_furniture(name: str, attributes: str, in_text: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_text):
        return True
    if not attributes or name == "main":
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
            return True
        if key == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
        if key == "role" and value.lower() in ROLES:
            return True
    return False


def _marks(attributes: str) -> frozenset[str]:
    """The words in a class or id that hint at furniture."""
    marks, weak, text = set(), set(), False
    for key, *values in _ATTRIBUTE.findall(attributes):
        for name in "".join(values).split() if key.lower() in ("class", "id") else ():
            words = {word.lower() for word in [*_NAME_PARTS.findall(name), *re.findall(r"[a-zA-Z]+", name)]}
            text = text or not words.isdisjoint(TEXT_MARKS)
            if words.isdisjoint(STATES):
                marks |= words & MARKS
                weak |= words & WEAK_MARKS
    return frozenset(marks if text else marks | weak)


def _named_furniture(elements: list[Element]) -> list[Element]:
    """The elements, of all in page order, that are furniture by their class or id.

    A name is only a hint: it never removes an article, nor elements that hold most of the
    page's text, alone or together with others of that name. Texts by others are the
    exception where an article has text besides them.
    """
    page = elements[0]
    shared, reached = Counter(), Counter()
    marked = [element for element in elements if element.marks and element.name not in ARTICLES]
    by_others = {
        id(element)
        for element in marked
        if page.held_by_article and not element.held_by_article and not element.marks.isdisjoint(BY_OTHERS)
    }
    marked = [element for element in marked if id(element) in by_others or element.held <= page.held / 2]
    for element in marked:
        for mark in element.marks:
            if element.start >= reached[mark]:
                shared[mark] += element.held
                reached[mark] = element.end
    return [e for e in marked if id(e) in by_others or any(shared[mark] <= page.held / 2 for mark in e.marks)]


def _sum_up(elements: list[Element], pieces: list[str | None]) -> None:
    """Link the elements to a tree with totals, without furniture by name, whose pieces are emptied."""
    emptied, left_out = 0, set()
    for element in _named_furniture(elements):
        left_out.add(id(element))
        if element.start >= emptied:
            emptied = element.end
            pieces[element.start : emptied] = [""] * (emptied - element.start)
    for element in elements[1:]:
        if id(element) not in left_out:
            element.parent.children.append(element)
    for element in reversed(elements):
        for child in element.children:
            element.tags += child.tags
            element.chars += child.chars
            element.link_chars += child.link_chars


def _parse(page: str) -> tuple[Element, list[str | None]]:
    """The tree without furniture, and its pieces of text in page order; None ends a block."""
    root = Element("body", None, 0)
    stack, elements, pieces, opened = [root], [root], [], Counter()
    skipped, links, texts, at = 0, 0, 0, 0

    def close(depth: int) -> None:
        nonlocal skipped, links, texts
        while len(stack) > depth:
            element = stack.pop()
            element.end = len(pieces)
            opened[element.name] -= 1
            skipped -= element.start < 0
            links -= element.name == "a"
            texts -= element.name in ARTICLES
            if element.name in BLOCKS and not skipped:
                pieces.append(None)
            if element.start >= 0 and element.parent is not None:
                element.parent.held += element.held
                element.parent.held_by_article += element.held_by_article

    def add(text: str) -> None:
        if text and not skipped:
            pieces.append(text)
            n = len(text) - text.count(" ") - text.count("\n")
            stack[-1].chars += n
            if links:
                stack[-1].link_chars += n
            else:
                stack[-1].held += n
                stack[-1].held_by_article += n if stack[-1].in_article else 0

    while token := _TOKEN.search(page, at):
        add(page[at : token.start()])
        at, name = token.end(), (token["name"] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if token["end"]:
            if opened[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name))
        elif name in RAW:
            stop = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else len(page)
        elif name in VOID:
            if not skipped:
                pieces.append(None if name == "hr" else " ")
        else:
            ended, within = ENDS.get(name, ({"p"}, {"td", "th", "button"}) if name in BLOCKS else ((), ()))
            for i in range(len(stack) - 1, 0, -1) if any(opened[other] > 0 for other in ended) else ():
                if stack[i].name in within:
                    break
                if stack[i].name in ended:
                    close(i)
                    break
            if name in BLOCKS and not skipped:
                pieces.append(None)
            furniture = _is_furniture(name, token["attributes"], texts > 0)
            element = Element(name, stack[-1], -1 if furniture else len(pieces))
            if not skipped and not furniture:
                element.marks = _marks(token["attributes"]) if token["attributes"] else element.marks
                element.in_article = (stack[-1].in_article or name in ARTICLES) and element.marks.isdisjoint(BY_OTHERS)
                elements.append(element)
            stack.append(element)
            opened[name] += 1
            skipped += furniture
            links += name == "a"
            texts += name in ARTICLES
    add(page[at:])
    close(0)
    _sum_up(elements, pieces)
    return root, pieces


def _has_text(box: Element) -> bool:
    """Whether an element made mostly of links has text of its own beside them."""
    blocks = [child for child in box.children if child.name in BLOCKS]
    if any(block.chars and block.name not in HEADINGS and not block.mostly_links() for block in blocks):
        return True
    links = box.link_chars - sum(block.link_chars for block in blocks)
    return box.chars - sum(block.chars for block in blocks) > 2 * links


def _notices(beside: list[Element], pieces: list[str | None], density: float) -> list[Element]:
    """The outermost blocks worded as notices that have less than half the characters of `density`."""
    found, waiting = [], list(beside)
    while waiting:
        box = waiting.pop()
        if box.chars >= density / 2:
            waiting.extend(box.children)
        elif box.name in BLOCKS and NOTICE.search(html.unescape("".join(piece or " " for piece in pieces[box.start : box.end]))):
            found.append(box)
    return found


def _main_pieces(root: Element, pieces: list[str | None]) -> bytearray:
    """1 for each piece that belongs to the main text, 0 for the others."""
    best, largest, waiting, articles = root, (-1.0, False), [root], []
    while waiting:
        element = waiting.pop()
        loose = element.chars - element.link_chars - sum(child.chars - child.link_chars for child in element.children)
        total = loose + sum(child.density() for child in element.children)
        if (total, element.name in ARTICLES) > largest:
            best, largest = element, (total, element.name in ARTICLES)
        if element.name in ARTICLES:
            articles.append(element)
        waiting.extend(element.children)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(element.density() for element in path) / 2
    whole = next((element for element in reversed(path) if element.name in ARTICLES), root)
    kept = bytearray(root.end)

    def keep(element: Element, value: bool) -> None:
        kept[element.start : element.end] = bytes([value]) * (element.end - element.start)

    keep(whole, True)
    if whole is root:
        beside = [child for inner, outer in zip(path, path[1:]) for child in outer.children if child is not inner]
        notices = _notices(root.children if best is root else beside, pieces, largest[0])
        while beside:
            box = beside.pop()
            if box.name in BLOCKS and box.mostly_links():
                keep(box, _has_text(box))
                beside.extend(box.children)
        for box in notices:
            keep(box, False)
    reached = 0
    for article in sorted(articles, key=lambda a: a.start):
        if article.start >= reached and (whole is root or not whole.start <= article.start < whole.end):
            belongs = article.density() >= threshold and not article.mostly_links()
            keep(article, belongs)
            reached = article.end if belongs else reached
    return kept


def main_text(page: str | None) -> str:
    """The main text of one page, a line per block."""
    root, pieces = _parse(page or "")
    lines, block = [], []
    for piece, kept in zip([*pieces, None], [*_main_pieces(root, pieces), 1]):
        if piece is None:
            lines.append(" ".join(html.unescape("".join(block)).split()))
            block = []
        elif kept:
            block.append(piece)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the column of markup by text, the page's main text, and n_chars, its length."""

    @F.pandas_udf("string")
    def text(markup: pd.Series) -> pd.Series:
        return markup.map(main_text)

    kept = [name for name in pages.columns if name not in (column, "text", "n_chars")]
    return pages.select(*kept, text(column).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
