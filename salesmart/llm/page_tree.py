"""A small tree of an HTML page: elements, their role, and text in page order."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_DIGITS = re.compile("[0-9]+")
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup up to their end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: An open element that a new one of the same group ends.
SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that bound the search for an element to end.
CONTAINERS = frozenset("html body ul ol dl table article section div main".split())

#: Elements and names of classes, ids and roles that aren't part of an article.
ASIDE_TAGS = frozenset("nav header footer aside form button select dialog menu svg template head object canvas".split()) | RAW
ARTICLES = frozenset(["article", "main"])
NEVER_ASIDE = ARTICLES | {"body"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that within an article stand for parts of it.
ARTICLE_NAMES = frozenset("header masthead banner notice notices".split())
#: Words that say nothing about what an element holds.
PLAIN_NAMES = frozenset("area block box container content inner item list outer section wrap wrapper".split())


@dataclass
class Node:
    """An element; ``content`` holds its texts and elements in order."""

    tag: str
    names: str = ""
    content: list = field(default_factory=list)
    aside: bool = False
    article: bool = False

    @property
    def label(self) -> tuple[str, str]:
        return self.tag, self.names


def _sounds_aside(names: str, article: bool) -> bool:
    """Whether a word of the names, or a whole name such as ``side-bar``, is telltale.

    Within an article a name must say nothing else: ``share-box`` does, ``share-price`` doesn't.
    """
    for name in names.split():
        words = {w.lower() for w in _WORDS.findall(name)}
        telltale = (words | {name.replace("-", "").replace("_", "").lower()}) & ASIDE_NAMES
        if telltale and not (article and (telltale <= ARTICLE_NAMES or words - ASIDE_NAMES - PLAIN_NAMES)):
            return True
    return False


def parse(html: str) -> Node:
    """The page's elements. Unclosed, misplaced and cut-off tags are taken as browsers roughly do.

    A telltale name makes an element an aside only if it holds at most half of the page's text.
    """
    root = Node("html")
    path = [root]
    inside: list[tuple[Node, Node]] = []  # every element and the one around it, outer ones first
    at = 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            path[-1].content.append(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == name:
                    del path[depth:]
                    break
                if name in INLINE and path[depth].tag not in INLINE:
                    break
            continue
        if name == "html":
            continue
        if name not in INLINE:
            ended = SAME_LEVEL.get(name, {"p"})
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag in ended:
                    del path[depth:]
                    break
                if path[depth].tag in CONTAINERS:
                    break
        # Numbers in names tell pages apart, not their templates.
        names = _DIGITS.sub("0", " ".join(" ".join(filter(None, n)) for n in _NAMES.findall(tag[3]))) if tag[3] else ""
        node = Node(name, names, article=path[-1].article or name in ARTICLES)
        node.aside = name in ASIDE_TAGS or bool(names) and name not in NEVER_ASIDE and _sounds_aside(names, node.article)
        path[-1].content.append(node)
        inside.append((node, path[-1]))
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in EMPTY and not tag[3].endswith("/"):
            path.append(node)
    if at < len(html):
        path[-1].content.append(html[at:])
    if any(node.aside and node.tag not in ASIDE_TAGS for node, _ in inside):
        _keep_bulk(root, inside)
    return root


def _keep_bulk(root: Node, inside: list[tuple[Node, Node]]) -> None:
    """Elements that are asides by name alone, but hold most of the page's text, are none."""
    held = {id(node): sum(len(c.strip()) for c in node.content if isinstance(c, str)) for node, _ in [(root, root), *inside]}
    for node, around in reversed(inside):
        if node.tag not in ASIDE_TAGS:
            held[id(around)] += held[id(node)]
    for node, _ in inside:
        if node.aside and node.tag not in ASIDE_TAGS and 2 * held[id(node)] > held[id(root)]:
            node.aside = False


@dataclass(eq=False, slots=True)
class Place:
    """A block element on the way to a text; ``path`` is a hash of its labels from the root on."""

    tag: str
    path: int
    depth: int
    above: Place | None
    article: bool


@dataclass(slots=True)
class Block:
    """A line of text, where it stands, and whether it is a mere list of links."""

    text: str
    place: Place
    links: bool


def blocks(page: Node) -> list[Block]:
    """The text of a page by block, white space as one space, without asides.

    A ``header`` in an article belongs to it, and one without a name to any element but the page itself.
    """
    out: list[Block] = []
    line: list[str] = []
    plain = False  # whether the line has text outside links

    def close(place: Place) -> None:
        nonlocal plain
        text = " ".join("".join(line).split())
        if text:
            out.append(Block(text, place, not plain and place.tag not in HEADINGS))
        line.clear()
        plain = False

    top = Place(page.tag, 0, 0, None, False)
    todo: list = [(None, top, False), *((c, top, False) for c in reversed(page.content))]
    while todo:
        one, place, link = todo.pop()
        if one is None:
            close(place)
        elif isinstance(one, str):
            line.append(unescape(one))
            plain = plain or not link and not one.isspace()
        elif one.aside and not (one.tag == "header" and (place.article or not one.names and place.tag not in ("html", "body"))):
            if one.tag not in INLINE:
                close(place)
        elif one.tag == "br":
            line.append(" ")
        elif one.tag in INLINE:
            todo += [(c, place, link or one.tag == "a") for c in reversed(one.content)]
        else:
            close(place)
            label = "\t".join(one.label).encode("utf-8", "replace")
            inner = Place(one.tag, crc32(label, place.path), place.depth + 1, place, place.article or one.tag in ARTICLES)
            todo.append((None, inner, link))
            todo += [(c, inner, link) for c in reversed(one.content)]
    return out
