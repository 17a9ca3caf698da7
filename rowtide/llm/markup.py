"""Tokenize possibly malformed HTML into a flat list of tags and text spans in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Element zones: boilerplate, inside or outside the marked article, on a page with only boilerplate
# markup, or on a page with neither article nor boilerplate markup.
FURNITURE = "furniture"
ARTICLE = "article"
OUTSIDE = "outside"
UNMARKED = "unmarked"
BARE = "bare"
_MAIN = "main"
_SUSPECT = "suspect"
_HEADER = "header"


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Container elements that only group other blocks, then block-level and inline elements.
_CONTAINER_TAGS = _word_set(
    "article aside body center details dialog div fieldset figure footer form head header hgroup "
    "html main menu nav section"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _word_set(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr legend li ol option p "
    "pre summary table tbody td tfoot th thead tr ul"
)
_INLINE_TAGS = _word_set("a b br code em i img small span strong sub sup time u")
# Void elements have no end tag. Raw text content is neither parsed as markup nor emitted as text.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _word_set("iframe noscript script style textarea title")
# Start tags that implicitly close an open sibling.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "option": ("option",),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _word_set(
    "aside button dialog footer label menu nav select svg template"
)
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog navigation search"
)
_BOILERPLATE_KEYWORDS = _word_set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe widget"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references are truncated to eight digits, which is already outside the Unicode
# range, because Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    ``shape`` is the normalized tag name: ``div`` for containers and ``span`` for unknown tags.
    """

    name: str
    shape: str
    role: str | None
    parent: Element | None
    block: Element | None = None
    linked: bool = False
    words: int = 0
    holds: set[str] = field(default_factory=set)
    zone: str = UNMARKED


@dataclass(slots=True)
class Token:
    """A tag of ``element``, or text inside it if ``text`` is set. ``block`` is the block index."""

    element: Element
    block: int
    text: str | None = None
    words: int = 0


def tokenize_html(html: str) -> list[Token]:
    """Return the tags and decoded text of a page, skipping comments, scripts and styles."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            parser.close(name)
        elif name not in _RAW_TEXT_TAGS:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END[name].search(html, pos).end()
    parser.add_text(html[pos:])
    _assign_zones(parser.elements)
    return parser.tokens


class _PageParser:
    """Tracks open elements and implicitly closes those whose end tags are optional in HTML."""

    def __init__(self) -> None:
        self._top = Element("", "div", None, None)
        self.elements, self.tokens = [self._top], []
        self._open, self._block = Counter(), 0

    def add_text(self, text: str) -> None:
        if text:
            text = unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
            num_words = len(text.split())
            self._top.words += num_words
            self.tokens.append(Token(self._top, self._block, text, num_words))

    def open(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        while is_block and (
            enclosing := self._top.block or self._top
        ).name in _tags_closed_by(name):
            self.close(enclosing.name)
        parent = self._top
        element = Element(
            name, _normalize_tag(name), _infer_role(name, attributes), parent
        )
        element.block = None if is_block else parent.block or parent
        element.linked = parent.linked or name == "a"
        self.elements.append(element)
        self._block += is_block
        self.tokens.append(Token(element, self._block))
        is_self_closing = attributes == "/" or attributes.endswith(("'/", '"/', " /"))
        if name == "br":
            self.add_text(" ")
        elif name not in _VOID_TAGS and not is_self_closing:
            self._top = element
            self._open[name] += 1

    def close(self, name: str) -> None:
        while self._open[name]:
            element, self._top = self._top, self._top.parent
            self._open[element.name] -= 1
            self._block += element.block is None
            if element.name == name:
                self.tokens.append(Token(element, self._block))
                return


def _tags_closed_by(name: str) -> tuple[str, ...]:
    return ("p", *_IMPLIED_END_TAGS.get(name, ()))


def _normalize_tag(name: str) -> str:
    return (
        "div"
        if name in _CONTAINER_TAGS
        else name if name in _BLOCK_TAGS or name in _INLINE_TAGS else "span"
    )


@lru_cache(maxsize=4096)
def _infer_role(name: str, attributes: str) -> str | None:
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
    ):
        return FURNITURE
    if name == "main" or attrs.get("role") == "main":
        return _MAIN
    keywords = re.findall("[a-z]+", f"{attrs.get('class', '')} {attrs.get('id', '')}")
    if name in ("html", "body"):
        return None
    if name == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords):
        return _SUSPECT
    if name == "article" or attrs.get("itemprop") == "articlebody":
        return ARTICLE
    return _HEADER if name == "header" or "header" in keywords else None


def _assign_zones(elements: list[Element]) -> None:
    """Set each element's zone by locating boilerplate and the marked article.

    ``elements`` must list parents before their children.
    """
    root = elements[0]
    direct_words = [element.words for element in elements]
    for element in reversed(elements[1:]):
        if element.name in ("h1", "article") or element.role == _MAIN:
            element.holds.add(_MAIN if element.role == _MAIN else element.name)
        element.parent.words += element.words
        element.parent.holds |= element.holds

    candidates, content_elements = [], set()
    for element in elements[1:]:
        role = element.role
        in_content = element.parent in content_elements
        # A form or a class such as "has-sidebar" may wrap the article rather than sit beside it.
        if role == _SUSPECT and _wraps_article(element, root):
            role = ARTICLE if element.name == "article" else None
        is_boilerplate = (
            role in (FURNITURE, _SUSPECT) or role == _HEADER and not in_content
        )
        if is_boilerplate or element.parent.zone == FURNITURE:
            element.zone = FURNITURE
        elif role in (ARTICLE, _MAIN) or in_content:
            content_elements.add(element)
            if role in (ARTICLE, _MAIN):
                candidates.append((role == ARTICLE, element))

    content_words = {
        e: 0 if e.zone == FURNITURE or e.linked else n
        for e, n in zip(elements, direct_words)
    }
    for element in reversed(elements[1:]):
        content_words[element.parent] += content_words[element]
    # Teasers also use article markup, so a candidate needs an <h1> or enough of the page's text.
    min_fraction = (
        1 / 3 if sum(is_article for is_article, _ in candidates) > 1 else 1 / 10
    )
    eligible = [
        c
        for c in candidates
        if "h1" in c[1].holds
        or content_words[c[1]] >= min_fraction * content_words[root]
    ]
    if eligible:
        article = max(eligible, key=lambda c: (c[0], content_words[c[1]]))[1]
        root.zone, article.zone = OUTSIDE, ARTICLE
    elif all(element.zone != FURNITURE for element in elements):
        root.zone = BARE
    for element in elements[1:]:
        if element.zone == UNMARKED:
            element.zone = element.parent.zone


def _wraps_article(element: Element, root: Element) -> bool:
    if _MAIN in element.holds or {"h1", "article"} <= element.holds:
        return True
    return "h1" in element.holds and 2 * element.words > root.words
