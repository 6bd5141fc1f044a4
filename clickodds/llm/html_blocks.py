"""A lenient HTML parser that splits a page into block elements and their text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from xxhash import xxh64_intdigest

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|(svg|button|select|template|object)(?=[\s>])(?:(?!<\2[\s>]).)*?</\2\s*>"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE,
)
NAME_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Page or item serial numbers, as in the id c17 or the class post-17, but not the class c17.
ID_SERIAL = re.compile("[0-9]+")
CLASS_SERIAL = re.compile("[-_][0-9]+")
HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display:\s*none""", re.IGNORECASE
)
# Python cannot parse integers with thousands of digits; eight already exceed the maximum code point.
OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

CONTAINER_TAGS = frozenset("article main section div td center form".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "p pre blockquote address ul ol li dl dt dd table caption tr th figure figcaption details "
        "summary fieldset".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo sidebar aside complementary widget related share social newsletter subscribe "
    "cookie cookies consent notice popup modal ad ads advert advertisement promo sponsor sponsored "
    "comment comments replies".split()
)
NAME_QUALIFIERS = frozenset("has with no without".split())
# Grid layout keywords, which carry no information about an element's role.
GRID_NAMES = frozenset(
    "row col column cell grid box container wrapper xs sm md lg xl".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``path`` hashes its own and its ancestors' tags and names, and is even."""

    tag: str
    path: int
    parent: "Element | None"
    outer_article: "Element | None" = None
    is_furniture: bool = False
    is_named: bool = False

    @property
    def article(self) -> "Element | None":
        """The nearest ``<article>`` among this element and its ancestors."""
        return self if self.tag == "article" else self.outer_article

    def lineage(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """Text between two block tags. ``token`` is a hash of the text and its element's path."""

    element: Element
    text: str
    link_chars: int
    token: int


class Page:
    """A parsed page, with its ``elements``, ``blocks`` and ``tokens`` in document order.

    A token is ``path`` for an element's start, ``path + 1`` for its end, or a block's ``token``.
    Scripts, styles, comments and hidden elements yield no text. Two consecutive ``<br>`` tags end
    a block.
    """

    def __init__(self, markup: str | None):
        self._open = Element("body", 0, None)
        self.elements = [self._open]
        self.blocks = []
        self.tokens = [0]
        self._depths, self._pieces = Counter(), []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._hidden_spans = 0

        parts = MARKUP.split(markup or "")
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[3::6], parts[4::6], parts[5::6], parts[6::6]
        ):
            if tag:
                (self._end if slash else self._start)(tag.lower(), attributes)
            if text:
                self._text(text)
        while self._open:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._flush()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "span" and (self._hidden_spans or HIDDEN.search(attributes)):
            self._hidden_spans += 1

    def _open_block(self, tag: str, attributes: str) -> None:
        self._flush()
        while self._open.tag == "p" or self._open.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        self._open = _create_child(self._open, tag, attributes)
        self._depths[tag] += 1
        self.elements.append(self._open)
        self.tokens.append(self._open.path)

    def _end(self, tag: str, _: str) -> None:
        if tag in HEADING_TAGS and self._open.tag in HEADING_TAGS:
            self._close()
        elif self._depths[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "span" and self._hidden_spans:
            self._hidden_spans -= 1

    def _close(self) -> Element:
        self._flush()
        closed, self._open = self._open, self._open.parent
        self._depths[closed.tag] -= 1
        self.tokens.append(closed.path + 1)
        self._hidden_spans = 0
        return closed

    def _text(self, text: str) -> None:
        if not self._hidden_spans:
            self._pieces.append(text := _unescape_html(text))
            self._link_chars += len(text.strip()) if self._in_link else 0
            self._after_break &= text.isspace()

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = _hash(text, self._open.path + 1)
            self.blocks.append(
                Block(self._open, text, min(self._link_chars, len(text)), token)
            )
            self.tokens.append(token)
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _create_child(parent: Element, tag: str, attributes: str) -> Element:
    if not attributes:
        return Element(
            tag,
            _hash(tag, parent.path),
            parent,
            parent.article,
            tag in BOILERPLATE_TAGS,
        )
    names = []
    for attr_name, value in NAME_ATTRIBUTE.findall(attributes):
        serial_pattern = ID_SERIAL if attr_name.lower() == "id" else CLASS_SERIAL
        names += serial_pattern.sub("", value.strip("\"'")).split()
    word_sets = [{part.lower() for part in NAME_PART.findall(name)} for name in names]
    has_boilerplate_name = any(
        words & BOILERPLATE_NAMES and not words & NAME_QUALIFIERS for words in word_sets
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or has_boilerplate_name
        or HIDDEN.search(attributes) is not None
    )
    # Ignore names on <p>: paragraphs of one article often have different classes but the same role.
    path = _hash(tag if tag == "p" else " ".join([tag, *sorted(names)]), parent.path)
    has_semantic_name = any(words - GRID_NAMES for words in word_sets)
    return Element(tag, path, parent, parent.article, is_boilerplate, has_semantic_name)


def _unescape_html(text: str) -> str:
    return html.unescape(OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _hash(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 2 << 1
