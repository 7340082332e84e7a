"""Parse an HTML page into text blocks under tag paths, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tag names, grouped by how they are handled.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    """blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th
    thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = PROSE | frozenset(
    """address article aside center details dialog div fieldset footer form header legend main menu
    nav search section summary""".split()
)
_RAW_TEXT = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_LIST_AND_TABLE_TAGS = ("dl", "ol", "table", "ul")

# Class or id keywords that identify adverts, and classes for screen-reader-only text.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts sponsor sponsored".split()
)
_HIDDEN_CLASSES = frozenset("screen-reader-text sr-only visually-hidden".split())

# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Each alternative matches to the end of the input if unterminated, so scanning takes linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?P<raw>{_RAW_TEXT})(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` holds the tokens from its class, id, role and labels."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. ``linked`` counts the characters inside links."""

    element: Element
    text: str
    linked: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and visible, non-empty blocks in document order."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, end_slash, tag, attributes = match.groups()
        if end_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.finish_block()
    return parser.elements, parser.blocks


def _decode_entities(raw: str) -> str:
    """Decode character references. Overlong numeric ones are truncated, being invalid anyway."""
    if "&#" in raw:
        raw = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw)
    return unescape(raw)


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool, bool]:
    """Return an element's name tokens, whether it is hidden, and whether it has an ``href``."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    # Use single-word labels only; individual words from a phrase do not describe the element.
    if (label := values.get("aria-label", "")).isalpha():
        raw_names += f" {label}"
    names = tuple(re.sub(r"(?<=[a-z])(?=[A-Z])|[\d_]+", "-", raw_names).lower().split())
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        or not _HIDDEN_CLASSES.isdisjoint(names)
    )
    return names, is_hidden, "href" in values


def _is_inline_advert(tag: str, names: tuple[str, ...]) -> bool:
    return tag not in _BLOCK_TAGS and any(
        name.split("-")[0] in ADVERT_WORDS for name in names
    )


class _BlockParser:
    """Tracks open elements. Inline elements are ignored unless they are links or hide text."""

    def __init__(self) -> None:
        self.elements = [Element("body", (), None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._hidden_tag, self._hidden_depth = None, 0
        self._opened_in_hiding = Counter()

    def text(self, raw: str) -> None:
        if not self._hidden_depth:
            self._pieces.append(text := _decode_entities(raw))
            self._linked += len(text.strip()) * self._in_link
            self._after_break &= not text.strip()

    def start(self, tag: str, attributes: str) -> None:
        is_empty = (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        )
        if self._hidden_depth and self._ends_hidden(tag):
            self._hidden_depth = 0
        if self._hidden_depth:
            self._hidden_depth += tag == self._hidden_tag and not is_empty
            self._opened_in_hiding[tag] += 1
            return
        names, is_hidden, has_href = (
            _parse_attributes(attributes) if attributes else ((), False, False)
        )
        if tag in _BLOCK_TAGS or tag == "hr":
            self.finish_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
        if tag == "br":
            self._break_line()
        elif is_empty or tag in _DOCUMENT_TAGS:
            return
        elif is_hidden or tag in _INVISIBLE_TAGS or _is_inline_advert(tag, names):
            self._hidden_tag, self._hidden_depth = tag, 1
            self._opened_in_hiding.clear()
        elif tag == "a":
            self._in_link = has_href
        elif tag in _BLOCK_TAGS:
            self._current = Element(tag, names, self._current)
            self._open[tag] += 1
            self.elements.append(self._current)

    def end(self, tag: str) -> None:
        if self._hidden_depth:
            if (
                tag == self._hidden_tag
                or self._opened_in_hiding[tag] > 0
                or not self._open[tag]
            ):
                self._hidden_depth -= tag == self._hidden_tag
                self._opened_in_hiding[tag] -= 1
                return
            # An unclosed hidden element ends with its enclosing element.
            self._hidden_depth = 0
        if tag == "a":
            self._in_link = False
        elif self._open[tag] or tag == "p":
            self.finish_block()
            self._in_link = False
            while self._open[tag] and self._close() != tag:
                continue

    def finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _ends_hidden(self, tag: str) -> bool:
        """Return whether a start tag implicitly closes the current hidden element."""
        if self._hidden_tag == "p":
            return tag in _BLOCK_TAGS
        is_nested = any(
            self._opened_in_hiding[container] > 0 for container in _LIST_AND_TABLE_TAGS
        )
        return self._hidden_tag in _IMPLIED_END_TAGS.get(tag, ()) and not is_nested

    def _break_line(self) -> None:
        """Treat a single ``<br>`` within prose as a space; otherwise start a new block."""
        if self._current.tag not in PROSE or self._after_break:
            self.finish_block()
        self._pieces.append(" ")
        self._after_break = True

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        return closed.tag
