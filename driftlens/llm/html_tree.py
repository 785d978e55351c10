"""Parse possibly malformed HTML into a flattened element tree and blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# The open items that each start tag implicitly closes, and the containers that scope them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
LIST_TAGS = frozenset("dl menu ol table ul".split())

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_UNCLOSED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    ``block`` is the nearest block-level ancestor and ``item`` is the nearest list or list item
    (including tables, rows and cells). Either may be the element itself.
    """

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: "Element | None" = None
    block: "Element | None" = None
    item: "Element | None" = None
    hidden: bool = False
    in_link: bool = False


class TextBlock(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links.

    ``holder`` is the inline element that contains all of the text, if there is one, and otherwise
    the block element.
    """

    element: Element
    holder: Element
    text: str
    linked: int


def parse(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return elements and text blocks in document order. The first element is a synthetic root."""
    parser = _TreeBuilder()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    if not _UNCLOSED_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("")
        self._current.block = self._current.item = self._current
        self.elements, self.blocks = [self._current], []
        self._open = Counter()
        self._texts = []
        self._holders = set()
        self._linked = 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            in_hidden_inline = self._current.hidden and not self._current.block.hidden
            if not in_hidden_inline:
                self.end_block()
                if tag != "br" and self._current.block.tag in ("p", *HEADING_TAGS):
                    self._close(self._current.block.tag)
            while self._current.item.tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(self._current.item.tag)
        elif tag == "a" and self._current.tag == "a":
            self._close(tag)
        if tag not in VOID_TAGS:
            self._enter(Element(tag, dict(attributes), self._current))

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        if tag in BLOCK_LEVEL_TAGS and not self._current.hidden:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, text: str) -> None:
        if not self._current.hidden:
            self._texts.append(text)
            if not text.isspace():
                self._holders.add(self._current)
            if self._current.in_link:
                self._linked += len(" ".join(text.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            container = (
                self._holders.pop() if len(self._holders) == 1 else self._current.block
            )
            self.blocks.append(
                TextBlock(self._current.block, container, text, self._linked)
            )
        self._texts, self._holders, self._linked = [], set(), 0

    def _enter(self, element: Element) -> None:
        parent = element.parent
        tag = element.tag
        attributes = element.attributes
        element.block = element if tag in BLOCK_LEVEL_TAGS else parent.block
        element.item = (
            element if tag in IMPLICITLY_CLOSED_BY or tag in LIST_TAGS else parent.item
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.hidden = (
            parent.hidden
            or tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self._current
            if element.block is element and not element.hidden:
                self.end_block()
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return
