"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their effect on text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav"
    " section td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_COMMENT_END = re.compile("--!?>")

_MIN_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
MAX_LINK_DENSITY = 0.5


@dataclass(eq=False)
class Element:
    """A block-level element. ``classes`` also includes its ``role`` and ``itemprop`` values."""

    tag: str
    parent: Element | None
    classes: str = ""
    id: str = ""

    @property
    def names(self) -> str:
        return f"{self.classes} {self.id}".strip()


@dataclass(frozen=True)
class TextBlock:
    """The text between block-level tags, with a count of its link characters."""

    element: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        """Content score: one point for paragraph length, one per comma, one per 100 characters."""
        length = len(self.text)
        return (
            (length >= _MIN_PARAGRAPH_CHARS)
            + self.text.count(",")
            + length / _CHARS_PER_POINT
        )

    @property
    def is_prose(self) -> bool:
        """Whether the block meets the minimum paragraph length and the link density limit."""
        return len(self.text) >= max(
            _MIN_PARAGRAPH_CHARS, self.link_chars / MAX_LINK_DENSITY
        )


@dataclass(frozen=True)
class _OpenElement:
    tag: str
    element: Element
    unseen: bool = False
    in_link: bool = False
    # Classes of the enclosing inline widget (e.g. a share button), if any.
    widget: str = ""


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, is_widget: Callable[[str], bool]) -> None:
        super().__init__()
        self.elements = [Element("html", None)]
        self.blocks = []
        self._is_widget = is_widget
        self._stack = [_OpenElement("", self.elements[0])]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._stack[-1].element, text, self._link_chars)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].tag in BLOCK_TAGS and not self._stack[-1].unseen:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_implied(self, tag: str) -> None:
        self.end_block()
        to_close = {
            "p",
            *(HEADING_TAGS if tag in PARAGRAPH_TAGS else ()),
            *_IMPLICIT_CLOSE_RULES.get(tag, ()),
        }
        while self._stack[-1].element.tag in to_close:
            self._close(self._stack[-1].element.tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._close("title")
        if not self._stack[-1].unseen:
            if tag in BLOCK_TAGS or tag == "hr":
                self._end_implied(tag)
            elif tag == "br":
                # A single <br> is whitespace; a second consecutive one starts a new block.
                if self._after_break:
                    self.end_block()
                self._pieces.append(" ")
                self._after_break = True
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        classes = " ".join(
            filter(None, map(attributes.get, ("class", "role", "itemprop")))
        )
        is_hidden = (
            parent.unseen
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        element, widget = parent.element, parent.widget
        if tag in BLOCK_TAGS and not is_hidden:
            # A block inside a widget inherits the widget's classes and is scored normally.
            classes = f"{widget} {classes}".strip()
            widget = ""
            element = Element(tag, element, classes, attributes.get("id") or "")
            self.elements.append(element)
        elif classes and element.tag not in HEADING_TAGS and not self._open_tags["pre"]:
            widget = classes if self._is_widget(classes) else widget
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._stack.append(_OpenElement(tag, element, is_hidden, in_link, widget))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not (self._stack[-1].unseen or self._stack[-1].widget):
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_comment(self, i: int, report: int = 1) -> int:
        # As in browsers, an unclosed comment extends to the end of the page.
        end_match = _COMMENT_END.search(self.rawdata, i + 2)
        return end_match.end() if end_match else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse "<![" as a comment, whereas the base class may raise.
        return self.parse_bogus_comment(i)


def _strip_truncated_tag(html: str) -> str:
    """Drop an incomplete tag at the end of the page, as browsers do."""
    tag_match = _MARKUP_START.search(html, html.rfind(">") + 1)
    return html[: tag_match.start()] if tag_match else html


def parse_page(
    html: str, is_widget: Callable[[str], bool]
) -> tuple[list[Element], list[TextBlock]]:
    """Return the block-level elements (parents first) and visible text blocks in document order.

    Text in an inline element whose classes match ``is_widget`` is excluded, unless it is inside a
    nested block-level element.
    """
    builder = _TreeBuilder(is_widget)
    builder.feed(_strip_truncated_tag(html.removeprefix("\ufeff")))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks
