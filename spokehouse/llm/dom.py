"""Parse a web page into a tree whose leaves are its visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

# Block-level elements, void elements, and elements whose content is not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# The open elements that each start tag implicitly closes. Any other block tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
# These references are not valid code points, and the longest exceed Python's int parsing limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A `text` block or a container of several nodes, spanning blocks `first` to `last`.

    An element with a single child is merged into that child. `marks` therefore holds the tags of
    all elements wrapping exactly this content, plus their dot-prefixed class, id and role tokens.
    """

    marks: set[str]
    first: int
    last: int
    chars: int
    link_chars: int
    text: str | None = None
    parent: int = -1


def parse(html: str) -> list[Node]:
    """Return a page's nodes in post-order, with blocks in document order. A blank page has none.

    Character references are decoded, and whitespace runs and line breaks collapse to one space.
    Missing and unmatched end tags are tolerated, and nesting depth is unlimited.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html))
    builder.close()
    return builder.nodes


@dataclass(slots=True)
class _Element:
    tag: str
    marks: frozenset[str]
    is_hidden: bool
    children: list[int] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes: list[Node] = []
        self._open = [_Element("", frozenset(), False)]
        self._open_blocks = self._open[:]
        self._open_tags = Counter()
        self._blocks = 0
        self._pieces = []
        self._link_chars = 0
        self._inline_marks = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_through(self._open_blocks[-1].tag)
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        names = " ".join(
            attr_map[name] for name in _NAMING_ATTRIBUTES if name in attr_map
        )
        hides_text = (
            tag in _IGNORED_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        is_hidden = self._open[-1].is_hidden or bool(hides_text)
        self._open.append(_Element(tag, _extract_markup_tokens(tag, names), is_hidden))
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        """Close `tag`. An inline element closes nested blocks only if it is a link or hides them."""
        current = self._open[-1]
        can_close = (
            tag in _BLOCK_TAGS
            or tag == "a"
            or current.is_hidden
            or current.tag not in _BLOCK_TAGS
        )
        if self._open_tags[tag] and can_close:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.is_hidden:
            return
        self._pieces.append(data)
        if visible_text := data.strip():
            self._link_chars += len(visible_text) if self._open_tags["a"] else 0
            marks = frozenset() if current.tag in _BLOCK_TAGS else current.marks
            self._inline_marks = (
                marks if self._inline_marks is None else marks & self._inline_marks
            )

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        """Finish parsing. Drop an unterminated tag or comment, which the base class emits as text."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._close_through("")

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_text()
                self._end_block(self._open_blocks.pop())
            if element.tag == tag:
                return

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block_index = self._blocks
            link_chars = min(self._link_chars, len(text))
            self._open_blocks[-1].children.append(len(self.nodes))
            self.nodes.append(
                Node(
                    set(self._inline_marks),
                    block_index,
                    block_index,
                    len(text),
                    link_chars,
                    text,
                )
            )
            self._blocks += 1
        self._pieces, self._link_chars, self._inline_marks = [], 0, None

    def _end_block(self, element: _Element) -> None:
        children = [self.nodes[index] for index in element.children]
        if not children:
            return
        if len(children) > 1:
            for child in children:
                child.parent = len(self.nodes)
            char_counts = sum(c.chars for c in children), sum(
                c.link_chars for c in children
            )
            self.nodes.append(
                Node(set(), children[0].first, children[-1].last, *char_counts)
            )
        self.nodes[-1].marks |= element.marks
        if self._open_blocks:
            self._open_blocks[-1].children.append(len(self.nodes) - 1)


@lru_cache(maxsize=4096)
def _extract_markup_tokens(tag: str, names: str) -> frozenset[str]:
    return frozenset([tag, *(f".{part.lower()}" for part in _NAME_PART.findall(names))])
