"""Lenient HTML tree builder. Runs in linear time without recursion on any input."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# HTML elements grouped by browser parsing and layout rules.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_UNWRAPPED_TAGS = frozenset(
    "html head body b big em font i mark s small strong sub sup tt u".split()
)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """HTML element with a ``tag``, a raw attribute string and ``children`` (elements or text)."""

    def __init__(
        self, tag: str, raw_attributes: str = "", parent: Element | None = None
    ):
        self.tag = tag
        self.written_attributes = raw_attributes
        self.parent = parent
        self.children: list[Element | str] = []

    def attributes(self) -> dict[str, str]:
        """Parse the attributes into a dict keyed by lowercase name."""
        matches = _ATTRIBUTE.findall(self.written_attributes)
        return {name.lower(): value.strip("\"'") for name, value in matches}

    def elements(self) -> list[Element]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]

    def subtree(self) -> list[Element]:
        """Return this element and its descendants in breadth-first order."""
        nodes = [self]
        for element in nodes:
            nodes.extend(element.elements())
        return nodes

    def path(self) -> Iterator[Element]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_html(html: str) -> Element:
    """Parse HTML and return the body element, with character references decoded.

    Comments, scripts, styles and the title are dropped. Inline formatting tags are unwrapped.
    """
    stack, position = _OpenElements(), 0
    while markup := _MARKUP.search(html, position):
        stack.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _UNWRAPPED_TAGS:
            continue
        self_closing = markup["attributes"].endswith("/") and tag != "a"
        if markup["closing"]:
            stack.end(_HEADINGS if tag in _HEADINGS else (tag,))
        elif tag in _RAW_TEXT_ENDS and not self_closing:
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        else:
            stack.start(
                tag, markup["attributes"], is_empty=self_closing or tag in _VOID_TAGS
            )
    stack.add_text(html[position:])
    return stack.body


class _OpenElements:
    def __init__(self) -> None:
        self.body = Element("body")
        self._stack = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        if text:
            self._stack[-1].children.append(text)

    def start(self, tag: str, attributes: str, is_empty: bool) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self.end(("p",))
        if tag in _IMPLIED_END_TAGS:
            self.end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, attributes, self._stack[-1])
        element.parent.children.append(element)
        if not is_empty:
            self._depths[tag].append(len(self._stack))
            self._stack.append(element)

    def end(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        """Close the innermost in-scope element matching ``tags``, along with its descendants."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._stack) > depth:
                self._depths[self._stack.pop().tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
