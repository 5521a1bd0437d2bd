"""Select elements from a single page of possibly malformed HTML.

Spark's XML functions reject such pages, so this is the only step that runs in Python.
"""

import html
import re
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
LINE_BREAK_TAGS = frozenset("br p div ul ol li h1 h2 h3 h4 h5 h6".split())
# Suffixes of self-closing tags. The trailing slash in '<a href=/jobs/>' is part of the URL.
_SELF_CLOSING = frozenset(["/", " /", '"/', "'/"])

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?: (script|style)(?=[\s/>]){_TAG_BODY} .*? (?:</\1(?=[\s/>])[^>]*>|\Z)
            | (/?[a-z][^\s/>]*+)({_TAG_BODY})>
            | !--.*?(?:-->|\Z)
            | [!?/][^>]*>?
            | [a-z].* )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Only decode entities that end in a semicolon: in a URL, '&copy=1' is a query parameter.
_COMPLETE_ENTITY = re.compile(r"&#?\w+;")


class Page:
    """A page's tags in document order. Elements are identified by their start tag index.

    Element 0 is the document root. Scripts, styles, comments and unmatched end tags are
    ignored, and an unclosed element ends with its parent.
    """

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self.tags = ["", *(tag.lower() if tag else "/" for tag in tokens[2::4])]
        self.attributes = ["", *tokens[3::4]]
        self._text_after = tokens[::4]
        self._ends = self._find_ends()

    def _find_ends(self) -> list[int]:
        """Return the element's end index for each start tag, and 0 for all other tags."""
        tags, page_end = self.tags, len(self.tags)
        ends = [0] * page_end
        open_elements = [0]
        open_counts = dict.fromkeys(tags, 0)
        for index in range(1, page_end):
            tag = tags[index]
            if tag[0] == "/":
                name, closed_tag = tag[1:], None
                while closed_tag != name and open_counts.get(name):
                    element = open_elements.pop()
                    ends[element], closed_tag = index, tags[element]
                    open_counts[closed_tag] -= 1
            elif tag in VOID_TAGS or self.attributes[index][-2:] in _SELF_CLOSING:
                ends[index] = index
            else:
                open_elements.append(index)
                open_counts[tag] += 1
        for element in open_elements:
            ends[element] = page_end
        return ends

    def descendants(self, element: int) -> Iterator[int]:
        """Iterate over an element's descendants in document order."""
        return filter(self._ends.__getitem__, range(element + 1, self._ends[element]))

    def children(self, element: int) -> Iterator[int]:
        """Iterate over an element's direct children."""
        index = element + 1
        while index < self._ends[element]:
            if self._ends[index]:
                yield index
                index = self._ends[index]
            index += 1

    def attribute(self, element: int, name: str) -> str | None:
        """Return the decoded attribute value, or None if the attribute is missing."""
        for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self.attributes[element]
        ):
            if attr_name.lower() == name:
                value = double_quoted or single_quoted or unquoted
                return (
                    _COMPLETE_ENTITY.sub(_decode_entity, value)
                    if "&" in value
                    else value
                )
        return None

    def text(self, element: int) -> str:
        """Return an element's text as a single line."""
        return self._line(element, self._ends[element])

    def lines(self, element: int) -> str:
        """Return an element's text with line breaks at block element boundaries."""
        blocks = [
            index
            for index in self.descendants(element)
            if self.tags[index] in LINE_BREAK_TAGS
        ]
        breaks = {
            boundary
            for block in (element, *blocks)
            for boundary in (block, self._ends[block])
        }
        return "\n".join(
            filter(None, (self._line(*span) for span in pairwise(sorted(breaks))))
        )

    def _line(self, start: int, end: int) -> str:
        return " ".join("".join(map(unescape, self._text_after[start:end])).split())


def unescape(text: str) -> str:
    """Decode HTML entities. Out-of-range code points become U+FFFD, even with thousands of digits."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text))


def _decode_entity(entity: re.Match) -> str:
    return unescape(entity[0])


class Selector(NamedTuple):
    """Select descendants by tag, class name or class substring, omitting the first ``skip`` matches."""

    tag: str = ""
    css_class: str = ""
    class_part: str = ""
    skip: int = 0

    def find(self, page: Page, scope: int) -> Iterator[int]:
        """Iterate over the matching elements inside ``scope`` in document order."""
        matches = page.descendants(scope)
        if self.tag:
            matches = (element for element in matches if page.tags[element] == self.tag)
        if class_filter := self.css_class or self.class_part:
            matches = (
                element
                for element in matches
                if class_filter in page.attributes[element]
                and self._accepts(page.attribute(element, "class") or "")
            )
        return islice(matches, self.skip, None)

    def _accepts(self, classes: str) -> bool:
        return (
            self.css_class in classes.split()
            if self.css_class
            else self.class_part in classes
        )


class Path(NamedTuple):
    """Select elements by an XPath-style path such as '/html/body/div[2]'."""

    steps: str

    def find(self, page: Page, scope: int) -> Iterator[int]:
        """Iterate over the elements at this path, relative to ``scope``, in document order."""
        matches = [scope]
        for tag, position in re.findall(r"(\w+)(?:\[(\d+)\])?", self.steps):
            child_slice = (
                slice(int(position) - 1, int(position)) if position else slice(None)
            )
            matches = [
                child
                for parent in matches
                for child in [n for n in page.children(parent) if page.tags[n] == tag][
                    child_slice
                ]
            ]
        return iter(matches)


SelectorChain = tuple[Selector | Path, ...]


def select_first(page: Page, element: int, selectors: SelectorChain) -> int | None:
    """Follow the first match of each selector in turn. Return None if any has no match."""
    for selector in selectors:
        element = next(selector.find(page, element), None)
        if element is None:
            break
    return element
