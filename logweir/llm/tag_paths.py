"""Parse a web page into text blocks and a tree of their tag paths.

A path is the chain of block elements from the root to a text, each with its ``id`` and ``class``.
All paragraphs of an article share one path, as do all entries of a menu. A ``div`` or ``article``
containing a headline gets a separate path from its siblings, even if their names match.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in text extraction. All others are treated as inline.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav "
    "search section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table "
    "tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_ENDED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# As in a browser, unterminated markup extends to the end of the page. No alternative can fail once
# it starts matching, so the scan takes linear time, unlike Python's HTML parser on malformed pages.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|textarea|title)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Truncates numeric character references: no code point has more digits, and int() rejects thousands.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASS = re.compile(r"\b(?:ads?\b|adsby|advert)", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")


@dataclass(eq=False)
class Path:
    """A node in the path tree. ``elements`` counts the elements sharing its id, role and classes."""

    tag: str
    names: str
    parent: "Path | None"
    has_headline: bool = False
    elements: int = 0
    children: dict[tuple[str, str, bool], "Path"] = field(
        default_factory=dict, repr=False
    )

    @property
    def twin(self) -> "Path":
        """The sibling path with the same tag and names but no headline, or this path if none exists."""
        siblings = self.parent.children if self.parent else {}
        return siblings.get((self.tag, self.names, False), self)

    def lineage(self) -> Iterator["Path"]:
        """Yield this path and its ancestors."""
        path = self
        while path:
            yield path
            path = path.parent


class Block(NamedTuple):
    path: Path
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page, with ``paths`` ordered parents first and ``blocks`` in document order."""

    paths: list[Path]
    blocks: list[Block]

    def within(self, predicate: Callable[[Path], bool]) -> set[Path]:
        """Return the paths that match ``predicate`` and all their descendants."""
        matched = set()
        for path in self.paths:
            if path.parent in matched or predicate(path):
                matched.add(path)
        return matched


def parse_page(html: str) -> Page:
    """Parse HTML leniently, tolerating unclosed, unmatched and misnested tags as a browser would."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag and not markup["end"]:
            attributes = _ATTRIBUTE.findall(markup["rest"])
            parser.start(
                tag, {name.lower(): value.strip("\"'") for name, value in attributes}
            )
        if tag and (markup["end"] or markup["rest"].endswith("/")):
            parser.end(tag)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page()


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    names: str
    parent: "_Element | None"
    has_headline: bool = False


class _OpenElement(NamedTuple):
    """An open tag and the innermost block element at that position."""

    tag: str
    element: _Element
    is_silent: bool


class _PageParser:
    """Parser that tracks the stack of open elements and collects text between block boundaries."""

    def __init__(self):
        self._elements = [_Element("body", "", None)]
        self._blocks: list[tuple[_Element, str, int]] = []
        self._open = [_OpenElement("", self._elements[0], False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def page(self) -> Page:
        """Build the parsed page, merging equivalent elements into shared paths."""
        root = Path("body", "", None, elements=1)
        paths = [root]
        path_by_element = {self._elements[0]: root}
        for element in self._elements[1:]:
            parent = path_by_element[element.parent]
            tag = element.tag
            child_key = (
                tag,
                element.names,
                element.has_headline and tag in ("article", "div"),
            )
            if child_key not in parent.children:
                parent.children[child_key] = Path(tag, element.names, parent)
                paths.append(parent.children[child_key])
            path = path_by_element[element] = parent.children[child_key]
            path.elements += 1
            path.has_headline |= element.has_headline
        return Page(
            paths,
            [Block(path_by_element[element], *rest) for element, *rest in self._blocks],
        )

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        is_block = tag in LAYOUT_TAGS or tag in _FLOW_TAGS
        if is_block and not self._open[-1].is_silent:
            self.end_block()
            self.end("p")
        while self._open[-1].tag in _ENDED_BY.get(tag, ("p",) if is_block else ()):
            self._close_innermost()

        _, element, skip_text = self._open[-1]
        skip_text = skip_text or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if not is_block:
            # Skip inline ads here, since they have no path of their own to filter on later.
            skip_text = skip_text or bool(
                _ADVERT_CLASS.search(attributes.get("class", ""))
            )
        elif not skip_text:
            element = self._below(element, tag, attributes)
        self._open.append(_OpenElement(tag, element, skip_text))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_silent:
            self._parts.append(unescape(_LONG_NUMBER.sub(r"&#\1", text)))
            if self._open_tags["a"]:
                self._link_chars += len(self._parts[-1])

    def _below(
        self, parent: _Element, tag: str, attributes: dict[str, str]
    ) -> _Element:
        if attributes.get("role") in ("article", "main") and tag in ("div", "section"):
            tag = attributes["role"]
        ancestor = element = _Element(tag, _element_names(tag, attributes), parent)
        self._elements.append(element)
        while tag == "h1" and ancestor and not ancestor.has_headline:
            ancestor.has_headline, ancestor = True, ancestor.parent
        return element

    def _close_innermost(self) -> str:
        if self._open[-1].element is not self._open[-2].element:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._blocks.append(
                (self._open[-1].element, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0


def _element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join role, class, id and ARIA label, stripping digits so ``post-1`` and ``post-2`` share a path.

    Heading ids and labels over two words are ignored, as they describe the topic, not page structure.
    """
    label = attributes.get("aria-label", "")
    names = [attributes.get("role"), attributes.get("class")]
    names += [attributes.get("id")] if tag not in HEADING_TAGS else []
    names += [label] if len(label.split()) <= 2 else []
    return _DIGITS.sub("", " ".join(filter(None, names)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )
