"""Parse a page into its part of the site style tree: block elements as nodes, plus their text.

A node is keyed by its host and the labels on its path, so pages of the same site compute matching
keys independently. Running text such as paragraphs and list items shares one node per label.
Containers with the same label are distinguished by their position among their siblings.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from gatemeter.llm.markup import (
    BLOCK_TAGS,
    END,
    START,
    TEXT,
    IGNORED_TAGS,
    VOID_TAGS,
    parse_attributes,
    decode,
    tokenise_html,
    collapse_whitespace,
)

# Node roles. Those before CONTAINER are running text, STYLED is a paragraph or list with a class,
# and FURNITURE is boilerplate.
FLOW, STYLED, TITLE, CONTAINER, MAIN, ARTICLE, FURNITURE = range(7)

# Markup hints used to classify an element: tags, ARIA roles, and words in classes and ids.
_CONTAINER_TAGS = frozenset("center div fieldset form header section td tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Ids on or inside a heading just repeat its text, so they are ignored for classification.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (open tags it implicitly closes besides <p>, scope tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_HOST_PATTERN = re.compile(
    r"\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"(?:category|has|no|tag|with|without)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Outline:
    """A page's nodes (parents before children) and its text blocks in document order.

    A node is (key, parent index, role, kind, style). ``kind`` is a hash of its label, or 0 for a
    generic label. ``style`` is a hash of its sequence of child labels, or 0 if it has no children.
    A block is (node index, text, number of characters inside links).
    """

    nodes: list[tuple[int, int, int, int, int]]
    blocks: list[tuple[int, str, int]]

    @property
    def layout(self) -> int:
        """A hash shared by pages that have the same nodes in the same roles."""
        return fingerprint([node[:3] for node in self.nodes])


@dataclass(eq=False)
class _Element:
    label: str
    role: int
    parent: _Element | None
    in_article: bool = False
    has_title: bool = False
    rank: int = 0
    length: int = 0
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)


def fingerprint(value: object) -> int:
    """Return a signed 64-bit hash of a value's string representation."""
    return xxh3_64_intdigest(str(value).encode()) - 2**63


def parse_outline(url: str, html: str) -> Outline:
    """Parse a page into an outline. A page whose URL has no host is treated as its own site."""
    elements, blocks = _OutlineParser().read(html)
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.has_title |= element.has_title

    root = elements[0]
    site_key = fingerprint(_HOST_PATTERN.match(url.lower())[1] or html)
    nodes = [(site_key, -1, CONTAINER, 0, _hash_style(root))]
    index_by_key = {}
    index_by_element = {root: 0}
    for element in elements[1:]:
        parent_index = index_by_element[element.parent]
        # A form or a class such as "sidebar-left" may wrap the whole page.
        wraps_page = element.has_title and 2 * element.length > root.length
        role = CONTAINER if element.role == FURNITURE and wraps_page else element.role
        position = (
            (element.rank, element.parent.children[element.label])
            if role == CONTAINER
            else ()
        )
        key = fingerprint((nodes[parent_index][0], element.label, role, position))
        if key not in index_by_key:
            index_by_key[key] = len(nodes)
            kind = (
                0
                if element.label in ("div", "td", "tr")
                else fingerprint(element.label)
            )
            nodes.append((key, parent_index, role, kind, _hash_style(element)))
        index_by_element[element] = index_by_key[key]
    return Outline(
        nodes,
        [
            (index_by_element[element], text, link_chars)
            for element, text, link_chars in blocks
        ],
    )


def _hash_style(element: _Element) -> int:
    return fingerprint(element.style) if element.style else 0


def _classify_element(
    tag: str, attribute_text: str, in_article: bool, in_heading: bool
) -> tuple[str, int]:
    """Return an element's label and role. The label ignores digits in classes and ids."""
    attributes = parse_attributes(attribute_text) if attribute_text else {}
    names = f"{attributes.get('class', '')} {'' if in_heading else attributes.get('id', '')}".split()
    stable_names = " ".join(
        name for name in names if not _STATE_CLASS_PATTERN.match(name)
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(stable_names)}
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
        or ("header" in {tag, *words} and not in_article)
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        role = FURNITURE
    elif "article" in (tag, attributes.get("role")):
        role = ARTICLE
    elif "main" in (tag, attributes.get("role")):
        role = MAIN
    elif tag == "h1":
        role = TITLE
    elif tag in _CONTAINER_TAGS and not (tag in ("td", "tr") and in_article):
        role = CONTAINER
    else:
        role = STYLED if words and tag in ("p", "ol", "ul") else FLOW
    return ".".join([tag, *sorted(words)]), role


class _OutlineParser:
    """Builds a page's tree of block elements, implicitly closing unclosed tags."""

    def __init__(self) -> None:
        self.elements = [_Element("", CONTAINER, None)]
        self.open = [("", self.elements[0], False)]
        self.open_count = Counter()
        self.blocks, self.pieces, self.linked = [], [], 0

    def read(self, html: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
        for token_type, tag, value in tokenise_html(html):
            if token_type == TEXT and not self.open[-1][2]:
                self.pieces.append(decode(value))
                self.linked += len(self.pieces[-1]) if self.open_count["a"] else 0
            elif token_type == START:
                self._start(tag, value)
            elif token_type == END:
                if tag in BLOCK_TAGS:
                    self._end_block()
                self._close(tag)
        self._end_block()
        return self.elements, self.blocks

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._close_implied(tag)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self._close(tag)
        _, element, skip_text = self.open[-1]
        if tag in BLOCK_TAGS:
            element = self._add(element, tag, attribute_text)
        elif tag in IGNORED_TAGS:
            skip_text = skip_text or not attribute_text.endswith("/")
        elif attribute_text and tag != "a" and not self.open_count["pre"]:
            in_heading = element.label.partition(".")[0] in _HEADING_TAGS
            skip_text = (
                skip_text
                or _classify_element(tag, attribute_text, True, in_heading)[1]
                == FURNITURE
            )
        self.open.append((tag, element, skip_text))
        self.open_count[tag] += 1

    def _add(self, parent: _Element, tag: str, attribute_text: str) -> _Element:
        label, role = _classify_element(
            tag, attribute_text, parent.in_article, tag in _HEADING_TAGS
        )
        rank = parent.children[label] = parent.children.get(label, 0) + 1
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        in_article = parent.in_article or role in (MAIN, ARTICLE)
        has_title = tag in ("h1", "main")
        self.elements.append(_Element(label, role, parent, in_article, has_title, rank))
        return self.elements[-1]

    def _close_implied(self, tag: str) -> None:
        self._close("p")
        siblings, scopes = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self.open_count[sibling] for sibling in siblings):
            nearest = next(
                t for t, _, _ in reversed(self.open) if t in siblings or t in scopes
            )
            if nearest in siblings:
                self._close(nearest)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self.open_count[tag] and closed_tag != tag:
            if self.open[-1][0] in BLOCK_TAGS:
                self._end_block()
            closed_tag = self.open.pop()[0]
            self.open_count[closed_tag] -= 1

    def _end_block(self) -> None:
        if self.pieces and (text := collapse_whitespace("".join(self.pieces))):
            element = self.open[-1][1]
            element.length += len(text)
            self.blocks.append((element, text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0
