"""A lenient, linear-time HTML tokeniser."""

import html
import re
from collections.abc import Iterator

START = "start"
END = "end"
TEXT = "text"
RAW = "raw"

# Standard HTML elements that start a new text block, void elements (no end tag), and elements
# whose content is not body text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TAGS_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | [!?][^>]*>?
      | ({_RAW_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def tokenise_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield each token of a page as (token type, tag name, undecoded attributes or text).

    Raw text elements such as scripts, styles and titles are yielded as a single ``RAW`` token.
    Comments are skipped.
    """
    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        start, end = match.span()
        if start > position:
            yield TEXT, "", page[position:start]
        position = end
        raw_tag, content, slash, tag, attribute_text = match.groups()
        if tag:
            yield END if slash else START, tag.lower(), attribute_text
        elif raw_tag:
            yield RAW, raw_tag.lower(), content
    if position < len(page):
        yield TEXT, "", page[position:]


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keyed by lower-case name. Duplicate names keep the first value."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    return {
        name.lower(): decode(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def decode(text: str) -> str:
    """Unescape HTML character references."""
    return (
        html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        if "&" in text
        else text
    )


def collapse_whitespace(text: str) -> str:
    """Trim the text and replace each run of whitespace with a single space."""
    return " ".join(text.split())
