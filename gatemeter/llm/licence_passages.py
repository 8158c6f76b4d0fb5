"""Extract candidate licence notices from a text.

The text is split into passages by layout, and the passages are prefiltered against the templates.
Cosine similarity is bounded above by the norm of the template's unit vector restricted to the terms
in the passage. A passage or whole text whose bound is below the threshold cannot contain a match.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

_LICENCE_KEYWORDS = "licen|copyright|rights|permission|redistribut|public domain|commons|cc by|cc0".split(
    "|"
)
_MAX_LINES_BETWEEN_KEYWORDS = 4
_MIN_WORDS_WITHOUT_KEYWORD = 5
_FLOAT_TOLERANCE = 1e-9

_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+(?=[^\W\d])")
_TOKEN_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W_]+")
_LINE_PREFIX_PATTERN = re.compile(r"^\W+")
_BLOCK_COMMENTS = {
    "/*": "*/",
    "<!--": "-->",
    "(*": "*)",
    "{-": "-}",
    '"""': '"""',
    "'''": "'''",
}
_BLOCK_COMMENT_PATTERN = "|".join(
    rf"{re.escape(a)}.*?(?:{re.escape(b)}|\Z)" for a, b in _BLOCK_COMMENTS.items()
)
_HEADER_PATTERN = re.compile(
    rf"(?:[\s\ufeff]*+(?:{_BLOCK_COMMENT_PATTERN}|(?:[^\w\s]|rem\b|dnl\b)[^\r\n]*))*",
    re.DOTALL,
)


def normalise(text: str) -> str:
    """Return the lower-case words and version numbers of a text, joined by single spaces."""
    return " ".join(_TOKEN_PATTERN.findall(text.lower()))


class NoticeFinder:
    """Finds candidate notices, given templates as (template, term, L2-normalised weight) rows."""

    def __init__(
        self, weights: Iterable[tuple[int, str, float]], min_similarity: float
    ) -> None:
        self._least_share = max(min_similarity - _FLOAT_TOLERANCE, 0) ** 2
        self._shares = defaultdict(list)
        self._n_words = defaultdict(int)
        for template, term, weight in weights:
            self._shares[tuple(term.split())].append((template, weight**2))
            self._n_words[template] += " " not in term

    def notices(self, text: str) -> set[str]:
        """Return the normalised passages of a lower-case text that may reach the threshold."""
        if not self._may_match(text):
            return set()
        return set(
            map(normalise, filter(self._may_match, set(_iter_candidate_passages(text))))
        )

    def _may_match(self, text: str) -> bool:
        words = _TOKEN_PATTERN.findall(text)
        squared_bounds = defaultdict(float)
        word_overlap = defaultdict(int)
        for term in self._shares.keys() & chain(zip(words), pairwise(words)):
            for template, squared_weight in self._shares[term]:
                squared_bounds[template] += squared_weight
                word_overlap[template] += len(term) == 1
        candidates = [
            template
            for template, squared_bound in squared_bounds.items()
            if squared_bound >= self._least_share
        ]
        # Reject phrases like "Version 2.0" or "the MIT", which only resemble a short template.
        return bool(candidates) and (
            any(
                word_overlap[t] >= min(self._n_words[t], _MIN_WORDS_WITHOUT_KEYWORD)
                for t in candidates
            )
            or _has_licence_keyword(" ".join(words))
        )


def _has_licence_keyword(text: str) -> bool:
    return any(keyword in text for keyword in _LICENCE_KEYWORDS)


def _iter_candidate_passages(text: str) -> Iterator[str]:
    """Yield the header comments and each block, paragraph, sentence and span of keyword lines."""
    lines = text.splitlines()
    yield _HEADER_PATTERN.match(text)[0]
    # A line with only a comment marker ends a paragraph, but not the enclosing block.
    blocks = _find_nonblank_spans(lines, str.strip)
    paragraphs = _find_nonblank_spans(lines, _TOKEN_PATTERN.search)
    paragraph_by_line = {
        line_idx: span for span in paragraphs for line_idx in range(*span)
    }
    keyword_spans = _find_keyword_spans(lines)
    spans = {
        *blocks,
        *paragraphs,
        *((first[0], second[1]) for first, second in pairwise(paragraphs)),
        *((line_idx, line_idx + 2) for line_idx in paragraph_by_line),
        *keyword_spans,
        *(
            (paragraph_by_line[start][0], paragraph_by_line[stop - 1][1])
            for start, stop in keyword_spans
        ),
    }
    yield from (" ".join(lines[start:stop]) for start, stop in spans)
    stripped_lines = [_LINE_PREFIX_PATTERN.sub("", line) for line in lines]
    for passage in chain(
        stripped_lines,
        (" ".join(stripped_lines[start:stop]) for start, stop in paragraphs),
    ):
        yield from _SENTENCE_END_PATTERN.split(passage)


def _find_nonblank_spans(
    lines: list[str], has_content: Callable[[str], object]
) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of lines that satisfy ``has_content``."""
    groups = groupby(
        range(len(lines)), lambda line_idx: bool(has_content(lines[line_idx]))
    )
    return [
        (run[0], run[-1] + 1)
        for is_nonblank, group in groups
        if is_nonblank
        for run in [list(group)]
    ]


def _find_keyword_spans(lines: list[str]) -> list[tuple[int, int]]:
    """Return (start, stop) spans of lines with licence keywords, merging nearby lines."""
    spans = []
    for line_idx, line in enumerate(lines):
        if _has_licence_keyword(line):
            extends_previous = (
                spans and line_idx - spans[-1][1] <= _MAX_LINES_BETWEEN_KEYWORDS
            )
            spans.append(
                (spans.pop()[0] if extends_previous else line_idx, line_idx + 1)
            )
    return spans
