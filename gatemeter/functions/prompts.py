"""Prompt categories, complexity levels and text features."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, when

from gatemeter.functions.text import unicode_lower

KeywordRules = Mapping[str, Sequence[str]]

# Keywords for each prompt category, in priority order.
KEYWORD_RULES: KeywordRules = {
    "code_generation": ("write", "create", "generate", "function", "class"),
    "code_debugging": ("fix", "debug", "error", "bug"),
    "explanation": ("explain", "what is", "how does"),
    "translation": ("translate", "translation"),
    "summarization": ("summarize", "summary"),
    "writing": ("write", "draft", "compose", "email", "letter"),
    "analysis": ("analyze", "analysis", "sentiment"),
    "comparison": ("compare", "difference", "vs", "versus"),
}
FALLBACK_CATEGORY = "general_qa"
CATEGORIES = (*KEYWORD_RULES, FALLBACK_CATEGORY)

# Categories by complexity level. The fallback category has no level.
CATEGORIES_BY_LEVEL = {
    "low": ("translation",),
    "medium": (
        "code_generation",
        "code_debugging",
        "summarization",
        "writing",
        "comparison",
    ),
    "high": ("explanation", "analysis"),
}

# Substrings used to detect questions, URLs and code blocks in a prompt.
QUESTION_WORDS = ("what", "why", "how", "when", "where", "who", "which")
URL_SCHEMES = ("http://", "https://")
CODE_FENCE = "```"

# Words are delimited by Unicode whitespace or the four ASCII separator control characters.
_WORD_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]+"


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(substring) for substring in substrings))


def classify_by_keywords(text: Column, rules: KeywordRules = KEYWORD_RULES) -> Column:
    """Return the first category with a keyword in the lowercased text, preserving nulls.

    Keywords match as substrings, and an earlier rule shadows a later one with the same keyword.
    Text with no match gets ``FALLBACK_CATEGORY``.
    """
    lowered = unicode_lower(text)
    matches = [
        when(_contains_any(lowered, keywords), name) for name, keywords in rules.items()
    ]
    return coalesce(*matches, when(text.isNotNull(), FALLBACK_CATEGORY))


def category_level(category: Column) -> Column:
    """Map a category to its complexity level, or null if it has none."""
    return coalesce(
        *(
            when(category.isin(*names), level)
            for level, names in CATEGORIES_BY_LEVEL.items()
        )
    )


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(_WORD_PATTERN))


def has_code_block(text: Column) -> Column:
    """Check whether the text contains a code fence, even an unclosed one."""
    return text.contains(CODE_FENCE)


def has_url(text: Column) -> Column:
    """Check whether the text contains an HTTP(S) URL with a lowercase scheme."""
    return _contains_any(text, URL_SCHEMES)


def question_word_count(text: Column) -> Column:
    """Count the distinct question words in the text, including substring matches."""
    lowered = unicode_lower(text)
    return reduce(add, (lowered.contains(word).cast("int") for word in QUESTION_WORDS))
