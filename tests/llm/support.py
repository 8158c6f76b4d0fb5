"""Helpers for building small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = """
    kept size shard slot bucket position copy copies epoch component taken target weight rank
    family member places record cohort distance contaminated license _salt _copies
""".split()


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def mutate_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a DataFrame from (id, text), (id, text, language) or (id, text, language, source) rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, ties and duplicates."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n", None, None),
        (4, random_text("long", 60_000), "en", None),
        (5, random_text("tie", 80), None, "web"),
        (6, random_text("tie", 80), "en", "web"),
        (7, random_text("repeated", 80), "en", "books"),
        (7, random_text("repeated", 80), "en", "books"),
        (None, random_text("nameless", 80), "en", "web"),
        (8, "one word 😀", "", ""),
    ]
