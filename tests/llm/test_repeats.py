import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatemeter.llm import queries, repeats, tables
from gatemeter.llm.repeats import remove_repeats, find_repeat_groups
from gatemeter.llm.suffix_array import LEFT_DIVERSE, find_maximal_intervals
from gatemeter.session import changed_settings
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    mutate_text,
    with_conflicting_columns,
)


def assert_removal_matches_brute_force(docs, rows, min_length, **options):
    actual = remove_repeats(docs, min_length, **options).collect()
    expected = brute_force.without_repeats([row[1] for row in rows], min_length)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.remaining))
        for row in actual
    ) == Counter(
        (row[0], tuple(spans), remaining)
        for row, (spans, remaining) in zip(rows, expected)
    )


@given(st.lists(st.text("ab", max_size=12), max_size=4), st.integers(1, 4))
def test_interval_scan_finds_exactly_the_maximal_repeats(texts, min_length):
    suffixes = sorted(
        (
            text[start:].encode(),
            ord(text[start - 1]) if start else LEFT_DIVERSE,
            index,
            start,
        )
        for index, text in enumerate(texts)
        for start in range(len(text))
    )
    intervals = find_maximal_intervals((entry[:2] for entry in suffixes), min_length)
    actual = [
        (length, sorted(e[2:] for e in suffixes[low:high]))
        for length, low, high in intervals
    ]
    assert sorted(actual) == brute_force.maximal_repeats(enumerate(texts), min_length)


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    expected = {
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            rows, brute_force.without_repeats([row.text for row in rows], 200)
        )
        for size in [len(text.encode())]
    }
    assert (
        set(queries.repeated_passage_removal(spark, sample_dir).collect()) == expected
    )


def test_boundaries_overlaps_and_edge_case_rows(spark):
    passage = random_text("passage", 80).replace("é", "e")
    rows = edge_case_rows() + [
        (10, f"<{passage[:200]}>"),
        (11, f"[{passage[:200]}]"),
        (12, f"({passage[201:400]})"),
        (13, f"!{passage[201:400]}?"),
        (14, "a" * 200),
        (15, "b" * 201),
        (16, "né " * 100_000),
        (17, passage[:100]),
        (18, passage[100:200]),
        (19, random_text("one", 90)),
        (19, random_text("two", 90)),
    ]
    assert_removal_matches_brute_force(
        with_conflicting_columns(make_documents_df(spark, rows)), rows, 200
    )


def test_splits_oversized_anchor_groups_without_missing_repeats(spark):
    passage = random_text("passage", 12)
    base = random_text("base", 60)
    texts = [
        f"{random_text(seed, 6)} {passage} {random_text(-seed - 0.5, 6)}"
        for seed in range(60)
    ]
    rows = list(enumerate(texts + [mutate_text(base, seed, 3) for seed in range(30)]))
    assert_removal_matches_brute_force(
        make_documents_df(spark, rows), rows, 48, array_size=2
    )


@pytest.mark.parametrize("array_size", [3, 1000])
def test_groups_contain_all_occurrences_of_each_maximal_repeat(spark, array_size):
    rng = random.Random(1)
    base = random_text("base", 25)
    texts = [mutate_text(base, seed, 2) for seed in range(6)] + [
        base,
        base,
        "xy" * 30,
        None,
    ]
    texts += ["".join(rng.choices("ab", weights=[5, 1], k=70)) for _ in range(3)]
    rows = [*enumerate(texts), (0, texts[0])]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        make_documents_df(spark, rows), 16, array_size
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    actual = sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    )
    assert actual == brute_force.maximal_repeats(rows, 16)


def test_removal_does_not_materialise_anchor_list_or_nested_repeats(spark, monkeypatch):
    original_save, saved_tables = tables.save, {}

    def save_spy(df):
        saved_tables[tuple(df.columns)] = table = original_save(df)
        return table

    monkeypatch.setattr(tables, "save", save_spy)
    rows = [(1, "ab" * 150), (2, None), (3, ""), (None, random_text("alone", 60))]
    assert_removal_matches_brute_force(make_documents_df(spark, rows), rows, 200)
    assert ("anchor",) not in saved_tables
    # Only the longest repeat (298 bytes, at offsets 0 and 2) is not nested in another repeat.
    assert [
        table.count() for columns, table in saved_tables.items() if "stop" in columns
    ] == [2]


def test_skewed_anchor_is_spread_across_partitions_without_losing_rows(spark):
    occurrences_df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1010 THEN id DIV 2 ELSE id END AS anchor",
        "if(id = 1010, 2, 1) AS copies",
        "id = 1011 AS recurs_nearby",
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        recurring_df = repeats._filter_recurring_anchors(occurrences_df).selectExpr(
            "id", "spark_partition_id()"
        )
        ids, partition_ids = zip(*recurring_df.collect())
    assert sorted(ids) == list(range(1012))
    assert max(Counter(partition_ids).values()) < 600


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
    assert find_repeat_groups(make_documents_df(spark, [])).collect() == []
