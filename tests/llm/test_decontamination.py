import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatemeter.llm import qgram_filter, queries
from gatemeter.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    flag_contamination,
    normalise,
)
from gatemeter.llm.qgram_filter import PassageIndex, to_code_points
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def fewest_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def sliding_windows(item, width=80):
    return {
        item[start : start + width] for start in range(max(1, len(item) - width + 1))
    }


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=9, max_size=14), min_size=1, max_size=3),
    st.randoms(use_true_random=False),
    st.sampled_from([4, 2**20]),
)
def test_qgram_filter_matches_brute_force_edit_distance(passages, rng, max_hits):
    edited = list(passages[0])
    for _ in range(rng.randint(0, 3)):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
    prefix, suffix = (
        "".join(rng.choices("abcx", k=rng.randint(0, 60))) for _ in range(2)
    )
    text = prefix + "".join(edited) + suffix
    actual = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(qgram_filter, "_MOST_HITS", max_hits)
        matches = PassageIndex.of(passages, [2] * len(passages), 3).search(
            to_code_points(text)
        )
    for passage_id, _, edits in matches:
        actual[passage_id] = min(edits, actual.get(passage_id, edits))
    distances = {
        passage_id: fewest_edits(passage, text)
        for passage_id, passage in enumerate(passages)
    }
    assert actual == {
        passage_id: edits for passage_id, edits in distances.items() if edits <= 2
    }


def test_flags_exactly_the_contaminated_sample_documents(spark, sample_dir):
    def load_normalised_texts(table):
        rows = spark.read.parquet(f"{sample_dir}/{table}.parquet").collect()
        return {row[0]: normalise(row.text.encode()) for row in rows}

    windows = {
        window
        for item in load_normalised_texts("benchmark").values()
        for window in sliding_windows(item)
    }
    expected = {
        doc_id: any(w in text for w in windows)
        for doc_id, text in load_normalised_texts("documents").items()
    }
    assert any(expected.values())
    flags_df = queries.benchmark_leaks(spark, sample_dir)["doc_id", "contaminated"]
    assert dict(flags_df.collect()) == expected


@pytest.mark.parametrize("block_passages", [2, 15, 1000])
def test_detects_fuzzy_and_partial_matches_at_any_position(spark, block_passages):
    item = random_text("item", 50)
    short_item = random_text("short", 7)
    filler = random_text("filler", 40_000)

    def with_typos(interval):
        return "".join(
            "7" if pos % interval == 0 else char for pos, char in enumerate(item)
        )

    rows = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{filler[:500]} {with_typos(20)}"),
        (3, f"{filler} {item[90:200]}"),
        (4, f"{filler[: 2**16 - 20]} {short_item} {filler[:100]}"),
        (5, with_typos(8)),
        (6, item[:50]),
        (7, item[50:100]),
        (8, " ".join(random.Random(1).sample(item.split(), 50))),
        (9, "Yes"),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (2, item), (3, short_item), (4, "Yes"), (5, None)]
    )
    config = ContaminationConfig(block_passages=block_passages)
    matches = find_contamination(make_documents_df(spark, rows), benchmark_df, config)[
        "doc_id", "item_id"
    ].collect()
    assert sorted(matches) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (4, 3)]


def test_detects_excerpt_at_every_offset_up_to_max_edits(spark):
    # The benchmark item and the typos in its excerpts are synthetic.
    item = random_text("item", 260).replace(" ", "")
    rows = []
    expected = {}
    for start in range(len(item) - 79):
        for num_typos in (0, 3, 6, 7):
            excerpt = list(item[start : start + 80])
            excerpt[8 : 8 + 10 * num_typos : 10] = "7" * num_typos
            if num_typos <= 6:
                expected[len(rows)] = num_typos
            rows.append((len(rows), f"{'0' * 20}{''.join(excerpt)}{'0' * 20}"))
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    actual = dict(matches_df["doc_id", "fewest_edits"].collect())
    assert len(actual) == len(expected)
    assert actual == expected


def test_contamination_matches_brute_force_over_all_windows(spark):
    # The benchmark items and the edits to their excerpts are synthetic.
    rng, texts = random.Random(2), []
    items = [
        random_text("first", 19),
        random_text("second", 7),
        " ".join([random_text("refrain", 3)] * 8),
    ]
    for item in items:
        for start in range(max(8, len(sliding_windows(item)))):
            excerpt = list(item[start : start + 80] if len(item) > 80 else item)
            for _ in range(rng.randint(0, 8)):
                pos = rng.randrange(len(excerpt))
                excerpt[pos : pos + rng.randint(0, 1)] = rng.choice(["", "7"])
            texts.append(normalise(f"{'0' * (start % 9)}{''.join(excerpt)}".encode()))
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            distances = [fewest_edits(window, text) for window in sliding_windows(item)]
            if match_distances := [
                edits for edits in distances if edits <= min(len(item), 80) * 8 // 100
            ]:
                expected.append(
                    (doc_id, item_id, len(match_distances), min(match_distances))
                )
    matches_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*edge_case_rows(), (9, "a" * 50_000)])
    )
    items = [
        (None, random_text("repeated", 30)),
        (2, random_text("nameless", 30)),
        (3, "a" * 300),
    ] * 2
    flags = flag_contamination(docs, make_benchmark_df(spark, items)).collect()
    assert len(flags) == docs.count()
    assert Counter(row.doc_id for row in flags if row.contaminated) == {
        7: 2,
        None: 1,
        9: 1,
    }
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns and clean_df.count() == docs.count() - 4


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, random_text(1, 30))]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
