import random

import numpy as np
import pytest

from gatemeter.llm import near_duplicates, queries, tables
from gatemeter.llm.hashing import splitmix64
from gatemeter.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from gatemeter.llm.superminhash import compute_signatures
from gatemeter.llm.union_find import find_roots, replace_with_roots
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    mutate_text,
    with_conflicting_columns,
)


def collect_by_doc_id(result_df):
    rows = result_df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    actual = collect_by_doc_id(queries.near_duplicate_groups(spark, sample_dir))
    assert actual == brute_force.duplicate_groups(texts, 3, 85)


def test_early_termination_matches_full_permutation_signature():
    size = 16
    sets = [splitmix64(np.arange(count, dtype=np.uint64)) for count in (1, 3, 40, 500)]
    for elements, signature in zip(sets, compute_signatures(sets, size)):
        expected = [2**64] * size
        for element in elements:
            slots = list(range(size))
            for rank in range(size):
                hash_value = int(splitmix64(np.array([element]), rank + 1)[0])
                swap_index = rank + ((hash_value >> 40) * (size - rank) >> 24)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], (rank << 40) + hash_value % 2**40
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng, estimates = np.random.default_rng(1), []
    for _ in range(400):
        union = rng.integers(0, 2**63, 60).astype(np.uint64)
        signature_a, signature_b = compute_signatures([union[:45], union[15:]], 128)
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.7 * 0.25 / 128


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = random_text(1, 22).split()
    other_words = random_text(2, 22).split()
    texts = {
        1: " ".join(words),
        2: " ".join(words[:19]),
        3: " ".join(other_words),
        4: " ".join(other_words[:18]),
        5: "Two\tWORDS",
        6: "two words",
        7: "École",
        8: "école",
    }
    actual = collect_by_doc_id(
        find_duplicate_groups(
            make_documents_df(spark, texts.items()), SimilarityConfig(3, 85)
        )
    )
    assert [actual[doc_id][1] for doc_id in texts] == [1, 1, 3, 4, 5, 5, 7, 8]


@pytest.fixture
def forests(monkeypatch):
    """Record the result of each union-find run during duplicate grouping."""
    results = []

    def find_roots_spy(edges):
        results.append(find_roots(edges))
        return results[-1]

    monkeypatch.setattr(near_duplicates, "find_roots", find_roots_spy)
    return results


@pytest.mark.parametrize("broadcast_limit", [tables.BROADCAST_LIMIT_BYTES, 0])
def test_oversized_buckets_match_brute_force(
    spark, monkeypatch, forests, broadcast_limit
):
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    base = random_text("base", 100)
    passage = random_text("passage", 70)
    texts = [mutate_text(base, seed, rng.randint(1, 4)) for seed in range(120)]
    texts += [
        f"{passage} {random_text(seed, rng.randint(3, 25))}" for seed in range(120)
    ]
    texts += [mutate_text(text, "again", 1) for text in texts[::7]]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    config = SimilarityConfig(3, 85, block_shingles=3000)
    actual = collect_by_doc_id(
        find_duplicate_groups(make_documents_df(spark, texts.items()), config)
    )
    assert actual == brute_force.duplicate_groups(texts, 3, 85)
    intra_block_count, cross_block_count = (forest.table.count() for forest in forests)
    assert intra_block_count and cross_block_count


def test_union_find_resolves_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(-500, 500), 150)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[2:])]
    roots = dict(
        find_roots(
            spark.createDataFrame(edges, "node long, parent long")
        ).table.collect()
    )
    expected = brute_force.connected_components(nodes, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


@pytest.mark.parametrize("links, expected", [([], [1, 2, 3]), ([(3, 1)], [1, 1, 2])])
def test_isolated_nodes_are_their_own_roots(spark, links, expected):
    roots = find_roots(spark.createDataFrame(links, "node long, parent long"))
    resolved_df = replace_with_roots(spark.range(1, 4), roots, "id")
    assert sorted(row.id for row in resolved_df.collect()) == expected


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    rows = find_duplicate_groups(docs).collect()
    assert len(rows) == len(edge_case_rows())
    assert [row.doc_id for row in rows if not row.kept] == [6]
    assert {row.doc_id for row in rows if row.n_shingles == 0} == {1, 2, 3}
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
