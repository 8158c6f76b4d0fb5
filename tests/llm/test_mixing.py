from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gatemeter.llm import queries
from gatemeter.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    select_mixed_documents,
    packed_blocks,
    permute_index,
    plan_mix,
    count_packed_words,
    count_planned_words,
)
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        newly_capped = {
            n: 3 * sizes[n] for n in weights if scale * weights[n] > 3 * sizes[n]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_meets_targets(result, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    targets, result = compute_expected_targets(sizes), result.collect()
    expected_rows = Counter(
        (row[0], len(WORD_PATTERN.findall(row[1] or ""))) for row in rows
    )
    assert Counter((row.doc_id, row.size) for row in result) == expected_rows
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.501)


def test_sample_sources_meet_target_word_counts(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    assert_meets_targets(queries.source_mix(spark, sample_dir), rows)


def test_reported_token_counts_match_packed_blocks(spark, tmp_path, monkeypatch):
    rows = [(doc_id, f"{doc_id} \n" * (300 + 70 * doc_id)) for doc_id in range(12)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_counts = Counter()

    def pack_without_first_block(docs, plan):
        blocks_df = packed_blocks(docs, plan).filter("slot > 0")
        packed_counts.update(
            int(token) for block in blocks_df.collect() for token in block.tokens
        )
        return blocks_df

    monkeypatch.setattr(queries, "packed_blocks", pack_without_first_block)
    reported_counts = dict(
        queries.source_mix(spark, str(tmp_path))["doc_id", "taken"].collect()
    )
    assert reported_counts == {doc_id: packed_counts[doc_id] for doc_id, _ in rows}
    assert packed_counts.total() == sum(len(text.split()) for _, text in rows) - 1024


def test_edge_case_rows_and_capped_sources(spark):
    rows = edge_case_rows() + [(20, None, "en", "Wordless")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), MixConfig(block_words=16)
    )
    assert_meets_targets(count_planned_words(plan), rows)
    packed_counts_df = count_packed_words(plan, packed_blocks(docs, plan))
    assert Counter(packed_counts_df.collect()) == Counter(
        count_planned_words(plan).collect()
    )
    mixed_df = select_mixed_documents(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect())[7] == 6


def test_blocks_preserve_words_and_shards_interleave_sources_randomly(spark):
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{pos}" for pos in range(7 + doc_id % 50)),
            "en",
            source,
        )
        for doc_id, source in enumerate(["a"] * 100 + ["b"] * 300)
    ]
    docs = make_documents_df(spark, rows)
    config = MixConfig(block_words=8, shard_blocks=32)
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0)], "source string, weight double"
    )
    blocks = sorted(packed_blocks(docs, plan_mix(docs, weights_df, config)).collect())
    repartitioned_df = docs.repartition(5)
    assert (
        sorted(
            packed_blocks(
                repartitioned_df, plan_mix(repartitioned_df, weights_df, config)
            ).collect()
        )
        == blocks
    )

    assert [block[:2] for block in blocks] == [
        divmod(n, 32) for n in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 8 for block in blocks) <= 4
    first_epoch = [
        t for block in blocks if block[2:4] == ("a", 0) for t in block.tokens
    ]
    assert sorted(first_epoch) == sorted(" ".join(row[1] for row in rows[:100]).split())
    epochs = [block.epoch for block in blocks if block.source == "a"]
    assert epochs == sorted(epochs)
    counts = np.bincount([block.shard for block in blocks if block.source == "a"])[:-1]
    assert counts.mean() == pytest.approx(16, abs=0.5) and 4 < counts.var() < 14


def test_permute_index_is_a_bijection(spark):
    indices_df = spark.sql(
        "SELECT n, explode(sequence(0, n - 1)) AS i FROM VALUES 1, 2, 97, 1000 t(n)"
    )
    permuted = indices_df.select(
        "n", "i", permute_index(col("i"), col("n"), lit(7))
    ).collect()
    assert sorted((n, j) for n, _, j in permuted) == sorted(
        (n, i) for n, i, _ in permuted
    )
    assert (
        abs(np.corrcoef(*zip(*(row[1:] for row in permuted if row.n == 1000)))[0, 1])
        < 0.1
    )


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert (
        count_planned_words(plan_mix(docs, assign_cyclic_weights(docs, [1]))).collect()
        == []
    )


def test_slot_permutation_appears_once_in_optimized_plan(spark):
    docs = make_documents_df(
        spark, [(doc_id, random_text(doc_id, 40)) for doc_id in range(6)]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), MixConfig(block_words=8))
    assert (
        plan._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
    )
