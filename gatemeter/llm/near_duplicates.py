"""Near-duplicate document detection with SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets are deduplicated.
2. Signatures are split into bands. All buckets with the same smallest member (the leader) form one
   *candidate group*, so a set of duplicates is verified a few times rather than once per band.
3. Each candidate group is verified on full shingle sets, in blocks of bounded size. A block emits
   a spanning forest of its matches, never all matching pairs.
4. If a candidate group spans several blocks and still has multiple components, its cross-block
   matches are found exactly by prefix filtering. Similar sets must share one of their rarest
   shingles, which quickly rules out documents that collided only because of a common passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from gatemeter.functions.measures import total
from gatemeter.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    compute_signatures,
    find_spanning_edges,
)
from gatemeter.llm.tables import (
    filter_by_doc_ids,
    look_up,
    join_saved_lookup,
    checkpoint_lookup,
    save,
    save_with_metrics,
)
from gatemeter.llm.tasks import (
    NARROW_BATCH_ROWS,
    chunk_by_weight,
    map_partitions,
    to_utf8_bytes,
)
from gatemeter.llm.union_find import find_roots, replace_with_roots
from gatemeter.scaling.joins import Lookup, estimate_row_bytes

_SHINGLES_PER_CHUNK = 2**17
_DOCUMENT_OVERHEAD = 256
_CROSS_BLOCK_SAMPLING_DIVISOR = 8
_RESOLVED_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for matching documents.

    With 32 bands of 4 rows, fewer than one in ten million pairs at 80% similarity is missed.
    ``block_shingles`` is the approximate number of shingles that a task compares at once.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``config.percent``
    percent. A group is identified by its smallest id, and that document is the one kept.
    A null or blank text has no shingles and forms a singleton group. Duplicate rows get the same
    result. A row with a null id is grouped only with a document that has an identical set, and
    otherwise is kept with a null group. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    signatures = save(_compute_signatures(docs, config))
    unique_docs = save(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("n_shingles", "buckets")),
        )
        .filter(col("doc_id").isNotNull())
    ).withColumn("component", col("doc_id"))
    components = unique_docs.drop("buckets")
    for roots in _find_connected_components(docs, unique_docs, config):
        components = replace_with_roots(components, roots, "component")
    is_duplicated = (col("copies") > 1) | (col("component") != col("doc_id"))
    component_by_digest = components.filter(is_duplicated).select("digest", "component")
    component = coalesce("component", "doc_id")
    return look_up(
        signatures.drop("buckets"), component_by_digest, "digest", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_duplicate_groups``.

    Rows that share an id (including null) are retained if any of them is kept, once per distinct text.
    """
    results_by_id = find_duplicate_groups(docs, config).groupBy("doc_id")
    dropped_or_repeated, (num_repeated_ids,) = save_with_metrics(
        results_by_id.agg(F.max("kept").alias("kept"), count("*").alias("rows")).filter(
            ~col("kept") | (col("rows") > 1)
        ),
        count_if("kept"),
    )
    remaining = filter_by_doc_ids(
        docs, dropped_or_repeated.filter(~col("kept")), keep=False
    )
    return (
        remaining.dropDuplicates(["doc_id", "text"]) if num_repeated_ids else remaining
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes("text"))


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    num_hashes = config.bands * config.band_rows

    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shingle_sets = (
            (doc_id, hash_shingles(text, config.shingle_words)) for doc_id, text in rows
        )
        for chunk in chunk_by_weight(
            shingle_sets, lambda row: len(row[1]) + num_hashes, _SHINGLES_PER_CHUNK
        ):
            band_keys = compute_band_keys(
                compute_signatures([shingles for _, shingles in chunk], num_hashes),
                config.bands,
            )
            for (doc_id, shingles), buckets in zip(chunk, band_keys):
                yield doc_id, len(shingles), xxh3_128_digest(
                    shingles.tobytes()
                ), buckets

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return map_partitions(_select_texts(docs), sketch_partition, schema)


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, text in rows:
            yield *metadata, hash_shingles(text, config.shingle_words).view(np.int64)

    schema = "doc_id long, component long, stray boolean, shingles array<long>"
    return map_partitions(
        texts.select("doc_id", "component", "stray", "text"), shingle_partition, schema
    )


def _find_connected_components(
    docs: DataFrame, unique_docs: DataFrame, config: SimilarityConfig
) -> list[Lookup]:
    """Return root lookups to apply in order.

    The first merges documents into components, and an optional second merges those components.
    """
    banded = unique_docs.selectExpr(
        "doc_id", "n_shingles", "component", "explode(buckets) AS bucket"
    )
    members = _build_candidate_groups(banded).withColumn("root", col("component"))
    candidate_ids = checkpoint_lookup(members.select("doc_id").distinct())
    texts = save(candidate_ids.join(_select_texts(docs), ["doc_id"]).distinct())
    block_counts = members.groupBy("leader").agg(
        _block_count(_shingle_load(), config).alias("blocks")
    )
    members = checkpoint_lookup(block_counts).join(members, ["leader"])

    # Replicate a sample of members to a second block to connect the blocks of a large group.
    is_replicated = pmod(xxhash64("doc_id"), lit(_CROSS_BLOCK_SAMPLING_DIVISOR)) == 0
    primary_block = _assign_block("blocks", seed=0)
    tiles = array_distinct(
        array(
            primary_block,
            when(is_replicated, _assign_block("blocks", seed=1)).otherwise(
                primary_block
            ),
        )
    )
    roots = find_roots(_verify_candidates(members, tiles, texts, config))

    multi_block_members = replace_with_roots(
        members.filter(col("blocks") > 1), roots, "component"
    )
    unresolved = checkpoint_lookup(_select_unresolved_members(multi_block_members))
    if unresolved.table.isEmpty():
        return [roots]
    texts = unresolved.join(texts, ["doc_id"])
    prefix_buckets, (row_count,) = save_with_metrics(
        _build_prefix_filter_buckets(
            save(_compute_shingle_sets(texts, config)), config
        ),
        count("*"),
    )
    if not row_count:
        return [roots]
    cross_block_edges = _verify_across_blocks(
        _build_candidate_groups(prefix_buckets), texts["doc_id", "text"], config
    )
    return [roots, find_roots(cross_block_edges)]


def _select_unresolved_members(members: DataFrame) -> DataFrame:
    """Select the members of candidate groups that have multiple components.

    ``stray`` flags documents outside the largest component of any such group they belong to.
    """
    component_sizes = members.groupBy("leader", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias("main")
    unresolved_groups = checkpoint_lookup(
        component_sizes.groupBy("leader")
        .agg(largest_component, _has_multiple_components())
        .filter("mixed")
    )
    by_document = unresolved_groups.join(members, ["leader"]).groupBy(
        "doc_id", "component"
    )
    return by_document.agg(F.max(col("component") != col("main")).alias("stray"))


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _shingle_load() -> Column:
    return F.sum(col("n_shingles") + _DOCUMENT_OVERHEAD)


def _block_count(weight: Column, config: SimilarityConfig) -> Column:
    return ceil(weight / config.block_shingles)


def _assign_block(block_count_col: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), col(block_count_col))


def _build_candidate_groups(bucketed: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, deduplicated per ``leader``."""
    leaders = bucketed.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), _has_multiple_components()
    )
    members = checkpoint_lookup(leaders.filter("mixed").drop("mixed")).join(
        bucketed, ["bucket"]
    )
    return save(members.drop("bucket").distinct())


def _build_prefix_filter_buckets(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Bucket each ``stray`` document by enough of its rarest shingles that any similar set has one.

    Shingles that occur in no other component count as the rarest and need no bucket. Non-``stray``
    documents only need comparing with ``stray`` ones, so they join those buckets under a single
    sentinel component. ``root`` preserves each document's actual component.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "doc_id",
            "component",
            "component AS root",
            "n_shingles",
            "explode(shingles) AS bucket",
        )

    def meets_threshold(overlap: Column) -> Column:
        return 100 * overlap.cast("long") >= config.percent * col("n_shingles")

    shingle_sets = shingle_sets.withColumn("n_shingles", size("shingles").cast("long"))
    is_shared = col("mixed")
    # One row per shared shingle. Unshared shingles are rolled up by the smallest doc_id they occur in.
    shingle_counts, (unshared_bytes, shared_bytes) = save_with_metrics(
        explode_shingles(shingle_sets)
        .groupBy("bucket")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            _has_multiple_components(),
        )
        .groupBy(
            when(is_shared, col("bucket")).alias("bucket"),
            when(~is_shared, col("doc_id")).alias("doc_id"),
        )
        .agg(F.max("holders").alias("holders"), count("*").alias("unshared")),
        total(when(isnotnull("doc_id"), estimate_row_bytes("doc_id", "unshared"))),
        total(when(isnotnull("bucket"), estimate_row_bytes("bucket", "holders"))),
    )
    unshared = shingle_counts["doc_id", "unshared"].dropna()
    shared = shingle_counts["bucket", "holders"].dropna()
    minority_docs = join_saved_lookup(
        shingle_sets.filter("stray"), unshared, unshared_bytes, "doc_id", how="left"
    )
    candidates = minority_docs.filter(
        meets_threshold(col("n_shingles") - zeroifnull("unshared"))
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "bucket")
    prefix_shingles = save(
        join_saved_lookup(explode_shingles(candidates), shared, shared_bytes, "bucket")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(meets_threshold(col("rank")))
        .drop("holders", "rank")
    )
    buckets = checkpoint_lookup(prefix_shingles.select("bucket").distinct())
    majority_shingles = buckets.join(
        explode_shingles(shingle_sets.filter("NOT stray")), ["bucket"]
    )
    return prefix_shingles.unionByName(
        majority_shingles.withColumn("component", lit(_RESOLVED_SENTINEL))
    )


def _verify_across_blocks(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify all block pairs in each candidate group, except those within its largest component."""
    components = members.groupBy("leader", "component").agg(
        _shingle_load().alias("weight")
    )
    block_layout = components.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        _block_count(F.max("weight"), config).alias("main_blocks"),
        _block_count(F.sum("weight") - F.max("weight"), config).alias("side_blocks"),
    )
    is_main = col("component") == col("main")
    side_blocks = col("side_blocks")
    own_block = when(is_main, side_blocks + _assign_block("main_blocks", 0)).otherwise(
        _assign_block("side_blocks", 0)
    )
    num_paired_blocks = side_blocks + when(is_main, 0).otherwise(col("main_blocks"))
    tiles = transform(
        sequence(lit(0), num_paired_blocks - 1),
        lambda other_block: greatest(own_block, other_block) * side_blocks
        + least(own_block, other_block),
    )
    members_with_layout = look_up(
        members, block_layout.filter(side_blocks > 0), "leader"
    )
    return _verify_candidates(members_with_layout, tiles, texts, config)


def _verify_candidates(
    members: DataFrame, tiles: Column, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replicate each member to its ``tiles`` and return a spanning forest of each tile's matches.

    Each edge connects the ``root`` values of the two documents, and is skipped if they are equal.
    Texts are shuffled instead of shingle sets, which are larger and do not compress.
    """

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, key=lambda row: row[:2]):
            roots, shingle_sets = zip(
                *(
                    (row[2], hash_shingles(row[3], config.shingle_words))
                    for row in tile_rows
                )
            )
            for node, parent in find_spanning_edges(shingle_sets, config.percent):
                if roots[node] != roots[parent] and len(shingle_sets[node]):
                    yield roots[node], roots[parent]

    partitioned = (
        members.join(texts, "doc_id")
        .select("leader", explode(tiles).alias("tile"), "root", "text")
        .repartition("leader", "tile")
        .sortWithinPartitions("leader", "tile", "root")
    )
    return map_partitions(
        partitioned, verify_partition, "node long, parent long", NARROW_BATCH_ROWS
    )
