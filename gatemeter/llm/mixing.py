"""Mix sources to target weights in fixed-length word blocks, using only built-in functions.

Each source's documents are concatenated in a seeded order and split into blocks. The slots of the
output shards sample their sources without replacement from the per-source quotas, so a shard's
source counts are multinomial, conditioned on the totals meeting the targets. A source's n-th slot
gets the n-th block of a pseudorandom permutation of its blocks, with a new permutation per epoch.
Only positions are shuffled until blocks or documents are materialised.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gatemeter.functions.measures import total
from gatemeter.llm.tables import look_up, save, save_with_metrics, with_offsets
from gatemeter.scaling.copies import with_duplicate_index
from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.scaling.reuse import with_pushdown_barrier
from gatemeter.scaling.sizing import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SWAP_ROUNDS = 48
_DRAWS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is the output size as a fraction of the total input word count."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 2**14
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and the sizes must be positive"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = save(docs.select("source").distinct()).withColumn(
        "unnamed", isnull("source")
    )
    numbered = RangePartitionedGroups.of(
        sources, [], ["unnamed", "source"]
    ).with_running_sums(n=lit(1))
    weights = lit([float(weight) for weight in weight_cycle])
    return numbered.rows.select(
        "source", weights[(col("n") - 1) % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix plan, with one row per document segment assigned to a slot.

    ``weights`` has one row of ``source`` and ``weight`` per source. The budget is split by weight;
    each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed.
    Every source meets its target exactly, because its last slot is truncated. The last block of an
    epoch is also truncated.

    A segment is ``words`` words starting at ``first_word``, at offset ``place`` in a ``shard``'s
    ``slot``. Unassigned segments get a row with 0 words. A null text has no words, null is a valid
    source, and a source without a positive weight contributes nothing. Duplicate rows are counted
    once per occurrence, ids may be null or non-unique, and other columns are ignored.
    """
    doc_sizes = docs.select(
        _document_key().alias("document"),
        struct("source").alias("stream"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = save(with_duplicate_index(save(doc_sizes), "copy"))
    sources, (total_slots,) = save_with_metrics(
        _compute_source_quotas(doc_sizes, weights, config), total("slots")
    )
    assignments = _assign_blocks_to_slots(sources, total_slots, config)

    offset = col("offset")
    size = col("size")
    block_words = config.block_words
    spanned_blocks = sequence(
        _int_div(offset, block_words), _int_div(offset + size - 1, block_words)
    )
    block_start = col("block") * block_words
    start = greatest(offset, block_start)
    end = least(offset + size, block_start + coalesce("filled", lit(0)))
    return (
        look_up(
            _add_source_offsets(doc_sizes, config),
            sources.select("stream", "source_size", "target"),
            "stream",
        )
        .withColumn("block", explode_outer(when(size > 0, spanned_blocks)))
        .join(assignments, ["stream", "block"], "left")
        .select(
            *("document", "copy", "stream.source", "size", "source_size", "target"),
            *("shard", "slot", "epoch"),
            (start - block_start).alias("place"),
            (start - offset).alias("first_word"),
            greatest(when(size > 0, end - start), lit(0)).alias("words"),
        )
    )


def count_planned_words(plan: DataFrame) -> DataFrame:
    """Return each input row's ``size``, its source's size and target, and the words ``taken``."""
    size_cols = ("size", "source_size", "target")
    word_counts = plan.groupBy("document", "copy", "source", *size_cols).agg(
        F.sum("words").alias("taken")
    )
    return word_counts.select("document.doc_id", *size_cols, "taken", "source")


def packed_blocks(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Pack the mix into training sequences of ``shard``, ``slot``, ``source``, ``epoch``, ``tokens``.

    ``pieces`` lists, in order, the token offset (``place``) at which each ``document`` and ``copy``
    begins.
    """
    slot_cols = ("shard", "slot", "source", "epoch")
    segment = struct(*slot_cols, "place", "first_word", "words")
    segments = (
        plan.filter("words > 0").groupBy("document", "copy").agg(collect_list(segment))
    )
    # Cast to the plan's key type so that the join reuses the shuffle from deduplicating the texts.
    document_key = _document_key().cast(plan.schema["document"].dataType)
    texts = docs.select(document_key.alias("document"), "text").dropDuplicates(
        ["document"]
    )
    tokens = F.slice(
        "all_words", (col("first_word") + 1).cast("int"), col("words").cast("int")
    )
    # Words contain no spaces, and a segment is much smaller to shuffle as a string than as an array.
    text_segment = struct(
        "place", "document", "copy", array_join(tokens, " ").alias("text")
    )
    return (
        texts.join(segments.toDF("document", "copy", "pieces"), "document")
        .withColumn("all_words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .select("document", "copy", "all_words", inline("pieces"))
        .select(*slot_cols, text_segment.alias("part"))
        .groupBy(*slot_cols)
        .agg(sort_array(collect_list("part")).alias("parts"))
        .select(
            *slot_cols,
            split(array_join("parts.text", " "), " ").alias("tokens"),
            transform("parts", lambda part: part.dropFields("text")).alias("pieces"),
        )
    )


def count_packed_words(plan: DataFrame, blocks: DataFrame) -> DataFrame:
    """Like ``count_planned_words``, but compute ``taken`` from the tokens in the packed blocks."""
    next_starts = F.slice("pieces.place", 2, F.size("pieces"))
    ends = array_append(next_starts, F.size("tokens").cast("long"))
    segments = zip_with(
        "pieces",
        ends,
        lambda segment, end: segment.withField("words", end - segment["place"]),
    )
    packed_segments = blocks.select(inline(segments))
    input_rows = plan.select(
        "document", "copy", "source", "size", "source_size", "target"
    ).distinct()
    return count_planned_words(
        input_rows.join(packed_segments, ["document", "copy"], "left").fillna(
            0, "words"
        )
    )


def select_mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mix as whole rows, emitting a row each time the plan includes its middle word."""
    middle_offset = _int_div(col("size"), 2) - col("first_word")
    selected_keys = plan.filter(middle_offset.between(0, col("words") - 1)).select(
        "document"
    )
    records = docs.select(
        _document_key().alias("document"), struct("*").alias("record")
    )
    return (
        records.dropDuplicates(["document"])
        .join(selected_keys, "document")
        .select("record.*")
    )


def permute_index(index: Column, count: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``count`` positions, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    works for any count. Each round pairs up the positions, and a hash bit decides if a pair swaps.
    """

    def apply_round(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(*key, round_number), count) - position, count)
        should_swap = xxhash64(*key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), apply_round
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text", "source").alias("checksum"))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target, and the number of ``slots`` needed to reach it."""
    size = col("source_size")
    weight = col("weight")
    cap = size * config.max_epochs
    weights_by_source = weights.filter(weight > 0).groupBy(
        struct("source").alias("stream")
    )
    sources, (total_words, total_weight) = save_with_metrics(
        doc_sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "stream",
            "left",
        ),
        total("source_size"),
        total("weight"),
    )
    # Water-filling: sources reach their caps in order of cap / weight. Capping each prefix of that
    # order gives a candidate words-per-weight rate for the rest, and the maximum is the true rate.
    weighted_sources = sources.filter(weight > 0).withColumn("room", cap / weight)
    cumulative = RangePartitionedGroups.of(
        weighted_sources, [], ["room", "stream"]
    ).with_running_sums(caps=cap, weights=weight)
    candidate_rate = try_divide(
        config.budget * total_words - col("caps") + cap,
        total_weight - col("weights") + weight,
    )
    words_per_weight = cumulative.rows.agg(F.max(candidate_rate)).first()[0] or 0.0

    quota = col("quota")
    block_words = config.block_words
    partial_epoch_slots = _int_div(quota % size + block_words - 1, block_words)
    num_slots = (
        _int_div(quota, size) * _int_div(size + block_words - 1, block_words)
        + partial_epoch_slots
    )
    return (
        sources.withColumn(
            "target", least(cap, words_per_weight * coalesce(weight, lit(0.0)))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("slots", when(quota > 0, num_slots).otherwise(0))
    )


def _add_source_offsets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``offset`` within its source, independent of the partition count."""
    partition_bits = (4 * get_shuffle_partitions(doc_sizes.sparkSession)).bit_length()
    hashed = doc_sizes.withColumn(
        "turn", xxhash64(lit(config.seed), "document", "copy")
    )
    partitioned = hashed.withColumn("part", shiftright("turn", 64 - partition_bits))
    return with_offsets(
        partitioned, "offset", col("size"), "stream", "part", ["turn", "document"]
    )


def _assign_blocks_to_slots(
    sources: DataFrame, total_slots: int, config: MixConfig
) -> DataFrame:
    """Assign each slot of each shard a source, a ``block`` and a word count (``filled``)."""
    seed = lit(config.seed)
    chunk_start = col("first")
    stop = col("stop")
    active_sources = sources.filter("slots > 0")
    slot_ranges = RangePartitionedGroups.of(
        active_sources, [], ["stream"]
    ).with_running_sums(stop="slots")
    chunk_starts = sequence(stop - col("slots"), stop - 1, lit(_DRAWS_PER_CHUNK))
    slot_indexes = sequence(
        chunk_start, least(chunk_start + _DRAWS_PER_CHUNK, stop) - 1
    )
    source_slots = save(
        slot_ranges.rows.withColumn("first", explode(chunk_starts))
        .repartition(get_shuffle_partitions(sources.sparkSession), "first")
        .withColumn("ticket", explode(slot_indexes))
        .withColumn("position", permute_index(col("ticket"), lit(total_slots), seed))
        .select(
            *("stream", "source_size", "quota"),
            _int_div(col("position"), config.shard_blocks).alias("shard"),
            (col("position") % config.shard_blocks).alias("slot"),
        )
    )
    size = col("source_size")
    epoch = col("epoch")
    block_words = config.block_words
    num_blocks = _int_div(size + block_words - 1, block_words)
    num_full_blocks = _int_div(size, block_words)
    step = col("draw") % num_blocks
    permuted_block = permute_index(step, num_full_blocks, seed, col("stream"), epoch)
    # Slot rows are small but compute-heavy, so partitions must not be coalesced by input size.
    draws = (
        with_offsets(source_slots, "draw", lit(1), "stream", "shard", ["slot"])
        .repartition(get_shuffle_partitions(sources.sparkSession), "shard", "slot")
        .withColumn("epoch", _int_div(col("draw"), num_blocks))
    )
    return with_pushdown_barrier(
        draws, block=when(step < num_full_blocks, permuted_block).otherwise(step)
    ).select(
        *("stream", "shard", "slot", "epoch", "block"),
        least(col("quota") - epoch * size - step * block_words, lit(block_words)).alias(
            "filled"
        ),
    )
