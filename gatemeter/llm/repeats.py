"""Find exact repeated substrings in a corpus using partitioned enhanced suffix arrays.

A single suffix array over the corpus would shuffle one row per byte. Instead, every window of
``min_length`` bytes gets an *anchor* (a minimizer: the smallest hash among its k-grams), and
consecutive windows with the same anchor form a *fragment*. Identical windows have the same anchor,
so a suffix array can be built independently for each anchor's fragments.

Text is fetched only for recurring anchors, and identical fragments are deduplicated and counted
before the array is built. An anchor with too many distinct fragments is split by searching those
fragments recursively with longer k-grams, up to the full window length.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    sha2,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from gatemeter.llm.hashing import rolling_hashes, rolling_min
from gatemeter.llm.suffix_array import (
    LEFT_DIVERSE,
    SENTINEL_RUN,
    common_prefix_length,
    find_longest_repeats,
    merge_runs,
)
from gatemeter.llm.tables import look_up, save, save_with_metrics
from gatemeter.llm.tasks import (
    NARROW_BATCH_ROWS,
    chunk_by_weight,
    map_partitions,
    to_utf8_bytes,
)
from gatemeter.scaling.joins import with_salt
from gatemeter.scaling.ordering import SLICE_COLUMN, RangePartitionedGroups

MIN_LENGTH = 200
FRAGMENTS_PER_ARRAY = 2048

_MAX_WINDOWS_PER_FRAGMENT = 512
_BYTES_PER_BATCH = 2**18
_NARROWING = 12

# Each text has a composite key: a document's id and checksum, or a fragment's anchor and digest.
_TEXT_KEY = ("family", "member")
_FRAGMENT_KEY = ("anchor", "digest")


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, array_size: int = FRAGMENTS_PER_ARRAY
) -> DataFrame:
    """Remove every occurrence of every maximal repeat of at least ``min_length`` UTF-8 bytes.

    Returns for each row ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, exclusive
    ``end``) and the ``remaining`` bytes, which may be cut inside a multi-byte character. Repeats
    may overlap or occur within a single document, but never cross document boundaries. A null text
    is treated as empty. Duplicate rows count as repeats, ids may be null or non-unique, and other
    columns are ignored. ``array_size`` caps the fragments a task processes for one anchor and does
    not affect the result.
    """

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, repeats in rows:
            spans = _merge((repeat["start"], repeat["end"]) for repeat in repeats or ())
            gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
            yield doc_id, len(text), spans, b"".join(text[a[1] : b[0]] for a, b in gaps)

    texts = _add_text_keys(docs)
    outermost_repeats = _find_repeat_starts(texts, min_length, array_size, nested=False)
    joined_df = texts.join(
        _collect_by_text(outermost_repeats, "start", "end"), list(_TEXT_KEY), "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, remaining binary"
    return map_partitions(
        joined_df.select("doc_id", "text", "places"), remove_spans, schema
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, array_size: int = FRAGMENTS_PER_ARRAY
) -> DataFrame:
    """Return ``repeat_id``, ``length``, ``doc_id`` and ``start`` per maximal repeat occurrence.

    A repeat is maximal if extending it in either direction would lose an occurrence. Repeats can
    nest, so heavily revised copies or periodic text produce far more rows than removed spans. Nulls
    and duplicates are handled as in ``remove_repeats``.
    """
    texts = _add_text_keys(docs)
    repeat_starts = _find_repeat_starts(texts, min_length, array_size, nested=True)
    suffixes = save(_build_full_suffixes(texts, repeat_starts, min_length))
    entries = save(
        suffixes.groupBy("head", "entry", "suffix", "before")
        .agg(least(F.sum("copies"), lit(2)).alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    sorted_entries = RangePartitionedGroups.of(
        entries, ["head"], ["suffix", "before", "copy"]
    )
    suffix_array = save(
        sorted_entries.with_running_sums(rank=lit(1))
        .with_previous(previous="suffix")
        .sliced
    )
    repeat_entries = (
        _find_repeat_intervals(suffix_array, min_length)
        .select(
            "head",
            concat_ws("-", lower(F.hex("head")), "low", "length").alias("repeat_id"),
            "length",
            explode(sequence("low", col("high") - 1)).alias("rank"),
        )
        .join(
            suffix_array.filter(col("copy") == 1).select("head", "rank", "entry"),
            ["head", "rank"],
        )
    )
    occurrences = look_up(
        suffixes.drop("suffix"), repeat_entries.drop("head", "rank"), "entry"
    )
    exploded_df = occurrences.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select("repeat_id", "length", "doc_id", "start")


def _add_text_keys(docs: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    return docs.select(
        coalesce(doc_id, lit(0)).alias("family"),
        xxhash64(doc_id, to_utf8_bytes("text")).alias("member"),
        lit(1).cast("long").alias("copies"),
        to_utf8_bytes("text"),
        doc_id,
    )


def _collect_by_text(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*_TEXT_KEY).agg(collect_list(struct(*columns)).alias("places"))


def _merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _find_repeat_starts(
    texts: DataFrame,
    min_length: int,
    array_size: int,
    nested: bool,
    kgrams_per_window: int | None = None,
) -> DataFrame:
    """Return the text key, ``start`` and ``end`` of each repeat, clipped to fragment boundaries.

    If ``nested`` is true, repeats contained in another repeat of the same fragment are included.
    ``kgrams_per_window`` is the number of k-grams from which each window selects its anchor.
    """
    kgrams_per_window = kgrams_per_window or max(1, 5 * min_length // 8)
    all_occurrences = save(_split_into_fragments(texts, min_length, kgrams_per_window))
    occurrences = save(_filter_recurring_anchors(all_occurrences))
    distinct_fragments = save(
        occurrences.groupBy(*_FRAGMENT_KEY).agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*_TEXT_KEY, "start", "end")).alias("example"),
        )
    )
    skew_flags = distinct_fragments.groupBy("anchor").agg(
        (count("*") > array_size).alias("crowded")
    )
    fragment_spans = look_up(
        distinct_fragments, skew_flags.filter("crowded"), "anchor", how="left"
    ).select(
        *_FRAGMENT_KEY,
        "copies",
        col("crowded").isNotNull().alias("crowded"),
        "example.*",
    )
    fragments, (num_skewed,) = save_with_metrics(
        _fetch_excerpts(texts, fragment_spans), count_if("crowded")
    )

    repeats = _scan(fragments.filter(~col("crowded")), min_length, nested)
    if num_skewed:
        skewed_texts = fragments.filter("crowded").withColumnsRenamed(
            dict(zip(_FRAGMENT_KEY, _TEXT_KEY))
        )
        reduced_kgrams = max(1, kgrams_per_window // _NARROWING)
        repeats = repeats.union(
            _find_repeat_starts(
                skewed_texts, min_length, array_size, nested, reduced_kgrams
            )
        )
    return look_up(occurrences, repeats, *_FRAGMENT_KEY).select(
        *_TEXT_KEY,
        (col("start") + col("first")).alias("start"),
        (col("start") + col("stop")).alias("end"),
    )


def _filter_recurring_anchors(occurrences: DataFrame) -> DataFrame:
    """Keep the fragment occurrences whose anchor may recur, counting and filtering in one shuffle.

    Hot anchors are salted across all tasks and kept regardless of their count. This cannot cause
    false positives, because the suffix arrays verify every repeat.
    """
    anchor_count = F.sum("copies").over(Window.partitionBy("anchor", "salt"))
    may_recur = (anchor_count > 1) | col("recurs_nearby") | isnotnull("salt")
    flagged_df = with_salt(occurrences, ["anchor"], "salt").withColumn(
        "recurs", may_recur
    )
    return flagged_df.filter("recurs").drop("recurs", "recurs_nearby", "salt")


def _split_into_fragments(
    texts: DataFrame, min_length: int, kgrams_per_window: int
) -> DataFrame:
    def iter_fragments(text: bytes) -> Iterator[tuple]:
        data = np.frombuffer(text, np.uint8)
        for batch_start in range(0, len(text) - min_length + 1, _BYTES_PER_BATCH):
            batch = data[batch_start : batch_start + _BYTES_PER_BATCH + min_length - 1]
            kgram_hashes = rolling_hashes(
                batch, min_length - kgrams_per_window + 1
            ).view(np.int64)
            anchors = rolling_min(kgram_hashes, kgrams_per_window)
            candidates = np.sort(kgram_hashes[kgram_hashes <= anchors.max()])
            recurring = set(candidates[1:][candidates[1:] == candidates[:-1]].tolist())
            run_starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
            runs = pairwise(
                [*(run_starts + batch_start).tolist(), batch_start + len(anchors)]
            )
            for anchor, (run_start, run_end) in zip(anchors[run_starts].tolist(), runs):
                for start in range(run_start, run_end, _MAX_WINDOWS_PER_FRAGMENT):
                    end = (
                        min(start + _MAX_WINDOWS_PER_FRAGMENT, run_end) + min_length - 1
                    )
                    digest = xxh3_64_intdigest(text[start:end]) - 2**63
                    yield anchor, digest, start, end, anchor in recurring

    def split_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            row[:3] + fragment for row in rows for fragment in iter_fragments(row[3])
        )

    schema = """family long, member long, copies long,
        anchor long, digest long, start int, end int, recurs_nearby boolean"""
    return map_partitions(
        texts.select(*_TEXT_KEY, "copies", "text"),
        split_texts,
        schema,
        NARROW_BATCH_ROWS,
    )


def _fetch_excerpts(texts: DataFrame, fragment_spans: DataFrame) -> DataFrame:
    def extract_excerpts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, spans in rows:
            for *fragment, start, end in map(dict.values, spans):
                yield *fragment, text[start:end]

    spans_by_text = _collect_by_text(
        fragment_spans, *_FRAGMENT_KEY, "copies", "crowded", "start", "end"
    )
    distinct_texts = texts.select(*_TEXT_KEY, "text").dropDuplicates(list(_TEXT_KEY))
    schema = "anchor long, digest long, copies long, crowded boolean, text binary"
    joined_df = distinct_texts.join(spans_by_text, list(_TEXT_KEY)).select(
        "text", "places"
    )
    return map_partitions(joined_df, extract_excerpts, schema, NARROW_BATCH_ROWS)


def _scan(fragments: DataFrame, min_length: int, nested: bool) -> DataFrame:
    """Find the repeats in each fragment, batching small anchor groups into one suffix array."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        anchor_groups = (list(group) for _, group in groupby(rows, key=itemgetter(0)))
        for chunk in chunk_by_weight(
            anchor_groups, lambda group: len(group) * min_length, _BYTES_PER_BATCH
        ):
            anchors, digests, copies, texts = zip(
                *(row for group in chunk for row in group)
            )
            furthest_end = (-1, 0)
            for index, offset, length in find_longest_repeats(
                texts, copies, min_length
            ):
                end = offset + length
                if nested or (index, end) > furthest_end:
                    yield anchors[index], digests[index], offset, end
                furthest_end = max(furthest_end, (index, end))

    partitioned_df = fragments.select(*_FRAGMENT_KEY, "copies", "text").repartition(
        "anchor"
    )
    schema = "anchor long, digest long, first int, stop int"
    return map_partitions(
        partitioned_df.sortWithinPartitions("anchor"),
        scan_partition,
        schema,
        NARROW_BATCH_ROWS,
    )


def _build_full_suffixes(
    texts: DataFrame, repeat_starts: DataFrame, min_length: int
) -> DataFrame:
    """Return the text from each left-maximal repeat start to the end of its removed span.

    A start at a fragment boundary is not left-maximal if its ``head``, the first ``min_length``
    bytes, is always preceded by the same byte.
    """

    def hash_prefixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text, repeats in rows:
            spans = sorted({(repeat["start"], repeat["end"]) for repeat in repeats})
            merged_spans, end = iter(_merge(spans)), 0
            for start, _ in spans:
                end = end if start < end else next(merged_spans)[1]
                prev_byte = text[start - 1] if start else LEFT_DIVERSE
                yield *key, xxh3_128_digest(
                    text[start : start + min_length]
                ), prev_byte, start, end

    key_cols = list(_TEXT_KEY)
    distinct_texts = texts.groupBy(*key_cols).agg(
        F.sum("copies").alias("copies"),
        *(first(name).alias(name) for name in ("doc_id", "text")),
    )
    joined_df = distinct_texts.join(
        _collect_by_text(repeat_starts.distinct(), "start", "end"), key_cols
    )
    schema = "family long, member long, head binary, before int, start long, end long"
    prefixes = save(
        map_partitions(
            joined_df.select(*key_cols, "text", "places"),
            hash_prefixes,
            schema,
            NARROW_BATCH_ROWS,
        )
    )
    is_left_diverse = (F.min("before") == LEFT_DIVERSE) | (
        F.min("before") != F.max("before")
    )
    left_diverse_df = (
        prefixes.groupBy("head").agg(is_left_diverse.alias("diverse")).filter("diverse")
    )
    suffix = substring("text", col("start") + 1, col("end") - col("start"))
    return (
        look_up(prefixes, left_diverse_df.select("head"), "head")
        .join(distinct_texts, key_cols)
        .select("doc_id", "copies", "start", "head", "before", suffix.alias("suffix"))
        .withColumn("entry", concat_ws("-", sha2("suffix", 256), "before"))
    )


def _find_repeat_intervals(suffix_array: DataFrame, min_length: int) -> DataFrame:
    """Find each head's maximal repeats as rank intervals, first within slices, then across them."""

    def merge_within_slices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (head, _), entries in groupby(rows, key=itemgetter(0, 1)):
            runs = (
                (
                    common_prefix_length(prev_suffix or b"", suffix),
                    rank,
                    rank + 1,
                    prev_byte,
                )
                for _, _, rank, prev_byte, prev_suffix, suffix in entries
            )
            pending_runs = []
            yield from (
                (head, *interval, None)
                for interval in merge_runs(runs, min_length, pending_runs)
            )
            yield from ((head, *run) for run in pending_runs)

    def merge_across_slices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for head, pending_rows in groupby(rows, key=itemgetter(0)):
            runs = chain((row[1:] for row in pending_rows), [SENTINEL_RUN])
            yield from (
                (head, *interval, None) for interval in merge_runs(runs, min_length, [])
            )

    schema = "head binary, length long, low long, high long, before int"
    slices = suffix_array.select(
        "head", SLICE_COLUMN, "rank", "before", "previous", "suffix"
    )
    slices = slices.repartition("head", SLICE_COLUMN).sortWithinPartitions(
        "head", "rank"
    )
    scanned_df = save(
        map_partitions(slices, merge_within_slices, schema, NARROW_BATCH_ROWS)
    )
    pending_df = (
        scanned_df.dropna(subset="before")
        .repartition("head")
        .sortWithinPartitions("head", "low")
    )
    return scanned_df.filter(isnull("before")).union(
        map_partitions(pending_df, merge_across_slices, schema, NARROW_BATCH_ROWS)
    )
