"""Detect documents that contain benchmark text, including reformatted or lightly edited copies.

Passages are sliding character windows over each benchmark item. Every document is searched in full
for all passages, using q-gram filtering and banded alignment. The items are indexed in blocks of
bounded size, and the corpus is scanned once per block and never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gatemeter.functions.measures import total
from gatemeter.llm.qgram_filter import PassageIndex, to_code_points
from gatemeter.llm.tables import filter_by_doc_ids, look_up, save, save_with_metrics
from gatemeter.llm.tasks import (
    NARROW_BATCH_ROWS,
    chunk_by_weight,
    map_partitions,
    to_utf8_bytes,
)

_WORD_PATTERN = re.compile(r"[^\W_]+")
_CHARS_PER_BATCH = 2**16
_PASSAGES_PER_SECTION = 2**10
_MATCH_SCHEMA = "doc_id long, section_id long, passage_id long, edits int"


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds for contamination. Lengths are measured on normalised text.

    A passage is any ``passage_chars`` consecutive characters of an item, or the whole item if it is
    shorter. Items under ``min_chars`` are ignored because they would match by chance. The allowed
    edit distance is ``edit_percent`` of the passage length, capped so that at least one q-gram
    stays intact. An index block holds about ``block_passages * passage_chars`` characters.
    """

    passage_chars: int = 80
    edit_percent: int = 8
    min_chars: int = 24
    q: int = 8
    block_passages: int = 40_000

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in that order"
            )
        if self.edit_percent < 0 or self.block_passages < 1:
            raise ValueError(
                "edit_percent must not be negative, nor the block size under 1"
            )

    def budget(self, section: str) -> int:
        """Return the maximum edit distance allowed for a passage of this section."""
        length = min(len(section), self.passage_chars)
        return min(length * self.edit_percent // 100, length // self.q - 1)

    def sections(self, item: str) -> set[str]:
        """Split a normalised item into bounded sections that overlap so no passage is lost."""
        last_start = max(0, len(item) - self.passage_chars)
        starts = (
            range(0, last_start + 1, _PASSAGES_PER_SECTION)
            if len(item) >= self.min_chars
            else []
        )
        section_chars = _PASSAGES_PER_SECTION + self.passage_chars - 1
        return {item[start : start + section_chars] for start in starts}


def normalise(text: bytes) -> str:
    """Return the case-folded words of a text, joined by single spaces."""
    return " ".join(_WORD_PATTERN.findall(text.decode(errors="replace").casefold()))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id``, with ``n_passages`` and ``fewest_edits``.

    Null and blank texts never match, on either side. Rows with the same id, including null, are
    treated as one document or item. Items with identical text are reported separately, and other
    columns are ignored.
    """

    def split_into_sections(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (item_id, section)
            for item_id, text in rows
            for section in config.sections(normalise(text))
        )

    items = benchmark.select(col("item_id").cast("long"), to_utf8_bytes("text"))
    sections, (total_chars,) = save_with_metrics(
        map_partitions(
            items,
            split_into_sections,
            "item_id long, section string",
            NARROW_BATCH_ROWS,
        )
        .distinct()
        .withColumn("section_id", xxhash64("section")),
        total(F.length("section")),
    )
    num_blocks = -(-total_chars // (config.block_passages * config.passage_chars))
    distinct_sections = sections.select("section_id", "section").distinct()
    block_matches = [
        _find_passage_matches(
            docs,
            distinct_sections.filter(pmod("section_id", lit(num_blocks)) == block_id),
            config,
        )
        for block_id in range(num_blocks)
    ]
    matches = (
        reduce(DataFrame.union, block_matches)
        if block_matches
        else _create_empty_matches(docs)
    )
    return (
        look_up(matches, sections.drop("section"), "section_id")
        .groupBy("doc_id", "item_id")
        .agg(
            count_distinct("passage_id").alias("n_passages"),
            F.min("edits").alias("fewest_edits"),
        )
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` for each input row.

    ``item_id`` and ``fewest_edits`` describe the closest matching benchmark item.
    """
    doc_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("document")
    closest_match = F.min(struct("fewest_edits", -col("n_passages"), "item_id"))
    matches_by_doc = find_contamination(docs, benchmark, config).groupBy(doc_key)
    matches_by_doc = matches_by_doc.agg(
        count("*").alias("n_items"), closest_match.alias("closest")
    )
    return look_up(docs.select(doc_key), matches_by_doc, "document", how="left").select(
        "document.doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop all rows of the documents reported by ``find_contamination``."""
    return filter_by_doc_ids(
        docs, find_contamination(docs, benchmark, config), keep=False
    )


def _create_empty_matches(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)


def _find_passage_matches(
    docs: DataFrame, block: DataFrame, config: ContaminationConfig
) -> DataFrame:
    sections_by_id = dict(block.collect())
    if not sections_by_id:
        return _create_empty_matches(docs)
    texts, width = list(sections_by_id.values()), config.passage_chars
    block_index = PassageIndex.of(
        texts, [config.budget(text) for text in texts], config.q, width
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (list(sections_by_id), vars(block_index))
    )

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        section_ids = broadcast_index.value[0]
        index = PassageIndex(**broadcast_index.value[1])
        # Texts are searched in batches, padded so that no alignment band can span two of them.
        padding = index.reach
        segments = (
            (doc_id, text[start : start + _CHARS_PER_BATCH + padding])
            for doc_id, text in ((doc_id, normalise(text)) for doc_id, text in rows)
            for start in range(0, len(text), _CHARS_PER_BATCH)
        )
        for batch in chunk_by_weight(
            segments, lambda segment: len(segment[1]) + padding, _CHARS_PER_BATCH
        ):
            doc_ids, segment_texts = zip(*batch)
            boundaries = (
                np.cumsum(
                    [len(segment_text) + padding for segment_text in segment_texts]
                )
                - padding // 2
            )
            hits = index.search(to_code_points(("\0" * padding).join(segment_texts)))
            passages, end_offsets, edits = np.array(hits, np.int64).reshape(-1, 3).T
            segment_indices = boundaries.searchsorted(end_offsets)
            # Overlapping bands and repeated text produce duplicates; keep each passage's best match.
            order = edits.argsort()
            best_hits = order[
                np.unique((segment_indices << 32 | passages)[order], return_index=True)[
                    1
                ]
            ]
            yield from zip(
                (doc_ids[segment_idx] for segment_idx in segment_indices[best_hits]),
                (
                    section_ids[section_idx]
                    for section_idx in index.owners[passages[best_hits]]
                ),
                index.fingerprints[passages[best_hits]].tolist(),
                edits[best_hits].tolist(),
            )

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text"))
    matches = save(
        map_partitions(texts, search_partition, _MATCH_SCHEMA, NARROW_BATCH_ROWS)
    )
    broadcast_index.destroy()
    return matches
