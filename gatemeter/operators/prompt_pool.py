"""Generate a labelled pool of synthetic prompts from templates with ``{slot}`` placeholders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    format_string,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
)

from gatemeter.functions.draws import DEFAULT_SEED, random_index
from gatemeter.functions.prompts import category_level
from gatemeter.operators.ranking import with_row_number
from gatemeter.scaling.joins import Lookup

SOURCE = "synthetic"
REPORT_SAMPLE_SIZE = 5

# Splits before each opening brace and after each closing brace, so a placeholder is one segment.
_PLACEHOLDER_BOUNDARY = r"(?=\{)|(?<=\})"


@dataclass(frozen=True)
class GeneratedPool:
    """A pool of ``size`` synthetic prompts with zero-based ids.

    Prompts are derived deterministically from their ids, so they never need to be stored or joined.
    The category, its template and one value per slot are each sampled uniformly. Values are
    substituted literally in a single pass, so a value that looks like a placeholder is not expanded.
    """

    size: int
    seed: int
    category_count: int
    categories: Lookup
    templates: Lookup

    @classmethod
    def of(
        cls,
        templates: DataFrame,
        slot_values: DataFrame,
        size: int,
        seed: int = DEFAULT_SEED,
    ) -> GeneratedPool:
        """Build a pool from templates and slot values. It is empty if there are no templates."""
        categories = Lookup.of(
            templates.groupBy(col("category").alias("_category"))
            .agg(F.count("*").alias("_template_count"))
            .withColumn("_number", row_number().over(Window.orderBy("_category")) - 1)
        )
        segments_df = _split_templates(templates, slot_values).toDF(
            "_category", "_number", "_pieces"
        )
        category_count = categories.table.count()
        return cls(
            size if category_count else 0,
            seed,
            category_count,
            categories,
            Lookup.of(segments_df),
        )

    def with_prompts(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add ``query_text`` and ``query_category`` for the prompt id in ``id_col``."""
        category_idx = random_index(
            max(self.category_count, 1), self.seed, "category", id_col
        )
        template_idx = random_index(
            col("_template_count"), self.seed, "template", id_col
        )
        joined_df = self.categories.join(
            df.withColumn("_number", category_idx), ["_number"]
        )
        joined_df = self.templates.join(
            joined_df.withColumn("_number", template_idx), ["_category", "_number"]
        )
        rendered_segments = transform(
            "_pieces",
            lambda segment: get(
                segment.choices,
                random_index(
                    F.size(segment.choices), self.seed, "slot", id_col, segment.text
                ),
            ),
        )
        return joined_df.select(
            *df.columns,
            array_join(rendered_segments, "").alias("query_text"),
            col("_category").alias("query_category"),
        )

    def rows(self) -> DataFrame:
        """Return all prompts, labelled with their category's complexity and their source."""
        labels = {
            "complexity": category_level(col("query_category")),
            "source": lit(SOURCE),
        }
        return self._first(self.size).withColumns(labels)

    def report(self) -> DataFrame:
        """Report prompt counts per ``category``, ranked descending, and a ``sample`` of the first prompts."""
        counts_df = self._first(self.size).groupBy("query_category").count()
        categories_df = with_row_number(
            counts_df, [desc("count"), "query_category"]
        ).selectExpr(
            "'category' AS section",
            "position",
            "query_category",
            "count AS prompt_count",
        )
        samples_df = self._first(min(self.size, REPORT_SAMPLE_SIZE)).selectExpr(
            "'sample' AS section",
            "int(query_id + 1) AS position",
            "query_category",
            "query_text",
        )
        return categories_df.unionByName(samples_df, allowMissingColumns=True)

    def _first(self, count: int) -> DataFrame:
        ids_df = self.categories.table.sparkSession.range(count).toDF("query_id")
        return self.with_prompts(ids_df, "query_id")


def build_prompt_pool(
    templates: DataFrame,
    slot_values: DataFrame,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a :class:`GeneratedPool` and return its prompts as a DataFrame."""
    return GeneratedPool.of(templates, slot_values, size, seed).rows()


def _split_templates(templates: DataFrame, slot_values: DataFrame) -> DataFrame:
    """Split each template into ordered segments, each with its candidate substitution values."""
    choices_df = slot_values.groupBy(format_string("{%s}", "slot").alias("text")).agg(
        sort_array(collect_list("slot_value")).alias("choices")
    )
    template_idx = (
        row_number().over(Window.partitionBy("category").orderBy("template_id")) - 1
    )
    segments = posexplode(split("template_text", _PLACEHOLDER_BOUNDARY)).alias(
        "place", "text"
    )
    return (
        templates.withColumn("template_number", template_idx)
        .select("category", "template_number", segments)
        .join(choices_df, "text", "left")
        .withColumn("choices", coalesce("choices", array("text")))
        .groupBy("category", "template_number")
        .agg(
            sort_array(collect_list(struct("place", "text", "choices"))).alias("pieces")
        )
    )
