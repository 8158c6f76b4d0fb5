"""Prompt classification, feature extraction and evaluation of the classification rules."""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exists,
    from_json,
    inline,
    length,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from gatemeter.functions.measures import (
    nan_to_null,
    sum_cost,
    is_success,
    token_level,
    token_total,
    total,
)
from gatemeter.functions.prompts import (
    KEYWORD_RULES,
    KeywordRules,
    category_level,
    has_code_block,
    has_url,
    classify_by_keywords,
    question_word_count,
    word_count,
)
from gatemeter.functions.text import unicode_lower
from gatemeter.operators.ranking import share_of_total
from gatemeter.scaling.reuse import with_pushdown_barrier


def with_category(
    prompts_df: DataFrame, rules: KeywordRules = KEYWORD_RULES
) -> DataFrame:
    """Add a ``category`` column by applying the keyword rules to ``query_text``."""
    return with_pushdown_barrier(
        prompts_df, category=classify_by_keywords(col("query_text"), rules)
    )


def with_features(
    prompts_df: DataFrame, rules: KeywordRules = KEYWORD_RULES
) -> DataFrame:
    """Add six feature columns derived from ``query_text``. All are null when the text is null."""
    text = col("query_text")
    return prompts_df.withColumns(
        {
            "token_count": word_count(text),
            "char_count": length(text),
            "has_code_block": has_code_block(text),
            "has_url": has_url(text),
            "question_words": question_word_count(text),
            "category": classify_by_keywords(text, rules),
        }
    )


def with_category_complexity(prompts_df: DataFrame) -> DataFrame:
    """Add a ``complexity`` column derived from ``query_category``."""
    return prompts_df.withColumn("complexity", category_level(col("query_category")))


def classifier_confusion(
    labelled_df: DataFrame, rules: KeywordRules = KEYWORD_RULES
) -> DataFrame:
    """Build the confusion matrix of manual labels against keyword predictions.

    On the diagonal, ``share_of_label`` is recall and ``share_of_predicted`` is precision.
    """
    return (
        with_category(labelled_df.filter(col("query_category").isNotNull()), rules)
        .groupBy("query_category", col("category").alias("predicted_category"))
        .agg(count("*").alias("prompt_count"))
        .withColumn("share_of_label", share_of_total("prompt_count", "query_category"))
        .withColumn(
            "share_of_predicted", share_of_total("prompt_count", "predicted_category")
        )
    )


def keyword_rule_audit(
    logs_df: DataFrame, rules: KeywordRules = KEYWORD_RULES
) -> DataFrame:
    """Count each keyword's matches, matches overridden by an earlier rule and substring-only matches.

    A single pass counts prompts by keyword match pattern. All metrics derive from those counts.
    """
    lower_text = col("lowered")
    keywords = list(dict.fromkeys(word for words in rules.values() for word in words))
    # Null if the keyword is absent, true if it occurs as a whole word, false if only as a substring.
    flags = [
        when(lower_text.contains(word), lower_text.rlike(_whole_word_pattern(word)))
        for word in keywords
    ]
    pattern_counts_df = (
        logs_df.filter(col("query_text").isNotNull())
        .select(unicode_lower("query_text").alias("lowered"))
        .groupBy(array(*flags).alias("marks"))
        .count()
    )
    # A zero-count placeholder ensures every keyword gets an output row even if the log is empty.
    placeholder_df = logs_df.sparkSession.range(1).select(lit(None), lit(0))

    flag_map = map_from_arrays(lit(keywords), "marks")
    is_whole_word = try_element_at(flag_map, "keyword")
    has_earlier_match = exists(
        "earlier", lambda word: try_element_at(flag_map, word).isNotNull()
    )
    conditions = {
        "match_count": is_whole_word.isNotNull(),
        "overruled_count": is_whole_word.isNotNull() & has_earlier_match,
        "inside_word_count": ~is_whole_word,
    }
    return (
        pattern_counts_df.union(placeholder_df)
        .select("*", inline(_rules_to_array(rules)))
        .groupBy("category", "keyword")
        .agg(
            *(
                total(when(cond, col("count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def complexity_agreement(logs_df: DataFrame) -> DataFrame:
    """Cross-tabulate request count and cost by category-based and token-based complexity."""
    by_category = coalesce(category_level(col("query_category")), lit("none"))
    by_tokens = token_level(token_total())
    return (
        logs_df.groupBy(
            by_category.alias("category_level"), by_tokens.alias("token_level")
        )
        .agg(count("*").alias("request_count"), sum_cost().alias("total_cost"))
        .withColumn(
            "share_of_category_level", share_of_total("request_count", "category_level")
        )
    )


def feature_cost_profile(logs_df: DataFrame) -> DataFrame:
    """Aggregate cost, response length and quality by code block, URL and question word features."""
    return (
        with_features(logs_df.filter(col("query_text").isNotNull()))
        .groupBy("has_code_block", "has_url", "question_words")
        .agg(
            count("*").alias("request_count"),
            avg("char_count").alias("avg_chars"),
            avg("output_tokens").alias("avg_output_tokens"),
            sum_cost().alias("total_cost"),
            avg(nan_to_null("cost")).alias("avg_cost"),
            avg(when(is_success(), nan_to_null("quality_score"))).alias("avg_quality"),
        )
    )


def _rules_to_array(rules: KeywordRules) -> Column:
    """Build a literal array with each keyword, its category and the keywords of earlier rules."""
    records, earlier_words = [], []
    for category, words in rules.items():
        records += [
            {"category": category, "keyword": word, "earlier": earlier_words}
            for word in words
        ]
        earlier_words = [*earlier_words, *words]
    schema = "array<struct<category string, keyword string, earlier array<string>>>"
    return from_json(lit(json.dumps(records)), schema)


def _whole_word_pattern(word: str) -> str:
    """Build a regex matching ``word`` with no adjacent letter. The literal comes first for speed."""
    literal = re.escape(word)
    return f"{literal}(?<![a-z]{literal})(?![a-z])"
