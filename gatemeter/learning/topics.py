"""Topic discovery for prompts that match no keyword rule.

Prompts tend to state their intent first, so a word's weight decays with its position. Each text is
assigned a lead word, which maximises the product of its weight in that text and its total weight
in the corpus. A lead word that occurs mostly in the texts of another lead word is merged into that
word's topic. Every step is an aggregation by word, so the vocabulary is not capped and small
topics are found as reliably as large ones.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from gatemeter.functions.measures import sum_cost
from gatemeter.functions.prompts import FALLBACK_CATEGORY
from gatemeter.learning.features import tokenise_words
from gatemeter.operators.prompts import with_category
from gatemeter.operators.ranking import top_n_per_group, share_of_total, with_row_number
from gatemeter.scaling.joins import join_lookup
from gatemeter.scaling.reuse import materialize

MIN_TERM_LENGTH = 3
# Shorter clauses are mostly greetings and asides, so they are moved to the end of the text.
MIN_CLAUSE_LENGTH = 4
POSITION_HALF_LIFE_WORDS = 2

KEYWORDS_PER_TOPIC = 8
KEYWORDS_PER_NAME = 3
MIN_KEYWORD_SHARE = 0.1
UNNAMED_TOPIC_LABEL = "(no telling words)"
MINOR_TOPICS_LABEL = "(smaller themes)"

_CLAUSE_END_PATTERN = r"[.?!:;(\n。]"


def discover_topics(logs: DataFrame, topics: int = 50) -> DataFrame:
    """Return the ``topics`` largest topics of uncategorised prompts, by descending total cost.

    Topics are named after their keywords. Texts are deduplicated first, so one frequent prompt
    cannot form a topic by itself. Every uncategorised prompt is counted in exactly one row: the
    remaining topics are grouped into one row, and texts that share no word with any other text
    into another.
    """
    texts = materialize(
        with_category(logs)
        .filter(col("category") == FALLBACK_CATEGORY)
        .groupBy("query_text")
        .agg(count("*").alias("requests"), sum_cost().alias("cost"))
        .withColumn("text_id", monotonically_increasing_id())
    )
    occurrences = _assign_topics(texts)
    assignments = occurrences.select("text_id", "theme").distinct()
    top_topics = top_n_per_group(
        assignments.groupBy("theme").count(), topics, [desc("count"), "theme"]
    )
    topic_labels = _extract_topic_keywords(occurrences).join(
        top_topics.select("theme"), "theme"
    )

    topic = coalesce(
        "topic",
        when(isnull("theme"), UNNAMED_TOPIC_LABEL).otherwise(MINOR_TOPICS_LABEL),
    )
    label_overlap = size(
        array_intersect(split(topic, " "), tokenise_words("query_text"))
    )
    example_sort_key = struct(-label_overlap, length("query_text"), "query_text")
    topic_stats = (
        texts.join(
            join_lookup(assignments, topic_labels, ["theme"], "left"), "text_id", "left"
        )
        .groupBy(topic.alias("topic"), coalesce("keywords", lit("")).alias("keywords"))
        .agg(
            F.sum("requests").alias("request_count"),
            count("*").alias("distinct_prompts"),
            F.sum("cost").alias("total_cost"),
            F.min(example_sort_key).query_text.alias("example_prompt"),
        )
    )
    return with_row_number(
        topic_stats, [desc("total_cost"), "topic", "keywords"]
    ).select(
        "position",
        "topic",
        "keywords",
        "request_count",
        "distinct_prompts",
        "total_cost",
        share_of_total("total_cost").alias("share_of_cost"),
        "example_prompt",
    )


def _extract_content_words(text_col: str) -> Column:
    """Return a text's distinct words, excluding stop words, with short clauses ordered last."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    clauses = transform(
        split(text_col, _CLAUSE_END_PATTERN), lambda clause: tokenise_words(clause)
    )
    keyed_clauses = transform(
        clauses,
        lambda clause, i: struct(
            size(clause) < MIN_CLAUSE_LENGTH, i, clause.alias("of")
        ),
    )
    return F.filter(
        array_distinct(flatten(array_sort(keyed_clauses)["of"])),
        lambda word: (length(word) >= MIN_TERM_LENGTH) & ~word.isin(stop_words),
    )


def _assign_topics(texts: DataFrame) -> DataFrame:
    """Assign topics, returning one row per text and ``word`` that occurs in multiple texts.

    ``place`` is the word's position, ``reach`` its document frequency and ``theme`` the text's
    topic.
    """
    position_weight = F.pow(0.5, col("place") / POSITION_HALF_LIFE_WORDS)
    exploded_words = posexplode(_extract_content_words("query_text")).alias(
        "place", "word"
    )
    occurrences = materialize(texts.select("text_id", exploded_words))
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("reach"), F.round(F.sum(position_weight), 6).alias("strength")
    )
    occurrences = join_lookup(occurrences, word_stats.filter("reach > 1"), ["word"])
    lead_word = max_by("word", struct(position_weight * col("strength"), "word")).alias(
        "lead"
    )
    with_lead = materialize(
        occurrences.join(occurrences.groupBy("text_id").agg(lead_word), "text_id")
    )

    cooccurrences = with_lead.groupBy("word", "lead").agg(
        F.round(F.sum(position_weight), 6).alias("weight")
    )
    word_topics = cooccurrences.groupBy("word").agg(
        max_by("lead", struct("weight", "lead"))
    )
    return join_lookup(with_lead, word_topics.toDF("lead", "theme"), ["lead"])


def _extract_topic_keywords(occurrences: DataFrame) -> DataFrame:
    """Return each topic's keywords: words that occur early in its texts and rarely in others."""
    position_score = F.round(F.sum(1 / sqrt(col("place") + 1)), 6)
    word_scores = occurrences.groupBy("theme", "word").agg(
        (position_score * count("*") / F.max("reach")).alias("apart"),
        avg("place").alias("place"),
    )
    top_keywords = (
        top_n_per_group(
            word_scores, KEYWORDS_PER_TOPIC, [desc("apart"), "word"], ["theme"]
        )
        .withColumn("best", F.max("apart").over(Window.partitionBy("theme")))
        .filter(col("apart") >= MIN_KEYWORD_SHARE * col("best"))
    )
    label_word = when(col("position") <= KEYWORDS_PER_NAME, struct("place", "word"))
    ranked_keywords = sort_array(collect_list(struct("position", "word")))
    return top_keywords.groupBy("theme").agg(
        array_join(sort_array(collect_list(label_word))["word"], " ").alias("topic"),
        array_join(ranked_keywords["word"], ", ").alias("keywords"),
    )
