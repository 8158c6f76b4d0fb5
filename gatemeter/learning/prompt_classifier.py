"""Prompt classifier trained on manual labels, for prompts that the keyword rules misclassify."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit, when

from gatemeter.functions.prompts import CATEGORIES
from gatemeter.learning.features import tokenise_words

NUM_HASH_FEATURES = 2**14


def train_classifier(pool: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on prompts labelled with a known category. Return None if there are none.

    Naive Bayes trains from counts, so it needs no iteration. Term frequencies are binary so that
    a long pasted passage does not outweigh the instruction preceding it.
    """
    labelled_df = pool.filter(col("query_category").isin(*CATEGORIES))
    if labelled_df.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="query_category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled_df)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(),
        IndexToString(
            inputCol="prediction", outputCol="category", labels=indexer.labels
        ),
    ]
    examples = indexer.transform(labelled_df).withColumn(
        "terms", tokenise_words("query_text")
    )
    return Pipeline(stages=stages).fit(examples)


def label_prompts(logs: DataFrame, classifier: PipelineModel | None) -> DataFrame:
    """Return each request's predicted category and its probability.

    Both are null if the prompt text is null or ``classifier`` is None.
    """
    prompts = logs.select("request_id", "query_text")
    category = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if classifier is not None:
        prompts = classifier.transform(
            prompts.withColumn("terms", tokenise_words("query_text"))
        )
        category = col("category")
        confidence = array_max(vector_to_array("probability"))
    has_text = col("query_text").isNotNull()
    return prompts.select(
        "request_id",
        when(has_text, category).alias("predicted_category"),
        when(has_text, confidence).alias("confidence"),
    )


def train_and_label(pool: DataFrame, logs: DataFrame, model_path: str) -> DataFrame:
    """Train a classifier, save it for ``PipelineModel.load`` and use it to label the log.

    ``model_path`` must not already exist.
    """
    classifier = train_classifier(pool)
    if classifier is not None:
        classifier.save(model_path)
    return label_prompts(logs, classifier)
