"""Linear and logistic regression on a request's hashed terms and prompt size."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    concat,
    exp,
    explode,
    lit,
    unwrap_udt,
)

from gatemeter.learning.features import size_terms
from gatemeter.scaling.reuse import materialize

log = logging.getLogger(__name__)

# No terms are dropped. The hash space grows with the vocabulary to keep collisions rare.
HASH_BUCKETS_PER_TERM = 16
MIN_HASH_BITS = 14
MAX_HASH_BITS = 22

# L2 regularisation: coefficients shrink towards zero as if by this many zero-effect requests.
PRIOR_WEIGHT = 2.0
MAX_SOLVER_ITERATIONS = 2000

# Log odds magnitude used when the training labels are all positive or all negative.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class TermModel:
    """Linear model over ``terms`` and prompt size. It is intercept-only if ``fitted`` is None.

    The score is the linear predictor: the predicted value, or the log odds for a logistic model.
    """

    terms: Column
    intercept: float | None
    fitted: PipelineModel | None = None

    def score(
        self, requests: DataFrame, output_col: str, terms: Column | None = None
    ) -> DataFrame:
        """Add the score as ``output_col``, using ``terms`` instead of the model's own if given.

        The score is null if there was no training data.
        """
        if self.fitted is None:
            return requests.withColumn(output_col, lit(self.intercept).cast("double"))
        all_terms = concat(self.terms if terms is None else terms, size_terms())
        scored_df = self.fitted.transform(requests.withColumn("terms", all_terms))
        effects = unwrap_udt("effects")["values"]
        score = aggregate(
            effects, lit(self.intercept), lambda acc, effect: acc + effect
        )
        return scored_df.select(*requests.columns, score.alias(output_col))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_linear_regression(
    requests: DataFrame, terms: Column, label: Column
) -> TermModel:
    """Fit a ridge regression on a numeric label."""
    examples, total_weight, min_label, max_label = _build_training_examples(
        requests, terms, label, lit(1.0)
    )
    if min_label == max_label:
        return TermModel(terms, min_label)
    return _fit_term_model(
        LinearRegression(solver="l-bfgs"), examples, total_weight, terms
    )


def fit_logistic_regression(
    requests: DataFrame, terms: Column, label: Column, weight: Column | None = None
) -> TermModel:
    """Fit an L2-regularised logistic regression, with ``weight`` as an optional sample weight."""
    sample_weight = lit(1.0) if weight is None else weight
    examples, total_weight, min_label, max_label = _build_training_examples(
        requests, terms, label, sample_weight
    )
    if min_label == max_label and min_label in (None, 0, 1):
        return TermModel(
            terms, None if min_label is None else (2 * min_label - 1) * _MAX_LOG_ODDS
        )
    stack_expr = (
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
    )
    examples = examples.selectExpr("terms", stack_expr).filter("weight > 0")
    return _fit_term_model(
        LogisticRegression(family="binomial"), examples, total_weight, terms
    )


def _build_training_examples(
    requests: DataFrame, terms: Column, label: Column, weight: Column
) -> tuple:
    """Return the weighted examples, their total weight, and their minimum and maximum label.

    Requests with the same terms and size are aggregated into one example, which gives the same fit.
    The log is therefore scanned once, regardless of the number of solver iterations.
    """
    examples = materialize(
        requests.groupBy(concat(terms, size_terms()).alias("terms")).agg(
            (F.sum(weight * label.cast("double")) / F.sum(weight)).alias("label"),
            F.sum(weight).alias("weight"),
        )
    )
    return (
        examples,
        *examples.agg(F.sum("weight"), F.min("label"), F.max("label")).first(),
    )


def _fit_term_model(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    total_weight: float,
    terms: Column,
) -> TermModel:
    (vocab_size,) = (
        examples.select(explode("terms")).agg(approx_count_distinct("col")).first()
    )
    hash_bits = min(
        max((HASH_BUCKETS_PER_TERM * vocab_size).bit_length(), MIN_HASH_BITS),
        MAX_HASH_BITS,
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**hash_bits
    )
    model = estimator.setParams(
        weightCol="weight",
        regParam=PRIOR_WEIGHT / total_weight,
        standardization=False,
        maxIter=MAX_SOLVER_ITERATIONS,
        tol=1e-4,
    ).fit(hashing_tf.transform(examples))
    iterations = model.summary.totalIterations
    log.info("fitted about %d terms in %d steps", vocab_size, iterations)
    if iterations >= MAX_SOLVER_ITERATIONS:
        raise ArithmeticError(
            f"the fit did not converge in {MAX_SOLVER_ITERATIONS} steps"
        )
    # Keep only the coefficients: the summary holds the session, which tasks cannot serialise.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="effects"
    )
    return TermModel(terms, model.intercept, PipelineModel([hashing_tf, scaler]))
