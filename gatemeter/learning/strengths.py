"""Bradley-Terry model strengths, fitted from pairwise comparisons on shared prompts."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, exp, expr, from_json, to_json
from pyspark.sql.types import ArrayType

from gatemeter.learning.linear import sigmoid
from gatemeter.learning.vectors import conjugate_gradient, literal_vector
from gatemeter.operators.head_to_head import pairwise_win_counts
from gatemeter.operators.ranking import with_row_number
from gatemeter.scaling.reuse import materialize, materialize_with_metrics

MAX_NEWTON_ITERATIONS = 100
LOG_STRENGTH_TOLERANCE = 1e-10


def fit_model_strengths(logs: DataFrame) -> DataFrame:
    """Return each model's games, wins and Bradley-Terry strength: P(i beats j) = si / (si + sj).

    One win and one loss against a virtual opponent of strength 1 anchor the scale and keep an
    unbeaten model's strength finite. The logs are aggregated to pairwise win counts, which stay
    distributed while the likelihood is maximised. Raises ``ArithmeticError`` if the fit does not
    converge.
    """
    win_counts = materialize(pairwise_win_counts(logs))
    unpivoted_wins = expr(
        "stack(2, model_a, wins_a, model_b, games - wins_a) AS (model, wins)"
    )
    model_totals = (
        win_counts.select(unpivoted_wins, "games")
        .groupBy("model")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    )
    models, (num_models,) = materialize_with_metrics(
        with_row_number(model_totals, ["model"]), count("*")
    )
    pair_results = materialize(_count_pairwise_results(win_counts, models))
    log_strengths = (
        _refine_with_newton(
            pair_results, _estimate_initial_strengths(pair_results, num_models)
        )
        if num_models
        else []
    )
    strength = exp(element_at(literal_vector(log_strengths), col("position")))
    return models.select("model", "games", "wins", strength.alias("strength"))


def _count_pairwise_results(win_counts: DataFrame, models: DataFrame) -> DataFrame:
    """Return ``wins`` and ``losses`` of model index ``a`` against ``b``.

    Index 0 is the virtual opponent.
    """
    for side in ("a", "b"):
        model_indices = models.select("model", "position").toDF(f"model_{side}", side)
        win_counts = win_counts.join(model_indices, f"model_{side}")
    observed = win_counts.selectExpr(
        "a", "b", "wins_a AS wins", "games - wins_a AS losses"
    )
    return observed.union(models.selectExpr("0", "position", "1D", "1D"))


def _refine_with_newton(
    pair_results: DataFrame, log_strength: np.ndarray
) -> np.ndarray:
    """Refine the log strengths with damped Newton steps, using one pass per Hessian-vector product.

    Undamped steps can diverge when results are one-sided. A step whose range is s is therefore
    scaled to a range of log(1 + s), which always increases a logistic likelihood.
    """

    def pairwise_diff(values: np.ndarray) -> Column:
        vector = literal_vector([0.0, *values])
        return vector[col("a")] - vector[col("b")]

    def sum_by_model(value: Column, sign_for_b: int = -1) -> np.ndarray:
        unpivot_expr = (
            f"stack(2, a, value, b, {sign_for_b} * value) AS (position, value)"
        )
        sums = (
            pair_results.withColumn("value", value)
            .selectExpr(unpivot_expr)
            .groupBy("position")
            .sum("value")
        )
        return np.array(
            [total for position, total in sorted(sums.collect()) if position]
        )

    for _ in range(MAX_NEWTON_ITERATIONS):
        prob_a = sigmoid(pairwise_diff(log_strength))
        prob_b = sigmoid(-pairwise_diff(log_strength))
        variance = (col("wins") + col("losses")) * prob_a * prob_b
        gradient = sum_by_model(col("wins") * prob_b - col("losses") * prob_a)
        step = conjugate_gradient(
            lambda direction: sum_by_model(variance * pairwise_diff(direction)),
            target=gradient,
            diagonal=sum_by_model(variance, sign_for_b=1),
            tolerance=1e-6 * np.linalg.norm(gradient),
        )
        step_range = np.ptp(np.append(step, 0.0))
        # Convergence is quadratic, so the error left after a small step is about its size squared.
        if step_range**2 < LOG_STRENGTH_TOLERANCE:
            return log_strength + step
        log_strength = log_strength + step * np.log1p(step_range) / step_range
    raise ArithmeticError(
        f"the strengths did not converge in {MAX_NEWTON_ITERATIONS} steps"
    )


def _estimate_initial_strengths(pair_results: DataFrame, num_models: int) -> np.ndarray:
    """Estimate log strengths by logistic regression, encoding ``a`` as +1 and ``b`` as -1."""
    # Spark SQL has no sparse vector constructor, so parse the vector from its JSON representation.
    sparse_vector = expr(f"""
        array(named_struct(
            'type', 0,
            'size', {num_models},
            'indices', if(a = 0, array(b - 1), array(a - 1, b - 1)),
            'values', if(a = 0, array(-1D), array(1D, -1D))))""")
    training_df = pair_results.select(
        from_json(to_json(sparse_vector), ArrayType(VectorUDT()))[0].alias("features"),
        expr("stack(2, 1D, wins, 0D, losses) AS (label, weight)"),
    )
    regression = LogisticRegression(
        fitIntercept=False, weightCol="weight", maxIter=1000, tol=1e-15
    )
    return regression.fit(materialize(training_df)).coefficients.toArray()
