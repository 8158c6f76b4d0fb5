"""Estimate model quality adjusted for per-user rating bias."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at

from gatemeter.learning.vectors import conjugate_gradient, literal_vector
from gatemeter.operators.efficiency import filter_scored_successes
from gatemeter.operators.ranking import with_row_number
from gatemeter.scaling.joins import join_lookup
from gatemeter.scaling.reuse import cached, materialize

# L2 penalty: each effect shrinks towards zero as if it had this many extra average ratings.
SHRINKAGE = 5.0
EFFECT_TOLERANCE = 1e-8


def rater_adjusted_quality(logs: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Return each model's raw mean rating and its expected rating from an average user.

    Ratings are fitted by ridge regression as the global mean plus a model effect and a user effect.
    """
    user_model_stats = materialize(
        filter_scored_successes(logs)
        .groupBy("user_id", "model")
        .agg(count("*").alias("ratings"), F.sum("quality_score").alias("points"))
    )
    global_window = Window.partitionBy()
    model_totals = user_model_stats.groupBy("model").agg(
        F.sum("ratings").alias("rating_count"), F.sum("points").alias("all_points")
    )
    models = with_row_number(model_totals, ["model"]).withColumn(
        "overall",
        F.sum("all_points").over(global_window)
        / F.sum("rating_count").over(global_window),
    )
    effects = _solve_model_effects(
        join_lookup(user_model_stats, models, ["model"]), shrinkage
    )
    effect = element_at(literal_vector(effects), col("position"))
    return models.select(
        "model",
        "rating_count",
        (col("all_points") / col("rating_count")).alias("raw_quality"),
        (col("overall") + effect).alias("adjusted_quality"),
    )


def _solve_model_effects(user_model_stats: DataFrame, shrinkage: float) -> np.ndarray:
    """Solve for the model effects, ordered by ``position``.

    Given the model effects, each user effect has a closed form. Substituting it leaves a linear
    system with one unknown per model, regardless of the number of users. The solver is matrix-free:
    each matrix-vector product is one pass over the stats, which stay partitioned by user.
    """
    rating_count = col("ratings")
    user_window = Window.partitionBy("user_id")
    residuals_df = user_model_stats.select(
        "user_id",
        "position",
        "ratings",
        (col("points") - rating_count * col("overall")).alias("surplus"),
        (rating_count / (F.sum(rating_count).over(user_window) + shrinkage)).alias(
            "pull"
        ),
    )

    def remove_user_effect(value: Column) -> Column:
        return value - col("pull") * F.sum(value).over(user_window)

    def sum_by_model(value: Column) -> np.ndarray:
        sums = residuals_df.withColumn("value", value).groupBy("position").sum("value")
        return np.array([model_sum for _, model_sum in sorted(sums.collect())])

    def matvec(effects: np.ndarray) -> np.ndarray:
        weighted_effect = rating_count * element_at(
            literal_vector(effects), col("position")
        )
        return sum_by_model(remove_user_effect(weighted_effect)) + shrinkage * effects

    with cached(residuals_df):
        return conjugate_gradient(
            matvec,
            target=sum_by_model(remove_user_effect(col("surplus"))),
            diagonal=sum_by_model(rating_count * (1 - col("pull"))) + shrinkage,
            tolerance=EFFECT_TOLERANCE * shrinkage,
        )
