"""Minimum covariance determinant (MCD) estimation for many cohorts at once, without sampling.

The fit is initialised at the medians and refined by concentration steps (Rousseeuw and Van
Driessen, 1999), each of which refits on the points nearest to the current estimate. A step is one
aggregation of moments by cohort and narrow distance bin, so cohorts can be of any size. Each
covariance matrix is regularised by adding 1 to its diagonal, which keeps it invertible when a
feature is nearly constant. Features should therefore be scaled so that one unit is the smallest
meaningful difference.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    floor,
    hypot,
    lit,
    log1p,
    percentile,
    sort_array,
    struct,
)

from gatemeter.llm.tables import (
    join_saved_lookup,
    save_with_metrics,
    estimate_table_bytes,
)
from gatemeter.llm.tasks import map_partitions

_MODEL_SCHEMA = """cohort long, centre array<double>, whitener array<double>,
    log_determinant double, gain double"""
_STANDARD_NORMAL_IQR = 1.349
_BINS_PER_LOG_UNIT = 32
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class Ellipsoids:
    """A materialised table of each cohort's ``centre`` and ``whitener`` (inverse Cholesky factor)."""

    models: DataFrame
    measured_bytes: int
    dimensions: int

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Add the model and each ``vector``'s ``squared_distance``, null if there is no model."""

        def squared_component_sql(row: int) -> str:
            offset = row * self.dimensions
            terms = (
                f"whitener[{offset + j}] * (vector[{j}] - centre[{j}])"
                for j in range(row + 1)
            )
            return f"pow({' + '.join(terms)}, 2)"

        squared_distance = expr(
            " + ".join(map(squared_component_sql, range(self.dimensions)))
        )
        joined_df = join_saved_lookup(
            points, self.models, self.measured_bytes, "cohort", how="left"
        )
        return joined_df.withColumn("squared_distance", squared_distance)


def fit_ellipsoids(points: DataFrame, dimensions: int, support: float) -> Ellipsoids:
    """Fit a reweighted MCD estimate per ``cohort`` from the tightest ``support`` fraction of points.

    The points are scanned once per step. Their coordinates should be quantised to a coarse binary
    grid, which bounds the memory used for the medians and makes the sums order-independent.
    """
    ellipsoids, gain = _materialise_models(_start(points, dimensions), dimensions)
    while gain >= _CONVERGENCE_TOLERANCE:
        updated_models = _estimate_models(
            ellipsoids.with_distance(points), dimensions, support, support
        )
        ellipsoids, gain = _materialise_models(updated_models, dimensions)
    cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)
    inliers = ellipsoids.with_distance(points).filter(col("squared_distance") <= cutoff)
    return _materialise_models(
        _estimate_models(inliers, dimensions, 1.0, _REWEIGHTING_QUANTILE), dimensions
    )[0]


def chi_square_cdf(x: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF at ``x`` using the incomplete gamma series."""
    shape = degrees_of_freedom / 2
    half_x = x / 2
    probability = 0.0
    for n in count():
        term = math.exp(
            (shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1)
        )
        probability += term
        if n > half_x and term < 1e-17:
            return probability


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile for ``probability`` by bisection."""
    low, high = 0.0, 200.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _materialise_models(models: DataFrame, dimensions: int) -> tuple[Ellipsoids, float]:
    saved_df, (size_bytes, max_gain) = save_with_metrics(
        models, estimate_table_bytes(), F.max("gain")
    )
    return Ellipsoids(saved_df.drop("gain"), size_bytes, dimensions), max_gain or 0.0


def _start(points: DataFrame, dimensions: int) -> DataFrame:
    axes = range(dimensions)
    quartiles = [percentile(col("vector")[i], [0.25, 0.5, 0.75]) for i in axes]
    scales = [1 / hypot((q[2] - q[0]) / _STANDARD_NORMAL_IQR, 1) for q in quartiles]
    diagonal = (scales[i] if i == j else lit(0.0) for i in axes for j in axes)
    return points.groupBy("cohort").agg(
        array(*(q[1] for q in quartiles)).alias("centre"),
        array(*diagonal).alias("whitener"),
        lit(math.inf).alias("log_determinant"),
        lit(math.inf).alias("gain"),
    )


def _estimate_models(
    scored_df: DataFrame, dimensions: int, support: float, coverage: float
) -> DataFrame:
    """Fit each cohort's model on the nearest ``support`` fraction of its points.

    Those points are assumed to be the central ``coverage`` fraction of a normal distribution.
    """
    row_idx, col_idx = np.tril_indices(dimensions)
    products = (f"vector[{i}] * vector[{j}]" for i, j in zip(row_idx, col_idx))
    terms = ["1D", *(f"vector[{i}]" for i in range(dimensions)), *products]
    # Consistency correction: trimming a normal distribution shrinks its covariance by this factor.
    shrinkage = chi_square_cdf(
        chi_square_quantile(coverage, dimensions), dimensions + 2
    )
    shrinkage /= coverage

    def fit_cohorts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for cohort, prev_best_log_det, bins in rows:
            moments = np.array(bins)
            counts = moments[:, 0]
            points_needed = math.ceil(support * counts.sum()) - (
                np.cumsum(counts) - counts
            )
            sums = np.clip(points_needed / counts, 0, 1) @ moments
            centre, second_moments = np.split(sums[1:] / sums[0], [dimensions])
            covariance = np.zeros((dimensions, dimensions))
            covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = second_moments
            covariance -= np.outer(centre, centre)
            cholesky_factor = np.linalg.cholesky(
                covariance / shrinkage + np.eye(dimensions)
            )
            log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
            best_log_det = min(prev_best_log_det, log_det)
            gain = prev_best_log_det - log_det
            yield cohort, centre, np.linalg.inv(
                cholesky_factor
            ).ravel(), best_log_det, gain

    distance_bin = floor(log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias("shell")
    sorted_moments = sort_array(collect_list(struct("shell", "moments")))["moments"]
    moments_by_cohort = (
        scored_df.groupBy("cohort", "log_determinant", distance_bin)
        .agg(
            expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
                "moments"
            )
        )
        .groupBy("cohort", "log_determinant")
        .agg(sorted_moments.alias("shells"))
    )
    return map_partitions(moments_by_cohort, fit_cohorts, _MODEL_SCHEMA)
