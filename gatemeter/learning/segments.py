"""Cluster users by the distribution of their prompt categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    zip_with,
)

from gatemeter.functions.draws import DEFAULT_SEED
from gatemeter.functions.prompts import CATEGORIES
from gatemeter.scaling.reuse import materialize


def segment_users(
    logs: DataFrame, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means on category shares and return each user's segment and distance to centroid."""
    category = col("query_category")
    shares = array(*(count_if(category == name) / count("*") for name in CATEGORIES))
    profiles = materialize(
        logs.filter(category.isin(*CATEGORIES))
        .groupBy("user_id")
        .agg(count("*").alias("row_count"), shares.alias("profile"))
    ).withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(0))
    else:
        # The default solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=1e-6,
            solver="row",
            predictionCol="segment",
        )
        assignments = kmeans.fit(profiles).transform(profiles)

    # Recompute the centroids, as the fitted centres lag the final assignment by one iteration.
    centroids = assignments.groupBy("segment").agg(
        array(*(avg(col("profile")[i]) for i in range(len(CATEGORIES)))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "segment").select(
        "user_id", "row_count", "segment", distance.alias("distance")
    )
