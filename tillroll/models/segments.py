"""Behavioural user segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, log1p

from tillroll.analytics.engagement import count_actions_per_user
from tillroll.functions.keys import all_not_null
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize

_COUNT_COLUMNS = ("browses", "carts", "purchases")


def segment_users(
    activity: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster non-null users by their log-scaled browse, cart and purchase counts.

    Many users have identical counts, so k-means runs on the distinct points, weighted by user
    count. Segments are numbered from least to most active.
    """
    action_counts = count_actions_per_user(activity.filter(all_not_null("user_id")))
    users = materialize(action_counts.select("user_id", *_COUNT_COLUMNS))
    log_counts = [log1p(name) for name in _COUNT_COLUMNS]
    features = array_to_vector(array(*log_counts))
    points = users.groupBy(*_COUNT_COLUMNS).count().withColumn("features", features)
    distances = array(
        *(
            sum(
                (value - float(coordinate)) ** 2
                for value, coordinate in zip(log_counts, centroid)
            )
            for centroid in sorted(_fit_centroids(points, num_segments, seed), key=sum)
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list:
    """Fit k-means centroids, or use the points themselves if there are at most ``num_segments``."""
    first_points = [row.features for row in points.take(num_segments + 1)]
    if len(first_points) <= num_segments:
        return first_points or [[0.0] * len(_COUNT_COLUMNS)]
    k_means = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=5e-3
    )
    return k_means.fit(points).clusterCenters()


def user_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four behavioural segments."""
    return segment_users(Shop(spark, data_dir).activity)
