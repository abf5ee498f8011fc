"""Clustering of daily worst-constraint margin profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import clamp
from gridmargin.functions.times import HOUR, offset_in_period, utc_day, utc_hour_of_day
from gridmargin.operators.frames import make_struct
from gridmargin.schema import TIME_COL, ZONE_COL
from gridmargin.storage.scratch import materialize


def build_daily_profiles(scores: DataFrame) -> DataFrame:
    """Return the 24 on-the-hour scores, clamped to [0, 1], for each zone and complete UTC day."""
    hourly = scores.filter(offset_in_period(TIME_COL, HOUR) == 0).withColumns(
        {"hour": utc_hour_of_day(TIME_COL), "score": clamp("score")}
    )
    scores_by_hour = [
        F.max(F.when(F.col("hour") == hour, F.col("score"))) for hour in range(24)
    ]
    return (
        hourly.groupBy(ZONE_COL, utc_day(TIME_COL).alias("day_utc"))
        .agg(F.array(*scores_by_hour).alias("profile"), F.count("*").alias("n_hours"))
        .filter(F.col("n_hours") == 24)
        .drop("n_hours")
    )


def cluster_profiles(profiles: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster profiles with k-means, adding `cluster_id`, `centre` and the `distance` to it.

    Cluster IDs are assigned in ascending order of mean margin.
    """
    profiles = materialize(profiles)
    centroids = sorted(_fit_centroids(profiles, k, seed), key=sum)

    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return make_struct(distance=distance, cluster_id=cluster_id, centre=centroid)

    nearest = F.array_min(
        F.transform(F.lit(centroids).cast("array<array<double>>"), build_candidate)
    )
    return profiles.withColumn("nearest", nearest).select(
        *profiles.columns, "nearest.cluster_id", "nearest.centre", "nearest.distance"
    )


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    # MLlib's k-means fails on too few distinct points. In that case, use each point as a centroid.
    distinct_profiles = profiles.select("profile").distinct().take(k + 1)
    if len(distinct_profiles) <= k:
        return [row.profile for row in distinct_profiles]
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    return [
        centroid.tolist()
        for centroid in KMeans(k=k, seed=seed).fit(vectors).clusterCenters()
    ]
