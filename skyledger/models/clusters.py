"""K-means clustering of airports by weekly departure delay profile.

MLlib's k-means initialises randomly, depends on partitioning and can produce empty clusters. Reports need deterministic
clusters, so Lloyd's algorithm is implemented here with one aggregation per iteration that collects only the centroids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cleaning import filter_complete_rows

Centres = list[list[float]]

_DAYS = range(7)


def weekly_profiles(flights: DataFrame) -> DataFrame:
    """Return the flight count and mean departure delay by weekday, Monday first, for origins active all seven days."""
    means = [
        F.avg(F.when(F.col("day_of_week") == day + 1, F.col("dep_delay")))
        for day in _DAYS
    ]
    return (
        filter_complete_rows(flights, ["origin", "day_of_week", "dep_delay"])
        .groupBy("origin")
        .agg(
            F.count("*").alias("flights"),
            F.array_compact(F.array(means)).alias("profile"),
        )
        .filter(F.size("profile") == len(_DAYS))
    )


def assign_clusters(profiles: DataFrame, centroids: Centres) -> DataFrame:
    """Add the ``cluster`` with the nearest centroid and the Euclidean ``distance`` to that centroid."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    df = profiles.withColumn(
        "distances",
        F.transform(F.lit(centroids).cast("array<array<double>>"), distance_to),
    )
    min_distance = F.array_min("distances")
    cluster = (F.array_position("distances", min_distance) - 1).cast("int")
    return df.select(
        *profiles.columns, cluster.alias("cluster"), min_distance.alias("distance")
    )


def _cluster_means(assignments: DataFrame) -> Centres:
    # Decimal sums are exact, so the centroids do not depend on row order.
    sums = F.array(
        *(
            F.sum(F.col("profile")[day].cast("decimal(38,14)")).cast("double")
            for day in _DAYS
        )
    )
    clusters = assignments.groupBy("cluster").agg(F.count("*"), sums).collect()
    return [[total / size for total in totals] for _, size, totals in sorted(clusters)]


def _find_worst_fit_profile(
    profiles: DataFrame, centroids: Centres
) -> list[float] | None:
    """Return the profile with the largest weighted squared distance to its centroid, or None if all match a centroid.

    Means for small airports are noisy, so each squared distance is weighted by flight count.
    """
    candidates = assign_clusters(profiles, centroids).filter(F.col("distance") > 1e-9)
    weighted_error = F.col("flights") * F.pow("distance", 2)
    return candidates.agg(
        F.max(F.struct(weighted_error, "profile"))["profile"]
    ).first()[0]


def fit_centres(profiles: DataFrame, k: int = 4) -> Centres:
    """Fit ``k`` centroids with k-means, or one per distinct profile if there are fewer than ``k``.

    Fitting starts from the overall mean. While there are fewer than ``k`` clusters, the worst-fitting profile seeds
    a new one. Centroids are returned sorted by mean delay.
    """
    centroids = _cluster_means(profiles.withColumn("cluster", F.lit(0)))
    seen = []
    while centroids and centroids not in seen:
        seen.append(centroids)
        while len(centroids) < k and (
            new_centroid := _find_worst_fit_profile(profiles, centroids)
        ):
            centroids = [*centroids, new_centroid]
        centroids = _cluster_means(assign_clusters(profiles, centroids))
    return sorted(centroids, key=sum)
