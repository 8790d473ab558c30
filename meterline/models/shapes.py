"""Meter clustering, similarity search and anomaly detection based on 24-hour load shapes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import vectors
from meterline.functions.times import hour_of_day, utc_day
from meterline.models.training import repartition_deterministically
from meterline.operators.frames import evaluate_once
from meterline.operators.measurements import read_history, aggregate_hourly_usage
from meterline.operators.neighbours import find_nearest_neighbours
from meterline.sources.folders import materialize, new_folder, write_table

HOURS = range(24)
# Reconstruction errors below this threshold are floating-point noise.
MIN_SCORE = 1e-9


def _build_load_shapes(df: DataFrame, *keys: str) -> DataFrame:
    """Normalize each group's `usage` by `hour_of_day` into a `shape` that sums to 1.

    Also returns the total `usage`. Groups with a missing hour or no usage are dropped.
    """
    usage_by_hour = F.array_sort(F.collect_list(F.struct("hour_of_day", "usage")))[
        "usage"
    ]
    return (
        df.groupBy(*keys)
        .agg(usage_by_hour.alias("hours"), F.sum("usage").alias("usage"))
        .where((F.size("hours") == len(HOURS)) & (F.col("usage") > 0))
        .withColumn("shape", F.transform("hours", lambda usage: usage / F.col("usage")))
        .drop("hours")
    )


def _mean_shape() -> Column:
    return F.array(*(F.avg(F.col("shape")[hour]) for hour in HOURS))


def build_device_profiles(hourly_usage: DataFrame) -> DataFrame:
    """Build each device's typical `shape` from its median usage by hour of day."""
    by_hour = hourly_usage.repartition("device_id").groupBy(
        "device_id", hour_of_day("hour").alias("hour_of_day")
    )
    return _build_load_shapes(
        by_hour.agg(F.median("usage").alias("usage")), "device_id"
    ).drop("usage")


def build_daily_shapes(hourly_usage: DataFrame) -> DataFrame:
    """Return the `shape` and total `usage` for each device and complete day."""
    usage_with_day = hourly_usage.withColumns(
        {"day": utc_day("hour"), "hour_of_day": hour_of_day("hour")}
    )
    return _build_load_shapes(usage_with_day, "device_id", "day")


def cluster_profiles(profiles: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Add each profile's k-means `cluster`. The result is deterministic for a given input."""
    count = profiles.count()
    if count < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("shape"))
    # The default solver fails when initialization finds fewer than k distinct centroids.
    kmeans = KMeans(
        k=num_clusters, seed=0, maxIter=100, solver="row", predictionCol="cluster"
    )
    return (
        kmeans.fit(repartition_deterministically(features, "device_id", count))
        .transform(features)
        .drop("features")
    )


def assign_to_centroids(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign new meters to the nearest saved `cluster` and add the `distance` to its centroid."""
    candidates = centroids.select(
        F.collect_list(F.struct("cluster", "centre"))
    ).scalar()

    def score_candidate(candidate: Column) -> Column:
        distance = vectors.length(
            vectors.subtract_vectors(F.col("shape"), candidate["centre"])
        )
        return F.struct(
            distance.alias("distance"), candidate["cluster"].alias("cluster")
        )

    nearest = F.array_min(F.transform("choices", score_candidate))
    assigned = profiles.withColumn("choices", candidates).withColumn("nearest", nearest)
    return assigned.select(*profiles.columns, "nearest.cluster", "nearest.distance")


def profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster meters by daily load shape and save the centroids to `centres`."""
    output_dir = output_dir or new_folder(spark, "profile-clusters")
    profiles = materialize(
        build_device_profiles(aggregate_hourly_usage(read_history(spark, data_dir)))
    )
    clustered = cluster_profiles(profiles)
    centroids = clustered.groupBy("cluster").agg(_mean_shape().alias("centre"))
    shape = F.col("shape")
    return clustered.join(
        write_table(centroids, f"{output_dir}/centres"), "cluster"
    ).select(
        "device_id",
        "cluster",
        vectors.length(vectors.subtract_vectors(shape, F.col("centre"))).alias(
            "distance"
        ),
        (F.array_position(shape, F.array_max(shape)) - 1)
        .cast("int")
        .alias("peak_hour"),
    )


def similar_meters(
    spark: SparkSession, data_dir: str, num_neighbours: int = 5
) -> DataFrame:
    """Find each meter's nearest neighbours by daily load shape."""
    profiles = build_device_profiles(
        aggregate_hourly_usage(read_history(spark, data_dir))
    )
    neighbours = find_nearest_neighbours(profiles.toDF("id", "vector"), num_neighbours)
    return neighbours.withColumnRenamed("id", "device_id")


def fit_shape_pca(shapes: DataFrame, num_components: int = 3) -> DataFrame:
    """Fit PCA and return one row with the `mean` shape and the leading principal `components`."""
    components = [[0.0] * len(HOURS)] * num_components
    if len(shapes.take(2)) == 2:
        features = shapes.select(array_to_vector("shape").alias("features"))
        components = (
            PCA(k=num_components, inputCol="features")
            .fit(features)
            .pc.toArray()
            .T.tolist()
        )
    return shapes.agg(
        _mean_shape().alias("mean"), F.lit(components).alias("components")
    )


def score_shapes(shapes: DataFrame, model: DataFrame) -> DataFrame:
    """Add each shape's PCA reconstruction error as its anomaly `score`."""
    mean, components = model.select("mean", "components").first()
    centred = F.col("centred")
    weights = F.array(
        *(vectors.dot(centred, F.lit(component)) for component in components)
    )
    residual = centred
    for i, component in enumerate(components):
        projection = vectors.scale_vector(F.lit(component), F.col("weights")[i])
        residual = vectors.subtract_vectors(residual, projection)
    mean_shape = F.lit(mean).cast("array<double>")
    df = evaluate_once(
        shapes, centred=vectors.subtract_vectors(F.col("shape"), mean_shape)
    )
    df = evaluate_once(df, weights=weights).withColumn(
        "misfit", vectors.length(residual)
    )
    score = F.when(F.col("misfit") < MIN_SCORE, 0.0).otherwise(F.col("misfit"))
    return df.select(*shapes.columns, score.alias("score"))


def odd_day_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a PCA `model` of all daily load shapes and return an anomaly score per meter and day."""
    output_dir = output_dir or new_folder(spark, "odd-days")
    shapes = materialize(
        build_daily_shapes(aggregate_hourly_usage(read_history(spark, data_dir)))
    )
    model = write_table(fit_shape_pca(shapes), f"{output_dir}/model")
    return score_shapes(shapes, model).drop("shape")
