"""Per-athlete models: speed trend and segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import SECONDS_PER_DAY, seconds_between
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize, materialize_lookup
from pacehouse.sources.warehouse import Warehouse

NUM_SEGMENTS = 4
_FEATURE_COLUMNS = ("runs", "mean_km", "mean_speed")

# A log-scale standard deviation below this is floating-point noise rather than variation between athletes.
_STDDEV_EPSILON = 1e-12


def athlete_speed_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares regression of each athlete's average speed on days since their first activity."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    valid_df = activities.where("start_datetime IS NOT NULL AND average_speed > 0")
    has_variance = "min(start_datetime) < max(start_datetime) AND min(average_speed) < max(average_speed) AS varies"
    # Measure days from each athlete's first activity to preserve precision when start times are seconds apart.
    first_starts = valid_df.groupBy("athlete_id").agg(
        F.min("start_datetime").alias("first_start"), F.expr(has_variance)
    )
    return (
        lookup_join(
            valid_df, materialize_lookup(first_starts.where("varies")), ["athlete_id"]
        )
        .withColumn(
            "days", seconds_between("first_start", "start_datetime") / SECONDS_PER_DAY
        )
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("runs"),
            F.min("first_start").alias("first_start"),
            F.mean("days").alias("mean_days"),
            F.mean("average_speed").alias("mean_speed"),
            F.regr_slope("average_speed", "days").alias("slope_per_day"),
        )
    )


def athlete_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster athletes into four segments with k-means on standardized logs of run count, mean distance and speed."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    athlete_stats = materialize(
        activities.where("distance > 0 AND average_speed > 0")
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("runs"),
            F.mean(F.col("distance") / 1000).alias("mean_km"),
            F.mean("average_speed").alias("mean_speed"),
        )
    )
    moments = athlete_stats.selectExpr(
        *[
            f"struct(avg(ln({name})) AS mean, stddev_pop(ln({name})) AS spread) AS {name}"
            for name in _FEATURE_COLUMNS
        ]
    ).first()
    scaled_features = [
        F.coalesce((F.ln(name) - moments[name].mean) / moments[name].spread, F.lit(0.0))
        for name in _FEATURE_COLUMNS
        if (moments[name].spread or 0) > _STDDEV_EPSILON
    ]
    if not scaled_features:
        return athlete_stats.withColumn("segment", F.lit(0))
    features_df = athlete_stats.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=NUM_SEGMENTS, predictionCol="segment", tol=0.01, seed=1).fit(
        features_df
    )
    return model.transform(features_df).drop("features")
