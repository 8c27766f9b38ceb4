"""Elapsed time estimation for activities with a missing time, which otherwise make pace in the marts too fast.

Distance divided by average speed gives the moving time, which excludes stops. The model is the median ratio of
elapsed time to moving time per speed and distance bucket. Buckets with fewer examples are shrunk more strongly
towards the global ratio. Medians are robust to outliers from devices that were left recording for days.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.models.evaluation import in_training_period, report_metrics
from pacehouse.sources.warehouse import Warehouse

# Weight of the global stop factor in each bucket, as an equivalent number of examples.
PRIOR_EXAMPLES = 100

# Log2 buckets, clamped so that the model has at most 9 * 21 + 1 rows.
_CLASSES = {
    "speed_class": "least(greatest(floor(log2(average_speed)), -2), 6)",
    "distance_class": "least(greatest(floor(log2(distance)), 0), 20)",
}
_MOVING_CONDITION = "distance > 0 AND average_speed > 0"


def elapsed_time_estimate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit the duration model on the training period, save it, and estimate elapsed time for every moving activity.

    ``duration_model_metrics`` stores the median relative error on the test period for both the model and the
    distance / speed baseline.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    activities = warehouse.read("activities").select(
        "id", "distance", "average_speed", "start_datetime", "time"
    )
    model = train_duration_model(activities.where(in_training_period("start_datetime")))
    estimates = estimate_durations(
        warehouse.table("duration_model").replace(model), activities
    )

    test_df = estimates.where(
        (F.col("time") > 0) & ~in_training_period("start_datetime")
    )
    error_aggs = [
        F.percentile_approx(F.abs(estimate / F.col("time") - 1), 0.5).alias(name)
        for name, estimate in {
            "median_error": F.col("estimated_time"),
            "plain_error": _moving_time(),
        }.items()
    ]
    report_metrics(
        warehouse,
        "duration_model",
        test_df.agg(F.count("*").alias("test_rows"), *error_aggs),
    )
    return estimates


def train_duration_model(activities: DataFrame) -> DataFrame:
    """Compute ``stop_factor`` and ``examples`` per bucket, plus a global row with null bucket keys."""
    return (
        activities.where(f"{_MOVING_CONDITION} AND time > 0")
        .withColumns({name: F.expr(expr) for name, expr in _CLASSES.items()})
        .groupingSets([list(_CLASSES), []], *_CLASSES)
        .agg(
            F.percentile_approx(F.col("time") / _moving_time(), 0.5, 1000).alias(
                "stop_factor"
            ),
            F.count("*").alias("examples"),
        )
    )


def estimate_durations(model: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the activities with positive distance and speed, adding ``estimated_time`` in seconds."""
    global_factor = (
        model.where("speed_class IS NULL")
        .agg(F.coalesce(F.max("stop_factor"), F.lit(1.0)))
        .scalar()
    )
    bucket_weight = F.col("examples") / (F.col("examples") + PRIOR_EXAMPLES)
    adjustment = F.coalesce(
        F.pow(F.col("stop_factor") / global_factor, bucket_weight), F.lit(1.0)
    )
    estimate = _clamp_positive_finite(_moving_time() * global_factor * adjustment)
    bucketed_df = activities.where(_MOVING_CONDITION).withColumns(
        {name: F.expr(expr) for name, expr in _CLASSES.items()}
    )
    return bucketed_df.join(F.broadcast(model), list(_CLASSES), "left").select(
        *activities.columns, estimate.alias("estimated_time")
    )


def _moving_time() -> Column:
    return _clamp_positive_finite(F.col("distance") / F.col("average_speed"))


def _clamp_positive_finite(seconds: Column) -> Column:
    return F.least(F.greatest(seconds, F.lit(1e-100)), F.lit(1e100))
