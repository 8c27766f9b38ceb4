"""One-week-ahead distance forecasts for each athlete.

A single linear model, shared by all athletes, predicts ln(1 + km) from each athlete's short- and long-term rolling
averages. It is trained on the weeks before the first forecast, and all features use only earlier weeks.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacehouse.functions.calendar import utc_date, week_start
from pacehouse.models.evaluation import report_metrics
from pacehouse.scratch import materialize
from pacehouse.sources.warehouse import Warehouse

FIRST_FORECAST_WEEK = "2024-01-07"

# Forecast only for athletes who were active within this many preceding weeks.
ACTIVE_WEEKS = 4

# Lookback windows for the rolling means of ln(1 + km). Shorter histories use all available weeks.
LEVEL_WEEKS = (1, 4, 13, 52)
_LEVEL_COLUMNS = tuple(f"level_{weeks}" for weeks in LEVEL_WEEKS)

# Shrinks the forecast towards the four-week rolling mean. The effect decreases with more training data.
RIDGE_PENALTY = 10.0

# Caps log-scale predictions to avoid overflow when exponentiating.
_MAX_LOG_VALUE = 700.0


def weekly_distance_forecast(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return week-ahead forecasts and actual distances for every recently active athlete.

    ``distance_forecast_metrics`` stores the mean squared log error of the model and of a naive previous-week baseline.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    features_df = materialize(_build_weekly_features(warehouse.read("activities")))
    is_training = F.col("week") < F.lit(FIRST_FORECAST_WEEK).cast("date")
    predicted_log = F.least(
        F.greatest(_fit(features_df.where(is_training)), F.lit(0.0)),
        F.lit(_MAX_LOG_VALUE),
    )
    forecasts = features_df.where(~is_training).select(
        "athlete_id",
        "week",
        "actual_km",
        "previous_km",
        F.expm1(predicted_log).alias("forecast_km"),
    )
    metrics = forecasts.selectExpr(
        "count(*) AS forecasts",
        "avg(pow(log1p(forecast_km) - log1p(actual_km), 2)) AS error",
        "avg(pow(log1p(previous_km) - log1p(actual_km), 2)) AS previous_week_error",
    )
    report_metrics(warehouse, "distance_forecast", metrics)
    return forecasts


def _build_weekly_features(activities: DataFrame) -> DataFrame:
    valid_df = activities.where("start_datetime IS NOT NULL AND distance > 0")
    latest_week = valid_df.agg(week_start(utc_date(F.max("start_datetime")))).scalar()
    weekly_totals = valid_df.groupBy(
        "athlete_id", week_start(utc_date("start_datetime")).alias("week")
    ).agg(F.expr("sum(distance / 1000) AS km"))
    # Zero-fill the inactive weeks after each active week for as long as the athlete qualifies for a forecast.
    next_active_week = F.lead("week").over(
        Window.partitionBy("athlete_id").orderBy("week")
    )
    filled_df = (
        weekly_totals.withColumn(
            "idle_days",
            F.least(F.datediff(next_active_week, "week") - 7, F.lit(7 * ACTIVE_WEEKS)),
        )
        .withColumn("idle_days", F.expr("explode(sequence(0, idle_days, 7))"))
        .selectExpr(
            "athlete_id",
            "date_add(week, idle_days) AS week",
            "if(idle_days = 0, km, 0) AS actual_km",
        )
        .selectExpr("*", "log1p(actual_km) AS label", "unix_date(week) AS day_number")
    )
    athlete_window = Window.partitionBy("athlete_id").orderBy("day_number")

    def trailing_sum(column: str, weeks: int) -> Column:
        return F.coalesce(
            F.sum(column).over(athlete_window.rangeBetween(-7 * weeks, -1)), F.lit(0.0)
        )

    history_weeks = (F.col("day_number") - F.min("day_number").over(athlete_window)) / 7
    rolling_means = [
        F.try_divide(
            trailing_sum("label", weeks), F.least(history_weeks, F.lit(weeks))
        ).alias(name)
        for name, weeks in zip(_LEVEL_COLUMNS, LEVEL_WEEKS)
    ]
    features_df = filled_df.select(
        "*",
        *rolling_means,
        trailing_sum("actual_km", 1).alias("previous_km"),
        (trailing_sum("actual_km", ACTIVE_WEEKS) > 0).alias("recently_active"),
    )
    return features_df.where(F.col("recently_active") & (F.col("week") <= latest_week))


def _fit(train_df: DataFrame) -> Column:
    """Fit a ridge regression to the residuals of the four-week rolling mean, and return the predicted ln(1 + km)."""
    terms = ["1.0D", *_LEVEL_COLUMNS]
    products = [
        f"coalesce(sum({left} * {right}), 0)"
        for left in terms
        for right in (*terms, "(label - level_4)")
    ]
    sums = np.array(train_df.selectExpr(*products).first()).reshape(len(terms), -1)
    weights = np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(terms)), sums[:, -1]
    )
    return sum(
        (F.expr(term) * weight for term, weight in zip(terms, weights.tolist())),
        F.col("level_4"),
    )
