"""Data quality checks for stored activities and files pending load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import add_seconds, utc_date
from pacehouse.functions.units import to_kilometres
from pacehouse.operators.rollup import PERIOD_KEYS, daily_distance, explode_periods
from pacehouse.operators.skew import lookup_join
from pacehouse.schemas import ACTIVITY_COLUMNS, FLAT_RECORD_SCHEMA
from pacehouse.scratch import materialize_lookup
from pacehouse.sources.legacy_parquet import describe_files
from pacehouse.sources.warehouse import Warehouse

# Maps each rule to its violation predicate. A predicate that evaluates to null is not a violation.
RULES = {
    "repeated_id": "id_rows > 1",
    "missing_required": """distance IS NULL OR elevation_gain IS NULL OR average_speed IS NULL
                           OR maximum_speed IS NULL OR start_datetime IS NULL""",
    "missing_time": "time IS NULL",
    "negative_measure": "distance < 0 OR time < 0 OR elevation_gain < 0",
    "end_mismatch": "NOT end_datetime <=> expected_end",
    "elevation_order": "elevation_high < elevation_low",
    "speed_order": "maximum_speed < average_speed",
    "coordinate_range": """abs(start_latitude) > 90 OR abs(end_latitude) > 90
                           OR abs(start_longitude) > 180 OR abs(end_longitude) > 180""",
}

PROFILED_COLUMNS = tuple(
    name
    for name in FLAT_RECORD_SCHEMA.names
    if name not in ("id", "start_datetime", "end_datetime")
)


def activity_quality_checks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the activity table against ``RULES``, store the failing rows, and count violations per rule."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    activities = warehouse.read("activities")
    duplicates = materialize_lookup(
        activities.groupBy("id").agg(F.count("*").alias("id_rows")).where("id_rows > 1")
    )
    violation_exprs = ", ".join(
        f"if({condition}, '{rule}', '')" for rule, condition in RULES.items()
    )
    failing_rows = (
        lookup_join(activities, duplicates, ["id"], "left")
        .withColumn("expected_end", add_seconds("start_datetime", F.col("time")))
        .where(" OR ".join(RULES.values()))
        .selectExpr(
            *ACTIVITY_COLUMNS,
            f"array_remove(array({violation_exprs}), '') AS broken_rules",
        )
    )
    stored_failures = warehouse.table("failing_activities").replace(failing_rows)

    violations_by_id = stored_failures.groupBy("id").agg(
        *[
            F.expr(f"count_if(array_contains(broken_rules, '{rule}')) AS {rule}")
            for rule in RULES
        ]
    )
    rule_aggs = ", ".join(
        f"struct('{rule}' AS rule, coalesce(sum({rule}), 0) AS failing_rows, count_if({rule} > 0) AS failing_ids)"
        for rule in RULES
    )
    totals = violations_by_id.agg(F.expr(f"array({rule_aggs}) AS rules"))
    return totals.select(
        F.inline("rules"),
        F.lit(activities.count()).cast("bigint").alias("checked_rows"),
    )


def activity_column_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile each measure by year (nulls, zeros, min, max, mean, stddev) to detect drift in device data."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    unpivoted = activities.withColumn(
        "year", F.year(utc_date("start_datetime"))
    ).unpivot("year", list(PROFILED_COLUMNS), "column_name", "value")
    return unpivoted.groupBy("year", "column_name").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(value IS NULL) AS null_count"),
        F.expr("count_if(value = 0) AS zero_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.mean("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def mart_duplicate_inflation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how much duplicate ids inflate weekly and monthly runs and kilometres in the summary mart.

    The earliest row per id is the original, with ties broken by longest distance. All other rows count as surplus.
    """
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    nulls_last_key = "struct(start_datetime IS NULL, start_datetime, distance IS NULL, -distance AS negated)"
    deduplicated = (
        activities.groupBy("id")
        .agg(F.expr(f"min({nulls_last_key}) AS original"))
        .selectExpr("original.start_datetime", "-original.negated AS distance")
    )
    # Compute the surplus by subtracting the deduplicated totals from the totals over all rows.
    totals = daily_distance(activities).selectExpr(
        "*", "runs AS surplus_runs", "decametres AS surplus"
    )
    negated_totals = daily_distance(deduplicated).selectExpr(
        "day", "-runs AS surplus_runs", "-decametres AS surplus"
    )
    return (
        explode_periods(totals.unionByName(negated_totals, allowMissingColumns=True))
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.sum("runs").alias("total_runs"),
            F.sum("surplus_runs").alias("surplus_runs"),
            to_kilometres(F.sum("decametres")).alias("total_km"),
            to_kilometres(F.sum("surplus")).alias("surplus_km"),
        )
    )


def staging_schema_drift_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each declared column's types across legacy Parquet files to detect schema drift before loading."""
    files = describe_files(
        Warehouse(spark, source_dir, warehouse_dir).read("legacy_files")
    )
    return (
        files.selectExpr(
            "file_id",
            "file_rows",
            "explode(stored_types) AS (column_name, stored_type)",
        )
        .groupBy("column_name", "stored_type")
        .agg(
            F.count("*").alias("files"),
            F.sum("file_rows").alias("file_rows"),
            F.min("file_id").alias("first_file_id"),
        )
    )
