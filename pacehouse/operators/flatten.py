"""Flatten nested source records into the activity schema and validate required fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.calendar import add_seconds
from pacehouse.operators.dedup import greatest_per_key

# Source fields that must be non-null, in reporting order.
REQUIRED_FIELDS = (
    "start_date",
    "elapsed_time",
    "id",
    "distance",
    "total_elevation_gain",
    "average_speed",
    "max_speed",
)

# Maps each activity column to its source expression. A duration of 0 means that none was recorded.
_COLUMN_SOURCES = {
    "id": "id",
    "distance": "distance",
    "time": "bigint(nullif(elapsed_time, 0))",
    "elevation_high": "elev_high",
    "elevation_low": "elev_low",
    "elevation_gain": "total_elevation_gain",
    "average_speed": "average_speed",
    "maximum_speed": "max_speed",
    "start_latitude": "start_latlng.lat",
    "start_longitude": "start_latlng.lon",
    "end_latitude": "end_latlng.lat",
    "end_longitude": "end_latlng.lon",
    "average_cadence": "average_cadence",
    "start_datetime": "start_date",
}


def is_complete() -> Column:
    """Return a predicate that is true when all required fields of a source record are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def missing_fields() -> Column:
    """Return a comma-separated list of missing required fields, or null for a complete record."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in REQUIRED_FIELDS
    )
    return F.expr(f"nullif(concat_ws(',', {null_checks}), '')").alias("missing_fields")


def sport_label() -> Column:
    """Return ``sport_type`` trimmed and lowercased, or null if it is blank."""
    return F.expr("nullif(lower(trim(sport_type)), '')")


def flatten(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten source records into the activity schema, followed by ``extra_cols``."""
    mapped_cols = [
        F.expr(f"{source_expr} AS `{name}`")
        for name, source_expr in _COLUMN_SOURCES.items()
    ]
    end_datetime = add_seconds("start_date", F.expr(_COLUMN_SOURCES["time"])).alias(
        "end_datetime"
    )
    return records.select(*mapped_cols, end_datetime, "athlete_id", *extra_cols)


def require_complete(records: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails on an incomplete record, reporting its id and missing fields.

    The assertion is applied as a filter so that column pruning cannot remove it.
    """
    message = F.format_string(
        "Activity %s lacks required fields: %s", "id", missing_fields()
    )
    return records.where(F.assert_true(is_complete(), message).isNull())


def get_incomplete_records(records: DataFrame) -> DataFrame:
    """Return records that are missing a required field, with an added ``missing_fields`` column."""
    return records.where(~is_complete()).select("*", missing_fields())


def get_latest_versions(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the most recently fetched complete record per id, flattened. Ties resolve to the greatest row."""
    versions = flatten(records.where(is_complete()), "fetched_at", *extra_cols)
    return greatest_per_key(versions, ["id"], ["fetched_at"]).drop("fetched_at")
