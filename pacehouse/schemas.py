"""Explicit schemas for the input tables, the summary mart and the keyed tables.

Inputs are never read with schema inference.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP, DATE = TimestampType(), DateType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


POINT_SCHEMA = build_schema(lat=DOUBLE, lon=DOUBLE)

# A raw activity record from the tracking service. Units are metres, seconds and degrees.
SOURCE_RECORD_SCHEMA = build_schema(
    id=LONG,
    distance=DOUBLE,
    elapsed_time=INT,
    elev_high=DOUBLE,
    elev_low=DOUBLE,
    total_elevation_gain=DOUBLE,
    average_speed=DOUBLE,
    max_speed=DOUBLE,
    start_latlng=POINT_SCHEMA,
    end_latlng=POINT_SCHEMA,
    average_cadence=DOUBLE,
    start_date=TIMESTAMP,
    name=STRING,
    sport_type=STRING,
)

# A flattened activity record, as stored in per-account files.
FLAT_RECORD_SCHEMA = build_schema(
    id=LONG,
    distance=DOUBLE,
    time=LONG,
    elevation_high=DOUBLE,
    elevation_low=DOUBLE,
    elevation_gain=DOUBLE,
    average_speed=DOUBLE,
    maximum_speed=DOUBLE,
    start_latitude=DOUBLE,
    start_longitude=DOUBLE,
    end_latitude=DOUBLE,
    end_longitude=DOUBLE,
    average_cadence=DOUBLE,
    start_datetime=TIMESTAMP,
    end_datetime=TIMESTAMP,
)

ACTIVITY_SCHEMA = build_schema(FLAT_RECORD_SCHEMA, athlete_id=LONG)
ACTIVITY_COLUMNS = tuple(ACTIVITY_SCHEMA.names)

INPUT_SCHEMAS = {
    "raw_activities": build_schema(
        SOURCE_RECORD_SCHEMA, athlete_id=LONG, fetched_at=TIMESTAMP
    ),
    "activities": ACTIVITY_SCHEMA,
    "staged_activities": build_schema(ACTIVITY_SCHEMA, file_name=STRING),
    "sync_states": build_schema(athlete_id=LONG, document=STRING),
    "webhook_events": build_schema(
        message_id=LONG, athlete_id=LONG, published_at=TIMESTAMP, payload=BINARY
    ),
    "file_events": build_schema(
        event_id=LONG, arrived_at=TIMESTAMP, bucket=STRING, name=STRING
    ),
    "audit_events": build_schema(
        event_id=LONG,
        logged_at=TIMESTAMP,
        event_type=STRING,
        service_name=STRING,
        method_name=STRING,
        body=STRING,
    ),
    "landed_lines": build_schema(
        line_id=LONG, athlete_id=LONG, file_name=STRING, line=STRING
    ),
    "legacy_files": build_schema(
        file_id=LONG, athlete_id=LONG, file_name=STRING, content=BINARY
    ),
}

PERIOD_KEY_SCHEMA = build_schema(period=DATE, granularity=STRING)
SUMMARY_MEASURES_SCHEMA = build_schema(
    total_distance_km=DOUBLE,
    total_elevation_gain_km=DOUBLE,
    total_runs=LONG,
    average_pace_mins_per_km=DOUBLE,
)
SUMMARY_SCHEMA = build_schema(PERIOD_KEY_SCHEMA, SUMMARY_MEASURES_SCHEMA)
# The exact additive sums from which those measures are derived, used for incremental refreshes.
SUMMARY_SUMS_SCHEMA = build_schema(
    decametres=DOUBLE, climb_decimetres=DOUBLE, centiminutes=DOUBLE, runs=LONG
)

# Staging data files also record the staging table version that added each row.
STAGED_WITH_VERSION_SCHEMA = build_schema(
    INPUT_SCHEMAS["staged_activities"], staged_in=LONG
)

TABLE_SCHEMAS = INPUT_SCHEMAS | {
    "summary_mart": SUMMARY_SCHEMA,
    "activities_by_month": build_schema(ACTIVITY_SCHEMA, month=DATE),
    "webhook_log": INPUT_SCHEMAS["webhook_events"],
    "extract_triggers": build_schema(message_id=LONG, athlete_id=LONG),
    "load_triggers": build_schema(
        event_id=LONG, logged_at=TIMESTAMP, job_id=STRING, table_id=STRING
    ),
    "revoked_athletes": build_schema(athlete_id=LONG, revoked_at=TIMESTAMP),
    "deleted_activities": build_schema(athlete_id=LONG, id=LONG),
    # A delivery is late (out of order) if it sorts before the latest one already delivered.
    "delivered_files": build_schema(
        file_name=STRING, latest_before=STRING, is_late=BOOLEAN
    ),
    "notice_outcomes": build_schema(
        event_id=LONG,
        name=STRING,
        status=STRING,
        rows_read=LONG,
        rows_appended=LONG,
        arrived_at=TIMESTAMP,
        latest_before=TIMESTAMP,
        is_late=BOOLEAN,
    ),
}

# Tombstone tables, which exclude rows from the warehouse, and their join keys.
TOMBSTONE_KEYS = {
    "revoked_athletes": ["athlete_id"],
    "deleted_activities": ["athlete_id", "id"],
}

PARTITION_COLUMNS = {"activities_by_month": "month"}

# Files are sorted by the micro-batch lookup column to enable data skipping via Parquet statistics.
SORT_COLUMNS = {
    "activities": "id",
    "staged_activities": "file_name",
    "delivered_files": "file_name",
    "notice_outcomes": "event_id",
    "calls_and_fetches": "object_id",
    "athlete_summary_mart": "period",
    "athlete_weekly_totals": "week",
    "trigger_bursts": "first_published_at",
}

# The (key schema, value schema) of each keyed table.
KEYED_TABLE_SCHEMAS = {
    "sync_states": (build_schema(athlete_id=LONG), build_schema(document=STRING)),
    "athlete_summary_mart": (
        build_schema(build_schema(athlete_id=LONG), PERIOD_KEY_SCHEMA),
        build_schema(SUMMARY_MEASURES_SCHEMA, SUMMARY_SUMS_SCHEMA),
    ),
    "athlete_weekly_totals": (
        build_schema(athlete_id=LONG, week=DATE),
        build_schema(runs=LONG, decametres=DOUBLE, runs_added=LONG),
    ),
    "erasure_log": (
        build_schema(athlete_id=LONG, table_name=STRING, table_version=LONG),
        build_schema(rows_removed=LONG, revoked_at=TIMESTAMP),
    ),
    "high_water_marks": (
        build_schema(athlete_id=LONG),
        build_schema(
            rows_accepted=LONG,
            rows_behind=LONG,
            mark=TIMESTAMP,
            open_batch=TIMESTAMP,
            mark_before_open=TIMESTAMP,
        ),
    ),
    "webhook_calls": (
        build_schema(athlete_id=LONG, payload_sha256=STRING),
        build_schema(
            message_id=LONG,
            published_at=TIMESTAMP,
            deliveries=LONG,
            last_published_at=TIMESTAMP,
        ),
    ),
    "webhook_hourly_counts": (
        build_schema(hour_start=TIMESTAMP, kind=STRING),
        build_schema(messages=LONG, payload_bytes=LONG),
    ),
    # A burst that has been merged into an earlier one remains in the table with no messages.
    "trigger_bursts": (
        build_schema(athlete_id=LONG, first_published_at=TIMESTAMP),
        build_schema(last_published_at=TIMESTAMP, messages=LONG),
    ),
    "activity_lifecycles": (
        build_schema(athlete_id=LONG, object_id=LONG),
        build_schema(
            status=STRING,
            created_at=TIMESTAMP,
            deleted_at=TIMESTAMP,
            last_event_at=TIMESTAMP,
            title=STRING,
        ),
    ),
    "create_call_matches": (
        build_schema(message_id=LONG),
        build_schema(
            athlete_id=LONG,
            object_id=LONG,
            published_at=TIMESTAMP,
            fetched_at=TIMESTAMP,
        ),
    ),
}
