"""Ingest: parse raw input into typed tables, quarantining invalid records instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.operators.flatten import flatten, get_incomplete_records, is_complete
from pacehouse.operators.skew import spread
from pacehouse.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_COLUMNS,
    INPUT_SCHEMAS,
    STRING,
    build_schema,
)
from pacehouse.scratch import materialize
from pacehouse.sources.json_lines import parse_lines
from pacehouse.sources.tables import Table
from pacehouse.sources.warehouse import Warehouse
from pacehouse.sources.webhooks import parse_webhook_events


def flatten_with_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten all source records regardless of watermarks, and quarantine those missing a required field.

    Returns both sets in the activity schema; ``missing_fields`` is null for complete records.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = warehouse.read("raw_activities")
    complete = warehouse.table("flat_records", ACTIVITY_SCHEMA).replace(
        flatten(records.where(is_complete()))
    )
    quarantined = _get_quarantine_table(warehouse).replace(
        get_incomplete_records(records)
    )
    return complete.unionByName(
        flatten(quarantined, "missing_fields"), allowMissingColumns=True
    )


def landed_json_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse source records from JSON lines, flatten and store the valid ones, and quarantine the rest.

    Returns each line's status (``ok``, ``incomplete`` or ``malformed``), with parsed values for ``ok`` lines.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    parsed = parse_lines(spread(warehouse.read("landed_lines")))
    line_if_invalid = F.expr("if(status = 'ok', NULL, line) AS line")
    lines = materialize(
        flatten(parsed, "line_id", "status", "file_name", line_if_invalid)
    )

    valid_records = lines.where("status = 'ok'").select(*ACTIVITY_COLUMNS, "line_id")
    invalid_lines = lines.where("status != 'ok'").select(
        "line_id", "athlete_id", "file_name", "line", "status"
    )
    stored = (
        warehouse.table("landed_records", ACTIVITY_SCHEMA)
        .replace(valid_records)
        .withColumn("status", F.lit("ok"))
    )
    quarantined = warehouse.table("quarantined_lines").replace(invalid_lines)
    result = stored.unionByName(quarantined, allowMissingColumns=True)
    return result.select("line_id", "status", *ACTIVITY_COLUMNS)


def webhook_event_parse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one typed event per webhook message, and quarantine malformed payloads unmodified."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    parsed = parse_webhook_events(warehouse.read("webhook_events").distinct()).drop(
        "authorized", "event_seconds"
    )
    events = materialize(
        parsed.withColumn("payload", F.expr("if(well_formed, NULL, payload)"))
    )
    malformed = events.where("NOT well_formed").select(
        *INPUT_SCHEMAS["webhook_events"].names
    )
    warehouse.table("quarantined_payloads").replace(malformed)
    return warehouse.table("typed_webhook_events").replace(events.drop("payload"))


def quarantine_incomplete(warehouse: Warehouse, records: DataFrame) -> None:
    """Append incomplete ``records`` to the quarantine table, skipping those already quarantined."""
    quarantine = _get_quarantine_table(warehouse)
    incomplete = get_incomplete_records(records).select(*quarantine.schema.names)
    quarantine.append(
        incomplete.exceptAll(quarantine.read()) if quarantine.version else incomplete
    )


def _get_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "quarantined_records",
        build_schema(INPUT_SCHEMAS["raw_activities"], missing_fields=STRING),
    )
