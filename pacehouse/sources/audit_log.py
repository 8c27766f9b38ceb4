"""Parse and build load job completion events for the warehouse audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse import settings
from pacehouse.functions.json_values import JsonField, with_json_fields

# A load completion is identified by these event attributes, and by the JSON path and event name in its body.
EVENT_TYPE = "google.cloud.audit.log.v1.written"
METHOD_NAME = "jobservice.jobcompleted"
COMPLETION_PATH = "data.protoPayload.serviceData.jobCompletedEvent"
LOAD_COMPLETED = "load_job_completed"

_FIELDS = {
    "event_name": JsonField(f"{COMPLETION_PATH}.eventName", "string"),
    "job_id": JsonField(f"{COMPLETION_PATH}.job.jobId", "string"),
    "table_id": JsonField(f"{COMPLETION_PATH}.job.tableId", "string"),
    "error": JsonField(f"{COMPLETION_PATH}.job.error", "variant"),
}


def classify_events(events: DataFrame) -> DataFrame:
    """Return each event's id, timestamp and ``is_load`` flag, plus ``job_id``, ``table_id`` and ``failed`` for loads.

    Only the bodies of job completion events are parsed.
    """
    masked_events = events.withColumn(
        "body", F.when(_is_completed_job(events), F.col("body"))
    )
    return with_json_fields(masked_events, "body", _FIELDS).selectExpr(
        "event_id",
        "logged_at",
        f"event_name <=> '{LOAD_COMPLETED}' AS is_load",
        "job_id",
        "table_id",
        "error IS NOT NULL AND NOT is_variant_null(error) AS failed",
    )


def get_completed_loads(events: DataFrame) -> DataFrame:
    """Return load completion events for all tables, including failed loads. Redeliveries are not deduplicated."""
    completed_jobs = events.where(_is_completed_job(events))
    return classify_events(completed_jobs).where("is_load").drop("is_load")


def build_completion_events(loads: DataFrame) -> DataFrame:
    """Build an audit event for each load from its file ``name``, notification ``event_id`` and ``rows_appended``.

    The file name is used as the job id. Event ids are negative to avoid collisions with other writers.
    """
    job = F.expr(
        "struct(name AS jobId, 'activities' AS tableId, rows_appended AS outputRows) AS job"
    )
    body = F.struct(F.lit(LOAD_COMPLETED).alias("eventName"), job)
    for key in reversed(COMPLETION_PATH.split(".")):
        body = F.struct(body.alias(key))
    return loads.select(
        F.xxhash64("event_id", "name").bitwiseOR(-(2**63)).alias("event_id"),
        F.current_timestamp().alias("logged_at"),
        F.lit(EVENT_TYPE).alias("event_type"),
        F.lit(settings.AUDIT_SERVICE.get(loads.sparkSession)).alias("service_name"),
        F.lit(METHOD_NAME).alias("method_name"),
        F.to_json(body).alias("body"),
    )


def _is_completed_job(events: DataFrame) -> Column:
    is_completion = F.expr(
        f"event_type = '{EVENT_TYPE}' AND method_name = '{METHOD_NAME}'"
    )
    return is_completion & (
        F.col("service_name") == settings.AUDIT_SERVICE.get(events.sparkSession)
    )
