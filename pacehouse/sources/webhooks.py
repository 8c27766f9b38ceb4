"""Parse webhook payloads into typed columns, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.calendar import from_epoch_seconds
from pacehouse.functions.json_values import JsonField, with_json_fields

ASPECT_TYPES = ("create", "update", "delete")

_FIELDS = {
    "object_type": JsonField("object_type", "string"),
    "aspect_type": JsonField("aspect_type", "string"),
    "object_id": JsonField("object_id", "bigint"),
    "event_time": JsonField("event_time", "bigint"),
    "new_title": JsonField("updates.title", "string"),
    "new_type": JsonField("updates.type", "string"),
    "authorized": JsonField("updates.authorized", "string"),
}


def parse_webhook_events(messages_df: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the payload's fields, each null unless it has the expected JSON type.

    ``event_seconds`` is the raw epoch value, and ``event_time`` is that value as a timestamp, if it is in range.
    """
    events_df = with_json_fields(
        messages_df, "try_validate_utf8(string(payload))", _FIELDS
    ).drop("well_typed")
    epoch_seconds = F.col("event_time")
    return events_df.withColumns(
        {
            "event_time": from_epoch_seconds(epoch_seconds),
            "event_seconds": epoch_seconds,
        }
    )


def get_activity_events(messages_df: DataFrame, aspect: str | None = None) -> DataFrame:
    """Return parsed activity events that have an ID and match ``aspect``, or any known aspect type if omitted."""
    events_df = parse_webhook_events(
        messages_df.where(_payload_may_contain(aspect)) if aspect else messages_df
    )
    matches_aspect = F.col("aspect_type").isin(*([aspect] if aspect else ASPECT_TYPES))
    return events_df.where(
        matches_aspect & F.expr("object_type = 'activity' AND object_id IS NOT NULL")
    )


def get_deletions(messages_df: DataFrame) -> DataFrame:
    """Return the distinct ``athlete_id`` and ``id`` pairs of activities deleted at the source."""
    return (
        get_activity_events(messages_df, "delete")
        .selectExpr("athlete_id", "object_id AS id")
        .distinct()
    )


def get_revocations(messages_df: DataFrame) -> DataFrame:
    """Return athletes who have revoked access, with the time of their first revocation event as ``revoked_at``."""
    events_df = parse_webhook_events(
        messages_df.where(_payload_may_contain("authorized"))
    )
    revocations_df = events_df.where("object_type = 'athlete' AND authorized = 'false'")
    return revocations_df.groupBy("athlete_id").agg(
        F.min("published_at").alias("revoked_at")
    )


def _payload_may_contain(keyword: str) -> Column:
    """Build a cheap pre-parse filter: false only if no payload string can equal ``keyword``, escaped or not."""
    return F.expr(
        rf"contains(string(payload), '{keyword}') OR contains(string(payload), r'\u')"
    )
