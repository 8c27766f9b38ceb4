"""Per-athlete sync state: a JSON document that stores the high watermark in ``last_activity_dt``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.calendar import format_iso_timestamp, parse_iso_timestamp
from pacehouse.functions.json_values import JsonField, evaluate_once, with_json_fields
from pacehouse.operators.pruning import prune_to_batch_ranges
from pacehouse.sources.tables import KeyedTable

WATERMARK_KEY = "last_activity_dt"


def parse_watermarks(states_df: DataFrame) -> DataFrame:
    """Return ``athlete_id`` and the watermark ``mark``, which is null unless the document and timestamp are valid."""
    return _with_watermark(states_df).select("athlete_id", "mark")


def get_valid_watermarks(states_df: DataFrame) -> DataFrame:
    """Return only athletes with a watermark. Missing or corrupt state never triggers a full backfill."""
    return parse_watermarks(states_df).where("mark IS NOT NULL")


def save_watermarks(
    state_table: KeyedTable, watermarks_df: DataFrame, forward_only: bool
) -> None:
    """Upsert each athlete's ``new_mark`` into their state document, preserving its other keys.

    A missing or malformed document is reinitialized. Athletes without a new watermark are left unchanged.
    """
    existing_df = prune_to_batch_ranges(state_table.read(), watermarks_df, "athlete_id")
    current_df = _with_watermark(
        watermarks_df.where("new_mark IS NOT NULL").join(
            existing_df, "athlete_id", "left"
        )
    )
    watermark = F.greatest("mark", "new_mark") if forward_only else F.col("new_mark")
    entries_sql = (
        "CAST(try_parse_json(if(well_formed, document, NULL)) AS map<string, variant>)"
    )
    other_entries_sql = f"coalesce(map_filter({entries_sql}, (key, value) -> key != '{WATERMARK_KEY}'), map())"
    document_sql = f"to_json(map_concat({other_entries_sql}, map('{WATERMARK_KEY}', CAST(mark_text AS variant)))) AS document"
    state_table.upsert(
        current_df.withColumn("mark_text", format_iso_timestamp(watermark)).selectExpr(
            "athlete_id", document_sql
        )
    )


def _with_watermark(states_df: DataFrame) -> DataFrame:
    parsed_df = with_json_fields(
        states_df, "document", {"mark_text": JsonField(WATERMARK_KEY, "string")}
    )
    return parsed_df.withColumn(
        "mark", evaluate_once(parse_iso_timestamp(F.col("mark_text")))
    )
