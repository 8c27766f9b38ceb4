"""Parse source records from JSON Lines and validate each field against the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.calendar import parse_iso_timestamp
from pacehouse.functions.json_values import JsonField, with_json_fields
from pacehouse.operators.flatten import is_complete
from pacehouse.schemas import SOURCE_RECORD_SCHEMA

# Read start_date as a string first, because Spark would also accept a bare date or a number as a timestamp.
_FIELDS = {
    **{
        f.name: JsonField(f.name, f.dataType.simpleString())
        for f in SOURCE_RECORD_SCHEMA
        if f.name != "start_date"
    },
    "start_text": JsonField("start_date", "string"),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the source fields and a validation ``status``.

    The status is ``malformed`` unless the line is a JSON object whose known fields are null or of their
    declared type. Well-formed lines are ``incomplete`` if a required field is missing, and ``ok`` otherwise.
    """
    records = with_json_fields(lines, "line", _FIELDS).withColumn(
        "start_date", parse_iso_timestamp(F.col("start_text"))
    )
    is_malformed = F.expr(
        "NOT well_typed OR (start_date IS NULL AND start_text IS NOT NULL)"
    )
    status = (
        F.when(is_malformed, "malformed")
        .when(is_complete(), "ok")
        .otherwise("incomplete")
    )
    return records.select(
        *lines.columns, *SOURCE_RECORD_SCHEMA.names, status.alias("status")
    )
