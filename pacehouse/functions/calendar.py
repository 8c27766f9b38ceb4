"""UTC date and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``. Spark's built-in week truncation uses Monday."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add whole seconds to a timestamp, returning null if either input is null or the sum overflows."""
    micros = F.try_multiply(seconds.cast("bigint"), F.lit(MICROS_PER_SECOND))
    return F.timestamp_micros(F.try_add(F.unix_micros(timestamp), micros))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def truncate_to_second(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def truncate_to_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset, returning null for other formats or invalid dates."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``2024-01-31T09:30:00+00:00``, with fractional seconds only if non-zero."""
    return F.concat(
        F.translate(_format_utc_datetime(timestamp), " ", "T"), F.lit("+00:00")
    )


def format_file_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for file names, as in ``2024-01-31_09-30-00``."""
    return F.translate(_format_utc_datetime(truncate_to_second(timestamp)), " :", "_-")


def _format_utc_datetime(timestamp: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
