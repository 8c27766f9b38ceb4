"""File arrival notifications for the staging bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_notification() -> Column:
    """Return whether the notification has a bucket and file name. Does not check that the file exists."""
    return F.col("bucket").isNotNull() & F.col("name").isNotNull()


def build_file_notifications(staged: DataFrame, bucket: str) -> DataFrame:
    """Build one notification for each file in ``staged``.

    The event id is a deterministic hash of the file name and activity ids, so a file that is restaged after an
    interruption gets the same event id. Event ids are negative to avoid collisions with other writers.
    """
    file_checksums = staged.groupBy("file_name").agg(
        F.expr("struct(count(*), bit_xor(xxhash64(id))) AS content")
    )
    return file_checksums.select(
        F.xxhash64("file_name", "content").bitwiseOR(-(2**63)).alias("event_id"),
        F.current_timestamp().alias("arrived_at"),
        F.lit(bucket).alias("bucket"),
        F.col("file_name").alias("name"),
    )
