"""Read raw files from per-account directories, ``<folder>/<athlete_id>/``, in the layout of the input tables."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from pacehouse.operators.timeline import SUM, Timeline

_ATHLETE_ID_EXPR = "bigint(split_part(_metadata.file_path, '/', -2)) AS athlete_id"


def read_state_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each account's ``state.json`` into the ``sync_states`` schema."""
    return (
        _build_reader(spark, "state.json")
        .text(folder, wholetext=True)
        .selectExpr(_ATHLETE_ID_EXPR, "value AS document")
    )


def read_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each account's Parquet files as binary ``legacy_files`` rows, numbered by modification time, then path."""
    files = _build_reader(spark, "*.parquet").load(folder, "binaryFile")
    file_timeline = Timeline.of(
        files.select("modificationTime", "path"), [], "modificationTime", "path"
    )
    file_ids = file_timeline.running("file_id", SUM, F.lit(1)).rows
    file_contents = files.selectExpr(
        "path", _ATHLETE_ID_EXPR, "_metadata.file_name AS file_name", "content"
    )
    return file_contents.join(file_ids, "path").select(
        "file_id", "athlete_id", "file_name", "content"
    )


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of each account's ``.jsonl`` files, using the file modification time as ``fetched_at``."""
    return (
        _build_reader(spark, "*.jsonl")
        .text(folder)
        .selectExpr(
            _ATHLETE_ID_EXPR,
            "_metadata.file_name",
            "value AS line",
            "_metadata.file_modification_time AS fetched_at",
        )
    )


def _build_reader(spark: SparkSession, file_pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=file_pattern)
