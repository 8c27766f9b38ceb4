"""Read small Parquet files whose schemas were inferred independently for each file.

Spark's reader requires a single schema for all files and rejects nanosecond timestamps. The files are therefore
handled as rows with a binary ``content`` column, which Spark distributes and Arrow decodes on the executors.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pacehouse.operators.skew import spread
from pacehouse.schemas import (
    ACTIVITY_SCHEMA,
    FLAT_RECORD_SCHEMA,
    LONG,
    STRING,
    build_schema,
)

# Serialize this module's functions with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_SCHEMA = build_schema(ACTIVITY_SCHEMA, file_id=LONG, rejection=STRING)

_FILE_ARROW_SCHEMA = to_arrow_schema(FLAT_RECORD_SCHEMA)
_DECODED_ARROW_SCHEMA = to_arrow_schema(DECODED_SCHEMA)
_ROWS_PER_BATCH = 10_000


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode all files into rows with the activity schema and their ``file_id``.

    An invalid file yields a single row instead, with the reason in ``rejection``.
    """
    return spread(files_df.select("file_id", "athlete_id", "content")).mapInArrow(
        _decode_batches, DECODED_SCHEMA
    )


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return ``file_rows`` and ``stored_types`` (keyed by declared column name) from each readable file's footer."""
    schema = "file_id bigint, file_rows bigint, stored_types map<string, string>"
    return spread(files_df.select("file_id", "content")).mapInArrow(
        _describe_batches, schema
    )


class _FileRejectedError(Exception):
    """Raised when a file cannot be loaded. The message is the rejection reason."""


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_tables, buffered_row_count = [], 0
    for batch in batches:
        for file_id, athlete_id, content in zip(*batch.columns):
            buffered_tables.append(
                _decode_file(file_id, athlete_id, content.as_buffer())
            )
            buffered_row_count += buffered_tables[-1].num_rows
            if buffered_row_count >= _ROWS_PER_BATCH:
                yield from pa.concat_tables(
                    buffered_tables
                ).combine_chunks().to_batches()
                buffered_tables, buffered_row_count = [], 0
    if buffered_row_count:
        yield from pa.concat_tables(buffered_tables).combine_chunks().to_batches()


def _decode_file(
    file_id: pa.Scalar, athlete_id: pa.Scalar, content: pa.Buffer
) -> pa.Table:
    try:
        columns, rejection = _read_declared_columns(content), None
    except _FileRejectedError as error:
        columns, rejection = [
            pa.nulls(1, field.type) for field in _FILE_ARROW_SCHEMA
        ], str(error)
    constants = (athlete_id, file_id, pa.scalar(rejection, pa.string()))
    columns += [pa.repeat(value, len(columns[0])) for value in constants]
    return pa.Table.from_arrays(columns, schema=_DECODED_ARROW_SCHEMA)


def _read_declared_columns(content: pa.Buffer) -> list[pa.ChunkedArray]:
    try:
        table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    except (pa.ArrowException, OSError) as error:
        raise _FileRejectedError("not readable as Parquet") from error
    file_columns = dict(zip(table.column_names, table.columns))
    nulls = pa.nulls(table.num_rows)
    columns = {
        field.name: _cast_to_field_type(file_columns.get(field.name, nulls), field)
        for field in _FILE_ARROW_SCHEMA
    }
    if columns["id"].null_count:
        raise _FileRejectedError("null id")
    return list(columns.values())


def _cast_to_field_type(values: pa.ChunkedArray, field: pa.Field) -> pa.ChunkedArray:
    if values.type == field.type:
        return values
    if values.null_count == len(values):
        return pa.nulls(len(values), field.type)
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, values)
    elif pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values.cast(pa.timestamp("ns")), unit="microsecond")
    try:
        return values.cast(field.type)
    except pa.ArrowException as error:
        raise _FileRejectedError(
            f"{field.name} cannot be read as {field.type}"
        ) from error


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            "file_rows": pa.int64(),
            "stored_types": pa.map_(pa.string(), pa.string()),
        }
    )
    for batch in batches:
        metadata_rows = []
        for file_id, content in zip(*batch.columns):
            try:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                stored_types = {
                    field.name: _get_type_label(field.type)
                    for field in parquet_file.schema_arrow
                }
            except (pa.ArrowException, OSError):
                continue
            labels = {
                name: stored_types.get(name, "absent")
                for name in _FILE_ARROW_SCHEMA.names
            }
            metadata_rows.append(
                dict(
                    zip(
                        schema.names,
                        (file_id.as_py(), parquet_file.metadata.num_rows, labels),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(metadata_rows, schema)


def _get_type_label(data_type: pa.DataType) -> str:
    label = (
        f"timestamp_{data_type.unit}"
        if pa.types.is_timestamp(data_type)
        else str(data_type)
    )
    return (
        label
        if label in ("null", "int64", "double", "timestamp_ns", "timestamp_us")
        else "other"
    )
