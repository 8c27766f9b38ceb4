"""Helpers for building small input tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pacehouse.schemas import INPUT_SCHEMAS
from pacehouse.sources.warehouse import Warehouse
from pacehouse.specs import load_spec_sql


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def record(id: int | None, start: str, athlete_id: int = 1, **overrides) -> dict:
    """Build a complete source record for a 30-minute activity, with optional field ``overrides``."""
    defaults = dict(
        distance=5000.0,
        elapsed_time=1800,
        total_elevation_gain=10.0,
        average_speed=2.8,
        max_speed=4.0,
    )
    return (
        dict(
            defaults,
            id=id,
            athlete_id=athlete_id,
            start_date=parse_utc(start),
            fetched_at=parse_utc("2024-06-01"),
        )
        | overrides
    )


def activity(id: int, start: str | None, athlete_id: int = 1, **overrides) -> dict:
    defaults = dict(
        distance=5000.0,
        time=1800,
        elevation_gain=10.0,
        average_speed=2.8,
        maximum_speed=4.0,
    )
    return (
        dict(
            defaults,
            id=id,
            athlete_id=athlete_id,
            start_datetime=start and parse_utc(start),
        )
        | overrides
    )


def state(athlete_id: int, watermark: str, **extra_fields) -> dict:
    return dict(
        athlete_id=athlete_id,
        document=json.dumps(
            extra_fields | {"last_activity_dt": parse_utc(watermark).isoformat()}
        ),
    )


def call(message_id: int, published_at: str, athlete_id: int = 1, **payload) -> dict:
    body = json.dumps(payload).encode()
    return dict(
        message_id=message_id,
        athlete_id=athlete_id,
        published_at=parse_utc(published_at),
        payload=body,
    )


def audit_event(
    event_id: int, logged_at: str, event_name: str = "load_job_completed", **job
) -> dict:
    body = {
        "data": {
            "protoPayload": {
                "serviceData": {
                    "jobCompletedEvent": {"eventName": event_name, "job": job}
                }
            }
        }
    }
    return dict(
        event_id=event_id,
        logged_at=parse_utc(logged_at),
        event_type="google.cloud.audit.log.v1.written",
        service_name="warehouse.example",
        method_name="jobservice.jobcompleted",
        body=json.dumps(body),
    )


def to_json_line(fields: dict) -> str:
    return json.dumps(fields, default=datetime.isoformat)


def to_parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def add_file(source_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    folder = source_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )
    # Streams ignore hidden files, so writing to one and then renaming it prevents partial reads.
    pq.write_table(arrow_table, folder / ".arriving")
    (folder / ".arriving").rename(
        folder / f"part-{len(list(folder.iterdir())):03d}.parquet"
    )


class PipelineHarness:
    """Runs jobs against initially empty source tables and a warehouse that persists between runs."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.source_dir = folder / "source"
        self.root = folder / "warehouse"
        for table_name in INPUT_SCHEMAS:
            add_file(self.source_dir, table_name, [])

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.source_dir), str(self.root))

    def receive(self, **tables: Iterable[dict]) -> None:
        for table_name, rows in tables.items():
            add_file(self.source_dir, table_name, rows)

    def run(self, job, **options) -> DataFrame:
        return job(self.spark, str(self.source_dir), str(self.root), **options)

    def stored(self, table_name: str, *columns: str) -> list:
        return values(self.warehouse.read(table_name), *columns)


@contextmanager
def configured(spark: SparkSession, conf: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if a single column is requested, sorted with nulls first."""
    rows = _sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def query_duckdb(source_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = source_dir / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_spec(result_df: DataFrame, spec_name: str, source_dir: Path) -> None:
    assert_same_table(
        result_df.toArrow(), query_duckdb(source_dir, load_spec_sql(spec_name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error due to summation order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.column_names}\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else one == other
    )
