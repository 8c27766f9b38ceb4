import io
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacehouse.errors import StageError
from pacehouse.monitoring.quality import staging_schema_drift_report
from pacehouse.plans.load import (
    append_activities,
    drifted_file_load,
    history_backfill,
    load_files,
    load_unique_ids,
)
from pacehouse.schemas import ACTIVITY_SCHEMA, FLAT_RECORD_SCHEMA
from pacehouse.sources.sync_state import parse_watermarks
from tests.support import (
    activity,
    parse_utc,
    to_parquet_bytes,
    query_duckdb,
    record,
    values,
)


def staged(id: int, file_name: str, distance: float) -> dict:
    return activity(id, "2024-01-01", distance=distance, file_name=file_name)


def floor_to_microseconds(value):
    return value.floor("us") if isinstance(value, pd.Timestamp) else value


def iter_readable_legacy_files(source_dir):
    for file in query_duckdb(
        source_dir, "SELECT * FROM legacy_files ORDER BY file_id"
    ).to_pylist():
        try:
            yield file, pq.read_table(io.BytesIO(file["content"]))
        except pa.ArrowInvalid:
            continue


@pytest.fixture
def overlapping_files(site):
    staged_rows = [
        staged(1, "a", 2),
        staged(2, "b", 3),
        staged(2, "a", 4),
        staged(2, "a", 5),
        staged(3, "b", 6),
    ]
    site.receive(
        activities=[activity(1, "2024-01-01", distance=1.0)],
        staged_activities=staged_rows,
    )


def test_load_keeps_first_file_per_id_and_is_idempotent(site, overlapping_files):
    row_counts = [
        load_files(site.warehouse, site.warehouse.read("staged_activities")).row_count
        for _ in range(2)
    ]
    assert row_counts == [3, 0]
    assert site.stored("activities", "id", "distance") == [
        (1, 1),
        (2, 4),
        (2, 5),
        (3, 6),
    ]
    assert site.warehouse.table("activities").version == 1


def test_load_unique_ids_appends_each_id_once(site, overlapping_files):
    assert values(site.run(load_unique_ids), "id", "staged_copies") == [(2, 3), (3, 1)]
    assert site.run(load_unique_ids).isEmpty()
    assert site.stored("activities", "id", "distance") == [(1, 1), (2, 5), (3, 6)]


def test_append_fails_atomically_on_null_id(spark, site):
    df = spark.createDataFrame(
        [activity(1, None), activity(None, None)], ACTIVITY_SCHEMA
    )
    with pytest.raises(StageError, match="(?s)^load stage failed.*without an id"):
        append_activities(site.warehouse, df)
    assert site.stored("activities") == []


def test_backfill_bootstraps_empty_warehouse(site):
    updated_record = record(
        1, "2022-01-01", distance=7.0, fetched_at=parse_utc("2024-07-01")
    )
    site.receive(
        raw_activities=[
            record(1, "2022-01-01"),
            updated_record,
            record(2, "2023-01-01", elapsed_time=None),
        ]
    )
    assert values(site.run(history_backfill), "already_stored", "appended") == [(0, 1)]
    assert values(site.run(history_backfill), "already_stored", "appended") == [(1, 0)]
    assert site.stored("activities", "id", "distance") == [(1, 7)]
    assert site.stored("quarantined_records", "id") == [2]
    assert values(parse_watermarks(site.warehouse.read("sync_states"))) == [
        (1, parse_utc("2022-01-01 00:30"))
    ]


def test_drifted_files_are_conformed_to_schema_or_rejected_entirely(site):
    timestamps_ns = pa.array(
        [1_704_067_200_000_001_999, -1], pa.timestamp("ns", "Asia/Tokyo")
    )
    # All files are synthetic, and the third is intentionally truncated.
    contents = [
        to_parquet_bytes(
            time=[60.0, None],
            id=[1.0, 2.0],
            start_datetime=timestamps_ns,
            average_cadence=pa.nulls(2),
        ),
        to_parquet_bytes(id=[3, None]),
        to_parquet_bytes(id=[4])[:-5],
        to_parquet_bytes(id=pa.array([], pa.int64())),
        to_parquet_bytes(id=[2, 3, 3], time=[1, 2, 3], Distance=["x", "y", "z"]),
        to_parquet_bytes(id=[5], distance=["far"]),
    ]
    site.receive(
        legacy_files=[
            dict(file_id=n, athlete_id=7, file_name="old", content=file)
            for n, file in enumerate(contents)
        ]
    )
    assert values(
        site.run(drifted_file_load),
        "id",
        "time",
        "start_datetime",
        "distance",
        "athlete_id",
        "file_id",
    ) == [
        (1, 60, parse_utc("2024-01-01 00:00:00.000001"), None, 7, 0),
        (2, None, parse_utc("1969-12-31 23:59:59.999999"), None, 7, 0),
        (3, 2, None, None, 7, 4),
        (3, 3, None, None, 7, 4),
    ]
    assert site.stored("rejected_files", "file_id", "reason") == [
        (1, "null id"),
        (2, "not readable as Parquet"),
        (5, "distance cannot be read as double"),
    ]
    assert site.run(drifted_file_load).isEmpty()
    assert site.stored("activities", "id") == [1, 2, 3, 3]


def test_drifted_file_load_matches_sequential_load(spark, any_tables):
    seen_ids = set(
        query_duckdb(any_tables, "SELECT id FROM activities")["id"].to_pylist()
    )
    expected = Counter()
    for file, table in iter_readable_legacy_files(any_tables):
        rows = table.to_pylist()
        if all(row.get("id") is not None for row in rows):
            for row in (row for row in rows if row["id"] not in seen_ids):
                field_values = (
                    floor_to_microseconds(row.get(name))
                    for name in FLAT_RECORD_SCHEMA.names
                )
                expected[*field_values, file["athlete_id"], file["file_id"]] += 1
            seen_ids.update(row["id"] for row in rows)
    assert (
        expected
        and Counter(values(drifted_file_load(spark, str(any_tables)))) == expected
    )


def test_schema_drift_report_counts_all_readable_files_per_column(spark, any_tables):
    row_counts_by_column_type = {}
    for file, table in iter_readable_legacy_files(any_tables):
        types = {
            field.name: str(field.type).replace("[", "_").partition(",")[0]
            for field in table.schema
        }
        for name in FLAT_RECORD_SCHEMA.names:
            row_counts_by_column_type.setdefault((name, types.get(name, "absent")), {})[
                file["file_id"]
            ] = table.num_rows
    expected = sorted(
        (*key, len(files), sum(files.values()), min(files))
        for key, files in row_counts_by_column_type.items()
    )
    assert values(staging_schema_drift_report(spark, str(any_tables))) == expected
