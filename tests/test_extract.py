import json

import pytest

from pacehouse.errors import StageError
from pacehouse.plans.elt import elt_end_to_end
from pacehouse.plans.extract import (
    extract_increment,
    extract_state_commit,
    extract_with_lookback,
    fetch_after_watermark,
)
from pacehouse.plans.maintenance import state_mark_repair
from pacehouse.sources.sync_state import get_valid_watermarks
from tests.support import activity, parse_utc, get_query_plan, record, state, values


def read_state_documents(site) -> dict[int, dict]:
    return {
        athlete_id: json.loads(document)
        for athlete_id, document in site.stored("sync_states")
    }


def test_extract_stages_flattened_batch_keeping_duplicates_and_skipping_existing_ids(
    site,
):
    site.receive(
        sync_states=[state(1, "2024-01-01 11:00", expires_at=17, scopes=["read"])],
        activities=[activity(100, "2024-01-05 07:00")],
        raw_activities=[
            record(99, "2024-01-01 11:00"),
            record(100, "2024-01-05 07:00"),
            record(101, "2024-01-06 08:00", start_latlng={"lat": 51.5, "lon": -0.12}),
            record(102, "2024-01-07 23:30", elapsed_time=3725),
            record(104, "2024-03-31 10:00", elapsed_time=0),
            *[record(105, "2024-02-01 06:00", elapsed_time=900)] * 2,
        ],
    )
    assert values(
        site.run(extract_increment), "id", "time", "start_latitude", "end_datetime"
    ) == [
        (101, 1800, 51.5, parse_utc("2024-01-06 08:30")),
        (102, 3725, None, parse_utc("2024-01-08 00:32:05")),
        (104, None, None, None),
        *[(105, 900, None, parse_utc("2024-02-01 06:15"))] * 2,
    ]
    assert read_state_documents(site)[1] == dict(
        expires_at=17, scopes=["read"], last_activity_dt="2024-02-01T06:15:00+00:00"
    )

    # Record 104 has no end time and is still after the watermark, but must not be staged again.
    assert site.run(extract_increment).isEmpty()
    assert (
        site.stored("staged_activities", "file_name")
        == ["1/activity_2024-02-01_06-15-00.parquet"] * 5
    )
    assert site.warehouse.table("sync_states").version == 1


def test_extract_stages_rows_and_advances_watermark_only_for_valid_batches(site):
    states = [state(athlete_id, "2024-01-01") for athlete_id in (1, 2, 3, 4)] + [
        {"athlete_id": 5, "document": "{}"}
    ]
    site.receive(
        sync_states=states,
        raw_activities=[
            record(10, "2024-01-02", athlete_id=1),
            record(20, "2024-01-02", athlete_id=2),
            record(21, "2024-01-03", athlete_id=2, distance=None),
            record(30, "2024-01-02", athlete_id=3, elapsed_time=0),
            record(40, "2023-01-02", athlete_id=4, distance=None),
            record(50, "2024-01-02", athlete_id=5),
        ],
    )
    statuses = values(site.run(extract_state_commit), "athlete_id", "status")
    assert statuses == [
        (1, "staged"),
        (2, "invalid"),
        (3, "no_end_time"),
        (4, "nothing_new"),
        (5, "no_state"),
    ]
    assert site.stored("staged_activities", "id") == [10]
    assert site.stored("sync_states")[1:] == [
        (row["athlete_id"], row["document"]) for row in states[1:]
    ]


def test_lookback_recovers_late_records_once_without_rewinding_watermark(site):
    site.receive(
        sync_states=[state(1, "2024-01-10")],
        raw_activities=[
            record(1, "2024-01-03"),
            record(2, "2024-01-04"),
            record(3, "2024-01-05", max_speed=None),
        ],
    )
    assert values(site.run(extract_with_lookback), "id", "recovered") == [(2, True)]
    assert site.run(extract_with_lookback).isEmpty()
    assert site.stored("staged_activities", "id") == [2]
    assert site.stored("quarantined_records", "id", "missing_fields") == [
        (3, "max_speed")
    ]
    assert read_state_documents(site) == {
        1: {"last_activity_dt": "2024-01-10T00:00:00+00:00"}
    }


def test_min_watermark_filter_is_pushed_down_to_scan(site, as_if_large):
    site.receive(sync_states=[state(1, "2024-01-10"), state(2, "2024-03-01")])
    warehouse = site.warehouse
    fetched_df = fetch_after_watermark(
        warehouse.read("raw_activities"),
        get_valid_watermarks(warehouse.read("sync_states")),
    )
    assert "GreaterThan(start_date,2024-01-" in get_query_plan(fetched_df)


def test_repair_fixes_incorrect_and_missing_watermarks_and_preserves_other_keys(site):
    # The second document is intentionally truncated.
    site.receive(
        sync_states=[
            state(1, "2030-01-01", expires_at=17),
            {"athlete_id": 2, "document": '{"expires_at": 1, "la'},
        ],
        activities=[
            activity(
                n,
                "2024-01-05",
                athlete_id=n,
                end_datetime=parse_utc("2024-01-05 01:00"),
            )
            for n in (1, 2, 3)
        ],
    )
    assert values(site.run(state_mark_repair), "status") == [
        "ahead",
        "no_state",
        "no_state",
    ]
    repaired_state = {"last_activity_dt": "2024-01-05T01:00:00+00:00"}
    assert read_state_documents(site) == {
        1: repaired_state | {"expires_at": 17},
        2: repaired_state,
        3: repaired_state,
    }


def test_successive_pipeline_runs_load_incrementally(site):
    site.receive(
        sync_states=[state(1, "2024-01-01")], raw_activities=[record(1, "2024-01-02")]
    )
    assert values(site.run(elt_end_to_end), "total_runs") == [1, 1]
    site.receive(raw_activities=[record(1, "2024-01-03"), record(2, "2024-01-04")])
    assert values(site.run(elt_end_to_end), "total_runs") == [2, 2]
    assert site.stored("activities", "id") == [1, 2]


def test_stage_error_includes_stage_name(site):
    (site.source_dir / "raw_activities.parquet" / "broken.parquet").write_text(
        "made up, and not Parquet"
    )
    site.receive(sync_states=[state(1, "2024-01-01")])
    with pytest.raises(StageError, match="^extract stage failed"):
        site.run(elt_end_to_end)


def test_compacted_staging_files_are_still_deduplicated_across_files(site):
    site.receive(
        staged_activities=[
            activity(1, "2024-01-02", file_name=name) for name in ("a", "b")
        ]
    )
    staging_table = site.warehouse.table("staged_activities")
    staging_table.replace(staging_table.read())
    assert values(site.run(elt_end_to_end), "total_runs") == [1, 1]
