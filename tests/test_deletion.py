"""Tests that deletions and erasures persist across later jobs and are triggered only by valid webhook events."""

import json

import pytest

from pacehouse.jobs import JOBS
from pacehouse.plans.deletion import lasting_deletion_sync, webhook_delete_apply
from pacehouse.plans.elt import elt_end_to_end
from pacehouse.plans.erasure import ATHLETE_TABLES, athlete_erasure
from pacehouse.plans.ingest import landed_json_ingest, webhook_event_parse
from pacehouse.plans.maintenance import state_mark_repair
from pacehouse.streaming.triggers import load_event_gate
from tests.support import (
    PipelineHarness,
    activity,
    parse_utc,
    audit_event,
    call,
    to_json_line,
    to_parquet_bytes,
    record,
    state,
    values,
)

DELETION_EVENT = call(
    1, "2024-02-01", 1, object_type="activity", aspect_type="delete", object_id=10
)
REVOCATION_EVENT = call(
    2, "2024-02-01", 7, object_type="athlete", updates={"authorized": "false"}
)

# Activity 10 is deleted, 11 is retained, and 70 belongs to the athlete who revokes access.
ATHLETE_BY_ACTIVITY_ID = {10: 1, 11: 1, 70: 7}


def populate_all_inputs(site: PipelineHarness) -> None:
    site.receive(
        sync_states=[state(athlete_id, "2024-01-01") for athlete_id in (1, 7)],
        raw_activities=[
            record(id, "2024-01-05", athlete_id)
            for id, athlete_id in ATHLETE_BY_ACTIVITY_ID.items()
        ],
        staged_activities=[
            activity(id, "2024-01-05", athlete_id, file_name="a")
            for id, athlete_id in ATHLETE_BY_ACTIVITY_ID.items()
        ],
        legacy_files=[
            dict(
                file_id=id,
                athlete_id=athlete_id,
                file_name="old",
                content=to_parquet_bytes(id=[id]),
            )
            for id, athlete_id in ATHLETE_BY_ACTIVITY_ID.items()
        ],
        file_events=[
            dict(
                event_id=1,
                arrived_at=parse_utc("2024-01-06"),
                bucket="staging",
                name="a",
            )
        ],
        webhook_events=[DELETION_EVENT, REVOCATION_EVENT],
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_staged_files",
        "load_unique_ids",
        "drifted_file_load",
        "history_backfill",
        "activity_upsert_latest",
        "mart_incremental_refresh",
        "elt_end_to_end",
        "event_driven_elt",
        "file_arrival_load_stream",
        "stream_load_and_refresh",
        "stream_athlete_weekly_totals",
        "chained_stage_streams",
    ],
)
def test_later_jobs_do_not_restore_deleted_activity_or_erased_athlete(
    spark, tmp_path, side_by_side, name
):
    def check_job(name):
        site = PipelineHarness(spark, tmp_path / name)
        site.receive(
            activities=[activity(10, None)],
            webhook_events=[DELETION_EVENT, REVOCATION_EVENT],
        )
        site.run(webhook_delete_apply)
        site.run(athlete_erasure)
        populate_all_inputs(site)
        site.run(JOBS[name])
        assert site.stored("activities", "id") == [11]

    side_by_side(check_job)


def test_tombstoned_rows_are_removed_or_blocked_before_deduplication(site):
    staged = [
        (10, 1, "a"),
        (10, 2, "b"),
        (10, 2, "b"),
        (10, 3, "c"),
        (11, 1, "c"),
        (70, 2, "d"),
        (71, 7, "e"),
    ]
    site.receive(
        activities=[
            activity(id, "2024-01-05", athlete_id)
            for id, athlete_id in [*ATHLETE_BY_ACTIVITY_ID.items(), (10, 1)]
        ],
        staged_activities=[
            activity(id, "2024-01-05", athlete_id, file_name=name)
            for id, athlete_id, name in staged
        ],
        webhook_events=[DELETION_EVENT, DELETION_EVENT, REVOCATION_EVENT],
    )
    assert values(site.run(lasting_deletion_sync)) == [
        (1, False, 2, 1, 1, 0, 1),
        (2, False, 0, 0, 0, 3, 3),
        (3, False, 0, 0, 1, 0, 0),
        (7, True, 1, 1, 0, 0, 0),
    ]
    assert site.stored("summary_mart", "total_runs") == [4, 4]
    site.run(lasting_deletion_sync)
    assert site.warehouse.table("activities").version == 2


def test_erasure_removes_athlete_from_all_tables(site):
    populate_all_inputs(site)
    # The line and payload are intentionally malformed.
    site.receive(
        raw_activities=[record(71, "2023-01-05", 7, distance=None)],
        landed_lines=[dict(line_id=1, athlete_id=7, file_name="day", line="{")],
        webhook_events=[call(3, "2024-01-01", 7) | {"payload": b"{"}],
    )
    for name in (
        *(
            "flatten_with_quarantine",
            "landed_json_ingest",
            "webhook_event_parse",
            "webhook_intake_stream",
        ),
        *(
            "stream_webhook_dedup",
            "event_driven_extract",
            "mart_incremental_refresh",
            "activity_table_by_month",
        ),
    ):
        site.run(JOBS[name])

    def get_athlete_ids_by_table() -> dict[str, list[int]]:
        tables = {
            name: site.warehouse.table(name).read()
            for name in site.warehouse.table_names()
        }
        return {
            name: values(df, "athlete_id")
            for name, df in tables.items()
            if "athlete_id" in df.columns
        }

    before = get_athlete_ids_by_table()
    site.run(athlete_erasure)
    after = get_athlete_ids_by_table()
    assert sum(7 in athlete_ids for athlete_ids in before.values()) == 17
    assert {name: after[name] for name in before} == {
        name: [n for n in before[name] if n != 7] for name in before
    }
    assert all(
        "month=2024-01-01" in file
        for file in site.warehouse.read("activities_by_month").inputFiles()
    )


def test_erasure_without_revocations_is_noop(site):
    site.receive(activities=[activity(1, None)], webhook_events=[DELETION_EVENT])
    assert site.run(athlete_erasure).isEmpty()
    assert {site.warehouse.table(name).version for name in ATHLETE_TABLES} == {0}


def test_rewritten_staging_files_are_not_treated_as_new(site):
    populate_all_inputs(site)
    site.receive(
        staged_activities=[activity(12, "2024-01-05", file_name="waits for its notice")]
    )
    site.run(elt_end_to_end)
    site.receive(raw_activities=[record(13, "2024-01-09")])
    site.run(JOBS["extract_increment"])
    site.run(athlete_erasure)
    site.run(elt_end_to_end)
    assert site.stored("activities", "id") == [10, 11, 13]


@pytest.mark.parametrize(
    "forgery", ['%s],"x":[1', '%s],"end":true} junk', '],"docs":[%s']
)
def test_valid_json_embedded_in_malformed_text_is_ignored(site, forgery):
    # The JSON injection payloads are synthetic.
    event = audit_event(1, "2024-01-05")
    line = to_json_line(record(1, "2024-01-01"))
    site.receive(
        activities=[
            activity(id, "2024-01-05", athlete_id)
            for id, athlete_id in ATHLETE_BY_ACTIVITY_ID.items()
        ],
        webhook_events=[
            row | {"payload": forgery.encode() % row["payload"]}
            for row in (DELETION_EVENT, REVOCATION_EVENT)
        ],
        landed_lines=[
            dict(line_id=1, athlete_id=1, file_name="day", line=forgery % line)
        ],
        audit_events=[event | {"body": forgery % event["body"]}],
        sync_states=[
            dict(
                athlete_id=1,
                document=forgery
                % json.dumps({"last_activity_dt": "2024-01-01T00:00:00Z"}),
            )
        ],
    )
    assert values(site.run(webhook_delete_apply), "id") == list(ATHLETE_BY_ACTIVITY_ID)
    assert site.run(athlete_erasure).isEmpty()
    assert values(site.run(webhook_event_parse), "well_formed") == [False, False]
    assert values(site.run(landed_json_ingest), "status") == ["malformed"]
    assert site.run(load_event_gate).isEmpty()
    assert values(site.run(state_mark_repair), "state_mark") == [None, None]
