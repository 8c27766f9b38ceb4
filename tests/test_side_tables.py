"""Test the tables that jobs write in addition to their returned result."""

from datetime import date
from pathlib import Path

from pacehouse.monitoring.quality import activity_quality_checks
from pacehouse.plans.deletion import webhook_delete_apply
from pacehouse.plans.erasure import ATHLETE_TABLES, athlete_erasure
from pacehouse.plans.ingest import (
    flatten_with_quarantine,
    landed_json_ingest,
    webhook_event_parse,
)
from pacehouse.plans.maintenance import activity_table_by_month, activity_upsert_latest
from pacehouse.sources.warehouse import Warehouse
from tests.support import (
    activity,
    assert_same_table,
    parse_utc,
    call,
    to_json_line,
    get_query_plan,
    query_duckdb,
    record,
    values,
)


def test_incomplete_records_are_quarantined_with_original_fields(site):
    site.receive(
        raw_activities=[
            record(1, "2024-01-01"),
            record(None, "2024-01-02", distance=None, name="Dusk"),
        ]
    )
    site.run(flatten_with_quarantine)
    assert site.stored("flat_records", "id") == [1]
    assert site.stored("quarantined_records", "name", "missing_fields") == [
        ("Dusk", "id,distance")
    ]


def test_invalid_lines_are_quarantined_with_raw_text(site):
    # The truncated line is synthetic test data.
    lines = [to_json_line(record(1, "2024-01-01")), '{"id": 2}', '{"id": 3']
    site.receive(
        landed_lines=[
            dict(line_id=n, athlete_id=1, file_name="day", line=lines[n])
            for n in range(3)
        ]
    )
    site.run(landed_json_ingest)
    assert site.stored("landed_records", "id", "end_datetime") == [
        (1, parse_utc("2024-01-01 00:30"))
    ]
    assert site.stored("quarantined_lines", "line", "file_name", "status") == [
        (lines[1], "day", "incomplete"),
        (lines[2], "day", "malformed"),
    ]


def test_malformed_payloads_are_quarantined_byte_for_byte(site):
    # The non-UTF-8 payload is synthetic test data.
    malformed = call(2, "2024-01-01") | {"payload": b'{"title": "\xff"}'}
    site.receive(
        webhook_events=[call(1, "2024-01-01", object_id=5), malformed, malformed]
    )
    site.run(webhook_event_parse)
    assert site.stored("typed_webhook_events", "message_id", "object_id") == [
        (1, 5),
        (2, None),
    ]
    assert site.stored("quarantined_payloads", "payload") == [malformed["payload"]]


def test_failing_rows_are_stored_with_violated_rules(site):
    valid_row = activity(1, "2024-01-01", end_datetime=parse_utc("2024-01-01 00:30"))
    site.receive(
        activities=[
            valid_row,
            valid_row | {"id": 2, "distance": -1.0, "end_longitude": 181.0},
        ]
    )
    site.run(activity_quality_checks)
    assert site.stored("failing_activities", "id", "broken_rules") == [
        (2, ["negative_measure", "coordinate_range"])
    ]


def test_upserts_and_deletes_are_persisted(site):
    site.receive(
        activities=[
            activity(1, "2024-01-01"),
            activity(2, "2024-01-02"),
            activity(3, "2024-01-03", athlete_id=2),
        ],
        raw_activities=[record(1, "2024-01-01", distance=7.0)],
        webhook_events=[
            call(
                id,
                "2024-02-01",
                object_type="activity",
                aspect_type="delete",
                object_id=id,
            )
            for id in (2, 3)
        ],
    )
    assert values(site.run(activity_upsert_latest), "id", "action") == [
        (1, "updated"),
        (2, "kept"),
        (3, "kept"),
    ]
    site.run(webhook_delete_apply)
    assert values(site.run(activity_upsert_latest), "id", "action") == [
        (1, "unchanged"),
        (3, "kept"),
    ]
    assert site.stored("activities", "id", "distance") == [(1, 7), (3, 5000)]


def test_monthly_table_is_partitioned_by_month_and_overwritten_on_rerun(site):
    site.receive(
        activities=[
            activity(1, "2024-01-31 23:59"),
            activity(2, "2024-02-01"),
            activity(3, None),
        ]
    )
    site.run(activity_table_by_month)
    site.run(activity_table_by_month)
    table = site.warehouse.table("activities_by_month")
    assert len(list(Path(table.live_commits()[0].path).glob("month=*"))) == 3
    assert values(table.read(), "id", "month") == [
        (1, date(2024, 1, 1)),
        (2, date(2024, 2, 1)),
        (3, None),
    ]
    assert "PartitionFilters: [isnotnull(month" in get_query_plan(
        table.read().where("month = '2024-02-01'")
    )


def test_skewed_month_partition_is_written_by_multiple_tasks(site, as_if_large):
    site.receive(activities=[activity(id, "2024-01-15") for id in range(100)])
    assert values(site.run(activity_table_by_month), "row_count") == [100]
    assert len(site.warehouse.read("activities_by_month").inputFiles()) == 4


def test_erasure_retains_exactly_the_rows_of_other_athletes(
    spark, awkward_tables, tmp_path
):
    report = athlete_erasure(spark, str(awkward_tables), str(tmp_path))
    erased_ids = sorted(set(values(report, "athlete_id")))
    warehouse = Warehouse(spark, str(awkward_tables), str(tmp_path))
    assert erased_ids and len(ATHLETE_TABLES) == 7
    for table_name in ATHLETE_TABLES:
        expected = query_duckdb(
            awkward_tables,
            f"SELECT * FROM {table_name} WHERE athlete_id NOT IN {erased_ids}",
        )
        assert_same_table(warehouse.read(table_name).toArrow(), expected)
