"""Test that streams fed in batches, with a restart after each, produce the result expected for the full input."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from pacehouse import settings
from pacehouse.jobs import JOBS
from pacehouse.plans.extract import extract_increment
from pacehouse.schemas import INPUT_SCHEMAS
from pacehouse.streaming.chain import STAGES, chained_stage_streams
from pacehouse.streaming.extracting import (
    event_driven_elt,
    event_driven_extract,
    stream_high_water_extract,
)
from pacehouse.streaming.loading import (
    file_arrival_load_stream,
    stream_athlete_weekly_totals,
    stream_load_and_refresh,
)
from pacehouse.streaming.triggers import load_event_gate, load_triggered_mart_refresh
from pacehouse.streaming.webhooks import (
    stream_activity_lifecycle,
    stream_event_fetch_match,
    stream_trigger_bursts,
)
from tests.support import (
    PipelineHarness,
    activity,
    assert_matches_spec,
    parse_utc,
    audit_event,
    call,
    configured,
    query_duckdb,
    record,
    state,
    values,
)


def in_any_order(rows):
    return [rows[offset::3] for offset in range(3)]


def make_ordered_batcher(*sort_cols):
    def split_into_batches(rows):
        rows, batch_size = (
            sorted(rows, key=lambda row: [row[column] for column in sort_cols]),
            len(rows) // 3 + 1,
        )
        return [
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ]

    return split_into_batches


def whole_files_with_a_replay(rows):
    first_batch = [row for row in rows if row["file_name"] < "17"]
    return [first_batch, [row for row in rows if row["file_name"] >= "17"], first_batch]


@pytest.mark.parametrize(
    ("name", "streamed", "split"),
    [
        ("webhook_intake_stream", "webhook_events", in_any_order),
        ("stream_webhook_dedup", "webhook_events", in_any_order),
        ("stream_webhook_hourly_counts", "webhook_events", in_any_order),
        ("stream_trigger_bursts", "webhook_events", in_any_order),
        ("stream_activity_lifecycle", "webhook_events", in_any_order),
        ("load_event_gate", "audit_events", in_any_order),
        (
            "stream_high_water_extract",
            "raw_activities",
            make_ordered_batcher("fetched_at"),
        ),
        (
            "file_arrival_load_stream",
            "file_events",
            make_ordered_batcher("arrived_at", "event_id"),
        ),
        ("stream_load_and_refresh", "staged_activities", whole_files_with_a_replay),
        (
            "stream_athlete_weekly_totals",
            "staged_activities",
            whole_files_with_a_replay,
        ),
    ],
)
def test_incremental_runs_match_full_result(
    spark, tmp_path, awkward_tables, side_by_side, name, streamed, split
):
    def check(name, streamed, split):
        tables = {
            table: query_duckdb(awkward_tables, f"SELECT * FROM {table}").to_pylist()
            for table in INPUT_SCHEMAS
        }
        batches = split(tables.pop(streamed))
        harness = PipelineHarness(spark, tmp_path / name)
        harness.receive(**tables)
        for rows in batches:
            harness.receive(**{streamed: rows})
            result = harness.run(JOBS[name])
        assert_matches_spec(result, name, awkward_tables)

    side_by_side(check)


def test_polling_stream_ingests_files_until_stopped(spark, site):
    site.receive(audit_events=[audit_event(1, "2024-01-05")])
    with configured(spark, {settings.POLL_SECONDS.key: 1}), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(site.run, load_event_gate)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            site.receive(
                audit_events=[
                    audit_event(1, "2024-01-05"),
                    audit_event(2, "2024-01-06"),
                ]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "event_id") == [1, 2]


@pytest.mark.parametrize("job", [stream_load_and_refresh, stream_athlete_weekly_totals])
def test_load_stream_includes_rows_staged_by_extract(site, job):
    site.receive(
        sync_states=[state(1, "2024-01-01")],
        raw_activities=[record(1, "2024-01-02"), record(2, "2024-01-02")],
        staged_activities=[activity(id, "2024-01-03", file_name="a") for id in (2, 3)],
    )
    site.run(extract_increment)
    assert set(values(site.run(job), "total_runs")) == {3}


def test_late_webhook_event_merges_two_bursts(site):
    site.receive(
        webhook_events=[
            call(1, "2024-01-01 10:00"),
            call(2, "2024-01-01 10:20"),
            call(3, "2024-09-01"),
        ]
    )
    assert values(site.run(stream_trigger_bursts), "messages") == [1, 1, 1]
    site.receive(
        webhook_events=[call(4, "2024-01-01 10:10"), call(1, "2024-01-01 10:00")]
    )
    assert values(site.run(stream_trigger_bursts)) == [
        (1, parse_utc("2024-01-01 10:00"), parse_utc("2024-01-01 10:20"), 3),
        (1, parse_utc("2024-09-01"), parse_utc("2024-09-01"), 1),
    ]


def test_webhook_events_match_fetches_regardless_of_arrival_order(site):
    def make_event(id):
        return call(
            id,
            "2024-01-01 10:00",
            object_type="activity",
            aspect_type="create",
            object_id=id,
        )

    def fetch(id, time_of_day):
        return record(
            id, "2024-01-01", fetched_at=parse_utc(f"2024-01-01 {time_of_day}")
        )

    site.receive(
        webhook_events=map(make_event, (1, 3, 4)),
        raw_activities=[fetch(2, "11:00"), fetch(3, "10:30")],
    )
    assert values(site.run(stream_event_fetch_match), "message_id", "wait_seconds") == [
        (1, None),
        (3, 1800),
        (4, None),
    ]
    site.receive(
        webhook_events=[make_event(2)],
        raw_activities=[
            fetch(1, "09:59"),
            fetch(3, "10:01"),
            fetch(4, "09:58:59.9"),
            fetch(4, "11:00:00.1"),
        ],
    )
    latencies = values(site.run(stream_event_fetch_match), "message_id", "wait_seconds")
    assert latencies == [(1, -60), (2, 3600), (3, 60), (4, None)]


def test_batch_split_across_runs_uses_same_watermark(site):
    site.receive(
        sync_states=[state(1, "2024-01-01")], raw_activities=[record(1, "2024-03-01")]
    )
    site.run(stream_high_water_extract)
    site.receive(
        raw_activities=[
            record(2, "2024-02-01"),
            record(3, "2024-02-02", fetched_at=parse_utc("2024-06-02")),
        ]
    )
    assert values(site.run(stream_high_water_extract)) == [
        (1, 2, 1, parse_utc("2024-03-01 00:30"))
    ]
    assert site.stored("staged_activities", "id") == [1, 2]


def test_only_completed_load_triggers_mart_rebuild(site):
    site.receive(
        activities=[activity(1, "2024-01-05")],
        audit_events=[audit_event(1, "2024-01-05", "query_done")],
    )
    assert site.run(load_triggered_mart_refresh).isEmpty()
    site.receive(
        audit_events=[audit_event(2, "2024-01-06"), audit_event(3, "2024-01-06")]
    )
    assert values(site.run(load_triggered_mart_refresh), "total_runs") == [1, 1]
    site.receive(
        activities=[activity(2, "2024-01-05")],
        audit_events=[audit_event(4, "2024-01-07", "query_done")],
    )
    assert values(site.run(load_triggered_mart_refresh), "total_runs") == [1, 1]
    assert site.warehouse.table("summary_mart").version == 1


def test_webhook_event_propagates_to_mart_through_three_separate_streams(spark, site):
    site.receive(sync_states=[state(1, "2024-01-01")])
    with configured(spark, {settings.AUDIT_SERVICE.key: "store.example"}):
        for id in (1, 2):
            site.receive(
                raw_activities=[record(id, f"2024-01-1{id}")],
                webhook_events=[call(id, "2024-02-01")],
            )
            site.run(event_driven_extract)
            assert (
                values(site.run(file_arrival_load_stream), "status")
                == ["appended"] * id
            )
            assert values(site.run(load_triggered_mart_refresh), "total_runs") == [
                id,
                id,
            ]
        site.receive(audit_events=[audit_event(1, "2024-01-05")])
        assert values(site.run(load_event_gate), "table_id") == ["activities"] * 2
    assert site.stored("audit_events", "service_name") == [
        "store.example",
        "store.example",
        "warehouse.example",
    ]


def test_concurrent_stages_consume_upstream_events(spark, site):
    site.receive(
        sync_states=[state(1, "2024-01-01"), state(2, "2024-01-01")],
        raw_activities=[
            record(10 * athlete_id, "2024-01-02", athlete_id) for athlete_id in (1, 2)
        ],
    )
    with configured(spark, {settings.POLL_SECONDS.key: 1}), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(site.run, chained_stage_streams)
        while len(spark.streams.active) < len(STAGES) and not future.done():
            time.sleep(0.1)
        queries = {query.name: query for query in spark.streams.active}
        try:
            for athlete_id in (2, 1):
                site.receive(
                    webhook_events=[call(athlete_id, "2024-02-01", athlete_id)]
                )
                for stage in STAGES:
                    # Wait twice: the first call may return after a poll that started before the file arrived.
                    queries[stage].processAllAvailable()
                    queries[stage].processAllAvailable()
        finally:
            queries["chained_load"].stop()
    assert values(future.result().drop("file_name")) == [
        (1, 1, 1, 1, 1, 2),
        (2, 1, 1, 1, 1, 2),
    ]


def test_mart_includes_only_athletes_with_webhook_events(site):
    site.receive(
        sync_states=[state(1, "2024-01-01"), state(2, "2024-01-01")],
        raw_activities=[
            record(1, "2024-01-02", distance=1000.0),
            record(2, "2024-01-02", athlete_id=2),
        ],
        webhook_events=[call(1, "2024-02-01")] * 2,
    )
    assert values(site.run(event_driven_elt), "total_distance_km") == [1, 1]


def test_end_time_before_watermark_is_reported_but_not_persisted(site):
    site.receive(
        sync_states=[state(1, "2024-01-01 10:00")],
        raw_activities=[record(1, "2024-01-01 11:00", elapsed_time=-7200)],
        webhook_events=[call(1, "2024-02-01")],
    )
    assert values(site.run(event_driven_extract)) == [
        (1, 1, 1, parse_utc("2024-01-01 09:00"))
    ]
    assert "2024-01-01T10:00:00" in site.stored("sync_states", "document")[0]


@pytest.mark.parametrize("job", [stream_load_and_refresh, stream_athlete_weekly_totals])
def test_late_file_is_reported_and_loads_only_new_ids(site, job, caplog):
    def make_file(name, distance, *ids):
        return [
            activity(id, "2024-01-03", distance=distance, file_name=name) for id in ids
        ]

    for batch in (
        make_file("a", 1000.0, 1) + make_file("d", 9000.0, 2),
        make_file("b", 2000.0, 2, 3),
        make_file("a", 1000.0, 1),
    ):
        site.receive(staged_activities=batch)
        site.run(job)
    site.receive(
        staged_activities=make_file("c", 3000.0, 3) + make_file("e", 4000.0, 4)
    )
    site.run(job)
    assert site.stored("activities", "id", "distance") == [
        (1, 1000),
        (2, 9000),
        (3, 2000),
        (4, 4000),
    ]
    late_files = site.warehouse.read("delivered_files").where("is_late")
    assert values(late_files, "file_name", "latest_before") == [("b", "d"), ("c", "d")]
    assert caplog.text.count("1 files came after a later one") == 2


def test_out_of_order_file_event_is_flagged_as_late(site):
    site.receive(
        staged_activities=[activity(1, "2024-01-03", file_name=name) for name in "ab"]
    )
    for seq, name in ((2, "b"), (1, "a")):
        site.receive(
            file_events=[
                dict(
                    event_id=seq,
                    arrived_at=parse_utc(f"2024-01-0{seq}"),
                    bucket="s",
                    name=name,
                )
            ]
        )
        report = site.run(file_arrival_load_stream)
    assert values(report) == [(1, "a", "nothing_new", 1, 0), (2, "b", "appended", 1, 1)]
    assert site.stored("notice_outcomes", "event_id", "is_late") == [
        (1, True),
        (2, False),
    ]


def test_delete_is_applied_regardless_of_event_time_magnitude(site):
    def make_event(message_id, object_id, aspect_type, event_time):
        fields = dict(
            object_type="activity",
            object_id=object_id,
            aspect_type=aspect_type,
            event_time=event_time,
        )
        return call(message_id, "2024-01-01", **fields)

    epoch_ms = 1_704_067_300_000
    events = [
        make_event(1, 1, "create", 5),
        make_event(2, 1, "delete", epoch_ms),
        make_event(3, 2, "delete", 2**62),
    ]
    site.receive(webhook_events=events)
    lifecycles = site.run(stream_activity_lifecycle).selectExpr(
        "object_id", "status", "unix_seconds(deleted_at)"
    )
    assert values(lifecycles) == [(1, "deleted", epoch_ms), (2, "deleted", None)]
