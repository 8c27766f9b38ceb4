"""Example-based tests for each job, with expected results calculated by hand rather than by its SQL."""

from datetime import date
from typing import NamedTuple

import pytest

from pacehouse.jobs import JOBS
from tests.support import (
    PipelineHarness,
    activity,
    parse_utc,
    audit_event,
    call,
    record,
    state,
    values,
)


class Example(NamedTuple):
    """Input ``tables`` and the ``expected`` values of ``columns`` in output rows matching ``where``."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def jan(day: int) -> date:
    return date(2024, 1, day)


def make_fetched_record(
    activity_id: int, start: str, fetched_at: str, **fields
) -> dict:
    return record(activity_id, start, fetched_at=parse_utc(fetched_at), **fields)


def notice(event_id: int, arrived_at: str, file_name: str | None) -> dict:
    return dict(
        event_id=event_id,
        arrived_at=parse_utc(arrived_at),
        bucket="staging",
        name=file_name,
    )


def make_activity_starting_at(
    activity_id: int,
    athlete_id: int,
    latitude: float,
    longitude: float,
    start_time: str = "08:00",
    **fields,
) -> dict:
    return activity(
        activity_id,
        f"2024-01-01 {start_time}",
        athlete_id,
        start_latitude=latitude,
        start_longitude=longitude,
        **fields,
    )


def make_create_event(activity_id: int, published_at: str) -> dict:
    return call(
        activity_id,
        published_at,
        object_type="activity",
        aspect_type="create",
        object_id=activity_id,
    )


# 5 km on Saturday Jan 6, 10 km on Jan 7, 2 km on Jan 8, and 3 km on Monday Jan 22.
SAMPLE_ACTIVITIES = [
    activity(day, f"2024-01-{day:02d}", distance=1000.0 * km)
    for day, km in {6: 5, 7: 10, 8: 2, 22: 3}.items()
]

# All records are behind the watermark: 1 is loaded, 2 is staged, and 3 and 4 were missed.
BEHIND_WATERMARK_INPUTS = dict(
    sync_states=[state(1, "2024-01-20")],
    raw_activities=[record(id, "2024-01-18") for id in (1, 2, 3)]
    + [record(4, "2024-01-10")],
    activities=[activity(1, "2024-01-18")],
    staged_activities=[activity(2, "2024-01-18", file_name="a")],
)

# A webhook event, its redelivery, the sender's retry an hour later, and an event with a null payload.
WEBHOOK_EVENTS = [
    call(id, f"2024-01-01 {hour}:59") for id, hour in [(1, 10), (1, 10), (2, 11)]
]
WEBHOOK_EVENTS.append(call(3, "2024-01-01 11:00") | {"payload": None})

EXAMPLES = {
    "activity_staging_view": Example(
        dict(activities=SAMPLE_ACTIVITIES[:1]),
        "activity_id distance time",
        [(6, 5000, 1800)],
    ),
    "activity_unit_conversion": Example(
        dict(
            activities=[
                activity(
                    1,
                    "2024-01-06 23:59",
                    distance=7005.0,
                    time=3725,
                    elevation_gain=15.55,
                )
            ]
        ),
        "distance_km elapsed_time_mins elevation_gain_km activity_date",
        [(7.01, 62.08, 0.0156, jan(6))],
    ),
    "monthly_summary": Example(
        dict(activities=SAMPLE_ACTIVITIES),
        "period total_distance_km total_runs average_pace_mins_per_km",
        [(jan(1), 20, 4, 6)],
    ),
    "sport_summary_mart": Example(
        dict(
            activities=SAMPLE_ACTIVITIES[:2],
            raw_activities=[
                make_fetched_record(
                    7, "2024-01-07", f"2024-02-0{day}", sport_type=sport
                )
                for day, sport in enumerate(["Run", " RIDE", " "], start=1)
            ],
        ),
        "sport total_distance_km average_pace_mins_per_km",
        [("ride", 10, 3), ("unknown", 5, 6)],
        "granularity = 'Monthly'",
    ),
    "calendar_rollup_mart": Example(
        dict(activities=[*SAMPLE_ACTIVITIES, activity(1, "2024-04-01", athlete_id=2)]),
        "granularity total_runs active_athletes",
        [("All", 5, 2), ("Quarterly", 1, 1), ("Quarterly", 4, 1), ("Yearly", 5, 2)],
        "granularity != 'Daily'",
    ),
    "outing_summary_mart": Example(
        dict(
            activities=[
                *SAMPLE_ACTIVITIES[:1] * 2,
                activity(9, "2024-01-06 00:00:30"),
                activity(10, "2024-01-06 09:00"),
            ]
        ),
        "granularity total_runs total_distance_km",
        [("Monthly", 2, 10), ("Weekly", 2, 10)],
    ),
    "load_staged_files": Example(
        dict(
            activities=SAMPLE_ACTIVITIES[:1],
            staged_activities=[activity(id, None, file_name="a") for id in (6, 7, 7)],
        ),
        "id start_datetime",
        [(6, parse_utc("2024-01-06")), (7, None), (7, None)],
    ),
    "activity_version_history": Example(
        dict(
            raw_activities=[
                make_fetched_record(1, "2024-01-01", f"2024-02-0{day}", name=name)
                for day, name in enumerate("aaba", 1)
            ]
        ),
        "version name valid_to",
        [
            (1, "a", parse_utc("2024-02-03")),
            (2, "b", parse_utc("2024-02-04")),
            (3, "a", None),
        ],
    ),
    "webhook_intake_stream": Example(
        dict(webhook_events=WEBHOOK_EVENTS),
        "message_id payload_bytes",
        [(1, 2), (1, 2), (2, 2), (3, None)],
    ),
    "stream_webhook_dedup": Example(
        dict(webhook_events=WEBHOOK_EVENTS),
        "message_id deliveries last_published_at",
        [(1, 3, parse_utc("2024-01-01 11:59"))],
    ),
    "stream_webhook_hourly_counts": Example(
        dict(webhook_events=WEBHOOK_EVENTS),
        "kind hour_start messages",
        [
            ("malformed", parse_utc("2024-01-01 11:00"), 1),
            *(("other", parse_utc(f"2024-01-01 {hour}:00"), 1) for hour in (10, 11)),
        ],
    ),
    "activity_column_profile": Example(
        dict(
            activities=[
                activity(1, "2024-01-01", distance=metres)
                for metres in (0.0, 3.0, 6.0, None)
            ]
        ),
        "row_count null_count zero_count max_value mean_value stddev_value",
        [(4, 1, 1, 6, 3, 3)],
        "column_name = 'distance'",
    ),
    "mart_duplicate_inflation": Example(
        dict(
            activities=[
                *SAMPLE_ACTIVITIES[:2],
                activity(6, "2024-01-09", distance=1000.0),
            ]
        ),
        "period total_runs surplus_runs total_km surplus_km",
        [
            (date(2023, 12, 31), 1, 0, 5, 0),
            (jan(1), 3, 1, 16, 1),
            (jan(7), 2, 1, 11, 1),
        ],
    ),
    "blocked_batch_report": Example(
        dict(
            sync_states=[state(1, "2024-01-02")],
            activities=[activity(4, None)],
            raw_activities=[
                record(id, f"2024-01-0{id}", distance=None, max_speed=None)
                for id in (1, 6, 7)
            ]
            + [record(id, "2024-01-03") for id in (3, 3, 4)],
        ),
        "batch_rows bad_rows rows_held_back first_bad_id first_bad_field",
        [(5, 2, 2, 6, "distance")],
    ),
    "late_records_missed": Example(
        BEHIND_WATERMARK_INPUTS,
        "id seconds_behind_mark",
        [(3, 2 * 86400), (4, 10 * 86400)],
    ),
    "lookback_window_tradeoff": Example(
        BEHIND_WATERMARK_INPUTS,
        "lookback_hours rows_reread ids_recovered ids_still_missed",
        [(24, 0, 0, 2), (168, 3, 1, 1), (720, 4, 2, 0)],
        "lookback_hours BETWEEN 24 AND 720",
    ),
    "source_table_reconciliation": Example(
        dict(
            activities=SAMPLE_ACTIVITIES[:3],
            raw_activities=[
                record(5, "2024-01-05"),
                record(6, "2024-01-06"),
                record(7, "2024-01-07", elapsed_time=0),
            ],
        ),
        "id status differing",
        [
            (5, "source_only", None),
            (6, "same", None),
            (7, "different", "distance,time"),
            (8, "table_only", None),
        ],
    ),
    "staging_file_audit": Example(
        dict(
            activities=[activity(0, None)],
            staged_activities=[
                activity(id, None, file_name=name) for id, name in enumerate("abc")
            ],
            file_events=[
                notice(1, "2024-01-01", "b"),
                notice(1, "2024-01-01", "b"),
                notice(2, "2024-01-01", "C"),
            ],
        ),
        "file_name status notices",
        [
            ("C", "missing_file", 1),
            ("a", "loaded", 0),
            ("b", "waiting", 1),
            ("c", "unannounced", 0),
        ],
    ),
    "ingest_funnel_by_day": Example(
        BEHIND_WATERMARK_INPUTS
        | dict(
            webhook_events=[
                make_create_event(id, "2024-01-19") for id in (1, 1, 2, 3, 4, 5)
            ]
        ),
        "day announced stored staged fetched lost",
        [(jan(19), 5, 1, 1, 2, 1)],
    ),
    "ingest_latency_by_day": Example(
        dict(
            raw_activities=[
                make_fetched_record(day, f"2024-01-0{day}", "2024-01-05 00:30")
                for day in (2, 4, 4, 5)
            ]
        ),
        "day arrivals late_arrivals p50_seconds p95_seconds",
        [(jan(5), 3, 1, 86400, 3 * 86400)],
    ),
    "mart_refresh_lag": Example(
        dict(
            file_events=[
                notice(event_id, f"2024-01-01 10:0{event_id}", "a")
                for event_id in (1, 5, 6)
            ]
            + [notice(2, "2024-01-01", None)],
            audit_events=[audit_event(7, "2024-01-01 10:03", "query")]
            + [audit_event(event_id, "2024-01-01 10:05") for event_id in (9, 8)],
        ),
        "event_id trigger_event_id lag_seconds",
        [(1, 8, 240), (5, 8, 0), (6, None, None)],
    ),
    "refresh_trigger_audit": Example(
        dict(
            audit_events=[
                *[audit_event(1, "2024-01-01", tableId="activities")] * 2,
                audit_event(2, "2024-01-01", tableId="other", error="quota"),
                audit_event(3, "2024-01-01", tableId="other"),
                audit_event(4, "2024-01-01", "query"),
            ]
        ),
        "all_events triggers failed_loads other_table_loads useful_loads",
        [(4, 3, 1, 1, 1)],
    ),
    "period_restatement_report": Example(
        dict(
            raw_activities=[
                make_fetched_record(1, "2024-01-10", "2024-01-10"),
                make_fetched_record(1, "2024-01-10", "2024-02-03", distance=5500.0),
                make_fetched_record(2, "2024-01-10", "2024-02-01", distance=2000.0),
                make_fetched_record(
                    3, "2024-01-10", "2024-01-31 23:59", distance=3000.0
                ),
                make_fetched_record(3, "2024-02-10", "2024-02-11", distance=3000.0),
            ]
        ),
        "runs_at_close km_at_close runs_now km_now added_km removed_km edited_km",
        [(1, 3, 1, 3, 0, 0, 0), (2, 8, 2, 7.5, 2, 3, 0.5)],
        "granularity = 'Monthly'",
    ),
    "athlete_weekly_trend": Example(
        dict(activities=SAMPLE_ACTIVITIES),
        "week km change_km change_ratio",
        [
            (date(2023, 12, 31), 5, None, None),
            (jan(7), 12, 7, 1.4),
            (jan(14), 0, -12, -1),
            (jan(21), 3, 3, None),
        ],
    ),
    "rolling_training_load": Example(
        dict(activities=SAMPLE_ACTIVITIES),
        "day km_7d km_28d load_ratio",
        [
            (jan(6), 5, 5, 4),
            (jan(7), 15, 15, 4),
            (jan(8), 17, 17, 4),
            (jan(22), 3, 20, 0.6),
        ],
    ),
    "activity_streaks": Example(
        dict(activities=SAMPLE_ACTIVITIES * 2),
        "first_day days distinct_ids is_longest",
        [(jan(6), 3, 3, True), (jan(22), 1, 1, False)],
    ),
    "personal_best_history": Example(
        dict(
            activities=[
                activity(i, f"2024-01-1{i}", average_speed=speed)
                for i, speed in enumerate([3.0, 2.0, 3.0, 3.5])
            ]
        ),
        "band id average_speed previous_best",
        [("5k", 0, 3, None), ("5k", 3, 3.5, 3)],
    ),
    "active_time_sessions": Example(
        dict(
            activities=[
                activity(
                    start,
                    f"2024-01-01 {start}:00",
                    end_datetime=parse_utc(f"2024-01-01 {end}:00"),
                )
                for start, end in [(10, 13), (11, 12), (13, 14), (15, 16)]
            ]
        ),
        "row_count active_seconds recorded_seconds",
        [(1, 3600, 3600), (3, 4 * 3600, 5 * 3600)],
    ),
    "cohort_retention": Example(
        dict(
            activities=[
                *SAMPLE_ACTIVITIES,
                activity(1, "2024-01-31", athlete_id=2),
                activity(2, "2024-03-01", athlete_id=2),
            ]
        ),
        "months_since cohort_size retention",
        [(0, 2, 1), (1, 2, 0), (2, 2, 0.5)],
    ),
    "training_partner_groups": Example(
        dict(
            activities=[
                make_activity_starting_at(0, athlete_id, 1.0, 1.0, start_time)
                for athlete_id, start_time in [
                    (1, "08:00"),
                    (2, "08:09"),
                    (2, "09:00"),
                    (3, "09:00"),
                    (4, "08:10"),
                ]
            ]
        ),
        "athlete_id partners group_id group_size",
        [(1, 1, 1, 3), (2, 2, 1, 3), (3, 1, 1, 3), (4, 0, 4, 1)],
    ),
    "start_location_heatmap": Example(
        dict(
            activities=[
                make_activity_starting_at(1, 1, 0.5, -0.5),
                make_activity_starting_at(2, 1, 0.51, -0.49),
                make_activity_starting_at(3, 2, 0.0, 0.0),
            ]
        ),
        "cells_per_degree cell_lat cell_lon distinct_ids athletes",
        [
            (1, 0, -1, 2, 1),
            (16, 8, -8, 2, 1),
            (256, 128, -128, 1, 1),
            (256, 130, -126, 1, 1),
        ],
    ),
    "route_shape_summary": Example(
        dict(
            activities=[
                make_activity_starting_at(
                    0, 1, 1.0, 1.0, end_latitude=end_lat, end_longitude=1.0
                )
                for end_lat in (1.001, 1.01, None)
            ]
        ),
        "shape runs mean_gap_m",
        [("loop", 1, 111.19508), ("one_way", 1, 1111.9508), ("unknown", 1, None)],
    ),
    "start_hotspot_regions": Example(
        dict(
            activities=[
                make_activity_starting_at(id, 1, cell / 256, cell / 256)
                for cell, activity_count in {1: 3, 2: 4, 3: 2, 4: 3}.items()
                for id in range(activity_count)
            ]
        ),
        "cell_lat region_lat region_cells region_starts",
        [(1, 1, 2, 7), (2, 1, 2, 7), (4, 4, 1, 3)],
    ),
    "athlete_speed_trend": Example(
        dict(
            activities=[
                activity(i, f"2024-01-1{2 * i}", average_speed=speed)
                for i, speed in enumerate([2.0, 4.0, 3.0])
            ]
        ),
        "runs mean_days mean_speed slope_per_day",
        [(3, 2, 3, 0.25)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_values(spark, tmp_path, side_by_side, name):
    def check(name):
        tables, columns, expected, predicate = EXAMPLES[name]
        harness = PipelineHarness(spark, tmp_path / name)
        harness.receive(**tables)
        actual = values(harness.run(JOBS[name]).where(predicate), *columns.split())
        assert [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in actual
        ] == expected

    side_by_side(check)
