import shutil
from datetime import date

import pytest

from pacehouse.errors import StageError
from pacehouse.plans.maintenance import activity_table_dedupe
from pacehouse.plans.transform import (
    athlete_summary_mart,
    mart_incremental_refresh,
    summary_mart_rebuild,
    weekly_summary,
)
from tests.support import activity, get_query_plan, values


def test_summary_mart_matches_hand_computed_values(spark, site):
    rows = [
        (100, "2024-01-05 07:00", 4000.0, 1500, 30.0),
        (101, "2024-01-06 08:00", 5000.0, 1800, 42.0),
        (102, "2024-01-07 23:30", 10250.0, 3725, 120.0),
        (103, "2024-01-08 12:00", 0.0, 600, 0.0),
        (104, "2024-01-31 10:00", 7005.0, None, 3.0),
        (105, "2024-02-01 06:00", 2675.0, 900, 15.5),
        (105, "2024-02-01 06:00", 2675.0, 900, 15.5),
        (201, "2024-02-02 09:00", None, 600, 10.0),
        (202, None, 1000.0, 300, 5.0),
        (203, "2024-03-04 09:00", None, 600, None),
    ]
    site.receive(
        activities=[
            activity(id, start, distance=m, time=s, elevation_gain=gain)
            for id, start, m, s, gain in rows
        ]
    )
    assert values(site.run(summary_mart_rebuild)) == [
        (None, "Monthly", 1.0, 0.005, 1, 5.0),
        (None, "Weekly", 1.0, 0.005, 1, 5.0),
        (date(2023, 12, 31), "Weekly", 9.0, 0.072, 2, 6.11),
        (date(2024, 1, 1), "Monthly", 26.26, 0.195, 5, 4.84),
        (date(2024, 1, 7), "Weekly", 10.25, 0.12, 2, 7.03),
        (date(2024, 1, 28), "Weekly", 12.37, 0.044, 4, 3.23),
        (date(2024, 2, 1), "Monthly", 5.36, 0.041, 3, 7.46),
        (date(2024, 3, 1), "Monthly", None, None, 1, 0.0),
        (date(2024, 3, 3), "Weekly", None, None, 1, 0.0),
    ]
    assert spark.sql("SELECT count(activity_id) FROM activity_staging").first()[
        0
    ] == len(rows)
    assert [path.name for path in site.root.iterdir()] == ["summary_mart"]


def test_failed_rebuild_leaves_old_mart_readable(site):
    site.receive(activities=[activity(1, "2024-01-05")])
    old_mart = values(site.run(summary_mart_rebuild))
    (site.source_dir / "activities.parquet" / "broken.parquet").write_text(
        "made up, and not Parquet"
    )
    with pytest.raises(StageError, match="^transform stage failed"):
        site.run(summary_mart_rebuild)
    assert site.stored("summary_mart") == old_mart


def test_weekly_summary_reads_four_columns_in_single_scan(spark, data_dir):
    plan = get_query_plan(weekly_summary(spark, str(data_dir / "sf0.001")))
    assert plan.count("ReadSchema") == 1
    assert (
        "ReadSchema: struct<distance:double,time:bigint,elevation_gain:double,start_datetime:timestamp>"
        in plan
    )


def test_incremental_refresh_matches_full_rebuild_after_table_rewrite(site):
    site.receive(
        activities=[
            *[activity(1, "2024-01-05")] * 2,
            activity(2, None),
            activity(3, "2023-05-01", distance=None),
        ],
        staged_activities=[
            activity(4, "2024-01-06", file_name="a"),
            activity(5, None, time=None, file_name="a"),
        ],
    )
    assert values(site.run(mart_incremental_refresh), "total_runs", "runs_added") == [
        (2, 1),
        (2, 1),
        (3, 1),
        (3, 1),
    ]
    site.run(activity_table_dedupe)
    site.receive(
        staged_activities=[activity(6, "2023-05-02", distance=None, file_name="b")]
    )
    assert (
        values(site.run(mart_incremental_refresh), "total_distance_km", "total_runs")
        == [(None, 2)] * 2
    )

    refreshed = site.stored("athlete_summary_mart")
    site.run(athlete_summary_mart)
    assert refreshed == site.stored("athlete_summary_mart")


def test_refresh_succeeds_after_superseded_folders_are_deleted(site):
    site.receive(staged_activities=[activity(1, "2024-01-06", file_name="a")])
    site.run(mart_incremental_refresh)
    site.run(athlete_summary_mart)
    for folder in site.warehouse.table("athlete_summary_mart").superseded():
        shutil.rmtree(folder)
    assert site.run(mart_incremental_refresh).isEmpty()
    assert site.stored("athlete_summary_mart", "total_runs") == [1, 1]
