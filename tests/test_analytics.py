"""Tests for analytics edge cases that the sample data does not cover."""

from datetime import date

from pacehouse.analytics.community import weekly_leaderboard
from pacehouse.analytics.recordings import double_recording_clusters
from pacehouse.analytics.training import fitness_fatigue_curve, year_to_date_progress
from tests.support import activity, assert_matches_spec, get_query_plan, values


def test_fitness_fatigue_curve_matches_spec_across_decades(site):
    site.receive(
        activities=[
            activity(year, f"{year}-03-01")
            for year in (1969, 1970, 1971, 1990, 1993, 2024)
        ]
    )
    assert_matches_spec(
        site.run(fitness_fatigue_curve), "fitness_fatigue_curve", site.source_dir
    )


def test_prior_ytd_maps_leap_day_to_february_28(site):
    days = [
        "2022-12-31",
        "2023-02-28",
        "2023-03-01",
        "2024-02-29",
        "2025-02-28",
        "2025-03-01",
    ]
    site.receive(activities=[activity(0, day) for day in days])
    prior_ytd_by_day = dict(
        values(site.run(year_to_date_progress), "day", "prior_ytd_km")
    )
    assert [prior_ytd_by_day[date.fromisoformat(day)] for day in days] == [
        0,
        0,
        0,
        5,
        0,
        5,
    ]


def test_leaderboard_includes_ties_and_applies_partial_limit_before_shuffle(site):
    distances = [9000.0] * 9 + [8000.0] * 3 + [7000.0]
    site.receive(
        activities=[
            activity(n, "2024-01-01", n, distance=metres)
            for n, metres in enumerate(distances)
        ]
    )
    leaderboard_df = site.run(weekly_leaderboard)
    assert "10, Partial" in get_query_plan(leaderboard_df)
    assert values(leaderboard_df, "place") == [1] * 9 + [10] * 3


def test_double_recordings_cluster_transitively_within_inclusive_thresholds(site):
    recordings = [("08:00:00", 10000.0), ("08:01:00", 9700.0), ("08:02:00", 9409.0)]
    recordings += [("08:03:00.000001", 9409.0), ("08:02:00", 9126.7)]
    site.receive(
        activities=[
            activity(n, f"2024-01-01 {start}", distance=metres)
            for n, (start, metres) in enumerate(recordings)
        ]
    )
    assert values(site.run(double_recording_clusters)) == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
    ]
