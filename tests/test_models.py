"""Tests that the models beat their baselines on held-out data and handle edge cases and missing input."""

from datetime import date
from random import Random

import numpy as np
import pytest

from pacehouse.models.anomalies import activity_anomaly_scores
from pacehouse.models.athletes import athlete_segments
from pacehouse.models.duration import elapsed_time_estimate
from pacehouse.models.forecast import weekly_distance_forecast
from pacehouse.models.sport import (
    load_sport_model,
    predict_sports,
    sport_type_classifier,
)
from pacehouse.sources.warehouse import Warehouse
from tests.support import (
    activity,
    assert_same_table,
    parse_utc,
    query_duckdb,
    record,
    values,
)


def test_sport_classifier_error_is_at_most_one_third_of_majority_baseline(
    spark, data_dir, tmp_path
):
    source_dir = data_dir / "sf0.01"
    predictions = dict(
        values(sport_type_classifier(spark, str(source_dir), str(tmp_path)))
    )
    holdout_pdf = query_duckdb(
        source_dir,
        """WITH labels AS (
               SELECT id, nullif(lower(trim(sport_type)), '') AS label, start_date < '2024-01-01 00:00:00+00' AS early
               FROM raw_activities)
           SELECT id, min(label) AS sport, (SELECT mode(label) FROM labels WHERE early) AS commonest
           FROM labels SEMI JOIN activities USING (id)
           GROUP BY id HAVING count(DISTINCT label) = 1 AND count(*) FILTER (early) = 0""",
    ).to_pandas()
    error_rate = (holdout_pdf["id"].map(predictions) != holdout_pdf["sport"]).mean()
    assert (
        len(holdout_pdf) >= 100
        and error_rate <= (holdout_pdf["commonest"] != holdout_pdf["sport"]).mean() / 3
    )

    warehouse = Warehouse(spark, str(source_dir), str(tmp_path))
    assert values(
        warehouse.read("sport_classifier_metrics"), "accuracy"
    ) == pytest.approx([1 - error_rate])
    assert (
        dict(
            values(
                predict_sports(
                    load_sport_model(warehouse), warehouse.read("activities")
                )
            )
        )
        == predictions
    )


def test_sport_classifier_handles_zero_or_one_training_label(site):
    site.receive(
        activities=[activity(1, None), {"id": 2, "athlete_id": 1}],
        raw_activities=[
            record(1, "2024-01-01", sport_type="Ride"),
            record(3, "2023-01-01", sport_type=" "),
        ],
    )
    assert values(site.run(sport_type_classifier)) == [(1, None), (2, None)]
    site.receive(
        raw_activities=[record(4, "2023-01-01", sport_type=" RUN", distance=None)]
    )
    assert values(site.run(sport_type_classifier)) == [(1, "run"), (2, "run")]


def test_sport_classifier_predicts_rarest_of_over_100_classes(site):
    common_records = [
        record(n, "2023-01-01", sport_type=f"sport {n % 100}") for n in range(500)
    ]
    rare_records = [
        record(n, "2023-01-01", sport_type="Sail", distance=90_000.0)
        for n in range(500, 504)
    ]
    site.receive(
        raw_activities=common_records + rare_records,
        activities=[activity(1, None, distance=95_000.0)],
    )
    assert values(site.run(sport_type_classifier)) == [(1, "sail")]


def test_class_duration_factor_shrinks_less_toward_global_factor_with_more_samples(
    site,
):
    def make_activities(count, distance, factor):
        return [
            activity(
                0,
                "2023-01-01",
                distance=distance,
                average_speed=1.0,
                time=int(factor * distance),
            )
        ] * count

    site.receive(
        activities=make_activities(1000, 100.0, 1)
        + make_activities(25, 1000.0, 32)
        + make_activities(150, 10_000.0, 32)
    )
    factors_df = (
        site.run(elapsed_time_estimate)
        .selectExpr("estimated_time / distance AS factor")
        .distinct()
    )
    assert values(factors_df, "factor") == pytest.approx([1, 2, 8])


def test_forecast_diverges_gradually_from_four_week_baseline_as_history_grows(site):
    site.receive(
        activities=[activity(0, "2024-01-02", 0), activity(0, "2024-01-08", 0)]
    )
    forecasts = []
    for churned_athlete_ids in (range(0), range(1, 2), range(2, 20), range(20, 200)):
        site.receive(
            activities=[activity(n, "2023-06-01", n) for n in churned_athlete_ids]
        )
        forecasts += values(site.run(weekly_distance_forecast), "forecast_km")
    assert (
        forecasts[0] == pytest.approx(5)
        and forecasts[0] > forecasts[1] > forecasts[2] > forecasts[3] >= 0
    )


def test_duration_estimates_beat_distance_over_speed_baseline(spark, data_dir):
    estimates_pdf = (
        elapsed_time_estimate(spark, str(data_dir / "sf0.1")).toArrow().to_pandas()
    )
    holdout_pdf = estimates_pdf[
        (estimates_pdf["time"] > 0)
        & (estimates_pdf["start_datetime"] >= parse_utc("2024-01-01"))
    ]
    model_error, baseline_error = (
        (estimate / holdout_pdf["time"] - 1).abs().median()
        for estimate in (
            holdout_pdf["estimated_time"],
            holdout_pdf["distance"] / holdout_pdf["average_speed"],
        )
    )
    assert len(holdout_pdf) >= 1000 and model_error <= 0.9 * baseline_error


def test_duration_estimates_are_finite_for_all_moving_activities(spark, awkward_tables):
    estimates = elapsed_time_estimate(spark, str(awkward_tables)).toArrow()
    expected_sql = """SELECT id, distance, average_speed, start_datetime, time
                FROM activities WHERE distance > 0 AND average_speed > 0"""
    assert_same_table(
        estimates.drop_columns("estimated_time"),
        query_duckdb(awkward_tables, expected_sql),
    )
    assert all(
        0 < seconds < np.inf for seconds in estimates["estimated_time"].to_pylist()
    )


def test_duration_estimates_fall_back_to_distance_over_speed_without_training_data(
    site,
):
    site.receive(
        activities=[
            activity(1, "2024-05-01", distance=600.0, average_speed=3.0, time=None)
        ]
    )
    assert values(site.run(elapsed_time_estimate), "estimated_time") == [200]


def test_four_segments_explain_at_least_40_percent_of_variance(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    result = athlete_segments(spark, str(source_dir)).toArrow()
    expected_sql = """SELECT athlete_id, count(*) AS runs, avg(distance / 1000) AS mean_km, avg(average_speed) AS mean_speed
                FROM activities WHERE distance > 0 AND average_speed > 0 GROUP BY athlete_id"""
    assert_same_table(
        result.drop_columns("segment"), query_duckdb(source_dir, expected_sql)
    )

    athletes_pdf = result.to_pandas()
    log_features = np.log(athletes_pdf[["runs", "mean_km", "mean_speed"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(
        athletes_pdf["segment"]
    ).transform("mean")
    assert set(athletes_pdf["segment"]) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.6 * (
        scaled_features**2
    ).to_numpy().sum()


def test_athletes_with_identical_features_share_one_segment(site):
    site.receive(activities=[activity(n, None, athlete_id=n) for n in range(5)])
    assert values(site.run(athlete_segments), "segment") == [0] * 5


def test_forecasts_cover_recently_active_athletes_and_beat_previous_week_baseline(
    spark, data_dir
):
    source_dir = data_dir / "sf0.1"
    result = weekly_distance_forecast(spark, str(source_dir)).toArrow()
    expected_sql = """
        WITH days AS (SELECT *, timezone('UTC', start_datetime)::DATE AS day FROM activities WHERE distance > 0),
        active AS (
            SELECT athlete_id, day - dayofweek(day)::INT AS week, sum(distance / 1000) AS km FROM days GROUP BY ALL),
        due AS (SELECT DISTINCT athlete_id, week + unnest([7, 14, 21, 28]) AS week FROM active)
        SELECT athlete_id, week, coalesce(km, 0) AS actual_km, coalesce(before, 0) AS previous_km
        FROM due LEFT JOIN active USING (athlete_id, week)
        LEFT JOIN (SELECT athlete_id, week + 7 AS week, km AS before FROM active) USING (athlete_id, week)
        WHERE week BETWEEN '2024-01-07' AND (SELECT max(week) FROM active)"""
    assert_same_table(
        result.drop_columns("forecast_km"), query_duckdb(source_dir, expected_sql)
    )

    log_distances = np.log1p(
        result.to_pandas()[["actual_km", "previous_km", "forecast_km"]]
    )
    msle = (log_distances.sub(log_distances["actual_km"], axis=0) ** 2).mean()
    assert (
        np.isfinite(log_distances["forecast_km"]).all()
        and (log_distances["forecast_km"] >= 0).all()
    )
    assert msle["forecast_km"] <= 0.9 * msle["previous_km"]


def test_forecast_has_no_data_leakage_from_target_or_later_weeks(site):
    rng = Random(5)
    days = [
        f"2023-{month:02d}-{day:02d}"
        for month in range(7, 13)
        for day in (3, 12, 21, 30)
    ]
    site.receive(
        activities=[
            activity(0, day, n, distance=rng.uniform(1e3, 2e4))
            for day in days
            for n in range(10)
        ]
    )
    forecasts = []
    for batch in (
        [activity(1, "2024-01-08")],
        [activity(2, "2024-01-07", 2, distance=9e4), activity(3, "2024-02-01")],
    ):
        site.receive(activities=batch)
        rows = values(
            site.run(weekly_distance_forecast), "week", "athlete_id", "forecast_km"
        )
        forecasts.append([km for week, _, km in rows if week == date(2024, 1, 7)])
    assert len(forecasts[0]) == 10 and forecasts[0] == pytest.approx(forecasts[1])


def test_anomaly_scores_use_per_athlete_baseline(site):
    rng = Random(6)

    def make_activity(id, athlete_id, base_speed, **overrides):
        speed = base_speed * rng.uniform(0.9, 1.1)
        seconds = rng.randrange(1500, 4000)
        metrics = dict(
            average_speed=speed,
            maximum_speed=1.4 * speed,
            time=seconds,
            distance=speed * seconds,
        )
        return activity(id, "2024-01-01", athlete_id, **metrics | overrides)

    runner_id, cyclist_id = 1, 2
    normal_rows = [make_activity(n, runner_id, 3.0) for n in range(200)] + [
        make_activity(n, cyclist_id, 9.0) for n in range(200, 400)
    ]
    edge_case_rows = [
        make_activity(1000, runner_id, 9.0),
        make_activity(1001, cyclist_id, 9.0, maximum_speed=150.0),
        {"id": 1002, "athlete_id": 3},
    ]
    site.receive(activities=normal_rows + edge_case_rows + edge_case_rows)
    scores_df = site.run(activity_anomaly_scores)
    assert values(scores_df.where("is_anomaly"), "id", "signal") == [
        (1000, "speed"),
        (1001, "speed_spike"),
    ]
    assert values(scores_df.where("score IS NULL")) == [(3, 1002, None, None, False)]
    assert scores_df.count() == len(normal_rows + edge_case_rows)
