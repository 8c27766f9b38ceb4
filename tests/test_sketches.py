"""Test that approximate results stay within their documented error bounds."""

import numpy as np

from pacehouse.analytics import sketches
from pacehouse.operators.id_filter import build_id_filter, probe_id_filter
from pacehouse.scratch import materialize
from tests.support import call, query_duckdb, values

MONTH_SQL_TEMPLATE = "date_trunc('month', timezone('UTC', {}))::DATE"


def test_distinct_counts_are_within_five_percent(spark, any_tables):
    exact = query_duckdb(
        any_tables,
        """WITH days AS (SELECT *, timezone('UTC', start_datetime)::DATE AS day FROM activities), placed AS (
               SELECT *, unnest([day - dayofweek(day)::INT, date_trunc('month', day)::DATE]) AS period,
                   unnest(['Weekly', 'Monthly']) AS granularity
               FROM days)
           SELECT period, granularity, count(*) AS n, count(DISTINCT athlete_id) AS athletes, count(DISTINCT id) AS ids
           FROM placed GROUP BY ALL""",
    ).to_pylist()
    estimates = {
        row[:2]: row[2:]
        for row in values(sketches.approx_active_athletes(spark, str(any_tables)))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        row_count, athlete_count, id_count = estimates[
            row["period"], row["granularity"]
        ]
        assert row_count == row["n"]
        assert abs(athlete_count - row["athletes"]) <= 0.05 * row["athletes"]
        assert abs(id_count - row["ids"]) <= 0.05 * row["ids"]


def test_pace_quantiles_are_within_one_percent_rank_error(spark, any_tables):
    exact = query_duckdb(
        any_tables,
        f"""SELECT {MONTH_SQL_TEMPLATE.format("start_datetime")} AS month, list((time / 60) / (distance / 1000)) AS paces
            FROM activities WHERE start_datetime IS NOT NULL AND distance > 0 AND time > 0 GROUP BY month""",
    )
    paces = {row["month"]: np.array(row["paces"]) for row in exact.to_pylist()}
    estimates = values(sketches.approx_pace_quantiles(spark, str(any_tables)))
    assert [row[:2] for row in estimates] == [
        (month, q) for month in sorted(paces) for q in (0.1, 0.5, 0.9, 0.99)
    ]
    for month, quantile, run_count, pace in estimates:
        assert run_count == len(paces[month])
        assert (
            (paces[month] < pace).mean() - 0.01
            <= quantile
            <= (paces[month] <= pace).mean() + 0.01
        )


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, any_tables):
    exact = query_duckdb(
        any_tables,
        """SELECT id, count(*) AS n, id IN (SELECT id FROM activities) AS is_stored
           FROM raw_activities WHERE id IS NOT NULL GROUP BY id ORDER BY id""",
    ).to_pandas()
    probed = (
        sketches.approx_stored_id_filter(spark, str(any_tables))
        .orderBy("id")
        .toPandas()
    )
    assert probed["id"].equals(exact["id"]) and probed["raw_rows"].equals(exact["n"])
    assert probed["maybe_stored"][exact["is_stored"]].all()
    assert probed["maybe_stored"][~exact["is_stored"]].mean() <= 0.02


def test_large_id_filter_is_compact_with_low_false_positive_rate(spark):
    id_filter = materialize(build_id_filter(spark.range(0, 400_000, 2)))
    assert id_filter.count() * len(id_filter.columns) * 8 <= 4 * 200_000
    positives = probe_id_filter(spark.range(400_000), id_filter).where("maybe_stored")
    true_positives, false_positives = positives.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == 200_000 and false_positives < 0.005 * 200_000


def test_empty_id_filter_matches_nothing(spark):
    assert (
        values(
            probe_id_filter(spark.range(3), build_id_filter(spark.range(0))),
            "maybe_stored",
        )
        == [False] * 3
    )


def test_noisy_accounts_are_detected_when_accounts_outnumber_counters(site):
    heavy_hitters = {-1: 10_000, -2: 610, -3: 290}
    athletes = [
        athlete for athlete, count in heavy_hitters.items() for _ in range(count)
    ] + list(range(19_100))
    site.receive(
        webhook_events=[
            call(n, "2024-01-31 23:59", athlete) for n, athlete in enumerate(athletes)
        ]
    )
    detected = values(
        site.run(sketches.approx_noisy_accounts),
        "athlete_id",
        "month_rows",
        "approx_rows",
    )
    assert [row[:2] for row in detected] == [(-2, 30_000), (-1, 30_000)]
    assert all(
        abs(estimate - heavy_hitters[athlete]) <= 300
        for athlete, _, estimate in detected
    )


def test_noisy_accounts_include_all_above_two_percent_and_none_below_one(
    spark, any_tables
):
    exact = query_duckdb(
        any_tables,
        f"""SELECT {MONTH_SQL_TEMPLATE.format("published_at")} AS month, athlete_id, count(*) / sum(count(*)) OVER months AS share
            FROM webhook_events GROUP BY month, athlete_id WINDOW months AS (PARTITION BY month)""",
    ).to_pylist()
    detected = set(
        values(
            sketches.approx_noisy_accounts(spark, str(any_tables)),
            "month",
            "athlete_id",
        )
    )
    assert {
        (row["month"], row["athlete_id"]) for row in exact if row["share"] > 0.02
    } <= detected
    assert {
        (row["month"], row["athlete_id"]) for row in exact if row["share"] >= 0.01
    } >= detected
