"""Test the window, join and graph operators against brute-force references and on skewed data."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pacehouse import settings
from pacehouse.operators.components import connected_components
from pacehouse.operators.contacts import (
    count_contacts,
    meeting_ranges,
    build_contact_bitmaps,
)
from pacehouse.operators.dedup import drop_existing_ids
from pacehouse.operators.flatten import require_complete
from pacehouse.operators.high_water import compute_batch_watermarks
from pacehouse.operators.near_duplicates import find_duplicate_edges
from pacehouse.operators.pruning import MIN_VALUES, prune_to_batch_ranges
from pacehouse.operators.skew import lookup_join
from pacehouse.operators.timeline import (
    BLOCK_COLUMN,
    MIN,
    SUM,
    Timeline,
    split_hot_keys_into_blocks,
)
from pacehouse.scratch import materialize
from tests.support import configured, get_query_plan, record, values


def largest_group_fraction(df, *group_cols) -> float:
    sizes = values(df.groupBy(*group_cols).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = spark.range(300).selectExpr(
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id div 4 END AS key", "id"
    )
    lookup = spark.range(0, 50, 2).selectExpr("id AS key", "-id AS value")
    assert values(lookup_join(df, lookup, ["key"], how)) == values(
        df.join(lookup, "key", how)
    )


def test_lookup_join_distributes_identical_rows_across_tasks(spark, as_if_large):
    df = spark.range(0, 6400, numPartitions=32).selectExpr("7L AS id")
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": "false"},
    ):
        joined = lookup_join(df, spark.range(100), ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert largest_group_fraction(joined, "task") < 0.2


def test_timeline_splits_identical_rows_into_blocks(spark, as_if_large):
    df = spark.range(0, 6400, numPartitions=32).selectExpr("7 AS key", "0 AS position")
    assert (
        largest_group_fraction(
            split_hot_keys_into_blocks(df, ["key"], ["position"]), BLOCK_COLUMN
        )
        < 0.35
    )


def test_blockwise_timeline_matches_sequential_scan(spark, as_if_large):
    rng = Random(1)
    series = {
        key: [rng.randrange(1000) for _ in range(length)]
        for key, length in enumerate([200, 1, 3, 60])
    }
    rows = [
        (key, position, value)
        for key, numbers in series.items()
        for position, value in enumerate(numbers)
    ]
    timeline = (
        Timeline.of(
            spark.createDataFrame(rows, "key int, position int, value int"),
            ["key"],
            "position",
        )
        .running("so_far", SUM, F.col("value"))
        .running("least_later", MIN, F.col("value"), inclusive=False, backwards=True)
        .neighbour("previous", F.col("value"))
    )
    assert values(timeline.rows) == [
        (
            key,
            i,
            numbers[i],
            running_sum,
            min(numbers[i + 1 :], default=None),
            numbers[i - 1] if i else None,
        )
        for key, numbers in series.items()
        for i, running_sum in enumerate(accumulate(numbers))
    ]


@pytest.mark.parametrize("frame_rows", [7, 10_000])
def test_blockwise_watermarks_match_sequential_batch_replay(
    spark, as_if_large, frame_rows
):
    rng = Random(2)
    records = []
    for _ in range(2000):
        batch = rng.choice([150, rng.randrange(300), rng.randrange(300)])
        start = 10 * batch + rng.randrange(-60, 60)
        records.append(
            (
                rng.choice([1, 1, 2, rng.randrange(200)]),
                batch,
                start,
                start + rng.randrange(-20, 80),
            )
        )
    expected = []
    for athlete_id, history in groupby(sorted(records), lambda row: row[0]):
        watermark = 100
        for batch, batch_records in groupby(history, lambda row: row[1]):
            expected.append((athlete_id, batch, watermark))
            watermark = max(
                [watermark]
                + [end for _, _, start, end in batch_records if start > watermark]
            )

    df = spark.createDataFrame(
        records, "athlete_id bigint, batch int, start int, end int"
    ).selectExpr(
        "athlete_id",
        "timestamp_seconds(batch) AS fetched_at",
        "timestamp_seconds(least(start, end)) AS gate",
        "timestamp_seconds(end) AS end_datetime",
        "timestamp_seconds(100) AS mark",
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": frame_rows}
    ):
        watermarks = compute_batch_watermarks(df)
        actual = values(
            watermarks.selectExpr(
                "athlete_id", "unix_seconds(fetched_at)", "unix_seconds(mark_before)"
            )
        )
    assert actual == expected


def test_connected_components_handles_long_chain_and_star(spark):
    chain = Random(3).sample(range(-1000, 1000), 2000)
    star = [(5100, leaf) for leaf in range(5000, 5200)]
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, (9000, 9000), (9002, 9001)],
        "a bigint, b bigint",
    )
    with configured(spark, {settings.EDGES_PER_TASK.key: 200}):
        assert values(connected_components(edges)) == [
            *((node, -1000, 2000) for node in range(-1000, 1000)),
            *((node, 5000, 200) for node in range(5000, 5200)),
            *((node, 9001, 2) for node in (9001, 9002)),
        ]


def test_count_contacts_matches_union_of_member_meetings(spark):
    rng = Random(4)
    meetings = [
        set(rng.sample(range(400), rng.choice([1, 2, 3, 10, 90]))) for _ in range(120)
    ]
    attendance = [
        (member, meeting)
        for meeting, members in enumerate(meetings)
        for member in members
    ]
    expected = [
        (
            member,
            len(set().union(*(members for members in meetings if member in members)))
            - 1,
        )
        for member in sorted(set().union(*meetings))
    ]
    assert (
        values(
            count_contacts(spark.createDataFrame(attendance, "member int, meeting int"))
        )
        == expected
    )


def test_large_overlapping_meetings_compress_to_few_ranges(spark):
    attendance = spark.range(30_000).selectExpr(
        "id AS member", "explode(array(2, 3, 5)) AS meeting"
    )
    assert meeting_ranges(attendance.where("member % meeting = 0")).count() <= 1 + 2 + 4


def test_count_contacts_is_exact_for_large_meetings_without_join_explosion(spark):
    rng = Random(5)
    meetings = [
        set(rng.sample(range(4000), rng.choice([400, 2500]))) for _ in range(30)
    ] + [set(range(3990, 9000))]
    rows = [
        (member, meeting)
        for meeting, members in enumerate(meetings)
        for member in members
    ]
    attendance = materialize(spark.createDataFrame(rows, "member int, meeting int"))
    meeting_bits = [sum(1 << member for member in members) for members in meetings]
    contact_bits = {}
    for member, meeting in rows:
        contact_bits[member] = contact_bits.get(member, 0) | meeting_bits[meeting]
    assert values(count_contacts(attendance)) == sorted(
        (m, bits.bit_count() - 1) for m, bits in contact_bits.items()
    )
    assert build_contact_bitmaps(attendance).count() < 300_000


@pytest.mark.parametrize(
    "key", ["id", "lpad(id, 6, '0')", "date_from_unix_date(int(id))"]
)
@pytest.mark.parametrize("recent", [0, 40, MIN_VALUES + 40])
def test_scan_is_pruned_to_batch_ranges_with_outlier_keys(
    spark, as_if_large, key, recent
):
    def build_keys(condition):
        return (
            spark.range(100_000)
            .where(condition)
            .selectExpr(f"if(id = 0, NULL, {key}) AS key")
        )

    batch = build_keys(f"id IN (0, 17, 50000) OR id BETWEEN 90000 AND {90000 + recent}")
    pruned = prune_to_batch_ranges(materialize(build_keys("true")), batch, "key")
    assert (
        set(values(batch)) <= set(values(pruned))
        and pruned.count() <= 2 * batch.count()
    )
    assert "PushedFilters: [Or(" in get_query_plan(pruned)


def test_duplicate_edge_count_is_linear_when_all_recordings_match(spark):
    recordings = spark.range(5000).selectExpr(
        "id",
        "1L AS athlete_id",
        "timestamp_millis(30000 + 10 * id) AS start_datetime",
        "5000 + id / 50 AS distance",
    )
    edges = materialize(find_duplicate_edges(recordings, seconds=60, tolerance=0.03))
    assert edges.count() <= 10 * 5000
    assert values(
        connected_components(edges).select("component", "size").distinct()
    ) == [(0, 5000)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (2, False)])
def test_batch_ids_are_broadcast_only_within_limit(
    spark, as_if_large, limit, is_broadcast
):
    batch = materialize(
        spark.createDataFrame([(5,), (-1,), (-1,), (None,)], "id bigint").coalesce(1)
    )
    existing = materialize(spark.range(20_000).selectExpr("nullif(id, 0) AS id"))
    with configured(spark, {settings.MAX_BROADCAST_IDS.key: limit}):
        new_rows = drop_existing_ids(batch, existing)
    assert ("BroadcastHashJoin LeftSemi" in get_query_plan(new_rows)) == is_broadcast
    assert "LessThanOrEqual(id,5)" in get_query_plan(new_rows)
    assert values(new_rows, "id") == [None, -1, -1]


def test_require_complete_reports_invalid_record_despite_column_pruning(site):
    site.receive(
        raw_activities=[
            record(1, "2024-01-01"),
            record(2, "2024-01-02", distance=None, max_speed=None),
        ]
    )
    with pytest.raises(
        PySparkException, match="Activity 2 lacks required fields: distance,max_speed"
    ):
        require_complete(site.warehouse.read("raw_activities")).count()
