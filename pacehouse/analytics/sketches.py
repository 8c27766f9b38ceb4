"""Approximate analytics using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import month_start, utc_date
from pacehouse.operators.id_filter import build_id_filter, probe_id_filter
from pacehouse.operators.rollup import PERIOD_KEYS, explode_periods
from pacehouse.sources.warehouse import Warehouse

# 2**14 registers per HyperLogLog sketch: at most 16 KB, with a standard error of 0.8%.
HLL_BITS = 14

PACE_QUANTILES = (0.1, 0.5, 0.9, 0.99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Minimum estimated share of the month's calls for an account to be reported.
HEAVY_HITTER_THRESHOLD = 0.015
# This many counters keep the estimation error below 0.2% of the month's calls.
TRACKED_ACCOUNTS = 2000


def approx_active_athletes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct athletes and activities per week and month, within 5%, by merging stored daily sketches."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    daily_sketches = (
        warehouse.read("activities")
        .groupBy(utc_date("start_datetime").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("athlete_id", HLL_BITS).alias("athletes"),
            F.hll_sketch_agg("id", HLL_BITS).alias("ids"),
        )
    )
    return (
        explode_periods(warehouse.table("daily_sketches").replace(daily_sketches))
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("approx_athletes"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def approx_pace_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate quantiles of each month's pace distribution, in minutes per kilometre."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    pace = F.expr("try_divide(time / 60, distance / 1000)")
    quantiles = F.lit(list(PACE_QUANTILES))
    return (
        activities.where("start_datetime IS NOT NULL AND distance > 0 AND time > 0")
        .groupBy(month_start(utc_date("start_datetime")).alias("month"))
        .agg(
            F.count("*").alias("runs"),
            F.percentile_approx(pace, quantiles, QUANTILE_ACCURACY).alias("paces"),
        )
        .selectExpr("month", "runs", "posexplode(paces) AS (position, pace)")
        .select("month", quantiles[F.col("position")].alias("quantile"), "runs", "pace")
    )


def approx_stored_id_filter(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored ids and check every source id using only that filter.

    An id with ``maybe_stored`` false is guaranteed to be new and can skip the exact check.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    id_filter = warehouse.table("stored_id_filter").replace(
        build_id_filter(warehouse.read("activities"))
    )
    records = warehouse.read("raw_activities").where("id IS NOT NULL")
    return probe_id_filter(
        records.groupBy("id").agg(F.count("*").alias("raw_rows")), id_filter
    )


def approx_noisy_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each month's heavy-hitter accounts by webhook call volume, using a frequent-items sketch.

    Every account above 2% of the month's calls is reported, and none below 1%.
    """
    events = Warehouse(spark, source_dir, warehouse_dir).read("webhook_events")
    # At most 100 accounts can reach 1%, so the top 100 include every heavy hitter.
    top_k = F.expr(f"approx_top_k(athlete_id, 100, {TRACKED_ACCOUNTS}) AS top")
    return (
        events.groupBy(month_start(utc_date("published_at")).alias("month"))
        .agg(F.count("*").alias("month_rows"), top_k)
        .selectExpr("month", "month_rows", "inline(top) AS (athlete_id, approx_rows)")
        .where(F.col("approx_rows") >= F.col("month_rows") * HEAVY_HITTER_THRESHOLD)
        .select("month", "athlete_id", "month_rows", "approx_rows")
    )
