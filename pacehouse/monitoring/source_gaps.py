"""Reports that identify and explain gaps between the source and the activity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import seconds_between
from pacehouse.operators.dedup import (
    flag_matches,
    greatest_per_key,
    get_stored_ids,
    drop_existing_ids,
)
from pacehouse.operators.flatten import REQUIRED_FIELDS, flatten, is_complete
from pacehouse.operators.skew import lookup_join
from pacehouse.plans.extract import fetch_after_watermark
from pacehouse.sources.sync_state import get_valid_watermarks
from pacehouse.sources.warehouse import Warehouse

# The activity columns that the marts depend on.
RECONCILED_COLUMNS = ("distance", "time", "elevation_gain", "start_datetime")

# Candidate lookback windows in hours: an hour, a day, a week, a month, a quarter and a year.
LOOKBACK_CHOICES = (1, 24, 168, 720, 2160, 8760)


def blocked_batch_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each athlete whose extract fails, report the first invalid record and field and count blocked valid rows."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = warehouse.read("raw_activities")
    batches = fetch_after_watermark(
        records, get_valid_watermarks(warehouse.read("sync_states"))
    )
    stored_ids = get_stored_ids(warehouse.read("activities"), batches)
    flagged = flag_matches(
        batches, stored_ids, "is_stored", skewed_like=records
    ).withColumn("is_bad", ~is_complete())

    null_checks = [
        F.when(
            F.col(name).isNull(),
            F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("field")),
        )
        for rank, name in enumerate(REQUIRED_FIELDS)
    ]
    bad_record = F.when(
        F.col("is_bad"),
        F.struct("start_date", "id", F.coalesce(*null_checks).alias("fault")),
    )
    per_athlete = flagged.groupBy("athlete_id").agg(
        F.count("*").alias("batch_rows"),
        F.count_if("is_bad").alias("bad_rows"),
        F.expr("count_if(NOT is_bad AND NOT is_stored) AS rows_held_back"),
        F.min(bad_record).alias("first_bad"),
    )
    first_bad_cols = {
        "first_bad_start": F.col("first_bad.start_date"),
        "first_bad_id": F.col("first_bad.id"),
        "first_bad_field": F.col("first_bad.fault.field"),
    }
    return (
        per_athlete.where("bad_rows > 0").withColumns(first_bad_cols).drop("first_bad")
    )


def late_records_missed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find activities a regular extract misses: at or before the watermark, but neither staged nor stored."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = warehouse.read("raw_activities").where("id IS NOT NULL")
    behind_watermark = _filter_behind_watermark(warehouse, records)
    return (
        drop_existing_ids(
            behind_watermark, _read_staged_or_stored_ids(warehouse), skewed_like=records
        )
        .groupBy("athlete_id", "id")
        .agg(
            F.min("start_date").alias("start_date"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(seconds_between("start_date", "mark")).alias("seconds_behind_mark"),
        )
    )


def lookback_window_tradeoff(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows an extract would reread and the ids it would recover for each of ``LOOKBACK_CHOICES``.

    An id is recoverable if it is neither staged nor stored and has a complete record that starts at or before
    the watermark.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    behind_watermark = _filter_behind_watermark(
        warehouse, warehouse.read("raw_activities")
    )
    behind_watermark = behind_watermark.withColumn(
        "hours", seconds_between("start_date", "mark") / 3600
    )
    min_lags = (
        behind_watermark.where(is_complete())
        .groupBy("id")
        .agg(F.min("hours").alias("hours"))
    )
    recoverable = min_lags.join(
        get_stored_ids(_read_staged_or_stored_ids(warehouse), behind_watermark),
        "id",
        "left_anti",
    )

    lags = behind_watermark.selectExpr("hours", "false AS is_id").union(
        recoverable.selectExpr("hours", "true")
    )
    lookback_aggs = ", ".join(
        f"""struct({hours} AS lookback_hours,
                   count_if(NOT is_id AND hours < {hours}) AS rows_reread,
                   count_if(is_id AND hours < {hours}) AS ids_recovered,
                   count_if(is_id AND hours >= {hours}) AS ids_still_missed)"""
        for hours in LOOKBACK_CHOICES
    )
    return lags.agg(F.expr(f"array({lookback_aggs}) AS windows")).select(
        F.inline("windows")
    )


def source_table_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each id's stored rows with its latest source record on ``RECONCILED_COLUMNS``.

    The status is ``source_only``, ``table_only``, ``same`` or ``different``; ``differing`` lists mismatched columns.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = flatten(
        warehouse.read("raw_activities").where("id IS NOT NULL"), "fetched_at"
    )
    source = greatest_per_key(
        records.select("id", "fetched_at", *RECONCILED_COLUMNS), ["id"], ["fetched_at"]
    )

    # A column's min, max and non-null count are enough to check that all rows for an id match a given value.
    stats = [
        F.expr(f"{agg}(`{name}`) AS {agg}_{name}")
        for name in RECONCILED_COLUMNS
        for agg in ("min", "max", "count")
    ]
    stored = (
        warehouse.read("activities")
        .groupBy("id")
        .agg(F.count("*").alias("stored_rows"), *stats)
    )
    mismatches = [
        F.expr(
            f"""if(min_{name} <=> `{name}` AND max_{name} <=> `{name}` AND count_{name} IN (0, stored_rows),
                   NULL, '{name}')"""
        )
        for name in RECONCILED_COLUMNS
    ]
    status_expr = """CASE WHEN stored_rows IS NULL THEN 'source_only'
                     WHEN fetched_at IS NULL THEN 'table_only'
                     WHEN mismatches = '' THEN 'same'
                     ELSE 'different' END AS status"""
    return (
        source.join(stored, "id", "full")
        .withColumn("mismatches", F.concat_ws(",", *mismatches))
        .selectExpr(
            "id",
            status_expr,
            "coalesce(stored_rows, 0) AS stored_rows",
            "if(status = 'different', mismatches, NULL) AS differing",
        )
    )


def _read_staged_or_stored_ids(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read("activities")
        .select("id")
        .union(warehouse.read("staged_activities").select("id"))
    )


def _filter_behind_watermark(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    watermarks = get_valid_watermarks(warehouse.read("sync_states"))
    return lookup_join(records, watermarks, ["athlete_id"]).where("start_date <= mark")
