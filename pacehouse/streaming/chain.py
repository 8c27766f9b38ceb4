"""Extract, load and transform as three streams, each triggered by an upstream event.

    webhook event -> extract -> file notification -> load -> completion event -> mart rebuild

The streams share only the warehouse and write to different tables, so each can be stopped and restarted
independently, or run in a separate application.
"""

from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse import settings
from pacehouse.functions.calendar import month_start, utc_date
from pacehouse.operators.skew import lookup_join
from pacehouse.sources.audit_log import get_completed_loads
from pacehouse.sources.warehouse import Warehouse
from pacehouse.streaming.extracting import extract_on_calls
from pacehouse.streaming.loading import load_on_notices
from pacehouse.streaming.triggers import rebuild_on_completions

# Each stage is called with the warehouse and its own name, which identifies its checkpoint.
STAGES: dict[str, Callable[[Warehouse, str], None]] = {
    "chained_extract": extract_on_calls,
    "chained_load": partial(load_on_notices, order="name"),
    "chained_transform": rebuild_on_completions,
}

# Intermediate tables passed between stages. They are never read from the source directory.
HANDOFF_TABLES = ("staged_activities", "file_events", "audit_events")


def chained_stage_streams(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run extract, load and transform as chained streams, and report each file's lineage through to the mart.

    The stages run sequentially, or concurrently if polling is enabled. Returns one row per staging file: its staged
    and appended row counts, its event counts, and the mart's run count for the month of its earliest start time.
    """
    warehouse = Warehouse(
        spark, source_dir, warehouse_dir, ignored_sources=HANDOFF_TABLES
    )
    if settings.POLL_SECONDS.get(spark):
        _run_until_any_stage_ends(warehouse)
    else:
        for name, stage in STAGES.items():
            stage(warehouse, name)
    return _build_file_lineage(warehouse)


def _run_until_any_stage_ends(warehouse: Warehouse) -> None:
    wrap_target = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor(len(STAGES)) as pool:
        futures = [
            pool.submit(wrap_target(lambda name: STAGES[name](warehouse, name)), name)
            for name in STAGES
        ]
        try:
            wait(futures, return_when=FIRST_COMPLETED)
        finally:
            while wait(futures, timeout=0.2).not_done:
                for query in warehouse.spark.streams.active:
                    if query.name in STAGES:
                        query.stop()
    for future in futures:
        future.result()


def _build_file_lineage(warehouse: Warehouse) -> DataFrame:
    row_count = F.count("*").alias("rows_staged")
    month = month_start(utc_date(F.min("start_datetime"))).alias("period")
    files_df = (
        warehouse.read("staged_activities")
        .groupBy("file_name", "athlete_id")
        .agg(row_count, month)
    )
    monthly_runs_df = (
        warehouse.read("summary_mart")
        .where("granularity = 'Monthly'")
        .select("period", "total_runs")
    )

    def aggregate_by_file(
        events_df: DataFrame, file_column: str, agg_expr: str
    ) -> DataFrame:
        return events_df.groupBy(F.col(file_column).alias("file_name")).agg(
            F.expr(agg_expr)
        )

    notifications_df = aggregate_by_file(
        warehouse.read("file_events"), "name", "count(DISTINCT event_id) AS notices"
    )
    loads_df = aggregate_by_file(
        warehouse.read("notice_outcomes"), "name", "sum(rows_appended) AS rows_appended"
    )
    completed_loads_df = get_completed_loads(warehouse.read("audit_events"))
    completions_df = aggregate_by_file(
        completed_loads_df, "job_id", "count(DISTINCT event_id) AS completions"
    )
    return (
        lookup_join(files_df, monthly_runs_df, ["period"], "left")
        .join(notifications_df, "file_name", "left")
        .join(loads_df, "file_name", "left")
        .join(completions_df, "file_name", "left")
        .withColumnRenamed("total_runs", "month_runs")
        .select(
            "file_name",
            "athlete_id",
            "rows_staged",
            "notices",
            "rows_appended",
            "completions",
            "month_runs",
        )
        .fillna(0)
    )
