"""Streaming triggers from the audit log: a completed load triggers a rebuild of the summary mart."""

from pyspark.sql import DataFrame, SparkSession

from pacehouse.operators.pruning import prune_to_batch_ranges
from pacehouse.plans.transform import rebuild_summary_mart
from pacehouse.scratch import materialize
from pacehouse.sources.audit_log import get_completed_loads
from pacehouse.sources.tables import WriteTag
from pacehouse.sources.warehouse import Warehouse
from pacehouse.streaming import runner


def load_event_gate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each completed load job exactly once to ``load_triggers`` for downstream jobs, and return the table."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    triggers_table = warehouse.table("load_triggers")

    def append_new_triggers(events_df: DataFrame, tag: WriteTag) -> None:
        loads_df = materialize(
            get_completed_loads(events_df).drop("failed").distinct(), spark
        )
        triggers_table.append(
            loads_df.join(
                prune_to_batch_ranges(triggers_table.read(), loads_df, "event_id"),
                "event_id",
                "left_anti",
            ),
            tag,
        )

    runner.for_each_input_batch(
        warehouse, "load_triggers", "audit_events", append_new_triggers
    )
    return triggers_table.read()


def load_triggered_mart_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the summary mart whenever the audit log shows a completed load, and return the mart.

    One rebuild covers all events in a micro-batch. The batch is committed only after the rebuild succeeds.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    rebuild_on_completions(warehouse, "mart_refresh")
    return warehouse.read("summary_mart")


def rebuild_on_completions(warehouse: Warehouse, name: str) -> None:
    """Run the ``load_triggered_mart_refresh`` query as ``name``."""

    def rebuild_if_load_completed(events_df: DataFrame, _: WriteTag) -> None:
        if not get_completed_loads(events_df).isEmpty():
            rebuild_summary_mart(warehouse)

    runner.for_each_input_batch(
        warehouse, name, "audit_events", rebuild_if_load_completed
    )
