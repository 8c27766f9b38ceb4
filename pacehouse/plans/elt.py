"""End-to-end pipeline: extract, load and transform."""

from pyspark.sql import DataFrame, SparkSession

from pacehouse.plans.extract import extract
from pacehouse.plans.load import load_pending
from pacehouse.plans.transform import rebuild_summary_mart
from pacehouse.scratch import scratch_scope
from pacehouse.sources.warehouse import Warehouse


def elt_end_to_end(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage new source records, load them into the activity table, then rebuild and return the summary mart.

    Each stage reads the previous stage's committed output, so rerunning on the same warehouse after any
    interruption produces the same table and mart. A failure raises a ``StageError`` identifying the stage.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with scratch_scope():
        extract(warehouse, forward_only=True)
        load_pending(warehouse, writer="elt")
    return rebuild_summary_mart(warehouse)
