"""Erase the data of athletes who have revoked access."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.operators.skew import lookup_join
from pacehouse.schemas import INPUT_SCHEMAS
from pacehouse.scratch import materialize
from pacehouse.sources.tables import Table
from pacehouse.sources.warehouse import Warehouse
from pacehouse.sources.webhooks import get_revocations

ATHLETE_TABLES = tuple(
    name for name, schema in INPUT_SCHEMAS.items() if "athlete_id" in schema.names
)

# These tables hold the tombstones and the erasure audit trail, so they must retain the athlete ids.
_ERASURE_AUDIT_TABLES = ("revoked_athletes", "erasure_log")


def athlete_erasure(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase athletes who revoked access from every table that references them, and report the input rows removed.

    Tombstones are written first. They persist after the revocation events are erased and prevent later loads and
    streams from re-ingesting the athletes. The audit log is written next, with counts per table version, so a rerun
    after an interruption never double-counts. Finally, each affected input, copy, quarantine and mart is rewritten.

    The old files are no longer read, but they are not deleted; ``Table.superseded`` lists them. Aggregates across
    all athletes are updated on their next rebuild. Streaming checkpoint state is not modified.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    revoked = warehouse.bar(
        "revoked_athletes", get_revocations(warehouse.read("webhook_events"))
    )
    tables = _get_tables_with_athlete_id(warehouse)
    counts = materialize(_count_rows_to_remove(tables, revoked))
    erasure_log = warehouse.keyed_table("erasure_log")
    erasure_log.upsert(counts)

    def erase_from_table(name: str) -> None:
        warehouse.rewrite(
            name, lambda df: lookup_join(df, revoked, ["athlete_id"], "left_anti")
        )

    affected_tables = [
        name
        for name, in counts.where("rows_removed > 0")
        .select("table_name")
        .distinct()
        .collect()
    ]
    # Rewrite tables concurrently so that small tables do not leave the cluster idle.
    with ThreadPoolExecutor(len(tables)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(erase_from_table), name)
            for name in affected_tables
        ]:
            future.result()

    agg_exprs = [
        F.sum("rows_removed").alias("rows_removed"),
        F.min("revoked_at").alias("revoked_at"),
    ]
    return (
        erasure_log.read()
        .where(F.col("table_name").isin(*ATHLETE_TABLES))
        .groupBy("athlete_id", "table_name")
        .agg(*agg_exprs)
    )


def _get_tables_with_athlete_id(warehouse: Warehouse) -> dict[str, Table]:
    tables = {
        name: warehouse.table(name)
        for name in warehouse.table_names()
        if name not in _ERASURE_AUDIT_TABLES
    }
    return {
        name: table
        for name, table in tables.items()
        if "athlete_id" in table.read().columns
    }


def _count_rows_to_remove(tables: dict[str, Table], revoked: DataFrame) -> DataFrame:
    tagged_ids = [
        table.read().selectExpr("athlete_id", f"'{name}' AS table_name")
        for name, table in tables.items()
    ]
    counts = (
        reduce(DataFrame.union, tagged_ids).groupBy("athlete_id", "table_name").count()
    )
    versions = ", ".join(
        f"'{name}', {table.version}L" for name, table in tables.items()
    )
    log_entries = revoked.selectExpr(
        "*", f"explode(map({versions})) AS (table_name, table_version)"
    )
    entries_with_counts = log_entries.join(counts, ["athlete_id", "table_name"], "left")
    return entries_with_counts.selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS rows_removed"
    )
