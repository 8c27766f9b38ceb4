"""Permanent deletion using tombstones.

Removing rows is not enough, since the source and the staging files still contain them. Each deleted activity and
each athlete who has revoked access is therefore first recorded as a tombstone (see ``Warehouse.bar``), and the
warehouse excludes tombstoned rows from all subsequent reads, streams and loads.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.plans.load import load_files
from pacehouse.plans.transform import rebuild_summary_mart
from pacehouse.sources.warehouse import Warehouse
from pacehouse.sources.webhooks import get_deletions, get_revocations


def webhook_delete_apply(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Permanently remove activities that athletes have deleted at the source, and return the remaining rows.

    A deletion only applies to rows of the athlete whose webhook endpoint received it.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.bar("deleted_activities", get_deletions(warehouse.read("webhook_events")))
    return _purge_activities(warehouse)


def lasting_deletion_sync(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tombstone deleted activities and revoked athletes, purge the table and mart, and load the allowed staged rows.

    Returns per-athlete counts for this run: stored rows removed; staged rows blocked by a tombstone, skipped
    as already stored, or appended; and the final number of rows in the table.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    events, stored, staged = (
        warehouse.table(name).read()
        for name in ("webhook_events", "activities", "staged_activities")
    )
    warehouse.bar("deleted_activities", get_deletions(events))
    revoked = warehouse.bar("revoked_athletes", get_revocations(events))
    remaining = _purge_activities(warehouse)
    allowed = warehouse.without_barred(staged)
    appended = load_files(warehouse, allowed).rows
    rebuild_summary_mart(warehouse)

    datasets = {
        "stored": stored,
        "remaining": remaining,
        "staged": staged,
        "allowed": allowed,
        "appended": appended,
    }
    tagged_ids = [
        df.select("athlete_id", F.lit(name).alias("part"))
        for name, df in datasets.items()
    ]
    count_exprs = [F.count_if(F.col("part") == name).alias(name) for name in datasets]
    return (
        reduce(DataFrame.union, tagged_ids)
        .groupBy("athlete_id")
        .agg(*count_exprs)
        .join(revoked, "athlete_id", "left")
        .selectExpr(
            "athlete_id",
            "revoked_at IS NOT NULL AS revoked",
            "stored - remaining AS rows_removed",
            "staged - allowed AS rows_blocked",
            "allowed - appended AS rows_skipped",
            "appended AS rows_appended",
            "remaining + appended AS rows_after",
        )
    )


def _purge_activities(warehouse: Warehouse) -> DataFrame:
    table = warehouse.table("activities")
    stored = table.read()
    remaining = warehouse.without_barred(stored)
    # Counting reads only the key columns and avoids a rewrite when no new rows have been tombstoned.
    return stored if remaining.count() == stored.count() else table.replace(remaining)
