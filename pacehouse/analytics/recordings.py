"""Detect duplicate recordings of one outing from multiple devices. Their ids differ, so the load step misses them."""

from pyspark.sql import DataFrame, SparkSession

from pacehouse.operators.components import connected_components
from pacehouse.operators.dedup import greatest_per_key
from pacehouse.operators.near_duplicates import find_duplicate_edges
from pacehouse.operators.rollup import summarise
from pacehouse.sources.warehouse import Warehouse

# Maximum start time difference and relative distance difference between duplicate recordings.
START_TOLERANCE_SECONDS = 60
DISTANCE_TOLERANCE = 0.03


def double_recording_clusters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster each athlete's activities by similar start time and distance, including transitive matches.

    Returns the ids in clusters of two or more. The cluster id is the smallest activity id in the cluster.
    """
    return recording_clusters(
        Warehouse(spark, source_dir, warehouse_dir).read("activities")
    )


def outing_summary_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the weekly and monthly summary from deduplicated recordings, counting each outing once.

    Keeps the smallest id per duplicate cluster and the row with the greatest distance per id.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    activities = warehouse.read("activities")
    duplicates = recording_clusters(activities).where("id != cluster_id")
    measures = activities.select(
        "id", "distance", "time", "elevation_gain", "start_datetime"
    )
    deduplicated = greatest_per_key(measures, ["id"], ["distance"]).join(
        duplicates, "id", "left_anti"
    )
    return warehouse.table("outing_summary_mart").replace(summarise(deduplicated))


def recording_clusters(activities: DataFrame) -> DataFrame:
    clusters = connected_components(
        find_duplicate_edges(activities, START_TOLERANCE_SECONDS, DISTANCE_TOLERANCE)
    )
    return clusters.selectExpr(
        "node AS id", "component AS cluster_id", "size AS cluster_size"
    )
