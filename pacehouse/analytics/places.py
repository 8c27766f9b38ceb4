"""Geospatial analytics on activity start and end locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import month_start, utc_date
from pacehouse.functions.geo import grid_cell, has_valid_coordinates, haversine_metres
from pacehouse.operators.components import connected_components
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize
from pacehouse.sources.warehouse import Warehouse

HEATMAP_CELLS_PER_DEGREE = (1, 16, 256)

# A route that ends at most this many metres from its start is a loop.
LOOP_THRESHOLD_METRES = 200

HOTSPOT_CELLS_PER_DEGREE = 256
HOTSPOT_MIN_STARTS = 3

# Cell ids are row-major. Rows are padded beyond 360 degrees so that neighbour offsets never wrap into another row.
_ROW_WIDTH = 2 * 360 * HOTSPOT_CELLS_PER_DEGREE


def start_location_heatmap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute exact distinct counts of activities and athletes per start cell, at three grid resolutions."""
    activities = (
        Warehouse(spark, source_dir, warehouse_dir)
        .read("activities")
        .where(has_valid_coordinates("start"))
    )
    return (
        activities.withColumn(
            "cells_per_degree", F.explode(F.lit(list(HEATMAP_CELLS_PER_DEGREE)))
        )
        .groupBy("cells_per_degree", *grid_cell("start", F.col("cells_per_degree")))
        .agg(
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.max("start_datetime").alias("last_start"),
        )
    )


def route_shape_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise loops and one-way routes per month, classified by the distance between start and end points."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    gap = F.when(
        has_valid_coordinates("start") & has_valid_coordinates("end"),
        haversine_metres("start", "end"),
    )
    shape = f"CASE WHEN gap <= {LOOP_THRESHOLD_METRES} THEN 'loop' WHEN gap IS NOT NULL THEN 'one_way' ELSE 'unknown' END"
    return (
        activities.withColumn("gap", gap)
        .groupBy(
            month_start(utc_date("start_datetime")).alias("month"),
            F.expr(shape).alias("shape"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.mean("gap").alias("mean_gap_m"),
            F.sum("distance").alias("total_distance_m"),
        )
    )


def start_hotspot_regions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster hotspot cells that share an edge or corner into regions, each identified by its lowest-id cell."""
    activities = (
        Warehouse(spark, source_dir, warehouse_dir)
        .read("activities")
        .where(has_valid_coordinates("start"))
    )
    hotspots = materialize(
        activities.groupBy(*grid_cell("start", HOTSPOT_CELLS_PER_DEGREE))
        .agg(F.count_distinct("id").alias("starts"))
        .where(F.col("starts") >= HOTSPOT_MIN_STARTS)
        .selectExpr("*", f"bigint(cell_lat) * {_ROW_WIDTH} + cell_lon AS node")
    )
    # Edges are undirected, so the eastern and three northern neighbours are enough to cover all eight directions.
    neighbours = F.array(
        *[
            F.col("node") + offset
            for offset in (1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)
        ]
    )
    edges = hotspots.select(F.col("node").alias("a"), F.explode(neighbours).alias("b"))
    components = connected_components(
        edges.join(hotspots.selectExpr("node AS b"), "b", "left_semi")
    )

    cells = hotspots.join(components, "node", "left").selectExpr(
        "cell_lat", "cell_lon", "starts", "coalesce(component, node) AS region", "node"
    )
    regions = cells.groupBy("region").agg(
        F.min_by("cell_lat", "node").alias("region_lat"),
        F.min_by("cell_lon", "node").alias("region_lon"),
        F.count("*").alias("region_cells"),
        F.sum("starts").alias("region_starts"),
    )
    return lookup_join(cells, regions, ["region"]).drop("region", "node")
