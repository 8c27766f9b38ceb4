"""Community analytics: leaderboards, cohort retention and training partner groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacehouse.functions.calendar import month_start, utc_date
from pacehouse.functions.geo import grid_cell, has_valid_coordinates
from pacehouse.functions.units import to_kilometres
from pacehouse.operators.components import connected_components
from pacehouse.operators.contacts import count_contacts
from pacehouse.operators.rollup import weekly_distance
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize, materialize_lookup
from pacehouse.sources.warehouse import Warehouse

LEADERBOARD_SIZE = 10

# A meeting is a set of athletes who start in the same grid cell (about 100 m wide) and ten-minute window.
MEETING_CELLS_PER_DEGREE = 1024
MEETING_WINDOW_SECONDS = 600


def weekly_leaderboard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each week's top ten athletes by distance, including ties, with their share of the weekly total."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    athlete_weeks = weekly_distance(
        activities.where("start_datetime IS NOT NULL"), "athlete_id"
    )
    # Filtering on both measures keeps column pruning the same in both branches, so they share one scan and shuffle.
    eligible = athlete_weeks.where("decametres > 0 AND runs > 0")
    # Spark also applies the rank limit before the shuffle, so each week's task only receives top-N candidates.
    rank = F.rank().over(Window.partitionBy("week").orderBy(F.desc("decametres")))
    leaders = eligible.withColumn("place", rank).where(
        F.col("place") <= LEADERBOARD_SIZE
    )
    totals = eligible.groupBy("week").agg(F.sum("decametres").alias("week_decametres"))
    return leaders.join(totals, "week").select(
        "week",
        "athlete_id",
        "place",
        to_kilometres(F.col("decametres")).alias("km"),
        "runs",
        F.expr("decametres / week_decametres AS share"),
    )


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for cohorts of athletes grouped by their first active month."""
    activities = (
        Warehouse(spark, source_dir, warehouse_dir)
        .read("activities")
        .where("start_datetime IS NOT NULL")
    )
    # The set size is bounded by the number of calendar months, regardless of the athlete's row count.
    months = F.collect_set(month_start(utc_date("start_datetime"))).alias("months")
    active_counts = (
        activities.groupBy("athlete_id")
        .agg(months)
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy("cohort", "month")
        .count()
    )
    latest_month = activities.agg(
        month_start(utc_date(F.max("start_datetime")))
    ).scalar()
    cohorts = (
        active_counts.groupBy("cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "active"
            )
        )
        .withColumn("age", F.months_between(latest_month, "cohort").cast("int"))
    )
    return cohorts.selectExpr(
        "*", "explode(sequence(0, age)) AS months_since"
    ).selectExpr(
        "cohort",
        "months_since",
        "active[cohort] AS cohort_size",
        "coalesce(active[add_months(cohort, months_since)], 0) AS active_athletes",
        "active_athletes / cohort_size AS retention",
    )


def training_partner_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each athlete's training partner count and their connected component in the partner graph."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    meeting_members = materialize(_shared_meetings(activities))
    partner_counts = count_contacts(meeting_members.drop("host")).withColumnRenamed(
        "member", "athlete_id"
    )
    # Edges from the host to each member give the same connected components as all pairwise edges.
    components = connected_components(
        meeting_members.selectExpr("host AS a", "member AS b")
    )
    return (
        activities.select("athlete_id")
        .distinct()
        .join(partner_counts, "athlete_id", "left")
        .join(components.withColumnRenamed("node", "athlete_id"), "athlete_id", "left")
        .selectExpr(
            "athlete_id",
            "coalesce(contacts, 0) AS partners",
            "coalesce(component, athlete_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def _shared_meetings(activities: DataFrame) -> DataFrame:
    """Return a row per ``member`` of each ``meeting`` of two or more athletes. ``host`` is its smallest athlete id."""
    time_bucket = F.floor(
        F.unix_seconds("start_datetime") / MEETING_WINDOW_SECONDS
    ).alias("slot")
    meeting_keys = ["cell_lat", "cell_lon", "slot"]
    starts = activities.where(
        has_valid_coordinates("start") & F.col("start_datetime").isNotNull()
    ).select(
        *grid_cell("start", MEETING_CELLS_PER_DEGREE),
        time_bucket,
        F.col("athlete_id").alias("member")
    )
    id_bounds = starts.groupBy(*meeting_keys).agg(
        F.min("member").alias("host"), F.max("member").alias("guest")
    )
    members = lookup_join(
        starts,
        materialize_lookup(id_bounds.where("host < guest").drop("guest")),
        meeting_keys,
    )
    return members.select(
        F.concat_ws(":", *meeting_keys).alias("meeting"), "member", "host"
    ).distinct()
