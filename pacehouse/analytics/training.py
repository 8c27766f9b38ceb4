"""Per-athlete training metrics over time.

Rows are aggregated per athlete and day or week before any window function runs, so window partition size is
bounded by the date range rather than the athlete's row count. Analyses that need row-level ordering use
``Timeline``. Duplicate rows are counted, as in the marts, unless a job documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacehouse.functions.calendar import MICROS_PER_SECOND, seconds_between, utc_date
from pacehouse.functions.units import to_kilometres
from pacehouse.operators.rollup import daily_distance, weekly_distance
from pacehouse.operators.timeline import MAX, Timeline, sessionize_intervals
from pacehouse.sources.warehouse import Warehouse

# Minimum distance in metres for each personal best band.
DISTANCE_BANDS = {"marathon": 42195, "half": 21097.5, "10k": 10000, "5k": 5000}

# Exponential decay time constants for training load, in days.
LOAD_DAYS = {"fitness": 42, "fatigue": 7}

# Small enough that inverting the fastest decay over a full block does not overflow a double.
_BLOCK_DAYS = 1024


def athlete_weekly_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each athlete's weekly totals and week-over-week change, zero-filling inactive weeks."""
    weekly_totals = weekly_distance(
        _read_dated_activities(spark, source_dir, warehouse_dir), "athlete_id"
    )
    window = Window.partitionBy("athlete_id").orderBy("week")
    series = _forward_fill_idle_periods(weekly_totals, "week", days=7).selectExpr(
        "athlete_id",
        "week",
        "if(idle_days = 0, runs, 0) AS runs",
        "if(idle_days = 0, decametres, 0) AS decametres",
    )
    previous = F.lag("decametres").over(window)
    current = F.col("decametres")
    return series.select(
        "athlete_id",
        "week",
        "runs",
        to_kilometres(current).alias("km"),
        to_kilometres(current - previous).alias("change_km"),
        F.when(previous > 0, (current - previous) / previous).alias("change_ratio"),
    )


def rolling_training_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute rolling 7-day and 28-day distance and the acute:chronic load ratio per athlete and active day."""
    daily_totals = daily_distance(
        _read_dated_activities(spark, source_dir, warehouse_dir), "athlete_id"
    )
    window = Window.partitionBy("athlete_id").orderBy(F.unix_date("day"))
    sum_7d, sum_28d = (
        F.sum("decametres").over(window.rangeBetween(1 - span, 0)) for span in (7, 28)
    )
    return daily_totals.select(
        "athlete_id",
        "day",
        to_kilometres(F.col("decametres")).alias("km_day"),
        to_kilometres(sum_7d).alias("km_7d"),
        to_kilometres(sum_28d).alias("km_28d"),
    ).selectExpr("*", "if(km_28d > 0, km_7d / (km_28d / 4), NULL) AS load_ratio")


def year_to_date_progress(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute year-to-date totals and prior year-to-date distance per athlete and active day."""
    daily_totals = daily_distance(
        _read_dated_activities(spark, source_dir, warehouse_dir), "athlete_id"
    )
    # As a YYYYMMDD integer, a date is exactly 10000 greater than the same date in the prior year (even if that
    # date does not exist) and at most 1130 greater than 1 January of its own year.
    keyed = daily_totals.withColumn(
        "date_number", F.expr("year(day) * 10000 + month(day) * 100 + dayofmonth(day)")
    )
    window = Window.partitionBy("athlete_id").orderBy("date_number")
    ytd_window = window.rangeBetween(-1130, 0)
    prior_ytd_window = window.rangeBetween(-11130, -10000)
    return keyed.select(
        "athlete_id",
        "day",
        F.sum("runs").over(ytd_window).alias("ytd_runs"),
        to_kilometres(F.sum("decametres").over(ytd_window)).alias("ytd_km"),
        F.coalesce(
            to_kilometres(F.sum("decametres").over(prior_ytd_window)), F.lit(0.0)
        ).alias("prior_ytd_km"),
    )


def activity_streaks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each athlete's streaks of consecutive active days and flag the longest, breaking ties by earliest start."""
    activities = _read_dated_activities(spark, source_dir, warehouse_dir)
    activity_days = activities.select(
        "athlete_id", "id", utc_date("start_datetime").alias("day")
    )
    streaks = (
        sessionize_intervals(activity_days, ["athlete_id"], "day", F.date_add("day", 1))
        .groupBy("athlete_id", F.col("session_start").alias("first_day"))
        .agg(
            F.max("day").alias("last_day"),
            F.expr("datediff(max(day), min(day)) + 1 AS days"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    rank_window = Window.partitionBy("athlete_id").orderBy(F.desc("days"), "first_day")
    return streaks.withColumn("is_longest", F.row_number().over(rank_window) == 1)


def personal_best_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the activities that set an athlete's best average speed in one of the ``DISTANCE_BANDS``."""
    activities = _read_dated_activities(spark, source_dir, warehouse_dir)
    band = F.coalesce(
        *[
            F.when(F.col("distance") >= metres, name)
            for name, metres in DISTANCE_BANDS.items()
        ]
    )
    candidates = activities.where(
        f"average_speed > 0 AND distance >= {min(DISTANCE_BANDS.values())}"
    ).select(
        "athlete_id",
        band.alias("band"),
        "start_datetime",
        "id",
        "average_speed",
        F.expr("-average_speed AS slowness"),
    )
    # Break start time ties by descending speed, so only the fastest activity can set a personal best.
    timeline = Timeline.of(
        candidates, ["athlete_id", "band"], "start_datetime", "slowness", "id"
    )
    with_best = timeline.running(
        "previous_best", MAX, F.col("average_speed"), inclusive=False
    )
    return with_best.rows.where(
        "previous_best IS NULL OR average_speed > previous_best"
    ).drop("slowness")


def active_time_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge each athlete's overlapping activities into sessions, so that duplicate recordings count once."""
    activities = _read_dated_activities(spark, source_dir, warehouse_dir).where(
        "end_datetime > start_datetime"
    )
    intervals = activities.select("athlete_id", "id", "start_datetime", "end_datetime")
    sessionized = sessionize_intervals(
        intervals, ["athlete_id"], "start_datetime", F.col("end_datetime")
    )
    duration_micros = (
        F.unix_micros("end_datetime") - F.unix_micros("start_datetime")
    ).cast("double")
    return sessionized.groupBy("athlete_id", "session_start").agg(
        F.max("end_datetime").alias("session_end"),
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        seconds_between("session_start", F.max("end_datetime")).alias("active_seconds"),
        (F.sum(duration_micros) / MICROS_PER_SECOND).alias("recorded_seconds"),
    )


def fitness_fatigue_curve(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each athlete's daily training minutes, including inactive days, with two exponential moving averages.

    The previous day's value is weighted 41/42 for fitness and 6/7 for fatigue, and the current day's minutes
    get the remaining weight. Both averages cover the full history.
    """
    activities = _read_dated_activities(spark, source_dir, warehouse_dir).where(
        "time > 0"
    )
    daily_totals = activities.groupBy(
        "athlete_id", utc_date("start_datetime").alias("day")
    ).agg(F.expr("sum(double(time)) / 60 AS minutes"))
    decayed_loads = [
        f"{name} * {_decay_factor_sql(name, 'idle_days')} AS {name}"
        for name in LOAD_DAYS
    ]
    series = _forward_fill_idle_periods(
        _with_training_loads(daily_totals.repartition("athlete_id")), "day", days=1
    )
    return series.selectExpr(
        "athlete_id", "day", "if(idle_days = 0, minutes, 0) AS minutes", *decayed_loads
    )


def _with_training_loads(days: DataFrame) -> DataFrame:
    """Add the ``LOAD_DAYS`` exponential moving averages to each athlete's active days.

    Days are bucketed into blocks (``era``) of a few years. Within a block, each average uses a running sum of
    minutes rescaled to the block's first day. The decayed final value of each earlier block is then added.
    """
    block_window = Window.partitionBy("athlete_id", "era").orderBy("day")
    preceding = (
        Window.partitionBy("athlete_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_loads, total_loads = {}, {}
    for name, time_constant in LOAD_DAYS.items():
        decay = F.expr(_decay_factor_sql(name, "datediff(day, era)"))
        block_loads[name] = (
            F.sum(F.col("minutes") / time_constant / decay).over(block_window) * decay
        )
        carryover_sql = (
            f"old.{name} * {_decay_factor_sql(name, 'datediff(day, old.day)')}"
        )
        total_loads[name] = F.expr(
            f"aggregate(closings, {name}, (total, old) -> total + {carryover_sql})"
        )
    return (
        days.withColumn(
            "era", F.expr(f"date_sub(day, pmod(unix_date(day), {_BLOCK_DAYS}))")
        )
        .withColumns(
            block_loads | {"closes_era": F.lead("day").over(block_window).isNull()}
        )
        .withColumn(
            "closings",
            F.collect_list(
                F.when(F.col("closes_era"), F.struct("day", *LOAD_DAYS))
            ).over(preceding),
        )
        .withColumns(total_loads)
        .select(*days.columns, *LOAD_DAYS)
    )


def _decay_factor_sql(load_name: str, days: str) -> str:
    """Build a SQL expression for the fraction of a training load that remains after ``days``."""
    return f"pow(1 - 1 / {LOAD_DAYS[load_name]}, {days})"


def _forward_fill_idle_periods(df: DataFrame, period: str, days: int) -> DataFrame:
    """Forward-fill the gaps between each athlete's active periods, adding ``idle_days`` since the last active one."""
    next_period = F.lead(period).over(Window.partitionBy("athlete_id").orderBy(period))
    return (
        df.withColumn(
            "idle_days", F.coalesce(F.datediff(next_period, period) - days, F.lit(0))
        )
        .withColumn(
            "idle_days", F.explode(F.sequence(F.lit(0), "idle_days", F.lit(days)))
        )
        .withColumn(period, F.date_add(period, "idle_days"))
    )


def _read_dated_activities(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return (
        Warehouse(spark, source_dir, warehouse_dir)
        .read("activities")
        .where("start_datetime IS NOT NULL")
    )
