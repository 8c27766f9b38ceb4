"""Incremental extract: stage each athlete's source records that start after their watermark."""

import logging
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.errors import stage
from pacehouse.functions.calendar import (
    SECONDS_PER_DAY,
    add_seconds,
    format_file_timestamp,
    format_iso_timestamp,
    truncate_to_second,
)
from pacehouse.operators.dedup import (
    already_stored,
    flag_matches,
    get_stored_ids,
    prune_to_batch_ids,
)
from pacehouse.operators.flatten import flatten, is_complete, get_latest_versions
from pacehouse.operators.pruning import MIN_VALUES, prune_to_batch_ranges
from pacehouse.operators.skew import lookup_join
from pacehouse.plans.ingest import quarantine_incomplete
from pacehouse.schemas import ACTIVITY_COLUMNS
from pacehouse.scratch import materialize, materialize_lookup
from pacehouse.sizes import is_small
from pacehouse.sources.file_notices import build_file_notifications
from pacehouse.sources.sync_state import get_valid_watermarks, save_watermarks
from pacehouse.sources.tables import Appended, Table, WriteTag
from pacehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOOKBACK_HOURS = 168


class ExtractRun(NamedTuple):
    """The result of an extract: its initial watermarks, the staged rows, and the outcome of each fetched batch."""

    marks: DataFrame
    staged: DataFrame
    outcomes: DataFrame


def extract_increment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage every athlete's new records, advance their watermarks, and return the staged rows."""
    return extract(Warehouse(spark, source_dir, warehouse_dir)).staged


def extract_state_commit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the extract and report the status and current watermark of every known athlete.

    The status is ``staged``, ``no_state`` if there is no valid watermark, ``invalid`` if a record was incomplete,
    ``nothing_new``, or ``no_end_time`` if no new row has an end time to use as the watermark.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with_state, with_records = (
        warehouse.read(name).select("athlete_id")
        for name in ("sync_states", "raw_activities")
    )
    run = extract(warehouse)
    return (
        with_state.union(with_records)
        .distinct()
        .join(run.marks, "athlete_id", "left")
        .join(run.outcomes, "athlete_id", "left")
        .select(
            "athlete_id",
            F.expr(
                "if(mark IS NULL, 'no_state', coalesce(outcome, 'nothing_new')) AS status"
            ),
            F.expr("coalesce(rows_fetched, 0) AS rows_fetched"),
            F.expr("if(outcome = 'staged', new_rows, 0) AS rows_staged"),
            format_iso_timestamp(
                truncate_to_second(F.expr("if(outcome = 'staged', last_end, mark)"))
            ).alias("last_activity_dt"),
        )
    )


@stage("extract")
def extract_with_lookback(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Extract with a lookback window (a week by default) to pick up late uploads that a regular extract misses.

    Incomplete records are quarantined instead of failing their batch, and only the latest version of each new id
    is staged. Returns the staged rows; ``recovered`` flags those that start at or before the watermark.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    state_table = warehouse.keyed_table("sync_states")
    staging_table = warehouse.table("staged_activities")
    tag = WriteTag("lookback", state_table.version)
    fetched = materialize(
        fetch_after_watermark(
            warehouse.read("raw_activities"),
            get_valid_watermarks(state_table.read()),
            hours,
        )
    )
    quarantine_incomplete(warehouse, fetched)

    latest = get_latest_versions(fetched, F.expr("start_date <= mark AS recovered"))
    not_stored = latest.join(
        get_stored_ids(warehouse.read("activities"), fetched), "id", "left_anti"
    )
    new_rows = materialize(
        _flag_staged(not_stored, staging_table, tag, fetched).where("NOT is_staged")
    )
    files = materialize_lookup(plan_staging_files(new_rows))
    staged = stage_rows(staging_table, new_rows, files, tag, "recovered")
    if staged.row_count:
        _advance_watermarks(warehouse, files, forward_only=True)
    return staged.rows.drop("file_name")


@stage("extract")
def extract(
    warehouse: Warehouse,
    athletes: DataFrame | None = None,
    stored: DataFrame | None = None,
    writer: str = "extract",
    forward_only: bool = False,
    announce: bool = False,
) -> ExtractRun:
    """Run an extract for the given ``athletes`` (all by default), deduplicating against the ids in ``stored``.

    Each athlete's batch is atomic: new rows are staged only if every record is complete and a new row has an end
    time, which becomes the watermark. Other athletes are unaffected. ``forward_only`` prevents a bad end time from
    moving the watermark backwards. ``announce`` emits a notification per file for a downstream load to consume.

    Watermarks are saved after the rows. The staging write is tagged with the initial sync state version, so a
    rerun after an interruption between the two commits replaces that write instead of duplicating it.
    """
    state_table = warehouse.keyed_table("sync_states")
    staging_table = warehouse.table("staged_activities")
    tag = WriteTag(writer, state_table.version)
    sync_states = state_table.read()
    if athletes is not None:
        athlete_ids = athletes.select("athlete_id").distinct()
        sync_states = prune_to_batch_ranges(
            sync_states, athlete_ids, "athlete_id"
        ).join(athlete_ids, "athlete_id", "left_semi")
    watermarks = get_valid_watermarks(sync_states)
    if stored is None:
        stored = warehouse.read("activities")

    records = fetch_after_watermark(warehouse.read("raw_activities"), watermarks)
    fetched = materialize(flatten(records, is_complete().alias("is_complete")))
    flagged = flag_matches(fetched, already_stored(stored, fetched), "is_stored")
    batches = _flag_staged(flagged, staging_table, tag, fetched).selectExpr(
        "*", "NOT is_stored AND NOT is_staged AS is_new"
    )

    outcomes = materialize(_compute_batch_outcomes(batches))
    files = outcomes.where("outcome = 'staged'").selectExpr(
        "athlete_id", "last_end", "last_end AS named_after"
    )
    staged = stage_rows(
        staging_table, batches.where("is_new"), files, tag, skewed_like=fetched
    )
    if staged.row_count:
        if announce:
            emit_file_notifications(warehouse, staged.rows, tag)
        _advance_watermarks(warehouse, files, forward_only)
    return ExtractRun(watermarks, staged.rows, outcomes)


def fetch_after_watermark(
    records: DataFrame, watermarks: DataFrame, lookback_hours: int = 0
) -> DataFrame:
    """Return records that start strictly after their athlete's watermark minus the lookback, adding ``mark``."""
    bounds = watermarks.withColumn(
        "_after", add_seconds("mark", F.lit(-3600 * lookback_hours))
    )
    if not is_small(records):
        bounds = materialize(bounds)
        records = records.where(_build_pushdown_filter(bounds))
    return (
        lookup_join(records, bounds, ["athlete_id"])
        .where("start_date > _after")
        .drop("_after")
    )


def plan_staging_files(rows: DataFrame) -> DataFrame:
    """Return each athlete's ``last_end`` and file timestamp ``named_after`` (``last_end``, or else the latest start)."""
    return rows.groupBy("athlete_id").agg(
        F.expr("max(end_datetime) AS last_end"),
        F.expr("coalesce(max(end_datetime), max(start_datetime)) AS named_after"),
    )


def stage_rows(
    staging_table: Table,
    rows: DataFrame,
    files: DataFrame,
    tag: WriteTag,
    *extra_cols: str,
    skewed_like: DataFrame | None = None,
) -> Appended:
    """Stage the rows of the athletes in ``files``, with one ``file_name`` per athlete.

    The name is a column rather than a physical path, so millions of athletes do not create millions of small files.
    """
    file_name = F.concat(
        "athlete_id",
        F.lit("/activity_"),
        format_file_timestamp("named_after"),
        F.lit(".parquet"),
    )
    file_names = files.select("athlete_id", file_name.alias("file_name"))
    with_file_name = lookup_join(
        rows, file_names, ["athlete_id"], skewed_like=skewed_like
    )
    version = F.expr(f"{staging_table.version + 1}L AS staged_in")
    staged = staging_table.append(
        with_file_name.select(*ACTIVITY_COLUMNS, "file_name", *extra_cols, version),
        tag,
        redo=True,
    )
    log.info("Staged %d rows", staged.row_count)
    return Appended(staged.rows.drop("staged_in"), staged.row_count)


def emit_file_notifications(
    warehouse: Warehouse, staged: DataFrame, tag: WriteTag
) -> None:
    """Append a notification to ``file_events`` for each file in the newly ``staged`` rows."""
    warehouse.table("file_events").append(
        build_file_notifications(staged, warehouse.path("staged_activities")),
        tag,
        redo=True,
    )


def _build_pushdown_filter(bounds: DataFrame) -> Column:
    """Build a filter that, unlike the join condition, is pushed down to the Parquet scan to skip older records.

    One inactive athlete could move a global lower bound back by years. The athletes with the earliest bounds are
    therefore listed explicitly, bucketed by watermark age, and only the remaining athletes share a single bound.
    """
    earliest = (
        bounds.selectExpr("unix_seconds(_after) AS second", "athlete_id")
        .orderBy("second")
        .take(MIN_VALUES)
    )

    def starts_after(epoch_seconds: int) -> Column:
        return F.col("start_date") > F.timestamp_seconds(F.lit(epoch_seconds))

    predicates = [starts_after(earliest[-1].second) if earliest else F.lit(False)]
    for _, bucket in groupby(
        earliest,
        lambda row: (
            (earliest[-1].second - row.second) // SECONDS_PER_DAY
        ).bit_length(),
    ):
        timestamps, athlete_ids = zip(*bucket)
        predicates.append(
            starts_after(timestamps[0])
            & F.expr(f"athlete_id IN ({', '.join(f'{n}L' for n in athlete_ids)})")
        )
    return reduce(or_, predicates)


def _flag_staged(
    rows: DataFrame, staging_table: Table, tag: WriteTag, fetched: DataFrame
) -> DataFrame:
    """Add ``is_staged``: whether an earlier run in this warehouse has staged the id for the same athlete.

    The watermark alone is not enough, because a record without a positive duration can start after the latest end.
    ``fetched`` holds the materialized records that ``rows`` is derived from.
    """
    previous_commits = [
        commit for commit in staging_table.live_commits() if commit.tag != tag
    ]
    if not previous_commits:
        return rows.withColumn("is_staged", F.lit(False))
    staged = (
        prune_to_batch_ids(staging_table.read_commits(previous_commits), fetched)
        .select("athlete_id", "id")
        .distinct()
    )
    return flag_matches(
        rows, materialize_lookup(staged), "is_staged", skewed_like=fetched
    )


def _compute_batch_outcomes(batches: DataFrame) -> DataFrame:
    batch_stats = batches.groupBy("athlete_id").agg(
        F.expr("count(*) AS rows_fetched"),
        F.expr("bool_and(is_complete) AS is_complete"),
        F.expr("count_if(is_new) AS new_rows"),
        F.expr("max(end_datetime) FILTER (WHERE is_new) AS last_end"),
    )
    outcome = """CASE WHEN NOT is_complete THEN 'invalid'
                      WHEN new_rows = 0 THEN 'nothing_new'
                      WHEN last_end IS NULL THEN 'no_end_time'
                      ELSE 'staged' END AS outcome"""
    return batch_stats.selectExpr("*", outcome)


def _advance_watermarks(
    warehouse: Warehouse, files: DataFrame, forward_only: bool
) -> None:
    watermarks = files.select(
        "athlete_id", truncate_to_second("last_end").alias("new_mark")
    )
    save_watermarks(warehouse.keyed_table("sync_states"), watermarks, forward_only)
