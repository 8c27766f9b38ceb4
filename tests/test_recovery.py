"""Test that job results are unaffected by task retries or by a failure injected before each commit."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pacehouse import settings
from pacehouse.jobs import JOBS
from pacehouse.operators.skew import lookup_join
from pacehouse.operators.timeline import SUM, Timeline
from pacehouse.sources.tables import Table
from pacehouse.sources.warehouse import Warehouse
from tests.support import assert_matches_spec, configured, values

INJECTED_FAILURE_MESSAGE = "stopped for the test"
MAX_INJECTED_FAILURES = 30


@pytest.fixture
def run_with_stops(spark, awkward_tables, tmp_path, monkeypatch):
    original_commit = Table._commit
    attempted_writes = set()

    def commit_on_retry(table, folder):
        write_key = (table.path, *folder.name.split(".")[1:-1])
        if write_key not in attempted_writes:
            attempted_writes.add(write_key)
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_commit(table, folder)

    def run_job(job_name):
        for attempt in range(MAX_INJECTED_FAILURES):
            try:
                result = JOBS[job_name](
                    spark, str(awkward_tables), str(tmp_path / job_name)
                )
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert attempt > 0
                return result
        pytest.fail(f"{job_name} makes no progress")

    monkeypatch.setattr(Table, "_commit", commit_on_retry)
    with configured(spark, {settings.FILES_PER_BATCH.key: 2}):
        yield run_job


@pytest.mark.parametrize(
    ("name", "staged_column"),
    [
        ("extract_state_commit", "rows_staged"),
        ("stream_high_water_extract", "rows_accepted"),
    ],
)
def test_rows_are_staged_exactly_once(
    spark, run_with_stops, awkward_tables, tmp_path, name, staged_column
):
    report = run_with_stops(name)
    assert_matches_spec(report, name, awkward_tables)
    staging = Warehouse(spark, str(awkward_tables), str(tmp_path / name)).table(
        "staged_activities"
    )
    assert (
        staging.read_commits(staging.live_commits()).count()
        == report.groupBy().sum(staged_column).first()[0]
    )


def test_restarted_deletion_sync_matches_uninterrupted_run(
    spark, request, awkward_tables, tmp_path
):
    name = "lasting_deletion_sync"
    JOBS[name](spark, str(awkward_tables), str(tmp_path / "unstopped"))
    request.getfixturevalue("run_with_stops")(name)
    baseline, recovered = (
        Warehouse(spark, str(awkward_tables), str(tmp_path / root))
        for root in ("unstopped", name)
    )
    for table in ("activities", "summary_mart"):
        assert values(recovered.read(table)) == values(baseline.read(table))


def test_task_failure_after_output_does_not_lose_or_duplicate_rows(
    spark, as_if_large, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    def inject_task_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    duplicates = inject_task_failure(
        spark.range(0, 2000, numPartitions=4).selectExpr("7L AS id", "0 AS position")
    )
    joined = inject_task_failure(lookup_join(duplicates, spark.range(10), ["id"]))
    numbered = Timeline.of(joined, ["id"], "position").running(
        "before", SUM, F.lit(1), inclusive=False
    )
    table = Table(spark, str(tmp_path))
    table.append(inject_task_failure(numbered.rows))
    assert values(table.read(), "before") == [None, *range(1, 2000)]
