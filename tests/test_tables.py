from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pacehouse import settings
from pacehouse.filesystem import StoragePath
from pacehouse.schemas import LONG, build_schema
from pacehouse.scratch import materialize, materialize_step, scratch_scope
from pacehouse.sources import tables
from pacehouse.sources.tables import KeyedTable, Table, WriteTag
from pacehouse.sources.warehouse import Warehouse
from tests.support import activity, configured, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), build_schema(id=LONG))


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        write(table, spark.range(100).where("assert_true(id < 99) IS NULL"))
    assert values(table.read(), "id") == [0, 1]
    assert len(table.superseded()) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.append(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.selectExpr("id + 10 AS id"))
    assert values(snapshot, "id") == [0, 1]
    assert values(table.read(), "id") == [10, 11]
    assert table.superseded() == [table.history()[0].path]


def test_tagged_append_is_idempotent_unless_redo_is_set(spark, table):
    tag = WriteTag("stream", 3)
    table.append(spark.range(2), tag)
    assert table.append(spark.range(5), tag).row_count == 2
    assert values(table.read(), "id") == [0, 1]
    table.append(spark.range(7, 8), tag, redo=True)
    assert values(table.read(), "id") == [7]
    assert (table.last_step("stream"), table.last_step("other")) == (3, None)


def test_write_lists_only_latest_commits(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MARKERS_PER_FOLDER", 2)
    for step in range(7):
        table.append(spark.range(step, step + 1), WriteTag("stream", step))
    assert values(table.read(), "id") == list(range(7))

    listed = set()
    child_names = StoragePath.child_names
    monkeypatch.setattr(
        StoragePath,
        "child_names",
        lambda folder: listed.update(names := child_names(folder)) or names,
    )
    table.append(spark.range(1), WriteTag("stream", 7))
    assert [commit.version for commit in table.live_commits(after_version=7)] == [8]
    assert {int(name[:8]) for name in listed if "." in name} == {6, 7, 8}


def test_empty_append_leaves_no_files(spark, table):
    assert table.append(spark.range(0)).row_count == 0
    assert not list(Path(table.path).iterdir())


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="id:bigint"):
        table.append(spark.range(1).selectExpr("double(id) AS id"))


def test_upserts_keep_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = build_schema(key=LONG, total=LONG)
    totals = KeyedTable(spark, str(tmp_path), schema, ["key"], seed=None)
    with configured(spark, {settings.COMPACT_AFTER.key: 2}):
        for step in (0, 1, 2, 2):
            totals.accumulate(
                spark.createDataFrame([(None, 1), (step, 10)], schema),
                WriteTag("stream", step),
            )
    assert values(totals.read()) == [(None, 3), (0, 10), (1, 10), (2, 10)]
    assert len(totals.live_commits()) == 2


def test_read_includes_source_files_added_after_rewrite(site):
    site.receive(activities=[activity(1, None), activity(2, None)])
    table = site.warehouse.table("activities")
    table.replace(table.read().where("id = 2"))
    site.receive(activities=[activity(3, None)])
    assert site.stored("activities", "id") == [2, 3]


def test_only_pipeline_populated_tables_may_be_missing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read("activities").isEmpty()
    for read_fn in (warehouse.read, warehouse.stream):
        with pytest.raises(FileNotFoundError, match="webhook_events"):
            read_fn("webhook_events")


def test_intermediate_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_materialize_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_step():
        intermediate_files.extend((df := materialize(spark.range(3))).inputFiles())
        return df

    assert values(materialize_step(spark, run_step), "id") == [0, 1, 2]
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )
