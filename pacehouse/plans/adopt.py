"""Migrate legacy file-based accounts into the warehouse."""

from pacehouse.plans.load import load_legacy_files
from pacehouse.scratch import materialize, scratch_scope
from pacehouse.sources.account_folders import (
    read_line_files,
    read_parquet_files,
    read_state_files,
)
from pacehouse.sources.json_lines import parse_lines
from pacehouse.sources.warehouse import Warehouse


@scratch_scope()
def adopt_accounts(warehouse: Warehouse, folder: str) -> None:
    """Import the files in ``<folder>/<athlete_id>/`` into the warehouse. This operation is idempotent.

    Parquet files are loaded into the activity table regardless of their column types. Records in ``.jsonl`` files
    are appended to ``raw_activities``, and malformed lines go to ``unadopted_lines``. A ``state.json`` becomes the
    athlete's sync state if none exists. It is saved last, after the rows covered by its watermark are committed.
    """
    spark = warehouse.spark
    drop_tombstoned = warehouse.without_barred
    load_legacy_files(warehouse, drop_tombstoned(read_parquet_files(spark, folder)))

    lines = materialize(parse_lines(drop_tombstoned(read_line_files(spark, folder))))
    malformed = lines.where("status = 'malformed'").select(
        "athlete_id", "file_name", "line"
    )
    warehouse.table("unadopted_lines").replace(malformed)
    raw_table = warehouse.table("raw_activities", may_be_new=True)
    raw_table.append(
        lines.where("status != 'malformed'")
        .select(*raw_table.schema.names)
        .exceptAll(raw_table.read())
    )

    state_table = warehouse.keyed_table("sync_states")
    state_table.upsert(
        drop_tombstoned(read_state_files(spark, folder)).join(
            state_table.read(), "athlete_id", "left_anti"
        )
    )
