"""Catalog of a deployment's tables, accessed by name."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacehouse import settings
from pacehouse.filesystem import StoragePath, OwnedDirectory
from pacehouse.operators.skew import repartition_by_range, lookup_join
from pacehouse.schemas import (
    TOMBSTONE_KEYS,
    TABLE_SCHEMAS,
    INPUT_SCHEMAS,
    KEYED_TABLE_SCHEMAS,
    SORT_COLUMNS,
    STAGED_WITH_VERSION_SCHEMA,
    build_schema,
)
from pacehouse.scratch import get_checkpoint_dir
from pacehouse.sources.tables import KeyedTable, Table

# The pipeline populates these tables itself, so a new deployment may start without them.
_OPTIONAL_INPUTS = (
    "activities",
    "staged_activities",
    "sync_states",
    "file_events",
    "audit_events",
)


class Warehouse:
    """Read-only inputs in ``source_dir`` together with everything that jobs write under ``root``.

    An input is the Parquet file or directory ``<source_dir>/<name>.parquet``. Changes to it are stored under
    ``root`` and merged on read, so jobs that share a root see each other's writes. Without a root, the job uses
    a temporary one in the cluster's shared checkpoint directory that is deleted on exit, effectively a dry run.
    Tables in ``ignored_sources`` contain only what jobs write to them; their source files are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        ignored_sources: Collection[str] = (),
    ):
        if not StoragePath(spark, source_dir).exists():
            raise FileNotFoundError(f"Source folder {source_dir} does not exist")
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = (root or _create_temp_root(spark)).rstrip("/")
        self._ignored_sources = ignored_sources

    def read(self, name: str) -> DataFrame:
        """Read a table. Tombstoned rows not yet purged are filtered out of all inputs except ``activities``."""
        df = self.table(name).read()
        return (
            self.without_barred(df)
            if name in INPUT_SCHEMAS and name != "activities"
            else df
        )

    def bar(self, name: str, tombstones_df: DataFrame) -> DataFrame:
        """Append new tombstones to a table in ``TOMBSTONE_KEYS`` and return all of its rows.

        ``tombstones_df`` must already be deduplicated.
        """
        table = self.table(name)
        table.append(
            tombstones_df.join(table.read(), TOMBSTONE_KEYS[name], "left_anti")
        )
        return table.read()

    def without_barred(self, df: DataFrame) -> DataFrame:
        """Filter out rows for deleted activities and for athletes who have revoked access."""
        for name, keys in TOMBSTONE_KEYS.items():
            if set(keys) <= set(df.columns) and self._is_written(name):
                join_fn = DataFrame.join if df.isStreaming else lookup_join
                df = join_fn(
                    df, self.table(name).read().select(*keys), keys, "left_anti"
                ).select(*df.columns)
        return df

    def rewrite(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite a table with the result of applying ``transform`` to its rows."""
        table = self.table(
            name, STAGED_WITH_VERSION_SCHEMA if name == "staged_activities" else None
        )
        # Preserve each row's staging version, or the next load would treat all rewritten rows as new.
        df = (
            table.read().fillna({"staged_in": 0})
            if name == "staged_activities"
            else table.read()
        )
        table.replace(transform(df).select(*df.columns))

    def compact(self, name: str) -> None:
        """Compact a table's appends into one directory, range-partitioned by its sort column if it has one."""
        sort_column = SORT_COLUMNS.get(name)
        self.rewrite(
            name,
            lambda df: (
                repartition_by_range(df, [sort_column])
                if sort_column
                else df.hint("rebalance")
            ),
        )

    def table(
        self, name: str, schema: StructType | None = None, may_be_new: bool = False
    ) -> Table:
        """Return an input or derived table. Reading a derived table before its first write requires ``schema``.

        A missing input is an error, unless the pipeline populates it itself or ``may_be_new`` is set.
        """
        if name in KEYED_TABLE_SCHEMAS:
            return self.keyed_table(name)
        return Table(
            self.spark,
            self.path(name),
            schema or TABLE_SCHEMAS.get(name),
            self._seed(name, may_be_new),
        )

    def keyed_table(self, name: str) -> KeyedTable:
        key_schema, value_schema = KEYED_TABLE_SCHEMAS[name]
        return KeyedTable(
            self.spark,
            self.path(name),
            build_schema(key_schema, value_schema),
            key_schema.names,
            self._seed(name),
        )

    def table_names(self) -> list[str]:
        """List the names of existing inputs and of tables that have been written."""
        input_names = {name for name in INPUT_SCHEMAS if self._has_source(name)}
        return sorted(
            input_names
            | set(
                filter(
                    self._is_written, StoragePath(self.spark, self.root).child_names()
                )
            )
        )

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL, registering a temporary view for each table the statement references."""
        for name in self.table_names():
            if name in statement.lower():
                self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def stream(self, name: str, order_matters: bool = False) -> DataFrame:
        """Read an input as a stream of the files that arrive in the source directory.

        Files may be out of order. If ``order_matters``, each micro-batch therefore includes all available files
        so the job can sort their rows itself, unless ``FILES_IN_ORDER`` is set.
        """
        if name not in _OPTIONAL_INPUTS and not self._has_source(name):
            raise FileNotFoundError(f"Input {self._input_path(name)} does not exist")
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        files_per_batch = settings.FILES_PER_BATCH.get(self.spark)
        if files_per_batch and (
            not order_matters or settings.FILES_IN_ORDER.get(self.spark)
        ):
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming source rejects a single file path, but accepts a glob matching a file or a directory.
        return self.without_barred(
            reader.parquet(f"{self.source_dir}/{{{name}.parquet}}")
        )

    def arrivals(self, name: str, order_matters: bool = False) -> DataFrame:
        """Like ``stream``, plus one row per commit by another job, with all columns null except ``commit_version``."""
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in INPUT_SCHEMAS[name]
        ]
        commits_df = (
            self.table(name).commit_stream().selectExpr(*null_exprs, "commit_version")
        )
        if name in self._ignored_sources:
            return commits_df
        return self.stream(name, order_matters).unionByName(
            commits_df, allowMissingColumns=True
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _input_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def _seed(self, name: str, may_be_new: bool = False) -> str | None:
        if name not in INPUT_SCHEMAS:
            return None
        if self._has_source(name):
            return self._input_path(name)
        if may_be_new or name in _OPTIONAL_INPUTS or self._is_written(name):
            return None
        raise FileNotFoundError(f"Input {self._input_path(name)} does not exist")

    def _is_written(self, name: str) -> bool:
        return Table(self.spark, self.path(name)).version > 0

    def _has_source(self, name: str) -> bool:
        return (
            name not in self._ignored_sources
            and StoragePath(self.spark, self._input_path(name)).exists()
        )


def _create_temp_root(spark: SparkSession) -> str:
    temp_dir = OwnedDirectory(spark, get_checkpoint_dir(spark), "warehouse")
    temp_dir.discard_on_exit()
    return temp_dir.path
