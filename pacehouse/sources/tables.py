"""Parquet tables with atomic writes.

Spark's built-in append can leave a partially written batch, and its overwrite deletes the old data before the new
data exists. Here every write goes to a new subdirectory and becomes visible only once a commit marker of the same
name appears under ``_commits``. Committed directories are never modified or deleted. A table supports only one
writer at a time.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacehouse import settings
from pacehouse.filesystem import StoragePath, OwnedDirectory
from pacehouse.operators.dedup import greatest_per_key
from pacehouse.operators.pruning import prune_to_batch_ranges
from pacehouse.schemas import LONG, PARTITION_COLUMNS, SORT_COLUMNS, build_schema

APPEND, FULL = "append", "full"

# Commit markers are sharded into directories of this size so the latest can be found without listing them all.
_MARKERS_PER_FOLDER = 100


class WriteTag(NamedTuple):
    """Idempotency key, such as a stream name and batch ID, that lets a retry detect an already committed write."""

    writer: str
    step: int


UNTAGGED = WriteTag("job", 0)


class Commit(NamedTuple):
    version: int
    kind: str
    tag: WriteTag
    path: str


class Appended(NamedTuple):
    """Result of an append, with the rows read back from storage."""

    rows: DataFrame
    row_count: int


class Table:
    """A table made of optional read-only ``seed`` files and the commits under ``path``.

    The seed allows appending to a large existing table without copying it. Columns outside the declared
    ``schema`` are kept in the commit's files as write metadata but are hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        seed: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.seed = seed
        self.name = path.rpartition("/")[2]

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(self._newest_first())

    def live_commits(self, after_version: int = 0) -> list[Commit]:
        """Return the current snapshot's commits: from the last full commit onward, keeping the latest per tag."""
        active_commits: dict[WriteTag | str, Commit] = {}
        for commit in self._newest_first():
            if commit.version <= after_version:
                break
            active_commits.setdefault(
                (
                    commit.path
                    if commit.kind == FULL or commit.tag == UNTAGGED
                    else commit.tag
                ),
                commit,
            )
            if commit.kind == FULL:
                break
        return sorted(active_commits.values())

    @property
    def version(self) -> int:
        return next((commit.version for commit in self._newest_first()), 0)

    def last_step(self, writer: str) -> int | None:
        """Return the latest step that ``writer`` committed to this table. A writer's steps never decrease."""
        return next(
            (
                commit.tag.step
                for commit in self._newest_first()
                if commit.tag.writer == writer
            ),
            None,
        )

    def commit_stream(self) -> DataFrame:
        """Return a stream with the ``commit_version`` of every existing and future commit."""
        markers_df = self.spark.readStream.text(f"{self.path}/_commits/*")
        return markers_df.selectExpr(
            "bigint(substring_index(value, '.', 1)) AS commit_version"
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_with_seed(self.live_commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan([commit.path for commit in commits], self.schema)

    def read_with_seed(self, commits: Sequence[Commit]) -> DataFrame:
        dfs = self._live_seed(commits)
        if commits or not dfs:
            dfs.append(self.read_commits(commits))
        return reduce(DataFrame.unionByName, dfs)

    def append(
        self, rows: DataFrame, tag: WriteTag = UNTAGGED, redo: bool = False
    ) -> Appended:
        """Append ``rows``. An empty append is not committed unless it replaces a previous one.

        If an append with this ``tag`` is already committed, return it without writing, unless ``redo``
        is set, in which case the new rows replace it.
        """
        existing_path = self._appended_with(tag)
        if existing_path and not redo:
            written_df = self._scan([existing_path], rows.schema)
            return Appended(written_df, written_df.count())
        folder = self._write(rows, APPEND, tag)
        written_df = self._scan([folder.path], rows.schema)
        row_count = written_df.count()
        if not row_count and not existing_path:
            folder.discard()
            return Appended(self._scan([], rows.schema), 0)
        self._commit(folder)
        return Appended(written_df, row_count)

    def replace(self, rows: DataFrame, tag: WriteTag = UNTAGGED) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored. They may be derived from the table itself."""
        folder = self._write(rows, FULL, tag)
        if self.seed:
            StoragePath(self.spark, f"{folder.path}/_absorbed").create(
                "\n".join(self._seed_files())
            )
        return self._scan([self._commit(folder)], rows.schema)

    def superseded(self) -> list[str]:
        """List paths a retention policy can delete: obsolete or uncommitted writes, and superseded seed files."""
        active_commits = self.live_commits()
        all_paths = {
            f"{self.path}/{name}"
            for name in StoragePath(self.spark, self.path).child_names()
        }
        active_paths = {
            f"{self.path}/_commits",
            *(commit.path for commit in active_commits),
        }
        return sorted(all_paths - active_paths) + sorted(self._absorbed(active_commits))

    def _newest_first(self) -> Iterator[Commit]:
        for shard in sorted(
            StoragePath(self.spark, f"{self.path}/_commits").child_names(), reverse=True
        ):
            for name in sorted(
                StoragePath(self.spark, f"{self.path}/_commits/{shard}").child_names(),
                reverse=True,
            ):
                if not name.startswith("."):
                    version, kind, writer, step, _ = name.split(".")
                    yield Commit(
                        int(version),
                        kind,
                        WriteTag(writer, int(step)),
                        f"{self.path}/{name}",
                    )

    def _appended_with(self, tag: WriteTag) -> str | None:
        """Return the path of the writer's latest commit if it is an append with ``tag``, even after a rewrite."""
        writer_commits = (
            commit for commit in self._newest_first() if commit.tag.writer == tag.writer
        )
        latest = None if tag == UNTAGGED else next(writer_commits, None)
        is_retry = latest and latest.tag == tag and latest.kind == APPEND
        return (
            latest.path
            if is_retry and StoragePath(self.spark, latest.path).exists()
            else None
        )

    def _write(self, rows: DataFrame, kind: str, tag: WriteTag) -> OwnedDirectory:
        dtypes = dict(rows.dtypes)
        mismatches = [
            f.simpleString()
            for f in self.schema or ()
            if dtypes.get(f.name) != f.dataType.simpleString()
        ]
        if mismatches:
            raise ValueError(
                f"Rows for {self.path} lack the columns {', '.join(mismatches)}"
            )
        folder = OwnedDirectory(
            self.spark,
            self.path,
            f"{self.version + 1:08d}.{kind}.{tag.writer}.{tag.step}",
        )
        if self.name in SORT_COLUMNS:
            rows = rows.sortWithinPartitions(SORT_COLUMNS[self.name])
        rows.write.parquet(
            folder.path, mode="append", partitionBy=PARTITION_COLUMNS.get(self.name)
        )
        return folder

    def _commit(self, folder: OwnedDirectory) -> str:
        shard = int(folder.name.partition(".")[0]) // _MARKERS_PER_FOLDER
        StoragePath(
            self.spark, f"{self.path}/_commits/{shard:06d}/{folder.name}"
        ).create(folder.name)
        return folder.path

    @cached_property
    def _seed_rows(self) -> DataFrame:
        # List files once per Table so an overwrite supersedes exactly the seed files it was computed from.
        return self._scan([self.seed], self.schema)

    def _seed_files(self) -> list[str]:
        return [unquote(uri) for uri in self._seed_rows.inputFiles()]

    def _live_seed(self, commits: Sequence[Commit]) -> list[DataFrame]:
        """Return the seed data, if any, excluding files superseded by a full commit."""
        superseded_files = self._absorbed(commits)
        if not superseded_files:
            return [self._seed_rows] if self.seed else []
        new_files = [
            path for path in self._seed_files() if path not in superseded_files
        ]
        return [self._scan(new_files, self.schema)] if new_files else []

    def _absorbed(self, commits: Sequence[Commit]) -> set[str]:
        if not self.seed or not commits or commits[0].kind != FULL:
            return set()
        manifest = StoragePath(self.spark, f"{commits[0].path}/_absorbed")
        return set(manifest.read_text().splitlines()) if manifest.exists() else set()

    def _scan(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        if paths:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*paths)
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        # Unlike an empty local collection, this is known to be empty, so joins with it are optimized away.
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
        return self.spark.range(0).where("false").selectExpr(*null_exprs)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts append only changed rows; reads return the latest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        seed: str | None,
    ):
        super().__init__(spark, path, schema, seed)
        self.keys = tuple(keys)

    def read(self) -> DataFrame:
        commits = self.live_commits()
        # The seed and the oldest commit usually hold most of the data, so they are only anti-joined, not deduplicated.
        layers = self._live_seed(commits)
        if commits or not layers:
            layers.append(self.read_commits(commits[:1]))
        if commits[1:]:
            changes_df = self._scan(
                [commit.path for commit in commits[1:]],
                build_schema(self.schema, _version=LONG),
            )
            layers.append(
                greatest_per_key(changes_df, self.keys, ["_version"]).drop("_version")
            )
        return reduce(self._overlay, layers)

    def upsert(self, rows: DataFrame, tag: WriteTag = UNTAGGED) -> DataFrame:
        """Insert or replace ``rows``, once per ``tag``, and return them as stored."""
        commit_path = self._appended_with(tag)
        if not commit_path:
            if len(self.live_commits()) >= settings.COMPACT_AFTER.get(self.spark):
                self.replace(self.read())
            commit_path = self._commit(
                self._write(
                    rows.selectExpr("*", f"{self.version + 1}L AS _version"),
                    APPEND,
                    tag,
                )
            )
        return self._scan([commit_path], rows.schema)

    def accumulate(
        self,
        increments_df: DataFrame,
        tag: WriteTag,
        derived_columns: Sequence[Column] = (),
    ) -> DataFrame:
        """Add ``increments_df`` (one row per key) to the stored sums, once per ``tag``.

        ``derived_columns`` computes the non-additive columns from the updated sums. Returns the changed rows.
        """
        sum_exprs = {
            name: f"coalesce(new.{name} + old.{name}, new.{name}, old.{name}) AS {name}"
            for name in self.schema.names
            if name not in self.keys
        }
        select_exprs = [
            sum_exprs.get(name, f"new.{name}") for name in increments_df.columns
        ]
        existing_df = (
            prune_to_batch_ranges(self.read(), increments_df, SORT_COLUMNS[self.name])
            if self.name in SORT_COLUMNS
            else self.read()
        )
        matched_df = existing_df.alias("old").join(
            increments_df.alias("new"), self._same_key(), "left_semi"
        )
        joined_df = increments_df.alias("new").join(
            matched_df.alias("old"), self._same_key(), "left"
        )
        return self.upsert(
            joined_df.selectExpr(*select_exprs).select("*", *derived_columns), tag
        )

    def _overlay(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            old_df.alias("old")
            .join(new_df.alias("new"), self._same_key(), "left_anti")
            .unionByName(new_df)
        )

    def _same_key(self) -> Column:
        return F.expr(" AND ".join(f"old.{key} <=> new.{key}" for key in self.keys))
