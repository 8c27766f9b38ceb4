"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pacehouse.filesystem import OwnedDirectory
from pacehouse.sizes import is_small

_SCOPE: ContextVar[list[OwnedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pacehouse-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using the ``spark`` session if one is given.

    Unlike ``checkpoint()``, this allows column pruning downstream and gives the optimizer the actual size.
    The files are deleted when the enclosing ``scratch_scope`` ends, or on application exit if there is none.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(df, _create_scratch_dir(spark), spark, "snappy")


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a disk-intensive ``step`` and clean up its intermediate files.

    Anything the step itself materializes is deleted, and Spark removes its shuffle files immediately instead of
    at a later garbage collection. Peak disk usage for a chain of steps is then that of the largest, not the sum.
    """
    scratch_dir = _create_scratch_dir(spark)
    previous_cleanup_conf = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            return _write_and_read_back(step(), scratch_dir, spark, "zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup_conf)


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table that is derived from a large input but is probably small itself.

    Otherwise Spark would shuffle the other side of the join before detecting that the lookup can be broadcast.
    """
    return lookup if is_small(lookup) else materialize(lookup)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit, so that long-running streams do not leak scratch files."""
    scratch_dirs: list[OwnedDirectory] = []
    token = _SCOPE.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def _create_scratch_dir(spark: SparkSession) -> OwnedDirectory:
    scratch_dir = OwnedDirectory(spark, get_checkpoint_dir(spark), "scratch")
    scope = _SCOPE.get()
    if scope is None:
        scratch_dir.discard_on_exit()
    else:
        scope.append(scratch_dir)
    return scratch_dir


def _write_and_read_back(
    df: DataFrame, folder: OwnedDirectory, spark: SparkSession, codec: str
) -> DataFrame:
    # Dictionary encoding doubles the write time and does not pay off for files that are read once or twice.
    # Small row groups keep read and write buffers small, and let a file be split across several tasks.
    options = {
        "parquet.enable.dictionary": False,
        "parquet.block.size": 16 << 20,
        "compression": codec,
    }
    df.write.options(**options).parquet(folder.path, mode="append")
    return spark.read.schema(df.schema).parquet(folder.path)
