"""Apply Python functions to a DataFrame in size-bounded Arrow blocks, regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacehouse.llm.arrays import RaggedArray, run_start_mask

Columns = dict[str, np.ndarray | pa.Array | list]

# Small enough for a block's intermediate arrays to fit in the CPU cache.
SMALL_BLOCK_BYTES = 1 << 20

# For work done once per distinct word in a block, which amortises better over larger blocks.
LARGE_BLOCK_BYTES = 8 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``LARGE_BLOCK_BYTES``, unless the session already sets a limit.

    Spark's default is eight times larger, and both the JVM and Python hold several copies of a batch. The setting is
    left on the session because Spark reads it at execution time, not when the DataFrame is defined.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, LARGE_BLOCK_BYTES)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    carry: Sequence[str] = (),
    on: str = "text",
    size: int = SMALL_BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``size`` bytes, measured on column ``on``.

    The result has the pass-through columns ``carry``, followed by those in ``schema_ddl``. If ``func`` does not return
    one row per input row, it must also return ``origin``: the index in the block of each output row's source row.
    """
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, on, size):
            result = func(block)
            passthrough = [
                (
                    block[name].take(result["origin"])
                    if "origin" in result
                    else block[name]
                )
                for name in carry
            ]
            computed = [
                pa.array(result[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                passthrough + computed, names=[*carry, *arrow_schema.names]
            )

    return df.mapInArrow(
        process_batches,
        StructType([df.schema[name] for name in carry] + result_schema.fields),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], on: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries into blocks of about ``size`` bytes, measured on column ``on``."""
    for batch in batches:
        offsets = RaggedArray.from_bytes(batch[on]).offsets
        num_blocks = max(round(offsets[-1] / size), 1)
        block_starts = np.flatnonzero(
            run_start_mask(offsets[:-1] * num_blocks // (offsets[-1] + 1))
        )
        for start, end in pairwise([*block_starts.tolist(), batch.num_rows]):
            yield batch[start:end]
    # Python workers are reused across tasks and would otherwise retain the memory of their largest block.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into blocks of about ``target_rows`` rows, keeping each key in one block.

    Unlike ``applyInArrow``, this allows many small groups to be processed per call. The caller must bound group sizes.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            chunk = batch.slice(start, target_rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
