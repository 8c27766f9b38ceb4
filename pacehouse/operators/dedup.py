"""Deduplication by key and against ids that are already stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse import settings
from pacehouse.operators.pruning import prune_to_batch_ranges
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize
from pacehouse.sizes import estimate_input_bytes, is_small

# A batch is treated as incremental if the stored table is at least this many times larger.
_INCREMENT_RATIO = 10


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the remaining columns. Nulls sort lowest.

    ``extra_aggs`` are additional named aggregates over all rows for the key. Using an aggregation instead of
    a window means each input partition shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_row = F.expr(
        f"max(struct({', '.join(f'`{name}`' for name in (*order, *other_cols))})) AS _best"
    )
    aggregates = [agg.alias(name) for name, agg in extra_aggs.items()]
    output_cols = [name if name in keys else f"_best.`{name}`" for name in df.columns]
    return (
        df.groupBy(*keys)
        .agg(max_row, *aggregates)
        .selectExpr(*output_cols, *extra_aggs)
    )


def prune_to_batch_ids(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Prune ``stored`` to a superset of the rows whose id occurs in ``batch``.

    For a small batch against a large table, only the batch's id ranges are scanned. The ids are broadcast if
    their count is within the limit, so the table is not shuffled. Otherwise filtering is left to the downstream
    shuffle join.
    """
    if is_small(stored) or estimate_input_bytes(
        batch
    ) * _INCREMENT_RATIO > estimate_input_bytes(stored):
        return stored
    batch_ids = materialize(batch.select("id").distinct())
    pruned = prune_to_batch_ranges(stored, batch_ids, "id")
    if batch_ids.count() > settings.MAX_BROADCAST_IDS.get(batch.sparkSession):
        return pruned
    return pruned.join(F.broadcast(batch_ids), "id", "left_semi")


def get_stored_ids(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return distinct ids from ``stored``, including at least those that also occur in ``batch``."""
    return prune_to_batch_ids(stored, batch).select("id").distinct()


def already_stored(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return stored ids like ``get_stored_ids``, optimised for a batch of wide rows that are mostly new.

    The id columns are intersected first. If few ids overlap, the wide rows do not need to be shuffled.
    """
    stored_ids = get_stored_ids(stored, batch)
    if is_small(batch) and is_small(stored):
        return stored_ids
    return materialize(
        batch.select("id").distinct().join(stored_ids, "id", "left_semi")
    )


def drop_existing_ids(
    batch: DataFrame, stored: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose id is already stored. Duplicates within the batch and null ids are kept."""
    new_rows = lookup_join(
        batch, get_stored_ids(stored, batch), ["id"], "left_anti", skewed_like
    )
    return new_rows.select(*batch.columns)


def flag_matches(
    df: DataFrame, keys: DataFrame, flag_col: str, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``keys`` on all its columns. ``keys`` must be distinct."""
    flagged = lookup_join(
        df, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left", skewed_like
    )
    return flagged.fillna({flag_col: False})


def get_first_seen_records(
    batch: DataFrame, stored: DataFrame, file_order_col: str
) -> DataFrame:
    """Return the rows that loading the batch's files sequentially would append, processing all files at once.

    ``file_order_col`` identifies and orders the files. Each new id is taken from the first file that contains
    it, including any duplicates within that file.
    """
    first_files = batch.groupBy("id").agg(F.min(file_order_col).alias(file_order_col))
    new_ids = first_files.join(get_stored_ids(stored, batch), "id", "left_anti")
    return lookup_join(batch, new_ids, ["id", file_order_col], "left_semi").select(
        *batch.columns
    )
