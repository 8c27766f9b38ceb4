"""A distributed Bloom filter of ids, stored as a table so that it does not have to fit on one machine.

Implements a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters",
2007). Each id hashes to one row and sets two bits in each of that row's four 64-bit words. The filter is built
with a bitwise OR aggregation and probed with a join on the block index. Each row takes 48 bytes and holds 16 ids
on average, giving 3 bytes per id and a false positive rate of about 0.15%.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDS_PER_BLOCK = 16
_WORDS = range(4)


def build_id_filter(df: DataFrame) -> DataFrame:
    """Build a Bloom filter over the ``id`` column. Every row includes the ``block_count`` needed for probing."""
    approx_id_count = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("id"))).first()[0]
    block_count = max(1, ceil(approx_id_count / _IDS_PER_BLOCK))
    word_aggs = [F.expr(f"bit_or({_bits(index)}) AS word_{index}") for index in _WORDS]
    blocks = df.groupBy(_block(block_count)).agg(*word_aggs)
    return blocks.withColumn("block_count", F.lit(block_count).cast("bigint"))


def probe_id_filter(ids: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct ids. False positives are possible, but false negatives are not."""
    metadata = id_filter.select("block_count").first()
    probes = ids.select("*", _block(metadata.block_count if metadata else 1))
    all_bits_set = " AND ".join(
        f"word_{index} & {_bits(index)} = {_bits(index)}" for index in _WORDS
    )
    return probes.join(id_filter, "block", "left").select(
        *ids.columns, F.expr(f"coalesce({all_bits_set}, false) AS maybe_stored")
    )


def _block(block_count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(block_count)).alias("block")


def _bits(word_index: int) -> str:
    bit_a, bit_b = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, id), {12 * word_index + offset}) & 63))"
        for offset in (0, 6)
    )
    return f"({bit_a} | {bit_b})"
