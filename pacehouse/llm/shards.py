"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are concatenated in id order, each followed by an end token, and split into fixed-length sequences.
A keyed permutation assigns each sequence a *slot* (its position after shuffling), and shard ``n`` stores the
``n``-th range of slots as raw little-endian integers. Training reads the shards sequentially and can resume from
any slot number. The files depend only on the documents, the layout and the key, not on the input partitioning.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.filesystem import StoragePath
from pacehouse.llm.blocks import LARGE_BLOCK_BYTES, split_batches
from pacehouse.llm.corpus import let, select_texts
from pacehouse.llm.feistel import permute
from pacehouse.llm.tokenizer import BpeTokenizer
from pacehouse.operators.skew import repartition_by_range, shuffle_width
from pacehouse.scratch import materialize_step, scratch_scope

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """Shard layout metadata that a reader needs to locate a slot."""

    sequence_length: int
    sequences_per_shard: int
    n_tokens: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: BpeTokenizer,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    end_token: str = "<|endoftext|>",
    waves: int = 4,
) -> DataFrame:
    """Write the shards, a Parquet ``index`` and finally the manifest to a new ``folder``, and return the index.

    The index has one row per sequence: ``slot``, ``sequence`` (its number before shuffling), ``shard``,
    ``byte_offset``, ``n_tokens`` (excluding the end tokens that pad the last sequence), ``sha256`` and the source
    ``doc_ids``.

    Every row is written, including duplicates. Null ids sort first, ties on id are broken by a hash of the text,
    and a null or empty text produces only an end token. A literal end token inside a text is encoded as ordinary
    text. Empty input produces a manifest and no shards. Shards are shuffled and written in up to ``waves``
    sequential groups to reduce peak disk usage.
    """
    spark = docs.sparkSession
    output_path = StoragePath(docs.sparkSession, folder)
    if output_path.child_names():
        raise FileExistsError(f"{folder} is not empty.")
    dtype = "<u2" if tokenizer.size <= 1 << 16 else "<u4"
    end_id = tokenizer.specials[end_token]
    with scratch_scope():
        token_stream, n_tokens = _build_token_stream(docs, tokenizer, dtype, end_id)
        manifest = Manifest(
            sequence_length, sequences_per_shard, n_tokens, dtype, end_id, key
        )
        pieces = _pieces(token_stream, manifest)
        shards_per_group = max(ceil(manifest.n_shards / waves), 1)
        group_indexes = [
            materialize_step(
                spark,
                partial(
                    _write_shard_group,
                    pieces,
                    range(first_shard, first_shard + shards_per_group),
                    output_path.uri,
                    manifest,
                ),
            )
            for first_shard in range(0, max(manifest.n_shards, 1), shards_per_group)
        ]
        reduce(DataFrame.union, group_indexes).write.parquet(f"{folder}/index")
    StoragePath(spark, f"{folder}/{MANIFEST}").create(json.dumps(asdict(manifest)))
    return spark.read.parquet(f"{folder}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from ``folder`` (absolute path or URI), starting at ``first_slot``, without Spark."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    first_shard, slot_offset = divmod(first_slot, manifest.sequences_per_shard)
    for shard in range(first_shard, manifest.n_shards):
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(
                min(slot_offset * manifest.stride, file.size())
                if shard == first_shard
                else 0
            )
            while sequence := file.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _build_token_stream(
    docs: DataFrame, tokenizer: BpeTokenizer, dtype: str, end_id: int
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` and global start ``position``, along with the total token count."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for block in split_batches(batches, "text", LARGE_BLOCK_BYTES):
            token_ids = tokenizer.encode(
                block["text"], match_specials=False
            ).ended_with(end_id, dtype)
            columns = {
                "doc_id": block["doc_id"],
                "part": np.full(block.num_rows, partition_id),
                "count": token_ids.lengths,
            }
            tokens = token_ids.to_bytes().cast(pa.binary())
            yield pa.record_batch(
                columns
                | {"in_part": token_offset + token_ids.offsets[:-1], "tokens": tokens}
            )
            token_offset += len(token_ids.values)

    spark = docs.sparkSession
    sort_keys = ["doc_id", "text_hash"]
    partitioned = repartition_by_range(
        select_texts(docs).withColumn("text_hash", F.xxhash64("text")), sort_keys
    )
    schema = "doc_id bigint, part bigint, count bigint, in_part bigint, tokens binary"
    tokenized = materialize_step(
        spark,
        lambda: partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            tokenize_partition, schema
        ),
    )
    # Collects only one row per range partition.
    token_counts = dict(tokenized.groupBy("part").sum("count").collect())
    starts = list(
        accumulate(
            (
                token_counts.get(partition_id, 0)
                for partition_id in range(max(token_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offsets = spark.createDataFrame(
        pa.table({"part": range(len(starts)), "before": starts})
    )
    with_offsets = tokenized.join(F.broadcast(partition_offsets), "part")
    return (
        with_offsets.selectExpr(
            "doc_id", "before + in_part AS position", "count", "tokens"
        ),
        starts[-1],
    )


def _pieces(token_stream: DataFrame, manifest: Manifest) -> DataFrame:
    """Split documents at sequence boundaries and assign each piece the slot and shard of its sequence."""

    @F.arrow_udf("bigint")
    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequences.to_numpy(), manifest.n_sequences, manifest.key)
        )

    def slice_tokens(tokens: Column, sequence: Column) -> Column:
        start, end = (
            (boundary * sequence_length - F.col("position")) * token_bytes
            for boundary in (sequence, sequence + 1)
        )
        byte_offset = F.greatest(start, F.lit(0))
        token_slice = tokens.substr(
            (byte_offset + 1).cast("int"), (end - byte_offset).cast("int")
        )
        return F.struct(sequence.alias("sequence"), token_slice.alias("tokens"))

    sequence_length = manifest.sequence_length
    token_bytes = manifest.token_bytes
    sequence_ids = F.expr(
        f"sequence(position div {sequence_length}, (position + count - 1) div {sequence_length})"
    )
    pieces = let(
        F.col("tokens"),
        lambda tokens: F.transform(
            sequence_ids, lambda sequence: slice_tokens(tokens, sequence)
        ),
    )
    return (
        token_stream.select("doc_id", "position", F.inline_outer(pieces))
        # Mark the UDF nondeterministic so that Spark does not evaluate it again for the shard filter.
        .withColumn("slot", assign_slots.asNondeterministic()("sequence")).withColumn(
            "shard", F.expr(f"slot div {manifest.sequences_per_shard}")
        )
    )


def _write_shard_group(
    pieces: DataFrame, shards: range, folder: str, manifest: Manifest
) -> DataFrame:
    # Slots are dense, so equal-sized ranges need no sampling and cannot be skewed.
    shards_per_task = ceil(len(shards) / shuffle_width(pieces.sparkSession))
    return (
        pieces.where(F.col("shard").between(shards[0], shards[-1]))
        .repartitionById(
            ceil(len(shards) / shards_per_task),
            F.expr(f"int((shard - {shards[0]}) div {shards_per_task})"),
        )
        .sortWithinPartitions("slot", "position")
        .mapInArrow(
            partial(_write_shards, folder=folder, manifest=manifest),
            "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, sha256 string,"
            " doc_ids array<bigint>",
        )
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a temporary file, rename it when complete, and yield its index entries.

    Task retries are idempotent: they may overwrite a shard, but always with the same bytes.
    """
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    padding = np.full(
        manifest.sequence_length, manifest.end_id, manifest.dtype
    ).tobytes()
    int_fields = [
        (name, pa.int64())
        for name in ("slot", "sequence", "shard", "byte_offset", "n_tokens")
    ]
    entry_type = pa.struct(
        [*int_fields, ("sha256", pa.string()), ("doc_ids", pa.list_(pa.int64()))]
    )
    rows = (
        row
        for block in split_batches(batches, "tokens", LARGE_BLOCK_BYTES)
        for row in block.to_pylist()
    )
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        temp_path = f"{root}/_{shard_name(shard)}.{uuid4().hex}"
        index_entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for (slot, sequence), sequence_rows in groupby(
                shard_rows, lambda row: (row["slot"], row["sequence"])
            ):
                pieces = list(sequence_rows)
                tokens = b"".join(piece["tokens"] for piece in pieces)
                file.write(padded := tokens + padding[len(tokens) :])
                location = (
                    shard,
                    len(index_entries) * manifest.stride,
                    len(tokens) // manifest.token_bytes,
                )
                doc_ids = [piece["doc_id"] for piece in pieces]
                index_entries.append(
                    (
                        slot,
                        sequence,
                        *location,
                        hashlib.sha256(padded).hexdigest(),
                        doc_ids,
                    )
                )
        fs.move(temp_path, f"{root}/{shard_name(shard)}")
        yield pa.RecordBatch.from_struct_array(pa.array(index_entries, entry_type))
