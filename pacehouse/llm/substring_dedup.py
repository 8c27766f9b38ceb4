"""Remove word sequences that already occur in an earlier document, using super-k-mer partitioning.

The method comes from k-mer counting in genomics (Deorowicz et al., "KMC 2", 2015). A window's *minimiser* is the
minimum hash of the short word n-grams within it. Identical windows have the same minimiser, so minimiser buckets
can be counted independently. Adjacent windows usually share a minimiser and are shuffled as one packed string, a
*super-k-mer*. Each word is therefore shuffled about three times instead of once per window that contains it.

Skew is mitigated in three ways: identical super-k-mers are deduplicated before the shuffle, windows with a hot
minimiser are partitioned by their own hash instead, and each bucket is deduplicated again as its buffer fills.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.arrays import (
    RaggedArray,
    EncodedWords,
    ngram_hashes,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
    sliding_min,
    window_starts,
)
from pacehouse.llm.blocks import SMALL_BLOCK_BYTES, Columns, split_batches, map_blocks
from pacehouse.llm.corpus import (
    ROW_KEY,
    join_findings,
    rebuild_documents,
    extract_document_text,
    row_key,
    select_texts,
)
from pacehouse.llm.spans import SPANS_TYPE, spans_to_mask, mask_to_spans, merge_windows
from pacehouse.operators.skew import shuffle_width
from pacehouse.scratch import materialize_step

# Metadata shuffled with each packed payload. The payload is omitted once all of its words are marked for removal.
_NUMERIC_COLUMNS = (*ROW_KEY, "start", "n_words")

_WORD_AND_SPACING = re.compile(rb"\S+\s*")

_MINIMISER_WORDS = 4
_PACKED_PER_TEXT_BYTE = 3.2
_SAMPLE_FRACTION = 0.01
_MAX_HOT_MINIMISERS = 1 << 20
_OUTBOX_BYTES = 24 << 20


def cut_repeated_words(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 12 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. The earliest document keeps all of its occurrences.
    Rows with the same id do not affect each other, and rows with a null id are excluded from matching.
    A null text has no words.

    For each row, return ``document`` (a struct of its columns, excluding the text), ``doc_id``, ``n_words``, the
    removed word ``spans`` and the ``kept`` bytes. Words are removed with their trailing whitespace; all other
    whitespace is preserved. ``bucket_bytes`` is the approximate amount of packed text that a task sorts at a time
    and does not affect the result.
    """
    texts = (
        select_texts(docs)
        .where("doc_id IS NOT NULL")
        .withColumns(row_key())
        .drop("doc_id")
    )
    spans = materialize_step(
        docs.sparkSession, lambda: _find_repeated_spans(texts, window, bucket_bytes)
    )
    schema = f"n_words bigint, spans {SPANS_TYPE}, kept binary"
    return map_blocks(
        extract_document_text(join_findings(docs, spans)),
        _remove_spans,
        schema,
        carry=["document", "doc_id"],
    )


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Apply ``cut_repeated_words`` and rebuild the documents, dropping those whose text is removed entirely."""
    return rebuild_documents(cut_repeated_words(docs, window))


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    n_partitions = shuffle_width(texts.sparkSession)
    packed_bytes = _PACKED_PER_TEXT_BYTE * (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    )
    buckets = n_partitions * ceil(packed_bytes / bucket_bytes / n_partitions)
    hot_minimisers = _find_hot_minimisers(
        texts, window, hot_bytes=packed_bytes / buckets / 4
    )
    # Map-side deduplication, and hence bucket assignment, depends on row order. Sort to make retries deterministic.
    return (
        texts.sortWithinPartitions(*ROW_KEY)
        .mapInArrow(
            partial(
                _map_to_buckets, window=window, hot=hot_minimisers, buckets=buckets
            ),
            "bucket int, parcel binary",
        )
        .repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_reduce_buckets, window=window, bucket_bytes=bucket_bytes),
            "key_id bigint, key_hash bigint, start bigint, end bigint",
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("collect_set(struct(int(start) AS start, int(end) AS end)) AS spans")
        )
    )


def _find_hot_minimisers(texts: DataFrame, window: int, hot_bytes: float) -> np.ndarray:
    """Estimate from a sample which minimisers exceed ``hot_bytes`` of payload. This only affects partitioning."""

    def compute_payload_sizes(block: pa.RecordBatch) -> Columns:
        super_kmers = _build_super_kmers(block, window, np.zeros(0, np.int64))
        return {
            "route": super_kmers["route"],
            "size": pc.binary_length(super_kmers["packed"]),
        }

    hot_minimisers = (
        map_blocks(
            texts.sample(fraction=_SAMPLE_FRACTION, seed=1),
            compute_payload_sizes,
            "route bigint, size bigint",
        )
        .groupBy("route")
        .agg(F.sum("size").alias("size"), F.count("*").alias("seen"))
        .where((F.col("size") > hot_bytes * _SAMPLE_FRACTION) & (F.col("seen") > 1))
    )
    return (
        hot_minimisers.orderBy(F.desc("size"))
        .limit(_MAX_HOT_MINIMISERS)
        .toArrow()["route"]
        .to_numpy()
    )


def _build_super_kmers(
    block: pa.RecordBatch, window: int, hot: np.ndarray
) -> pa.RecordBatch:
    words = EncodedWords.split(block["text"])
    ngram_size = min(_MINIMISER_WORDS, window)
    word_hashes = words.hashes()
    rows, positions = window_starts(words.offsets, window)
    partition_keys = sliding_min(
        ngram_hashes(word_hashes, range(ngram_size)), window - ngram_size + 1
    )[positions].view(np.int64)
    is_hot = pc.is_in(partition_keys, pa.array(hot)).to_numpy(zero_copy_only=False)
    if is_hot.any():
        partition_keys[is_hot] = ngram_hashes(word_hashes, range(window))[
            positions[is_hot]
        ].view(np.int64)
    is_run_start = run_start_mask(rows, partition_keys)
    rows, starts, ends = (
        rows[is_run_start],
        positions[is_run_start],
        positions[np.roll(is_run_start, -1)] + window,
    )
    return pa.record_batch(
        {name: block[name].take(rows) for name in ROW_KEY}
        | {
            "start": starts - words.offsets[rows],
            "n_words": ends - starts,
            "route": partition_keys[is_run_start],
        }
        | {"packed": pa.array(list(words.phrases(starts, ends)), pa.large_binary())}
    )


def _deduplicate_payloads(records: pa.RecordBatch) -> pa.RecordBatch:
    """Clear each packed payload that also occurs in an earlier document within ``records``."""
    codes = records["packed"].dictionary_encode().indices.to_numpy()
    payloads = pc.if_else(
        _seen_earlier(codes, records["key_id"].to_numpy()), b"", records["packed"]
    )
    return records.drop_columns("packed").append_column("packed", payloads)


def _seen_earlier(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _map_to_buckets(
    batches: Iterator[pa.RecordBatch], window: int, hot: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for block in split_batches(batches, "text", SMALL_BLOCK_BYTES):
        buffer.append(_build_super_kmers(block, window, hot))
        if sum(records.nbytes for records in buffer) > _OUTBOX_BYTES:
            yield _serialize_buckets(
                _deduplicate_payloads(pa.concat_batches(buffer)), buckets
            )
            buffer = []
    if buffer:
        yield _serialize_buckets(
            _deduplicate_payloads(pa.concat_batches(buffer)), buckets
        )


def _serialize_buckets(records: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """Serialize the records into one compressed row per non-empty bucket."""
    # Records with cleared payloads need not be co-located with their duplicates. Partition by document to avoid skew.
    partition_keys = np.where(
        _has_empty_payload(records),
        records["key_hash"].to_numpy(),
        records["route"].to_numpy(),
    )
    bucket_ids = (splitmix64(partition_keys.view(np.uint64)) % buckets).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, payloads = bucket_ids[order], RaggedArray.from_bytes(
        records["packed"].take(order)
    )
    metadata = np.stack(
        [
            *(records[name].to_numpy()[order] for name in _NUMERIC_COLUMNS),
            payloads.lengths,
        ]
    )
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_buckets = [
        compressor.compress(metadata[:, start:end].tobytes())
        + compressor.compress(
            payloads.values[payloads.offsets[start] : payloads.offsets[end]]
        )
        for start, end in pairwise([*bucket_starts.tolist(), len(bucket_ids)])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "parcel": pa.array(compressed_buckets, pa.binary()),
        }
    )


def _deserialize_records(
    parcel: bytes, decompressor: zstandard.ZstdDecompressor
) -> pa.RecordBatch:
    metadata_decoder = decompressor.decompressobj()
    *metadata, lengths = np.frombuffer(
        metadata_decoder.decompress(parcel), np.int64
    ).reshape(len(_NUMERIC_COLUMNS) + 1, -1)
    payloads = RaggedArray(
        np.frombuffer(decompressor.decompress(metadata_decoder.unused_data), np.uint8),
        lengths_to_offsets(lengths),
    )
    return pa.record_batch(
        [*metadata, payloads.to_bytes()], names=[*_NUMERIC_COLUMNS, "packed"]
    )


def _has_empty_payload(records: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(records["packed"]).to_numpy() == 0


def _reduce_buckets(
    batches: Iterator[pa.RecordBatch], window: int, bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        bucket_batches = (
            _deserialize_records(compressed.as_py(), decompressor)
            for _, compressed in bucket_rows
        )
        yield from _process_bucket(bucket_batches, window, room=2 * bucket_bytes)


def _process_bucket(
    batches: Iterable[pa.RecordBatch], window: int, room: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for records in batches:
        buffer.append(records)
        buffered_bytes += records.nbytes
        if buffered_bytes > room:
            distinct_records = (
                pa.Table.from_batches(buffer)
                .group_by(records.column_names, use_threads=False)
                .aggregate([])
            )
            records = _deduplicate_payloads(
                pa.concat_batches(distinct_records.to_batches())
            )
            yield _duplicate_payload_spans(records)
            buffer = [records.filter(~_has_empty_payload(records))]
            buffered_bytes = buffer[0].nbytes
            room = max(room, 2 * buffered_bytes)
    records = pa.concat_batches(buffer)
    yield _duplicate_payload_spans(records)
    yield _duplicate_window_spans(records, window)


def _duplicate_payload_spans(records: pa.RecordBatch) -> pa.RecordBatch:
    rows = np.flatnonzero(_has_empty_payload(records))
    return _to_document_spans(records, rows, 0, records["n_words"].to_numpy()[rows])


def _duplicate_window_spans(records: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find a bucket's duplicate spans: sort windows by hash to discard unique ones, then compare the rest exactly."""
    words = EncodedWords.split(records["packed"])
    rows, positions = window_starts(words.offsets, window)
    word_hashes = splitmix64(np.arange(len(words.distinct), dtype=np.uint64))[
        words.codes
    ]
    window_hashes = ngram_hashes(word_hashes, range(window))[positions]
    order = np.argsort(window_hashes)
    is_run_start = run_start_mask(window_hashes[order])
    candidate_indices = np.sort(order[~(is_run_start & np.roll(is_run_start, -1))])
    rows = rows[candidate_indices]
    positions = positions[candidate_indices]
    if len(candidate_indices):
        encoded_windows = sliding_window_view(words.codes, window)[positions].view(
            f"V{window * words.codes.itemsize}"
        )
        _, window_codes = np.unique(encoded_windows.ravel(), return_inverse=True)
        is_duplicate = _seen_earlier(window_codes, records["key_id"].to_numpy()[rows])
        rows = rows[is_duplicate]
        positions = positions[is_duplicate]
    return _to_document_spans(
        records, *merge_windows(rows, positions - words.offsets[rows], window)
    )


def _to_document_spans(
    records: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray | int,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Convert spans relative to the payloads of ``rows`` into spans relative to their documents."""
    payload_starts = records["start"].to_numpy()[rows]
    keys = {name: records[name].take(rows) for name in ROW_KEY}
    return pa.record_batch(
        keys | {"start": payload_starts + starts, "end": payload_starts + ends}
    )


def _remove_spans(block: pa.RecordBatch) -> Columns:
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    offsets = lengths_to_offsets(np.array([len(text.split()) for text in texts]))
    remove_mask = spans_to_mask(block["spans"], offsets)
    for row in pc.indices_nonzero(block["spans"].is_valid()).to_pylist():
        text, keep_mask = texts[row], ~remove_mask[offsets[row] : offsets[row + 1]]
        leading_whitespace = text.removesuffix(text.lstrip())
        texts[row] = leading_whitespace + b"".join(
            compress(_WORD_AND_SPACING.findall(text), keep_mask.tolist())
        )
    return {
        "n_words": np.diff(offsets),
        "spans": mask_to_spans(remove_mask, offsets),
        "kept": texts,
    }
