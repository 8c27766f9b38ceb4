"""Score documents by their log probability under language models trained on the corpus itself.

Two scores are computed. The baseline is a smoothed word-level unigram model. The other is the subword-level
self-attention model in ``attention``, trained for one epoch with iterative parameter mixing (McDonald, Hall and Mann,
2010): in each stage, every task starts from the same weights and trains on its partition, and the results are averaged.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.arrays import RaggedArray, EncodedWords, prepend_space
from pacehouse.llm.attention import Adam, AttentionModel, ModelConfig, Weights
from pacehouse.llm.blocks import (
    LARGE_BLOCK_BYTES,
    SMALL_BLOCK_BYTES,
    Columns,
    split_batches,
    map_blocks,
)
from pacehouse.llm.corpus import select_texts
from pacehouse.llm.tokenizer import BpeTokenizer
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize, materialize_step


class TrainingStage(NamedTuple):
    """A training stage: the document hash buckets to train on (``lots``) and the learning ``rate``."""

    lots: range
    rate: float


# Keep early stages short: weights change quickly at first, and the per-task replicas must not diverge too far.
TRAINING_STAGES = (
    TrainingStage(range(1), 0.02),
    TrainingStage(range(1, 4), 0.02),
    TrainingStage(range(4, 12), 0.01),
    TrainingStage(range(12, 32), 0.005),
)

_MAX_COMMON_WORD_LENGTH = 32


class UnigramModel(NamedTuple):
    """Exact ``counts`` of all training words, a size-bounded table of ``common`` words, and corpus totals."""

    counts: DataFrame
    common: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int


def score_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    held_out: Column | None = None,
    config: ModelConfig = ModelConfig(),
    common_words: int = 1 << 21,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score every row.

    ``held_out`` is a predicate on ``doc_id`` or ``text``; rows where it is null are used for training. A text's tokens
    are its ASCII-lowercased words plus one end-of-text token. A null or blank text has only that token. Duplicate rows
    are counted once per occurrence. With no training rows, the subword distribution is uniform.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigram log10 probability with add-0.5 smoothing), ``score`` (log10 probability under the attention
    model) and ``n_subwords``. The weights, and therefore ``score``, vary slightly with the input partitioning.

    At most ``common_words`` word counts are sent to every task. The rest are looked up with a join, so this setting
    does not affect the result.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts = select_texts(docs).withColumn("held_out", held_out)
    return materialize_step(
        docs.sparkSession,
        lambda: _compute_scores(texts, tokenizer, config, common_words),
    )


def _compute_scores(
    texts: DataFrame, tokenizer: BpeTokenizer, config: ModelConfig, common_words: int
) -> DataFrame:
    unigram = _fit_unigram_model(texts.where("NOT held_out"), common_words)
    dtype = np.min_scalar_type(tokenizer.size)
    word_bytes = unigram.common["word"].cast(pa.large_binary()).combine_chunks()
    common = unigram.common.append_column(
        "subwords", tokenizer.merge(prepend_space(word_bytes)).to_bytes()
    )
    bucket = F.when(
        ~F.col("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(TRAINING_STAGES[-1].lots.stop)),
    )
    tokenized = map_blocks(
        texts.withColumn("lot", bucket),
        partial(_encode, tokenizer=tokenizer, common=common, dtype=dtype),
        "n_words bigint, n_common bigint, log_common double, rare array<binary>, subwords binary",
        carry=["doc_id", "held_out", "lot"],
        size=LARGE_BLOCK_BYTES,
    )
    encoded = materialize(tokenized.withColumn("row", F.monotonically_increasing_id()))
    model = AttentionModel(
        partial(_count_keys, encoded.where("NOT held_out"), dtype),
        tokenizer.size + 1,
        config,
    )
    weights = _train(encoded, model, dtype)

    def score_block(block: pa.RecordBatch) -> Columns:
        subwords = RaggedArray.from_bytes(block["subwords"], dtype)
        return {
            "score": model.log_probabilities(weights, subwords).sums(),
            "n_subwords": subwords.lengths,
        }

    carry_cols = ["row", "doc_id", "held_out", "n_words", "n_common", "log_common"]
    scored = map_blocks(
        encoded.drop("rare"),
        score_block,
        "score double, n_subwords bigint",
        carry_cols,
        on="subwords",
    )
    rare_word_stats = (
        lookup_join(
            encoded.select("row", F.explode("rare").alias("word")),
            unigram.counts,
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 0.5)).alias("log_rare"),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_known_words = F.col("n_common") + F.col("n_rare")
    log_counts = (
        F.col("log_common")
        + F.col("log_rare")
        + (F.col("n_words") - n_known_words) * log10(0.5)
    )
    log_total = log10(unigram.n_tokens + 0.5 * (unigram.n_distinct + 1))
    return (
        scored.join(rare_word_stats, "row", "left")
        .fillna(0, ["n_rare", "log_rare"])
        .select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (n_known_words + int(unigram.n_texts > 0)).alias("n_known"),
            F.lit(unigram.n_tokens).cast("long").alias("train_tokens"),
            (log_counts + log10(unigram.n_texts + 0.5) - n_tokens * log_total).alias(
                "base_score"
            ),
            "score",
            "n_subwords",
        )
    )


def _fit_unigram_model(training: DataFrame, common_words: int) -> UnigramModel:
    def count_words(block: pa.RecordBatch) -> Columns:
        words = EncodedWords.split(pc.ascii_lower(block["text"]))
        # Words are never empty, so the empty string can serve as the end-of-text token.
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([b""], words.distinct.type)]
        )
        return {
            "word": tokens,
            "count": np.append(np.bincount(words.codes), block.num_rows),
        }

    block_counts = map_blocks(
        training.select("text"),
        count_words,
        "word binary, count bigint",
        size=LARGE_BLOCK_BYTES,
    )
    word_counts = block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    counts = materialize_step(training.sparkSession, lambda: word_counts)
    n_eos = F.sum(F.when(F.length("word") == 0, F.col("count")))
    n_texts, n_tokens, n_distinct = (
        total or 0 for total in counts.agg(n_eos, F.sum("count"), F.count("*")).first()
    )
    # Fewer than ``common_words`` words can exceed this threshold, which bounds the size of the collected table.
    is_frequent = F.col("count") > n_tokens / common_words
    common = (
        counts.where(is_frequent & (F.length("word") <= _MAX_COMMON_WORD_LENGTH))
        .toArrow()
        .combine_chunks()
    )
    return UnigramModel(counts, common, n_texts, n_tokens, n_distinct)


def _encode(
    block: pa.RecordBatch, tokenizer: BpeTokenizer, common: pa.Table, dtype: np.dtype
) -> Columns:
    words = EncodedWords.split(pc.ascii_lower(block["text"]))
    matches = common.take(
        pc.index_in(words.distinct, common["word"].cast(words.distinct.type))
    )
    counts = matches["count"].fill_null(0).to_numpy()
    rare_subwords = tokenizer.merge(prepend_space(words.distinct.filter(counts == 0)))
    word_subwords = pc.replace_with_mask(
        matches["subwords"].combine_chunks(), counts == 0, rare_subwords.to_bytes()
    )
    subwords = RaggedArray.from_bytes(
        word_subwords.take(words.codes), rare_subwords.values.dtype
    ).joined(words.offsets)
    log_counts = np.where(counts > 0, np.log10(counts + 0.5), 0)[words.codes]
    rare_codes = RaggedArray(words.codes, words.offsets).filter(
        (counts == 0)[words.codes]
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_common": np.diff(words.offsets) - rare_codes.lengths,
        "log_common": RaggedArray(log_counts, words.offsets).sums(),
        "rare": pa.LargeListArray.from_arrays(
            rare_codes.offsets, words.distinct.take(rare_codes.values)
        ),
        "subwords": subwords.ended_with(tokenizer.size, dtype).to_bytes(),
    }


def _count_keys(
    training: DataFrame,
    dtype: np.dtype,
    keys_of: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for block in split_batches(batches, "subwords", SMALL_BLOCK_BYTES):
            counts += np.bincount(
                keys_of(RaggedArray.from_bytes(block["subwords"], dtype).values),
                minlength=size,
            )
        yield pa.record_batch(
            {"key": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partition_counts = training.select("subwords").mapInArrow(
        count_partition, "key bigint, count bigint"
    )
    totals = (
        partition_counts.groupBy("key").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["key"].to_numpy(), totals["count"].to_numpy(), size)


def _train(encoded: DataFrame, model: AttentionModel, dtype: np.dtype) -> Weights:
    weights = model.initial_weights()
    for buckets, learning_rate in TRAINING_STAGES:
        texts = encoded.where(F.col("lot").between(buckets[0], buckets[-1])).select(
            "subwords"
        )
        train_fn = partial(
            _train_partition,
            model=model,
            start=weights,
            rate=learning_rate,
            dtype=dtype,
        )
        avg_weights = (
            texts.mapInArrow(train_fn, "place bigint, weight float, seen bigint")
            .groupBy("place")
            .agg(F.expr("float(sum(double(weight) * seen) / sum(seen)) AS weight"))
            .toArrow()
        )
        if avg_weights.num_rows:
            end_offsets = np.cumsum([values.size for values in weights.values()])
            parts = np.split(
                avg_weights.sort_by("place")["weight"].to_numpy(), end_offsets[:-1]
            )
            weights = {
                name: part.reshape(values.shape)
                for (name, values), part in zip(weights.items(), parts)
            }
    return weights


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    model: AttentionModel,
    start: Weights,
    rate: float,
    dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition of a stage and yield the flattened weights with the number of subwords ``seen``."""
    optimizer, n_seen = Adam(start, rate), 0
    for block in split_batches(batches, "subwords", LARGE_BLOCK_BYTES // 4):
        texts = RaggedArray.from_bytes(block["subwords"], dtype)
        for batch in model.training_batches(texts):
            optimizer.step(model.gradients(optimizer.weights, *batch))
        n_seen += len(texts.values)
    if n_seen:
        params = np.concatenate(
            [values.ravel() for values in optimizer.weights.values()]
        )
        yield pa.record_batch(
            {
                "place": np.arange(len(params)),
                "weight": params,
                "seen": np.full(len(params), n_seen),
            }
        )
