"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``.
All stages except the last preserve the input columns, regardless of their names. Every stage accepts an empty table
and null or duplicate ids. This module is part of ``pacehouse.llm``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pacehouse.llm.bpe import encode_and_decode
from pacehouse.llm.decontamination import drop_contaminated
from pacehouse.llm.quality import drop_low_quality
from pacehouse.llm.queries import read_table
from pacehouse.llm.simhash import drop_near_duplicates
from pacehouse.llm.suffix_dedup import remove_repeated_bytes
from pacehouse.llm.tokenizer import WORD_LEVEL_FILE, BpeTokenizer
from pacehouse.scratch import materialize_step


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all with null or empty text."""
    return drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes or over 50 words, and drop documents this leaves empty.

    Null text stays null. A contaminated document with a duplicate substring under 400 bytes is dropped entirely:
    removing the substring could also remove the benchmark overlap, letting the rest pass decontamination.
    """
    decontaminate = partial(benchmark_decontamination, spark, sf_dir=sf_dir)
    return remove_repeated_bytes(
        docs, min_bytes=400, min_words=51, screen=decontaminate
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, the packed ``token_ids`` and their ``decoded`` text."""
    return encode_and_decode(docs, BpeTokenizer.load(WORD_LEVEL_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in order.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read by the next, so executor
    loss never recomputes an earlier stage. Each checkpoint is deleted as soon as the next one is complete.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_step(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
