"""Queries that run each operator on a full table from a source directory and return a compact report.

The directory contains ``documents.parquet``, ``benchmark.parquet`` and ``pages.parquet``. Long texts are replaced by
digests so that runs are easy to compare. Call the operators directly to get the texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.filesystem import OwnedDirectory
from pacehouse.llm.bpe import count_tokens, encode_and_decode
from pacehouse.llm.decontamination import find_contamination
from pacehouse.llm.lm_scoring import score_documents
from pacehouse.llm.quality import assess_quality
from pacehouse.llm.shards import write_training_shards
from pacehouse.llm.simhash import simhash_components
from pacehouse.llm.substring_dedup import cut_repeated_words
from pacehouse.llm.suffix_dedup import cut_repeated_bytes
from pacehouse.llm.tokenizer import BYTE_LEVEL_FILE, WORD_LEVEL_FILE, BpeTokenizer
from pacehouse.llm.url_filter import SiteRule, classify_urls
from pacehouse.scratch import get_checkpoint_dir

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash_components(
        read_table(spark, source_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_byte_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings and compute a digest of the remaining text.

    ``n_repeated`` counts those bytes plus the bytes in shorter repeats of more than 50 words.
    """
    docs = read_table(spark, source_dir).select("doc_id", "text")
    deduped = cut_repeated_bytes(docs, min_bytes=400, min_words=51, keep_passages=True)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduped.select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        n_spans,
        digest,
        _total_span_length("repeats").alias("n_repeated"),
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and by which one."""
    return find_contamination(
        read_table(spark, source_dir), read_table(spark, source_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``SITE_RULES``, falling back to keywords in its URL."""
    classified = classify_urls(
        read_table(spark, source_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def repeated_word_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document and compute a digest of the rest."""
    deduped = cut_repeated_words(
        read_table(spark, source_dir).select("doc_id", "text"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(F.col("kept").cast("string"), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        _n_removed(),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    assessed = assess_quality(read_table(spark, source_dir))
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias(
        "base_failed"
    )
    return assessed.select(*assessed.drop("kept").columns, base_failed, "kept")


def training_shard_index(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled 2,048-token sequences and return an index of their locations.

    If ``output_dir`` is not set, the shards are written to a new directory under ``spark.checkpoint.dir``.
    """
    shard_dir = (
        output_dir or OwnedDirectory(spark, get_checkpoint_dir(spark), "shards").path
    )
    return write_training_shards(
        read_table(spark, source_dir), shard_dir, BpeTokenizer.load(BYTE_LEVEL_FILE)
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode each document with the word-level vocabulary, and return digests of the ids and the text."""
    encoded = encode_and_decode(
        read_table(spark, source_dir), BpeTokenizer.load(WORD_LEVEL_FILE)
    )
    digests = [
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return encoded.selectExpr("doc_id", "n_tokens", *digests)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on an 80% split of the documents, selected by the CRC32 of ``doc_id``, and score all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(
        read_table(spark, source_dir), BpeTokenizer.load(BYTE_LEVEL_FILE), held_out
    )


def token_count_report(
    spark: SparkSession, source_dir: str, limit: int = 1024
) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, source_dir), BpeTokenizer.load(BYTE_LEVEL_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _n_removed() -> Column:
    return _total_span_length("spans").alias("n_removed")


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
