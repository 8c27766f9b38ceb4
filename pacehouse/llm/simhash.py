"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.arrays import EncodedWords, expand_counts
from pacehouse.llm.blocks import Columns, map_blocks
from pacehouse.llm.corpus import ROW_KEY, join_findings, row_key, select_texts
from pacehouse.llm.trie_join import find_spanning_edges
from pacehouse.operators.components import connected_components
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize, materialize_step

SHINGLE_SEED = 42


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_leaves_per_task: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits stored as a bigint) and ``component_id`` for every row.

    Shingles are all n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter text is a single shingle.
    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the shingles. Null, empty and blank
    texts have fingerprint 0, which is matched like any other. Two fingerprints are connected if their Hamming
    distance is at most ``max_distance``. ``component_id`` is the minimum id in the connected component, and is null
    only if every id in the component is null.

    ``max_leaves_per_task`` limits the number of fingerprints that one task joins and does not affect the result.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    representatives = _find_representatives(
        fingerprints, max_distance, max_leaves_per_task
    )
    components = representatives.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_leaves_per_task: int = 250_000,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by ``simhash_components``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    representatives = _find_representatives(
        fingerprints, max_distance, max_leaves_per_task
    )
    is_representative = F.expr(
        "bool_or(key_id = leader.key_id AND key_hash = leader.key_hash) AS leads"
    )
    key_stats = (
        lookup_join(fingerprints, representatives, ["fingerprint"])
        .groupBy(*ROW_KEY)
        .agg(is_representative, F.count("*").alias("rows"))
    )
    duplicate_keys = materialize(key_stats.where("NOT leads OR rows > 1"))
    deduplicated = join_findings(docs, duplicate_keys, "anti").select("document")
    # The anti join also drops representatives that have several rows with the same id and text. Restore one of each.
    repeated_representatives = duplicate_keys.where("leads")
    if not repeated_representatives.isEmpty():
        min_hash_document = F.min_by(
            "document", F.xxhash64(F.to_json("document"))
        ).alias("document")
        deduplicated = deduplicated.union(
            join_findings(docs, repeated_representatives, "semi")
            .groupBy(*ROW_KEY)
            .agg(min_hash_document)
            .select("document")
        )
    return deduplicated.select("document.*")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_block = partial(_compute_fingerprints, shingle_words=shingle_words)
    texts = select_texts(docs).withColumns(row_key())
    return materialize(
        map_blocks(
            texts, fingerprint_block, "fingerprint bigint", carry=["doc_id", *ROW_KEY]
        )
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, max_leaves_per_task: int
) -> DataFrame:
    """Map each distinct fingerprint to the id and key of its component's representative document (``leader``)."""

    def build_representatives() -> DataFrame:
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
        # Exact duplicates are combined before the shuffle, so any number of them counts as a single trie leaf.
        first_docs = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = find_spanning_edges(
            first_docs.select("fingerprint"), max_distance, max_leaves_per_task
        )
        components = materialize(
            connected_components(edges).selectExpr("node AS fingerprint", "component")
        )
        representatives = (
            components.join(first_docs, "fingerprint")
            .groupBy("component")
            .agg(F.min("first").alias("leader"))
        )
        with_representatives = first_docs.join(
            lookup_join(components, representatives, ["component"]),
            "fingerprint",
            "left",
        )
        return with_representatives.select(
            "fingerprint", F.coalesce("leader", "first").alias("leader")
        )

    return materialize_step(fingerprints.sparkSession, build_representatives)


def _compute_fingerprints(block: pa.RecordBatch, shingle_words: int) -> Columns:
    words = EncodedWords.split(pc.ascii_lower(block["text"]))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    rows, shingle_indices = expand_counts(shingle_counts)
    starts = words.offsets[rows] + shingle_indices
    shingles = words.phrases(
        starts, starts + np.minimum(word_counts, shingle_words)[rows]
    )
    hash_bytes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    ).view(np.uint8)

    has_shingles = shingle_counts > 0
    row_starts = np.flatnonzero(shingle_indices == 0)
    byte_planes = np.ascontiguousarray(hash_bytes.reshape(-1, 8).T)
    majority_bits = np.zeros((len(shingle_counts), 8), np.uint8)
    for bit in range(8):
        bit_counts = np.add.reduceat(
            (byte_planes >> bit) & 1, row_starts, axis=1, dtype=np.int64
        )
        majority_bits[has_shingles] |= (
            2 * bit_counts > shingle_counts[has_shingles]
        ).T.astype(np.uint8) << bit
    return {"fingerprint": majority_bits.view("<i8").ravel()}
