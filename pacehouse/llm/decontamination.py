"""Detect benchmark contamination in training documents, using spaced seeds to tolerate word substitutions.

A spaced seed hashes only the tokens where its mask is 1, so substitutions where the mask is 0 do not affect it
(Ma, Tromp and Li, "PatternHunter", 2002). Benchmark and corpus seeds are joined on their hash, and each candidate
match is then verified by comparing the surrounding tokens position by position.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.arrays import RaggedArray, EncodedWords, ngram_hashes
from pacehouse.llm.blocks import Columns, map_blocks
from pacehouse.llm.bloom import BloomFilter
from pacehouse.llm.corpus import (
    ROW_KEY,
    join_findings,
    row_key,
    select_texts,
    text_or_empty,
)
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize, materialize_step

# A generously sized Bloom filter of benchmark seeds drops nearly all non-matching corpus seeds before the join.
_FILTER_BITS_PER_SEED = 128

_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_SEPARATORS = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: a window of ``tokens`` tokens, of which at most ``substitutions`` differ or are missing.

    For every placement of the substitutions, one of the ``masks`` must avoid them all, so that no overlap is missed.
    """

    tokens: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.tokens
            for mask in self.masks
        ):
            raise ValueError(
                "A mask begins and ends with 1, and is no longer than an overlap."
            )
        shifted_seeds = [
            {shift + pos for pos in offsets}
            for offsets in self.places
            for shift in range(self.tokens - offsets[-1])
        ]
        for substituted in combinations(range(self.tokens), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in shifted_seeds):
                raise ValueError(
                    f"These masks would miss an overlap with substitutions at {substituted}."
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [pos for pos, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]

    @property
    def surroundings(self) -> np.ndarray:
        """The token positions, relative to a seed's start, that an overlap containing the seed can cover."""
        return np.arange(min(map(len, self.masks)) - self.tokens, self.tokens)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the smallest matching ``item_id`` and ``agreeing_tokens`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns and can be any size. Tokens are lowercased alphanumeric runs
    or single Chinese or Japanese characters; punctuation and whitespace are ignored. An item too short for an
    ``overlap`` matches if it appears in full. Items that are null or shorter than every mask are ignored.
    ``agreeing_tokens`` is the maximum number of matching tokens in any one overlap, or 0 for an uncontaminated text.
    Null and empty texts are never contaminated, and rows that share an id are evaluated independently.
    """
    doc_keys = docs.select(
        F.col("doc_id").cast("long"),
        *(expr.alias(name) for name, expr in row_key().items()),
    )
    return lookup_join(
        doc_keys, _find_benchmark_matches(docs, benchmark, overlap), ROW_KEY, "left"
    ).select(
        "doc_id",
        F.col("agreeing_tokens").isNotNull().alias("contaminated"),
        "item_id",
        F.coalesce("agreeing_tokens", F.lit(0)).alias("agreeing_tokens"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    return join_findings(
        docs, _find_benchmark_matches(docs, benchmark, overlap), "anti"
    ).select("document.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    def compute_matches() -> DataFrame:
        items = benchmark.select(
            "item_id", F.make_valid_utf8(text_or_empty()).alias("text")
        )
        get_seeds = partial(_extract_seeds, overlap=overlap)
        item_seeds = materialize(
            map_blocks(
                items,
                get_seeds,
                "seed bigint, around binary, n_tokens int",
                ["item_id"],
            )
            .withColumn(
                "needed",
                F.least("n_tokens", F.lit(overlap.tokens - overlap.substitutions)),
            )
            .groupBy("seed", F.col("around").alias("around_item"), "needed")
            .agg(F.min("item_id").alias("item_id"))
        )
        texts = (
            select_texts(docs)
            .withColumns(row_key())
            .select(*ROW_KEY, F.make_valid_utf8("text").alias("text"))
        )
        bloom = BloomFilter(
            item_seeds, F.col("seed"), _FILTER_BITS_PER_SEED * item_seeds.count()
        )
        hits = materialize(
            map_blocks(
                texts,
                partial(get_seeds, screen=bloom),
                "seed bigint, around binary",
                ROW_KEY,
            )
        )
        joined = lookup_join(hits, item_seeds, ["seed"]).drop("seed")
        verified = map_blocks(
            joined,
            partial(_verify_candidates, width=overlap.tokens),
            "agreeing int",
            [*ROW_KEY, "item_id"],
            on="around",
        )
        return verified.groupBy(*ROW_KEY).agg(
            F.min("item_id").alias("item_id"),
            F.max("agreeing").alias("agreeing_tokens"),
        )

    return materialize_step(docs.sparkSession, compute_matches)


def _tokenize(texts: pa.Array) -> EncodedWords:
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    text_bytes = RaggedArray.from_bytes(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    )
    normalised = np.frombuffer(
        text_bytes.values.tobytes().translate(_ASCII_SEPARATORS), np.uint8
    )
    return EncodedWords.split(RaggedArray(normalised, text_bytes.offsets).to_bytes())


def _extract_seeds(
    block: pa.RecordBatch, overlap: OverlapConfig, screen: BloomFilter | None = None
) -> Columns:
    """Return the seeds that pass the optional Bloom filter, with their context token hashes (0 outside the text)."""
    words = _tokenize(block["text"])
    hashes, seeds_per_mask = words.hashes(), []
    for positions in overlap.places:
        seeds = ngram_hashes(hashes, positions).view(np.int64)
        starts = screen.passing(seeds) if screen else np.arange(len(seeds))
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        seeds_per_mask.append(
            np.stack([rows, starts, seeds[starts]])[
                :, starts + positions[-1] < words.offsets[rows + 1]
            ]
        )
    rows, starts, seeds = np.hstack(seeds_per_mask)

    context_indices = starts[:, None] + overlap.surroundings
    in_bounds = (context_indices >= words.offsets[rows, None]) & (
        context_indices < words.offsets[rows + 1, None]
    )
    context_hashes = np.where(
        in_bounds, (hashes.astype(np.uint32) | 1).take(context_indices, mode="clip"), 0
    )
    packed = RaggedArray(
        context_hashes.ravel(), context_hashes.shape[1] * np.arange(len(rows) + 1)
    ).to_bytes()
    return {
        "origin": rows,
        "seed": seeds,
        "around": packed,
        "n_tokens": np.diff(words.offsets)[rows],
    }


def _verify_candidates(block: pa.RecordBatch, width: int) -> Columns:
    doc_ctx, item_ctx = (
        RaggedArray.from_bytes(block[name], np.uint32).values
        for name in ("around", "around_item")
    )
    is_match = ((doc_ctx == item_ctx) & (doc_ctx != 0)).reshape(block.num_rows, -1)
    match_counts = sliding_window_view(is_match, width, axis=1).sum(axis=2).max(axis=1)
    verified_rows = np.flatnonzero(match_counts >= block["needed"].to_numpy())
    return {"origin": verified_rows, "agreeing": match_counts[verified_rows]}
