"""Brute-force reference implementations of the operators, written for simplicity rather than performance."""

import os
import re
from collections import Counter
from itertools import groupby
from pathlib import Path

import xxhash
from tokenizers import Tokenizer

from tests.llm.corpora import Row


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def compute_simhash(text: str | None, width: int = 4) -> int:
    words = split_lowercase_words(text)
    shingles = windows(words, width) or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> dict[int, frozenset[int]]:
    groups: list[frozenset[int]] = []
    for fingerprint in set(fingerprints):
        connected_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in connected_groups] + [
            frozenset([fingerprint]).union(*connected_groups)
        ]
    return {fingerprint: group for group in groups for fingerprint in group}


def merge_windows_into_spans(starts: list[int], width: int) -> list[dict[str, int]]:
    covered_positions = sorted(
        {pos for start in starts for pos in range(start, start + width)}
    )
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(covered_positions), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]


def remove_spans(items, spans: list[dict[str, int]]):
    for span in reversed(spans):
        items = items[: span["start"]] + items[span["end"] :]
    return items


def find_repeated_byte_spans(rows: list[Row], width: int) -> list[list[dict[str, int]]]:
    ngrams_by_doc = [windows((text or "").encode(), width) for _, text in rows]
    counts = Counter(ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams)
    return [
        merge_windows_into_spans(
            [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1], width
        )
        for doc_ngrams in ngrams_by_doc
    ]


def find_repeated_byte_or_passage_spans(
    rows: list[Row], width: int, words_per_passage: int
) -> list[list[dict[str, int]]]:
    passages_by_doc = []
    for text in ((text or "").encode() for _, text in rows):
        word_windows = windows(
            list(re.finditer(rb"[^\x20\x09-\x0D]+", text)), words_per_passage
        )
        passages_by_doc.append(
            [
                (window[0].start(), text[window[0].start() : window[-1].end()])
                for window in word_windows
            ]
        )
    counts = Counter(
        passage for doc_passages in passages_by_doc for _, passage in doc_passages
    )
    spans_by_doc = []
    for doc_passages, byte_spans in zip(
        passages_by_doc, find_repeated_byte_spans(rows, width)
    ):
        byte_ranges = [
            range(start, start + len(passage))
            for start, passage in doc_passages
            if counts[passage] > 1
        ]
        byte_ranges += [range(span["start"], span["end"]) for span in byte_spans]
        spans_by_doc.append(
            merge_windows_into_spans(list(set().union(*byte_ranges)), 1)
        )
    return spans_by_doc


def find_repeated_word_spans(rows: list[Row], width: int) -> list[list[dict[str, int]]]:
    ngrams_by_doc = [
        (doc_id, windows(tuple(split_words(text)), width) if doc_id is not None else [])
        for doc_id, text in rows
    ]
    min_doc_id_by_ngram: dict[tuple, int] = {}
    for doc_id, doc_ngrams in ngrams_by_doc:
        for ngram in doc_ngrams:
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    return [
        merge_windows_into_spans(
            [
                pos
                for pos, ngram in enumerate(doc_ngrams)
                if min_doc_id_by_ngram[ngram] < doc_id
            ],
            width,
        )
        for doc_id, doc_ngrams in ngrams_by_doc
    ]


def max_matching_tokens(text: str | None, item: str | None, width: int = 13) -> int:
    """Return the maximum number of matching tokens in a ``width``-token window, over all item-text alignments."""
    text_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (raw_text or "").lower()) for raw_text in (text, item)
    )
    matches_by_offset: dict[int, list[int]] = {}
    for text_pos, token in enumerate(text_tokens):
        if token in item_tokens:
            for item_pos in (
                item_pos
                for item_pos, candidate in enumerate(item_tokens)
                if candidate == token
            ):
                matches_by_offset.setdefault(text_pos - item_pos, []).append(item_pos)
    match_counts = (
        sum(start <= pos < start + width for pos in positions)
        for positions in matches_by_offset.values()
        for start in positions
    )
    return max(match_counts, default=0)
