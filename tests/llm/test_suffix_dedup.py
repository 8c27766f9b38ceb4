from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pacehouse.llm.phrases import PhraseParser
from pacehouse.llm.ranking import rank_ties
from pacehouse.llm.suffix_dedup import cut_repeated_bytes, remove_repeated_bytes
from tests.llm.brute_force import (
    find_repeated_byte_or_passage_spans,
    find_repeated_byte_spans,
    remove_spans,
)
from tests.llm.corpora import TextGenerator, check_and_collect_rows
from tests.support import values


def assert_equals_brute_force(documents, rows, width, **options):
    actual = (
        cut_repeated_bytes(documents(rows), width, **options)
        .drop("document")
        .toArrow()
        .to_pylist()
    )
    expected = [
        dict(
            doc_id=doc_id,
            n_bytes=len((text or "").encode()),
            spans=spans,
            kept=remove_spans((text or "").encode(), spans),
        )
        for (doc_id, text), spans in zip(rows, find_repeated_byte_spans(rows, width))
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def make_texts_with_shared_substrings(width: int) -> list[tuple[int, str]]:
    """Generate texts sharing substrings of about ``width`` bytes, so most repeats are near the length threshold."""
    generator = TextGenerator(width)
    source = (
        generator.prose(3 * width)
        + "ab" * width
        + "".join(generator.choices("ab", k=2 * width))
    )

    def make_fragment() -> str:
        start = generator.randrange(len(source))
        pattern = generator.prose(9)[: generator.randint(1, width // 8)]
        length = generator.choice(
            [width // 2, width - 25, width - 1, width, width + 1, 3 * width]
        )
        return generator.choice(
            [
                source[start : start + length],
                (pattern * length)[:length],
                generator.prose(width // 20),
            ]
        )

    return [
        (doc_id, "".join(make_fragment() for _ in range(generator.randint(1, 5))))
        for doc_id in range(120)
    ]


def make_texts_with_shared_passages(n_words: int) -> list[tuple[int, str]]:
    """Generate texts sharing passages of about ``n_words`` words, with varied word lengths and some exact duplicates."""
    generator = TextGenerator(n_words)
    sources = [
        [
            word[:max_word_length] + generator.choice([" "] * 9 + ["\n", "\t ", "\r\n"])
            for word in generator.words(12 * n_words)
        ]
        for max_word_length in (1, 2, 3, 4, 5, 12)
    ] + [["a "] * 3 * n_words]

    def make_fragment() -> str:
        source = generator.choice(sources)
        length = generator.choice(
            [n_words - 1, n_words, n_words + 1, n_words + 5, 2 * n_words]
        )
        start = generator.randrange(len(source) - length)
        return generator.choice(
            ["", "x", f"{generator.prose(n_words // 3)} "]
        ) + "".join(source[start : start + length])

    texts = [
        "".join(make_fragment() for _ in range(generator.randint(1, 3))).rstrip()
        for _ in range(90)
    ]
    return list(enumerate(texts + texts[:15]))


def test_byte_dedup_matches_brute_force_on_edge_cases(documents, odd):
    assert_equals_brute_force(
        documents, odd + make_texts_with_shared_substrings(400), 400
    )


def test_result_is_unchanged_when_every_group_is_split(documents, in_small_pieces):
    assert_equals_brute_force(
        documents,
        make_texts_with_shared_substrings(48)
        + make_texts_with_shared_substrings(48)[:9],
        48,
        task_fringes=2,
    )


def test_removes_repeated_passages_regardless_of_byte_length(documents, odd):
    rows = odd + make_texts_with_shared_passages(51)
    result_df = cut_repeated_bytes(documents(rows), 400, min_words=51).select(
        "doc_id", "spans", "kept", "repeats"
    )
    expected = [
        dict(
            doc_id=doc_id,
            spans=spans,
            kept=remove_spans((text or "").encode(), spans),
            repeats=spans,
        )
        for (doc_id, text), spans in zip(
            rows, find_repeated_byte_or_passage_spans(rows, 400, 51)
        )
    ]
    assert sorted(map(repr, result_df.toArrow().to_pylist())) == sorted(
        map(repr, expected)
    )


def test_reports_retained_passages_when_every_group_is_split(
    documents, in_small_pieces
):
    rows = make_texts_with_shared_passages(9)
    result_df = cut_repeated_bytes(
        documents(rows), 64, task_fringes=2, min_words=9, keep_passages=True
    )
    actual = result_df.orderBy("doc_id").toArrow().to_pydict()
    assert actual["spans"] == find_repeated_byte_spans(rows, 64)
    assert (
        actual["repeats"]
        == find_repeated_byte_or_passage_spans(rows, 64, 9)
        != actual["spans"]
    )
    assert actual["kept"] == [
        remove_spans(text.encode(), spans)
        for (_, text), spans in zip(rows, actual["spans"])
    ]


def test_dedup_preserves_valid_utf8_and_other_columns(documents):
    generator = TextGenerator(3)
    passage = generator.prose(100)
    clean_text = generator.prose(100)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    docs_df = documents(
        [
            (1, f"one é{passage}ü two"),
            (2, f"ĩ{passage}ö"),
            (3, clean_text),
            (4, None),
            (5, f"<{passage}>"),
        ]
    )
    assert check_and_collect_rows(remove_repeated_bytes(docs_df), docs_df) == [
        (1, "one  two"),
        (3, clean_text),
        (4, None),
        (5, "<>"),
    ]


@pytest.mark.parametrize("width", [16, 48, 400])
def test_each_window_maps_to_one_row_with_content_defined_trigger(width):
    texts = [
        text.encode() for _, text in make_texts_with_shared_substrings(max(width, 48))
    ] + [b"", b"x"]
    columns = PhraseParser(width).suffixes(pa.record_batch({"text": texts}))
    window_counts, trigger_by_window = Counter(), {}
    for row in pa.table(columns).to_pylist():
        text = texts[row["origin"]]
        for start in range(
            row["start"] - row["lead"], min(row["start"], len(text) - width) + 1
        ):
            window_counts[row["origin"], start] += row["level"] is not None
            assert (
                trigger_by_window.setdefault(
                    text[start : start + width], row["trigger"]
                )
                == row["trigger"]
            )
    assert window_counts == Counter(
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    )


def test_hot_key_split_across_tasks_gets_single_rank(spark, in_small_pieces):
    rng = Random(4)
    pairs = [
        (5, 5) if rng.random() < 0.7 else (rng.randrange(10), rng.randrange(40))
        for _ in range(2000)
    ]
    rows = [(*pair, *pair) for pair in pairs]
    ranked_df = rank_ties(
        spark.createDataFrame(rows, "left bigint, right bigint, a bigint, b bigint")
    )
    assert values(ranked_df, "a", "b") == sorted(
        pair for pair in pairs if pairs.count(pair) > 1
    )
    ranks = [rank for _, _, rank in values(ranked_df.distinct())]
    assert (
        ranks == sorted(set(ranks))
        and len(ranks) == ranked_df.select("a", "b").distinct().count()
    )
    assert (
        ranked_df.where("a = 5 AND b = 5")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 2
    )
