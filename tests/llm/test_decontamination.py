from itertools import combinations

import pytest

from pacehouse.llm import bloom
from pacehouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import max_matching_tokens
from tests.llm.corpora import TextGenerator, sort_rows, check_and_collect_rows
from tests.support import values


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")


@pytest.mark.parametrize("filter_bits", [64, 1 << 28])
def test_contamination_matches_brute_force_alignment(
    spark, documents, odd, in_small_pieces, monkeypatch, filter_bits
):
    generator = TextGenerator(5)
    items = [generator.prose(length) for length in (6, 7, 10, 12, 13, 14, 40)]
    overlapping_texts = [
        f"{generator.prose(generator.randrange(3))} {generator.edited(item, edits)} {generator.prose(generator.randrange(30))}"
        for item in items * 3
        for edits in (0, 1, 2, 3, 6)
    ]
    rows = (
        [row for row in odd if len(row[1] or "") < 2000]
        + list(enumerate(overlapping_texts))
        + [(None, items[6])] * 2
    )
    items += [None, "", items[6]]
    lengths = [len((item or "").split()) for item in items]
    expected = []
    for doc_id, text in rows:
        overlaps = [max_matching_tokens(text, item) for item in items]
        matches = {
            item_id: overlaps[item_id]
            for item_id, n in enumerate(lengths)
            if overlaps[item_id] >= min(n, 11) >= 7
        }
        expected.append(
            (
                doc_id,
                bool(matches),
                min(matches, default=None),
                max(matches.values(), default=0),
            )
        )

    monkeypatch.setattr(bloom, "MOST_BITS", filter_bits)
    assert values(
        find_contamination(documents(rows), make_benchmark_df(spark, items))
    ) == sort_rows(expected)
    assert {n_matching for *_, n_matching in expected} == {0, 7, 10, 11, 12, 13}


def test_detects_overlap_with_two_substitutions_but_not_three(spark, documents):
    item = [f"word{pos}" for pos in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    ]
    result_df = find_contamination(
        documents(enumerate(texts)), make_benchmark_df(spark, [" ".join(item)])
    )
    assert values(result_df, "doc_id", "contaminated") == [
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    ]


def test_detects_overlap_regardless_of_case_punctuation_script_and_length(
    spark, documents
):
    generator = TextGenerator(6)
    item = generator.prose(20)
    chinese_item = "".join(chr(0x4E00 + 7 * n) for n in range(15))
    long_text = generator.prose(100_000)
    reformatted_item = "“" + item.upper().replace(" ", "”\xa0—\n") + "!!"
    docs_df = documents(
        [
            (1, reformatted_item),
            (2, f"前文{chinese_item}，后文"),
            (3, f"{long_text} {item}"),
            (3, long_text),
            (4, None),
            (4, None),
        ]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [item, chinese_item])
    )
    assert check_and_collect_rows(clean_df, docs_df) == [
        (3, long_text),
        (4, None),
        (4, None),
    ]


def test_empty_benchmark_flags_no_documents(spark, documents):
    result_df = find_contamination(
        documents([(1, TextGenerator(7).prose(50))]), make_benchmark_df(spark, [])
    )
    assert values(result_df) == [(1, False, None, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("1111111",))
