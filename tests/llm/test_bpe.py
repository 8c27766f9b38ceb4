import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacehouse.llm.arrays import RaggedArray, lengths_to_offsets
from pacehouse.llm.bpe import count_tokens, decode_ids, encode_and_decode, encode_texts
from pacehouse.llm.merge_tree import Merges
from pacehouse.llm.tokenizer import BYTE_LEVEL_FILE, WORD_LEVEL_FILE, BpeTokenizer
from tests.llm.brute_force import library_tokenizer
from tests.llm.corpora import TextGenerator, sort_rows
from tests.support import values

parametrize_vocabularies = pytest.mark.parametrize(
    "file", [BYTE_LEVEL_FILE, WORD_LEVEL_FILE]
)

# Fragments that exercise pre-tokenization boundaries when concatenated.
EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u180e\u2003\u2028\u202f\u3000\u200b.,'!7²aZéàΣİǅ\u0301\u0338字🙂",
    *("\n", ".\n", "×", "÷", "#", '"', ";"),
    *(
        " ",
        "  ",
        "'s",
        "'LL",
        "the",
        " word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ),
]


@cache
def both(file: str):
    tokenizer = BpeTokenizer.load(file)
    return tokenizer, tokenizer.whole_tokens(), library_tokenizer(file)


def as_lists(rows: RaggedArray) -> list[list[int]]:
    return [row.tolist() for row in np.split(rows.values, rows.offsets[1:-1])]


def assert_agrees_with_library(file: str, texts: list[str]) -> None:
    tokenizer, whole_tokens, reference = both(file)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts))
    assert as_lists(ids) == expected
    assert tokenizer.count(pa.array(texts), whole_tokens).tolist() == list(
        map(len, expected)
    )
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False).encode() for row in expected
    ]


@parametrize_vocabularies
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=1))
def test_encode_count_and_decode_match_library_on_arbitrary_text(file, texts):
    assert_agrees_with_library(file, texts)


@parametrize_vocabularies
def test_matches_library_on_token_boundaries_unicode_and_long_words(file):
    generator = TextGenerator(1)
    boundary_texts = [
        "".join(generator.choices(EDGE_CASE_STRINGS, k=generator.randrange(12)))
        for _ in range(20_000)
    ]
    unicode_texts = [
        f"a{chr(code_point)} {chr(code_point)}  b" for code_point in range(0x3100)
    ]
    long_texts = [
        "a" * 70_000,
        " " * 70_000 + "x",
        generator.prose(10_000).replace(" ", ""),
    ]
    assert_agrees_with_library(file, boundary_texts + unicode_texts + long_texts)


@pytest.mark.parametrize("count", [3, 3000])
def test_merge_tree_merges_leftmost_lowest_rank_pair_first(count):
    generator = TextGenerator(count)
    pairs = generator.sample(
        [(left, right) for left in range(6) for right in range(6)], 25
    )
    merged_ids = [generator.randrange(6) for _ in pairs]

    def merge_brute_force(row: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(zip(row, row[1:]))
            if pair in pairs
        ]:
            rank, pos = min(candidates)
            row = [*row[:pos], merged_ids[rank], *row[pos + 2 :]]
        return row

    rows = [
        generator.choices(range(6), k=generator.randrange(40)) for _ in range(count)
    ]
    symbols = RaggedArray(
        np.array([symbol for row in rows for symbol in row]),
        lengths_to_offsets(np.array(list(map(len, rows)))),
    )
    assert as_lists(
        Merges(np.column_stack([pairs, merged_ids])).apply(symbols)
    ) == list(map(merge_brute_force, rows))


def test_whole_tokens_excludes_vocabulary_entry_that_encodes_as_two_tokens():
    definition = json.loads(library_tokenizer(BYTE_LEVEL_FILE).to_str()) | {
        "added_tokens": []
    }
    single_bytes = {
        token: token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token_id < 256
    }
    vocabulary = single_bytes | {"bc": 256, "ab": 257, "abc": 258}
    definition["model"] |= {"vocab": vocabulary, "merges": ["b c", "a b", "ab c"]}
    tokenizer = BpeTokenizer(definition)
    whole_tokens = tokenizer.whole_tokens()
    assert [token for token in whole_tokens.to_pylist() if len(token) > 1] == [
        b"bc",
        b"ab",
    ]
    assert tokenizer.count(pa.array(["abc", "ab"]), whole_tokens).tolist() == [2, 1]


@parametrize_vocabularies
def test_spark_tokenization_matches_library_on_edge_cases(documents, odd, file):
    tokenizer, _, reference = both(file)
    docs_df = documents(odd)
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in odd
    ]
    expected = sort_rows(
        (
            doc_id,
            len(row),
            np.array(row, "<u4").tobytes(),
            reference.decode(row, skip_special_tokens=False),
        )
        for (doc_id, _), row in zip(odd, ids)
    )
    assert values(encode_and_decode(docs_df, tokenizer)) == expected
    assert values(encode_texts(docs_df, tokenizer)) == [row[:3] for row in expected]
    assert values(decode_ids(encode_texts(docs_df, tokenizer), tokenizer)) == sort_rows(
        row[::3] for row in expected
    )
    assert values(count_tokens(docs_df, tokenizer)) == sort_rows(
        (doc_id, len((text or "").encode()), len(row))
        for (doc_id, text), row in zip(odd, ids)
    )


def test_decodes_null_ids_and_truncated_utf8(spark, tokenizer):
    truncated_ids = tokenizer.encode(pa.array(["a🙂"])).values[:2].tobytes()
    encoded_df = spark.createDataFrame(
        [(1, None), (2, truncated_ids)], "doc_id int, token_ids binary"
    )
    assert values(decode_ids(encoded_df, tokenizer)) == [(1, ""), (2, "a\ufffd")]
