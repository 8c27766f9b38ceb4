import pytest

from pacehouse.llm import substring_dedup
from pacehouse.llm.substring_dedup import cut_repeated_words, remove_repeated_words
from tests.llm.brute_force import find_repeated_word_spans, remove_spans, split_words
from tests.llm.corpora import TextGenerator, check_and_collect_rows


def assert_equals_brute_force(documents, rows, window, **options):
    actual = (
        cut_repeated_words(documents(rows), window, **options)
        .drop("document")
        .toArrow()
        .to_pylist()
    )
    actual = [row | {"kept": split_words(row["kept"].decode())} for row in actual]
    expected = [
        dict(
            doc_id=doc_id,
            n_words=len(words),
            spans=spans,
            kept=remove_spans(words, spans),
        )
        for (doc_id, text), spans in zip(rows, find_repeated_word_spans(rows, window))
        for words in [split_words(text)]
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize("window", [1, 13])
def test_word_dedup_matches_brute_force_on_edge_cases(documents, odd, window):
    assert_equals_brute_force(documents, odd, window)


def test_skewed_minimizers_and_bucket_overflow_do_not_change_result(
    documents, in_small_pieces, monkeypatch
):
    generator = TextGenerator(2)
    # A three-word vocabulary makes every minimizer a hot key and produces duplicate windows by chance.
    rows = [
        (
            generator.randrange(150),
            " ".join(generator.choices("abc", k=generator.randrange(60))),
        )
        for _ in range(200)
    ]
    monkeypatch.setattr(substring_dedup, "_SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(substring_dedup, "_OUTBOX_BYTES", 2000)
    assert_equals_brute_force(documents, rows + rows[:1] * 100, 8, bucket_bytes=2000)


def test_dedup_keeps_passage_in_first_document_and_preserves_whitespace(documents):
    passage = TextGenerator(3).prose(13)
    first_text = f"{passage}\n\n{passage} "
    docs_df = documents(
        [(9, f"\tlate\n{passage}  the  end"), (2, first_text), (5, passage), (6, None)]
    )
    assert check_and_collect_rows(remove_repeated_words(docs_df), docs_df) == [
        (2, first_text),
        (6, None),
        (9, "\tlate\nthe  end"),
    ]
