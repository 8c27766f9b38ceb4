"""End-to-end tests for the reports and the corpus pipeline, run against tables in a source directory."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from pacehouse.llm import queries
from pacehouse.llm.tokenizer import BYTE_LEVEL_FILE, WORD_LEVEL_FILE
from pacehouse.specs import load_spec_sql
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, check_and_collect_rows
from tests.support import assert_same_table, values

REPORTS = [
    queries.near_duplicate_groups,
    queries.repeated_byte_report,
    queries.contamination_report,
    queries.url_verdicts,
    queries.repeated_word_report,
    queries.quality_report,
    queries.training_shard_index,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.token_count_report,
]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def write_source_tables(
    spark, folder: Path, docs_df, benchmark_items: list[str]
) -> str:
    tables = {
        "documents": docs_df,
        "benchmark": spark.createDataFrame(
            list(enumerate(benchmark_items)), "item_id bigint, text string"
        ),
        "pages": spark.createDataFrame([], "page_id bigint, url string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def sample(data_dir):
    folder = data_dir / "sf0.001"
    table = pq.read_table(folder / "documents.parquet")
    return str(folder), sorted(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_return_empty_result(
    spark, documents, tmp_path, side_by_side, report
):
    def check(report):
        assert (
            report(
                spark,
                write_source_tables(
                    spark, tmp_path / report.__name__, documents([]), []
                ),
            ).collect()
            == []
        )

    side_by_side(check)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "report", [queries.repeated_word_report, queries.quality_report]
)
def test_reports_match_reference_sql(
    spark, sample, documents, odd, tmp_path, report, tables
):
    folder = (
        sample[0]
        if tables == "sample"
        else write_source_tables(spark, tmp_path, documents(odd), [])
    )
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]),
        )
        expected = pa.table(connection.sql(load_spec_sql(report.__name__)).arrow())
    assert_same_table(report(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_clean_row(
    spark, documents, odd, sample, side_by_side, name
):
    clean_row = (
        5000,
        f" {TextGenerator(9).prose(200)}\n\n{TextGenerator(10).prose(50)}",
    )
    docs_df = documents([*odd, clean_row])

    def check(name):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample[0])
        if name == corpus_pipeline.STAGES[-1][0]:
            assert values(result_df, "doc_id") == values(docs_df, "doc_id")
        else:
            assert check_and_collect_rows(result_df, docs_df).count(clean_row) == 1

    side_by_side(check)


def test_dedup_removes_shared_passage_of_51_short_words_but_not_50(
    spark, documents, sample
):
    at_threshold, below_threshold = (
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in (("a", 51), ("b", 50))
    )
    assert len(at_threshold) < 400
    unchanged_rows = [
        (3, f"five {below_threshold} six"),
        (4, f"seven {below_threshold}"),
    ]
    docs_df = documents(
        [(1, f"one {at_threshold} two"), (2, f"three\n{at_threshold}"), *unchanged_rows]
    )
    deduped_df = corpus_pipeline.suffix_array_dedup(spark, docs_df, sample[0])
    assert check_and_collect_rows(deduped_df, docs_df) == [
        (1, "one  two"),
        (2, "three\n"),
        *unchanged_rows,
    ]


def test_dedup_does_not_mask_benchmark_contamination(spark, documents, tmp_path):
    short_item, long_item, passage = (
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in (("a", 55), ("b", 150), ("c", 51))
    )
    contaminated_rows = [(1, f"one {short_item}"), (2, f"{short_item} two")]
    docs_df = documents(
        [
            *contaminated_rows,
            (3, f"<{long_item}> three {passage}"),
            (4, f"({long_item})"),
            (5, f"{passage} five"),
        ]
    )
    folder = write_source_tables(spark, tmp_path, docs_df, [short_item, long_item])
    deduped_df = corpus_pipeline.suffix_array_dedup(spark, docs_df, folder)
    clean_rows = [(3, "<> three "), (4, "()"), (5, " five")]
    assert check_and_collect_rows(deduped_df, docs_df) == clean_rows
    assert (
        check_and_collect_rows(
            corpus_pipeline.benchmark_decontamination(spark, deduped_df, folder),
            docs_df,
        )
        == clean_rows
    )


def test_dedup_leaves_no_shared_passages_in_contaminated_documents(
    spark, documents, tmp_path
):
    item, rare_item, passage = (
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in (("a", 55), ("b", 55), ("c", 51))
    )
    contaminated_rows = [
        (1, f"one {item}"),
        (None, f"{item} two"),
        (3, f"{item[:80]} three {passage}"),
    ]
    docs_df = documents(
        [
            *contaminated_rows,
            (1, f"{passage} four"),
            (5, f"five {rare_item}"),
            (None, "six"),
        ]
    )
    folder = write_source_tables(spark, tmp_path, docs_df, [item, rare_item])
    deduped_df = corpus_pipeline.suffix_array_dedup(spark, docs_df, folder)
    clean_rows = [(None, "six"), (1, " four")]
    assert check_and_collect_rows(deduped_df, docs_df) == [
        *clean_rows,
        (5, f"five {rare_item}"),
    ]
    assert (
        check_and_collect_rows(
            corpus_pipeline.benchmark_decontamination(spark, deduped_df, folder),
            docs_df,
        )
        == clean_rows
    )


def test_holdout_split_uses_crc32_of_doc_id(spark, sample):
    scores_df = queries.language_model_scores(spark, sample[0])
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1) for doc_id, _ in sample[1]
    ]
    assert values(scores_df, "doc_id", "held_out") == expected


def test_near_duplicate_report_formats_fingerprints_as_hex(spark, sample):
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text in sample[1]
    }
    groups = brute_force.group_by_hamming_distance(list(fingerprints.values()), 4)
    assert values(queries.near_duplicate_groups(spark, sample[0])) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_repeated_byte_report_counts_spans_and_hashes_remaining_bytes(spark, sample):
    expected = []
    repeated_spans_per_doc = brute_force.find_repeated_byte_or_passage_spans(
        sample[1], 400, 51
    )
    for (doc_id, text), spans, repeated_spans in zip(
        sample[1],
        brute_force.find_repeated_byte_spans(sample[1], 400),
        repeated_spans_per_doc,
    ):
        original = text.encode()
        deduped = brute_force.remove_spans(text.encode(), spans)
        n_repeated = len(original) - len(
            brute_force.remove_spans(original, repeated_spans)
        )
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(deduped),
                len(spans),
                sha256(deduped),
                n_repeated,
            )
        )
    assert values(queries.repeated_byte_report(spark, sample[0])) == expected


def test_repeated_byte_report_counts_short_passage_without_removing_it(
    spark, documents, tmp_path
):
    passage = " ".join(f"a{n}" for n in range(51))
    rows = [
        (1, f"one {passage} two"),
        (2, f"{passage} three"),
        (3, passage.removesuffix(" a50")),
    ]
    assert values(
        queries.repeated_byte_report(
            spark, write_source_tables(spark, tmp_path, documents(rows), [])
        )
    ) == [
        (
            doc_id,
            len(text),
            0,
            0,
            sha256(text.encode()),
            len(passage) * (passage in text),
        )
        for doc_id, text in rows
    ]


def test_token_reports_match_library(spark, sample):
    word_tokenizer, byte_tokenizer = map(
        brute_force.library_tokenizer, (WORD_LEVEL_FILE, BYTE_LEVEL_FILE)
    )
    encoded_rows = [
        (doc_id, word_tokenizer.encode(text).ids) for doc_id, text in sample[1]
    ]
    assert values(queries.bpe_round_trip(spark, sample[0])) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(word_tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in encoded_rows
    ]
    expected_counts = [
        (doc_id, len(text.encode()), len(byte_tokenizer.encode(text).ids))
        for doc_id, text in sample[1]
    ]
    assert values(queries.token_count_report(spark, sample[0])) == [
        (*row, row[2] > 1024) for row in expected_counts
    ]


def test_pipeline_applies_every_stage_despite_task_failures(
    spark, documents, tmp_path, monkeypatch
):
    generator = TextGenerator(8)
    clean_text, original, passage, item, prefix, suffix = (
        generator.prose(n) for n in (200, 3000, 90, 20, 300, 300)
    )
    rows = [
        *[(1, clean_text)] * 2,
        *[(2, None), (3, clean_text.upper()), (4, generator.prose(5))],
        *[(6, original), (5, f"{original} more"), (None, original)],
        *[(7, f"{prefix} <{passage}>"), (8, f"({passage}) {suffix}")],
        (9, f"{generator.prose(100)} {generator.edited(item, 1)}"),
    ]
    docs_df = documents(rows)
    folder = write_source_tables(spark, tmp_path, docs_df, [item])
    map_in_arrow = type(docs_df).mapInArrow

    def map_in_arrow_with_task_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise OSError("stopped for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_with_task_failure)
    reference = brute_force.library_tokenizer(WORD_LEVEL_FILE)
    expected_texts = {
        1: clean_text,
        5: f"{original} more",
        7: f"{prefix} <>",
        8: f"() {suffix}",
    }
    assert values(corpus_pipeline.run(spark, folder), "doc_id", "token_ids") == [
        (doc_id, np.array(reference.encode(text).ids, "<u4").tobytes())
        for doc_id, text in expected_texts.items()
    ]
