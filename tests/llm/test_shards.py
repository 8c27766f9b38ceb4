import hashlib

import numpy as np
import pytest

from pacehouse.llm.feistel import permute
from pacehouse.llm.shards import read_sequences, shard_name, write_training_shards
from pacehouse.llm.tokenizer import BYTE_LEVEL_FILE
from tests.llm.brute_force import library_tokenizer
from tests.llm.corpora import sort_rows
from tests.support import configured

EOS_TOKEN_ID = 50256
SHARD_LAYOUT = dict(sequence_length=256, sequences_per_shard=100)


@pytest.fixture(scope="module")
def written(documents, odd, tokenizer, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with space"
    index_df = write_training_shards(
        documents(odd), str(shard_dir), tokenizer, **SHARD_LAYOUT
    )
    return shard_dir, index_df.orderBy("slot").collect()


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1024, 1025, 100_003])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permute_shuffles_by_key_and_supports_random_access():
    indices = np.arange(50_000)
    permutation, other_permutation = (
        permute(indices, len(indices), key) for key in ("one", "other")
    )
    assert (
        np.abs(
            np.corrcoef(
                [indices, permutation, other_permutation, np.roll(permutation, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.02
    )
    assert (
        permute(indices[777:780], len(indices), "one").tolist()
        == permutation[777:780].tolist()
    )
    assert 0 <= permute(np.array([10**15]), 10**15 + 1, "one")[0] <= 10**15


def test_shards_round_trip_all_documents_in_id_order(written, odd):
    shard_dir, index = written
    sorted_sequences = sorted(
        zip(
            (row.sequence for row in index), read_sequences(str(shard_dir)), strict=True
        )
    )
    stream = np.concatenate([tokens for _, tokens in sorted_sequences])
    n_tokens = sum(row.n_tokens for row in index)
    *encoded_docs, padding = np.split(
        stream, np.flatnonzero(stream[:n_tokens] == EOS_TOKEN_ID) + 1
    )
    texts = library_tokenizer(BYTE_LEVEL_FILE).decode_batch(
        [ids[:-1].tolist() for ids in encoded_docs]
    )
    expected = sort_rows((doc_id, text or "") for doc_id, text in odd)
    assert (
        sort_rows(zip([doc_id for doc_id, _ in expected], texts, strict=True))
        == expected
    )
    assert len(padding) < 256 and set(padding) <= {EOS_TOKEN_ID}


def test_index_locates_each_sequence_at_fixed_stride(written, odd):
    shard_dir, index = written
    assert permute(
        np.array([row.sequence for row in index]), len(index), "epoch-0"
    ).tolist() == list(range(len(index)))
    for row in index:
        assert (row.shard, row.byte_offset) == (row.slot // 100, row.slot % 100 * 512)
        content = (shard_dir / shard_name(row.shard)).read_bytes()[
            row.byte_offset : row.byte_offset + 512
        ]
        assert hashlib.sha256(content).hexdigest() == row.sha256
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in odd
    }


def test_reading_resumes_at_any_slot(written):
    shard_dir, index = written
    all_sequences = [tokens.tolist() for tokens in read_sequences(str(shard_dir))]
    for slot in (1, 99, 100, 257, len(index), len(index) + 1):
        assert [
            tokens.tolist() for tokens in read_sequences(str(shard_dir), slot)
        ] == all_sequences[slot:]


def test_shard_files_are_independent_of_partitioning_and_wave_count(
    spark, written, documents, odd, tokenizer, tmp_path
):
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        },
    ):
        write_training_shards(
            documents(odd[::-1], files=5),
            str(tmp_path),
            tokenizer,
            waves=1,
            **SHARD_LAYOUT,
        )
    expected, actual = (
        {path.name: path.read_bytes() for path in shard_dir.glob("*.bin*")}
        for shard_dir in (written[0], tmp_path)
    )
    assert expected == actual


def test_rejects_output_directory_with_existing_shards(written, documents, tokenizer):
    with pytest.raises(FileExistsError):
        write_training_shards(documents([]), str(written[0]), tokenizer)
