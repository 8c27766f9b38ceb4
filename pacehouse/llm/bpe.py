"""BPE encoding, decoding and token counting for a corpus. None of these operations needs a shuffle.

Token ids are packed as little-endian unsigned 32-bit integers. Read them with ``numpy.frombuffer(token_ids, "<u4")``.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.arrays import RaggedArray
from pacehouse.llm.blocks import LARGE_BLOCK_BYTES, Columns, map_blocks
from pacehouse.llm.corpus import select_texts
from pacehouse.llm.tokenizer import BpeTokenizer


def encode_texts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``token_ids`` for each row. Null and empty texts have no tokens.

    A special token's string is encoded as that token wherever it appears in a text.
    """

    def encode(block: pa.RecordBatch) -> Columns:
        ids = tokenizer.encode(block["text"])
        return {"n_tokens": ids.lengths, "token_ids": ids.to_bytes()}

    return map_blocks(
        select_texts(docs),
        encode,
        "n_tokens bigint, token_ids binary",
        ["doc_id"],
        size=LARGE_BLOCK_BYTES,
    )


def decode_ids(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each row's packed ``token_ids``, returning ``doc_id`` and the ``decoded`` text, special tokens included.

    Null ids decode to an empty string, and invalid UTF-8 bytes become the Unicode replacement character.
    """

    def decode(block: pa.RecordBatch) -> Columns:
        return {
            "decoded": tokenizer.decode(
                RaggedArray.from_bytes(block["token_ids"].fill_null(b""), "<u4")
            )
        }

    decoded = map_blocks(
        encoded.select("doc_id", "token_ids"),
        decode,
        "decoded binary",
        ["doc_id"],
        on="token_ids",
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return the columns of ``encode_texts`` and ``decode_ids``, using one Python worker per task instead of two."""

    def round_trip(block: pa.RecordBatch) -> Columns:
        ids = tokenizer.encode(block["text"])
        return {
            "n_tokens": ids.lengths,
            "token_ids": ids.to_bytes(),
            "decoded": tokenizer.decode(ids),
        }

    schema_ddl = "n_tokens bigint, token_ids binary, decoded string"
    # Use smaller blocks because the token ids and decoded text together are several times the input size.
    return map_blocks(
        select_texts(docs),
        round_trip,
        schema_ddl,
        ["doc_id"],
        size=LARGE_BLOCK_BYTES // 2,
    )


def count_tokens(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` (matching ``encode_texts``) for each row. Null texts count as 0.

    Strings that encode to a single token are precomputed once on the driver. Tasks count matching pre-tokens with
    a lookup and run BPE merges only on the rest.
    """
    whole_tokens = tokenizer.whole_tokens()

    def count(block: pa.RecordBatch) -> Columns:
        return {
            "n_bytes": pc.binary_length(block["text"]),
            "n_tokens": tokenizer.count(block["text"], whole_tokens),
        }

    return map_blocks(
        select_texts(docs),
        count,
        "n_bytes bigint, n_tokens bigint",
        ["doc_id"],
        size=LARGE_BLOCK_BYTES,
    )
