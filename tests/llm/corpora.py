"""Small test corpora. All texts are synthetic, including the corrupted and nonsensical ones."""

from collections.abc import Iterable
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "key_id",
    "key_hash",
    "text_key",
    "spans",
    "kept",
    "fingerprint",
    "count",
    "rank",
    "seed",
    "item_id",
    "held_out",
    "row",
    "words",
    "n_words",
    "n_tokens",
    "token_ids",
    "tokens",
    "position",
    "_salt",
    "odd.name",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "né",
    "ru",
    "sto",
    "tha",
    "ver",
    "zü",
    "qui",
    "on",
    "ed",
)


class TextGenerator(Random):
    def words(self, num_words: int) -> list[str]:
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))
            for _ in range(num_words)
        ]

    def prose(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for pos in self.sample(range(len(words)), num_edits):
            words[pos] = f"x{self.randrange(10**6)}"
        return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build a corpus of ordinary texts, exact and near duplicates, a shared passage, and edge-case texts and ids."""
    generator = TextGenerator(1)
    base_texts = [
        generator.prose(generator.choice([12, 60, 90, 300])) for _ in range(40)
    ]
    passage = generator.prose(80)
    original = generator.prose(900)
    repeated_phrase = generator.prose(9) + " "
    texts = [
        *base_texts,
        *[base_texts[3]] * 12,
        *(generator.edited(original, num_edits) for num_edits in (0, 1, 1, 2, 12, 40)),
        *(
            f"{generator.prose(100)} {passage} {generator.prose(100)}"
            for _ in range(12)
        ),
        *(passage, passage[:399], f"{passage}{passage}", original.upper()),
        *(None, None, "", " ", "\n\t\x0b\x0c\r ", "One", "a b c", "A  b\nc"),
        "nul\x00byte no\xa0break\u2003em \x1c\x85",
        *(
            "a" * 399,
            "b" * 400,
            "c" * 401,
            "é" * 900,
            "ha " * 700,
            repeated_phrase * 30,
            "字符🙂" * 300,
        ),
        *(
            "it's <|endoftext|>  <|startoftext|>x",
            "same line\n\nsame line\n \n \nother\nsame line\r",
        ),
        generator.prose(40_000),
    ]
    duplicate_text = generator.prose(120)
    edge_case_id_rows = [
        (None, base_texts[0]),
        (None, generator.prose(70)),
        (None, None),
        (-5, base_texts[1]),
        (2**62, base_texts[2]),
    ]
    return [
        *enumerate(texts),
        *edge_case_id_rows,
        (7, generator.prose(70)),
        (8, base_texts[9]),
        (900, duplicate_text),
        (900, duplicate_text),
    ]


def as_documents(
    spark: SparkSession, folder: Path, rows: Iterable[Row], files: int = 3
) -> DataFrame:
    """Write the rows to Parquet files and read them back as a DataFrame.

    Adds ``n_chars``, an all-null column, a map column and the ``CONFLICTING_COLUMN_NAMES`` columns.
    """
    rows, path = list(rows), folder / uuid4().hex
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
            "tags": pa.array(
                [[("a", 1)]] * len(rows), pa.map_(pa.string(), pa.int32())
            ),
        }
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
    )
    path.mkdir()
    for part in range(files):
        pq.write_table(
            table.take(pa.array(range(part, len(rows), files), pa.int64())),
            path / f"{part}.parquet",
        )
    return spark.read.parquet(str(path))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def check_and_collect_rows(result_df: DataFrame, input_df: DataFrame) -> list[Row]:
    """Assert that the input's schema and other columns are intact, and return the sorted ``(doc_id, text)`` pairs."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(
        row["n_chars"] == len(row["text"] or "") and row["tags"] == [("a", 1)]
        for row in rows
    )
    return sort_rows((row["doc_id"], row["text"]) for row in rows)
