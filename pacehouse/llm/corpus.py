"""Helpers for extracting text from a documents table and joining per-document findings back to it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.blocks import limit_arrow_batch_size
from pacehouse.llm.bloom import MOST_BITS, BloomFilter
from pacehouse.operators.skew import lookup_join
from pacehouse.sizes import estimate_input_bytes, will_broadcast

ROW_KEY = ("key_id", "key_hash")

# Below this many input bytes per core, a table probably has too few row groups to use every core.
_BYTES_PER_CORE = 4 << 20

_SIEVE_BITS_PER_KEY = 12
_LEAST_SIEVE_BITS_PER_KEY = 3


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> dict[str, Column]:
    """Return a non-null join key that distinguishes texts sharing an id and is deterministic across task retries."""
    doc_id = F.col("doc_id").cast("long")
    return dict(
        zip(
            ROW_KEY, (F.coalesce(doc_id, F.lit(0)), F.xxhash64(doc_id, text_or_empty()))
        )
    )


def text_key() -> dict[str, Column]:
    """Return a key shared by exact duplicates: the first 128 bits of the text's SHA-256."""
    return {"text_key": F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. A loop over a text would otherwise recompute or copy it per iteration."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def repartition_if_small(df: DataFrame) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and a non-null ``text``, ready for processing in Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return repartition_if_small(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    key: Callable[[], dict[str, Column]] = row_key,
) -> DataFrame:
    """Join each document to at most one row of ``findings``, using a left, semi or anti join that salts hot keys.

    The input columns are nested in a ``document`` struct to avoid column name collisions.
    """
    join_keys = key()
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        *(expr.alias(name) for name, expr in join_keys.items()),
    )
    candidates, unmatched = split_by_bloom_filter(keyed_docs, findings, list(join_keys))
    joined = lookup_join(candidates, findings, list(join_keys), how)
    return (
        joined
        if how == "semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, findings: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match ``findings`` and rows that definitely do not.

    Most texts have no finding, so a size-bounded Bloom filter lets them skip the join's shuffle. All rows remain
    candidates if ``findings`` is small enough to broadcast or large enough to saturate the filter.
    """
    if (
        will_broadcast(findings)
        or (num_findings := findings.count()) > MOST_BITS // _LEAST_SIEVE_BITS_PER_KEY
    ):
        return df, df.where("false")
    hashes = F.xxhash64(*join_keys)
    might_match = BloomFilter(
        findings, hashes, _SIEVE_BITS_PER_KEY * num_findings
    ).passes(df.sparkSession, hashes)
    return df.where(might_match), df.where(~might_match)


def extract_document_text(df: DataFrame) -> DataFrame:
    """Move ``text`` out of the ``document`` struct, leaving the field empty or null to avoid duplicating the data."""
    document = F.col("document")
    return df.withColumns(
        {
            "doc_id": document["doc_id"].cast("long"),
            "text": F.coalesce(document["text"].cast("string"), F.lit("")),
            "document": document.withField(
                "text", F.when(document["text"].isNotNull(), "")
            ),
        }
    )


def rebuild_documents(df: DataFrame) -> DataFrame:
    """Convert the output of a span removal operator back into documents with the original columns.

    Documents with no spans are unchanged. The rest have ``n_chars`` recomputed, or are dropped if no text remains.
    """
    text = F.concat("document.text", F.col("kept").cast("string"))
    document = F.col("document").withField("text", text)
    doc_schema = df.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        updated_n_chars = F.when(
            F.size("spans") > 0, F.length(text).cast(doc_schema["n_chars"].dataType)
        )
        document = document.withField(
            "n_chars", F.coalesce(updated_n_chars, "document.n_chars")
        )
    return (
        df.where("length(kept) > 0 OR size(spans) = 0")
        .select(document.alias("edited"))
        .select("edited.*")
    )
