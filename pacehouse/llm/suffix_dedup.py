"""Remove long byte strings that occur more than once in a corpus, using suffix sorting by prefix doubling.

Only suffixes that start at a trigger are sorted, about one in fifty (see ``phrases``). They are initially ranked by
their first phrase. Each later pass pairs a suffix's rank with that of the suffix 1, 2, 4, ... phrases ahead, then
sorts and re-ranks the pairs (Manber and Myers, 1993). Unique suffixes are pruned, and iteration stops once every
remaining suffix matches another for the required length. These matches form the core of each repeat.

A repeat rarely starts or ends exactly at a trigger. The ranks also identify which windows in its boundary regions
(*fringes*) may still be duplicates, and only those candidates are compared with others at the same trigger.

Passages, whose length is measured in words, are found by the same sort. A passage can be a duplicate only if its
first phrase is, in which case it is compared with others of the same rank, like a boundary region. A passage that
contains no phrase is sorted as a whole.

Phrases are identified by 64-bit hashes of the phrase and its trigger. Texts, passages and boundary windows are
identified by 128-bit hashes. Apart from hash collisions, the result is exact.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.llm.arrays import RaggedArray
from pacehouse.llm.blocks import Columns, map_blocks, rebatch_by_key
from pacehouse.llm.corpus import (
    join_findings,
    rebuild_documents,
    extract_document_text,
    let,
    split_by_bloom_filter,
    text_key,
    select_texts,
)
from pacehouse.llm.phrases import SUFFIX_SCHEMA, PhraseParser, hash_slices_128
from pacehouse.llm.ranking import rank_ties
from pacehouse.llm.spans import (
    SPANS_TYPE,
    spans_to_mask,
    mask_to_spans,
    collect_merged_spans,
    merge_windows,
)
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize, materialize_step

DocumentFilter = Callable[[DataFrame], DataFrame]

_END_OF_TEXT = 2**31 - 1
_PARSE_BLOCK_BYTES = 1 << 19
_REGIONS_PER_BLOCK = 2000

# The text region containing a suffix's windows or passages, and the anchor key that any duplicate must share.
_WINDOW_COLUMNS = (
    "text_no",
    "false AS passage",
    "start - lead AS first",
    "trigger AS anchor",
)
_PASSAGE_COLUMNS = (
    "text_no",
    "true AS passage",
    "start - passage_lead AS first",
    "rank AS anchor",
    "passage_size AS size",
)


def cut_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    task_fringes: int = 4000,
    min_words: int | None = None,
    keep_passages: bool = False,
    screen: DocumentFilter | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at another position in the input.

    All occurrences are removed, including overlapping ones within a text. Matches never cross text boundaries.
    Duplicate rows count as occurrences, and ids are ignored. Null texts are treated as empty, and short texts are
    left unchanged.

    For each row, return ``document`` (a struct of its columns, excluding the text), ``doc_id``, ``n_bytes``, the
    removed ``spans`` and the ``kept`` bytes. With ``whole_characters``, spans are extended to character boundaries
    so that the output is valid UTF-8. ``task_fringes`` is the number of boundary regions per trigger above which
    they are split across tasks; it does not affect the result.

    With ``min_words``, every repeated passage of that many whole words is also removed, regardless of its byte
    length. Words are split on ASCII whitespace, which must also match. Both rules are evaluated on the original
    input, and the output gains a ``repeats`` column with the spans found by either rule. ``keep_passages`` reports
    passages in ``repeats`` but excludes them from ``spans`` and leaves them in ``kept``.

    ``screen`` is a filter on rows with ``doc_id`` and ``text`` that the caller applies downstream. Removing a passage
    could let a text pass that filter when it would otherwise fail, so in such texts the passage is expanded to cover
    the whole text.
    """
    texts = select_texts(docs).select("text").withColumns(text_key())
    parser = PhraseParser(min_bytes, min_words)
    spans = materialize_step(
        docs.sparkSession, lambda: _find_repeated_spans(texts, parser, task_fringes)
    )
    if screen:
        spans = materialize_step(
            docs.sparkSession, partial(_expand_rejected_passages, docs, spans, screen)
        )
    deduplicated = _remove_document_spans(docs, spans, whole_characters, keep_passages)
    return deduplicated if min_words else deduplicated.drop("repeats")


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int | None = None,
    screen: DocumentFilter | None = None,
) -> DataFrame:
    """Apply ``cut_repeated_bytes`` and rebuild the documents, dropping those whose text is removed entirely."""
    deduplicated = cut_repeated_bytes(
        docs, min_bytes, whole_characters=True, min_words=min_words, screen=screen
    )
    return rebuild_documents(deduplicated)


def _remove_document_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool, keep_passages: bool
) -> DataFrame:
    return map_blocks(
        extract_document_text(join_findings(docs, spans, key=text_key)),
        partial(
            _remove_spans,
            whole_characters=whole_characters,
            keep_passages=keep_passages,
        ),
        f"n_bytes bigint, spans {SPANS_TYPE}, kept binary, repeats {SPANS_TYPE}",
        carry=["document", "doc_id"],
    )


def _expand_rejected_passages(
    docs: DataFrame, spans: DataFrame, screen: DocumentFilter
) -> DataFrame:
    """Expand any ``passages`` to the whole text if ``screen`` rejects it after its repeated windows are removed."""
    deduplicated = _remove_document_spans(
        select_texts(docs).withColumns(text_key()),
        spans,
        whole_characters=True,
        keep_passages=True,
    )
    candidate_docs = materialize_step(
        docs.sparkSession,
        lambda: rebuild_documents(deduplicated.where("repeats != spans")),
    )
    rejected_keys = (
        candidate_docs.select("text_key")
        .distinct()
        .join(screen(candidate_docs).select("text_key").distinct(), "text_key", "anti")
    )
    flagged_spans = spans.join(
        rejected_keys.withColumn("dropped", F.lit(True)), "text_key", "left"
    )
    full_span_expr = f"array(struct(0 AS start, {_END_OF_TEXT} AS end))"
    return flagged_spans.selectExpr(
        "text_key", "spans", f"if(dropped, {full_span_expr}, passages) AS passages"
    )


def _find_repeated_spans(
    texts: DataFrame, parser: PhraseParser, task_fringes: int
) -> DataFrame:
    """Return the repeated ``spans`` for each ``text_key``, and the ``passages`` that may extend them.

    Each prefix-doubling pass contributes confirmed spans and candidate windows that still need to be compared.
    """
    spark = texts.sparkSession
    first_pass = materialize_step(spark, lambda: _rank_by_first_phrase(texts, parser))
    text_keys = materialize(
        first_pass.groupBy("text_no", "text_key").agg(
            F.expr("any(copied AND level IS NOT NULL) AS whole")
        )
    )
    confirmed_spans = [
        text_keys.where("whole").selectExpr(
            "text_no", "0 AS start", f"{_END_OF_TEXT} AS end"
        )
    ]
    candidate_windows = [
        first_pass.where("level = -1").select("text_no", "start", "lead", "trigger")
    ]

    ranked_suffixes = first_pass.where("rank IS NOT NULL")
    tied_suffixes = ranked_suffixes.where("length IS NOT NULL").drop(
        "text_key", "copied", "passage_lead", "passage_size"
    )
    for level in count():
        confirmed_spans.append(
            tied_suffixes.where(F.col("length") >= parser.window).selectExpr(
                "text_no", "start", "start + length"
            )
        )
        candidate_windows.append(
            tied_suffixes.where(F.col("level") == level).select(
                candidate_windows[0].columns
            )
        )
        if tied_suffixes.where(F.col("length") < parser.window).isEmpty():
            break
        tied_suffixes = rank_ties(
            _pair_suffixes(tied_suffixes, 2**level, parser.trigger_bytes)
        )

    core_spans = materialize_step(
        spark,
        lambda: collect_merged_spans(
            reduce(DataFrame.union, confirmed_spans), ["text_no"]
        ),
    )
    windows = reduce(DataFrame.union, candidate_windows).selectExpr(
        *_WINDOW_COLUMNS, f"lead + {parser.window} AS size"
    )
    passages = ranked_suffixes.where("passage_size IS NOT NULL")
    candidates = windows.union(
        passages.where("length IS NOT NULL").selectExpr(*_PASSAGE_COLUMNS)
    )
    candidate_regions = materialize_step(
        spark,
        lambda: _find_candidate_regions(candidates, core_spans, task_fringes).join(
            text_keys, "text_no"
        ),
    )
    confirmed_passages = passages.where("copied OR length IS NULL").selectExpr(
        *_PASSAGE_COLUMNS
    )
    spans = (
        core_spans.selectExpr("text_no", "false AS passage", "inline(spans)")
        .union(
            confirmed_passages.selectExpr("text_no", "passage", "first", "first + size")
        )
        .union(_find_repeated_windows(texts, candidate_regions, parser))
    )
    return (
        collect_merged_spans(spans.repartition("text_no"), ["text_no", "passage"])
        .groupBy("text_no")
        .agg(
            F.expr("flatten(collect_list(spans) FILTER (WHERE NOT passage)) AS spans"),
            F.expr("flatten(collect_list(spans) FILTER (WHERE passage)) AS passages"),
        )
        .join(text_keys, "text_no")
        .select("text_key", "spans", "passages")
    )


def _rank_by_first_phrase(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return the suffixes left after the first sort, once per distinct text. ``copied`` flags duplicated texts."""
    # Sorts use a numeric id, which is much smaller than the text key. Materializing the ids keeps them stable.
    numbered_texts = texts.withColumn("text_no", F.monotonically_increasing_id())
    parsed = map_blocks(
        numbered_texts,
        parser.suffixes,
        SUFFIX_SCHEMA,
        carry=["text_no", "text_key"],
        size=_PARSE_BLOCK_BYTES,
    )
    suffixes = materialize_step(texts.sparkSession, lambda: parsed)
    phrase_suffixes = (
        suffixes.where("phrase IS NOT NULL")
        .drop("text_key")
        .withColumn("left", F.col("trigger"))
    )
    tied_suffixes = rank_ties(phrase_suffixes.withColumnRenamed("phrase", "right"))
    # A window with no complete phrase may be a duplicate regardless of rank, so keep it as a separate, unranked row.
    unranked_suffixes = suffixes.where("level = -1").drop("phrase", "text_key")
    combined = tied_suffixes.withColumn(
        "level", F.expr("nullif(level, -1Y)")
    ).unionByName(unranked_suffixes, allowMissingColumns=True)
    has_duplicates = F.expr("min(text_no) < max(text_no) AS copied")
    return combined.join(
        suffixes.groupBy("text_key").agg(
            F.min("text_no").alias("text_no"), has_duplicates
        ),
        "text_no",
    )


def _pair_suffixes(tied_suffixes: DataFrame, offset: int, overlap: int) -> DataFrame:
    """Pair each suffix with the one ``offset`` phrases ahead, dropping it if any suffix in that range was pruned."""
    next_suffix = F.lead(F.struct("start", "length", "rank"), offset).over(
        Window.partitionBy("text_no").orderBy("start")
    )
    return (
        tied_suffixes.withColumn("ahead", next_suffix)
        .where(f"ahead.start = start + length - {overlap}")
        .withColumns(
            {
                "right": F.col("ahead.rank"),
                "length": F.expr("ahead.start + ahead.length - start"),
            }
        )
        .withColumnRenamed("rank", "left")
        .drop("ahead")
    )


def _find_candidate_regions(
    candidates: DataFrame, core_spans: DataFrame, task_fringes: int
) -> DataFrame:
    """Collect the regions to compare per text: those extending beyond ``core_spans`` and any sharing their anchors."""
    spans = core_spans.selectExpr("text_no", "inline(spans) AS (first, end)")
    intervals = candidates.unionByName(spans, allowMissingColumns=True)
    max_core_end = F.max("end").over(Window.partitionBy("text_no").orderBy("first"))
    with_coverage = intervals.withColumn(
        "settled", F.coalesce(max_core_end >= F.expr("first + size"), F.lit(False))
    )
    regions = materialize_step(
        candidates.sparkSession,
        lambda: with_coverage.where("size IS NOT NULL").drop("end"),
    )
    anchored_regions = regions.where("anchor IS NOT NULL")
    unresolved_anchors = (
        anchored_regions.groupBy("anchor")
        .agg(
            F.ceil(F.count("*") / task_fringes).alias("shares"),
            F.bool_and("settled").alias("all_settled"),
        )
        .where("NOT all_settled")
    )
    region_columns = ("passage", "first", "size")
    salted_regions = lookup_join(
        anchored_regions, unresolved_anchors, ["anchor"]
    ).selectExpr(
        "text_no",
        *region_columns,
        "xxhash64(anchor, pmod(xxhash64(text_no, first), shares)) AS route",
        "shares > 1 AS divided",
    )
    unanchored_regions = regions.where("anchor IS NULL")
    return (
        salted_regions.union(
            unanchored_regions.selectExpr(
                "text_no", *region_columns, "xxhash64(text_no, first div 65536)", "true"
            )
        )
        .groupBy("text_no")
        .agg(
            F.collect_list(F.struct(*region_columns, "route", "divided")).alias(
                "fringes"
            )
        )
    )


def _find_repeated_windows(
    texts: DataFrame, candidate_regions: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Return the spans of repeated windows and passages within ``candidate_regions``.

    If an anchor's regions are split across tasks, each task emits its distinct windows for a final global sort.
    """

    def extract_region_bytes(content: Column) -> Column:
        return F.transform(
            "fringes",
            lambda region: region.withField(
                "bytes", content.substr(region.first + 1, region.size)
            ),
        )

    candidate_texts, _ = split_by_bloom_filter(texts, candidate_regions, ["text_key"])
    regions = (
        candidate_texts.groupBy("text_key")
        .agg(F.first(F.col("text").cast("binary")).alias("content"))
        .join(candidate_regions, "text_key")
        .select("text_no", F.inline_outer(let(F.col("content"), extract_region_bytes)))
        .repartition("route")
        .sortWithinPartitions("route")
    )
    schema = "text_no bigint, passage boolean, start bigint, end bigint, left bigint, right bigint"
    findings = materialize_step(
        texts.sparkSession,
        lambda: regions.mapInArrow(partial(_compare_regions, parser=parser), schema),
    )
    cross_task_matches = rank_ties(findings.where(F.col("left").isNotNull())).drop(
        "rank"
    )
    return (
        findings.where(F.col("left").isNull())
        .drop("left", "right")
        .union(cross_task_matches)
    )


def _compare_regions(
    batches: Iterator[pa.RecordBatch], parser: PhraseParser
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "route", _REGIONS_PER_BLOCK):
        yield from _compare_strings(
            block.filter(pc.invert(block["passage"])), parser.windows
        )
        yield from _compare_strings(block.filter(block["passage"]), parser.passages)


def _compare_strings(
    block: pa.RecordBatch, find_substrings: Callable[[RaggedArray], tuple]
) -> Iterator[pa.RecordBatch]:
    regions = RaggedArray.from_bytes(block["bytes"])
    rows, positions, ends = find_substrings(regions)
    starts = positions + (block["first"].to_numpy() - regions.offsets[:-1])[rows]
    sizes = ends - positions
    hash_halves = hash_slices_128(regions.values, positions, ends)
    codes = (
        RaggedArray(hash_halves, 2 * np.arange(len(rows) + 1))
        .to_bytes()
        .dictionary_encode()
        .indices.to_numpy()
    )

    is_duplicate = np.bincount(codes)[codes] > 1
    span_rows, span_starts, span_ends = merge_windows(
        rows[is_duplicate], starts[is_duplicate], sizes[is_duplicate]
    )
    null_hashes = pa.nulls(len(span_rows), pa.int64())
    yield _build_findings_batch(
        block, span_rows, span_starts, span_ends, null_hashes, null_hashes
    )

    cross_task_indices = np.flatnonzero(
        block["divided"].to_numpy(zero_copy_only=False)[rows]
    )
    distinct_indices = cross_task_indices[
        np.unique(codes[cross_task_indices], return_index=True)[1]
    ]
    yield _build_findings_batch(
        block,
        rows[distinct_indices],
        starts[distinct_indices],
        starts[distinct_indices] + sizes[distinct_indices],
        hash_halves[2 * distinct_indices],
        hash_halves[2 * distinct_indices + 1],
    )


def _build_findings_batch(
    block: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    keys = block.select(["text_no", "passage"]).take(rows)
    return pa.record_batch(
        [*keys.columns, *columns],
        names=[*keys.column_names, "start", "end", "left", "right"],
    )


def _remove_spans(
    block: pa.RecordBatch, whole_characters: bool, keep_passages: bool
) -> Columns:
    texts = RaggedArray.from_bytes(block["text"])
    window_mask = spans_to_mask(block["spans"], texts.offsets)
    repeat_mask = window_mask | spans_to_mask(block["passages"], texts.offsets)
    repeat_spans = mask_to_spans(repeat_mask, texts.offsets)
    remove_mask = window_mask if keep_passages else repeat_mask
    if whole_characters:
        is_continuation_byte = np.append((texts.values & 0xC0) == 0x80, False)
        is_continuation_byte[texts.offsets] = False
        continuation_indices = np.flatnonzero(is_continuation_byte)
        for _ in range(3):
            remove_mask[continuation_indices] |= remove_mask[continuation_indices - 1]
            remove_mask[continuation_indices - 1] |= remove_mask[continuation_indices]
    remaining_bytes = texts.filter(~remove_mask).to_bytes()
    return {
        "n_bytes": texts.lengths,
        "spans": mask_to_spans(remove_mask, texts.offsets),
        "kept": remaining_bytes,
        "repeats": repeat_spans,
    }
