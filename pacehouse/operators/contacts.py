"""Exact distinct contact counts per member, designed for very large meetings.

A member's contacts are the union of the other attendees of their meetings. Enumerating pairs would be quadratic
in meeting size. Instead, members are numbered so that those who share their largest meetings are adjacent.
Each meeting is then encoded as a few ranges: one for the largest meeting, at most two for the next, and one for a
group that always meets together. When many large meetings overlap, ranges are short, so those within the same
chunk of 1,024 numbers are packed into a bitmap. The count comes from the union of each member's bitmap segments.

A meeting has at most one segment per chunk. In the worst case (many large meetings of unrelated members), the
cost is still quadratic in meeting size, but about a thousandth of the cost of enumerating pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.operators.skew import lookup_join
from pacehouse.operators.timeline import MAX, SUM, Timeline, sessionize_intervals
from pacehouse.scratch import materialize

# Number of meetings in the sort key used to number members. Affects the range count, not the result.
_SORT_DEPTH = 8

_WORDS = tuple(f"word_{index}" for index in range(16))
_CHUNK_BITS = 64 * len(_WORDS)


def count_contacts(attendance: DataFrame) -> DataFrame:
    """Count distinct ``contacts`` per ``member``. Input rows must be unique on ``member`` and ``meeting``."""
    unset_bits = " + ".join(f"bit_count(~bit_or({word}))" for word in _WORDS)
    merged = (
        build_contact_bitmaps(attendance)
        .groupBy("member", "first", "last")
        .agg(F.expr(f"{unset_bits} AS absent"))
    )
    # A run of full chunks sorts before a partial bitmap of its first chunk, so that bitmap is not double-counted.
    timeline = Timeline.of(
        merged, ["member"], "first", "absent", skewed_like=attendance
    )
    uncounted_chunks = "greatest(last - greatest(counted_up_to, first - 1), 0)"
    return (
        timeline.running("counted_up_to", MAX, F.col("last"), inclusive=False)
        .rows.groupBy("member")
        .agg(
            F.expr(
                f"sum({uncounted_chunks} * ({_CHUNK_BITS} - absent)) - 1 AS contacts"
            )
        )
    )


def build_contact_bitmaps(attendance: DataFrame) -> DataFrame:
    """Return each member's meeting segments: a chunk range (``first`` to ``last``) and its per-chunk bitmap."""
    head = f"first div {_CHUNK_BITS}"
    tail = f"last div {_CHUNK_BITS}"
    chunk_ranges = f"stack(3, {head}, {head}, {head} + 1, {tail} - 1, {tail}, {tail}) AS (first_chunk, last_chunk)"

    def build_prefix_mask(bound_expr: str, word_index: int) -> str:
        num_bits = f"least(greatest({bound_expr} - first_chunk * {_CHUNK_BITS} - {64 * word_index}, 0), 64)"
        return f"if({num_bits} = 64, -1L, ~shiftleft(-1L, int({num_bits})))"

    word_aggs = [
        F.expr(
            f"bit_or({build_prefix_mask('last + 1', index)} ^ {build_prefix_mask('first', index)}) AS {name}"
        )
        for index, name in enumerate(_WORDS)
    ]
    segments = (
        meeting_ranges(attendance)
        .selectExpr("*", chunk_ranges)
        .where("first_chunk <= last_chunk")
        .groupBy("meeting", "first_chunk", "last_chunk")
        .agg(*word_aggs)
        .withColumnsRenamed({"first_chunk": "first", "last_chunk": "last"})
    )
    return lookup_join(attendance, segments, ["meeting"]).drop("meeting")


def meeting_ranges(attendance: DataFrame) -> DataFrame:
    """Encode each ``meeting`` as contiguous ranges of member numbers, from ``first`` to ``last`` inclusive."""
    numbered = materialize(
        lookup_join(attendance, _assign_member_numbers(attendance), ["member"]).select(
            "meeting", "number"
        )
    )
    sessionized = sessionize_intervals(
        numbered, ["meeting"], "number", F.col("number") + 1
    )
    return sessionized.groupBy("meeting", F.col("session_start").alias("first")).agg(
        F.max("number").alias("last")
    )


def _assign_member_numbers(attendance: DataFrame) -> DataFrame:
    with_sizes = lookup_join(
        attendance,
        attendance.groupBy("meeting").agg(F.count("*").alias("size")),
        ["meeting"],
    )
    size_window = Window.partitionBy("member").orderBy(F.desc("size"), "meeting")
    members = (
        with_sizes.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") <= _SORT_DEPTH)
        .groupBy("member")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-size AS smallness, meeting))) AS largest"
            )
        )
    )
    timeline = Timeline.of(members, [], "largest", "member").running(
        "number", SUM, F.lit(1)
    )
    return timeline.rows.select("member", "number")
