"""Heuristic quality rules, applied as a cascade that stops at the first rule to reject a text.

Everything here is a Spark SQL expression over one row: no Python runs in the tasks, and the corpus is not shuffled.
Words are separated by ASCII white space. The rules suit any language that writes spaces between words.
"""

import time
from collections.abc import Callable, Sequence
from functools import reduce, wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.corpus import let, repartition_if_small, text_or_empty
from pacehouse.scratch import materialize, scratch_scope

REPEAT_WINDOW = 5

# Differences in time below this are noise.
_MIN_SECONDS = 0.005


def _reported(measure: Callable[["Text"], Column]) -> Callable[["Text"], Column]:
    """Marks one of the ``MEASURES``, which is looked up if a report has computed it already."""

    @wraps(measure)
    def known_or_computed(text: "Text") -> Column:
        return measure(text) if text.known is None else text.known[measure.__name__]

    return known_or_computed


class Text(NamedTuple):
    """A text and its words, with the measures that rules are made of. Each is computed only where it is used."""

    whole: Column
    words: Column
    known: Column | None = None

    @_reported
    def n_words(self) -> Column:
        return F.size(self.words).cast("long")

    @_reported
    def word_chars(self) -> Column:
        return F.length(F.concat_ws("", self.words)).cast("long")

    def n_matches(self, pattern: str) -> Column:
        return F.regexp_count(self.whole, F.lit(pattern)).cast("long")

    @_reported
    def n_symbols(self) -> Column:
        return self.n_matches(r"[#*$%&|<>]")

    def lines(self) -> Column:
        """The lines that hold a word."""
        return F.filter(F.split(self.whole, "\n"), lambda line: line.rlike(r"\S"))

    @_reported
    def n_dup_lines(self) -> Column:
        """The lines that equal an earlier one."""
        return let(self.lines(), _surplus).cast("long")

    def n_echoes(self) -> Column:
        """The words that equal the word before."""
        return F.size(
            F.filter(
                self.words, lambda word, place: word == F.get(self.words, place - 1)
            )
        ).cast("long")

    @_reported
    def n_repeat_words(self) -> Column:
        """The words within windows of ``REPEAT_WINDOW`` words that occur more than once."""

        def windows(summary: Callable[[Column, Column], Column]) -> Column:
            starts = F.sequence(F.lit(0), F.size(self.words) - REPEAT_WINDOW)
            return F.transform(
                starts,
                lambda start: summary(
                    start, F.slice(self.words, start + 1, REPEAT_WINDOW)
                ),
            )

        def covered(ordered: Column) -> Column:
            def recurs(window: Column, place: Column) -> Column:
                before = F.get(ordered, place - 1)
                after = F.get(ordered, place + 1)
                return (window.words == before.words) | (window.words == after.words)

            places = F.transform(
                F.filter(ordered, recurs).start,
                lambda at: F.sequence(at, at + REPEAT_WINDOW - 1),
            )
            return F.size(F.array_distinct(F.flatten(places)))

        hashed = windows(lambda _, words: F.xxhash64(words))
        spelled = windows(
            lambda start, words: F.struct(
                F.concat_ws(" ", words).alias("words"), start.alias("start")
            )
        )
        # In most texts no two windows even share a hash, which spares them the sort.
        return (
            F.when(F.size(self.words) <= REPEAT_WINDOW, 0)
            .when(let(hashed, _surplus) == 0, 0)
            .otherwise(let(F.sort_array(spelled), covered))
            .cast("long")
        )


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], Column]


class RuleEstimate(NamedTuple):
    """What a rule did on the sample: the seconds that it took, and the share of the texts that it rejected."""

    rule: Rule
    seconds: float
    rejected_share: float


RULES = (
    Rule("too_few_words", lambda text: text.n_words() < 10),
    Rule(
        "repeated_passages",
        lambda text: 100 * text.n_repeat_words() > 20 * text.n_words(),
    ),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines() > F.size(text.lines())),
    Rule("repeated_words", lambda text: 100 * text.n_echoes() > 40 * text.n_words()),
    Rule("symbols", lambda text: 10 * text.n_symbols() > text.n_words()),
    Rule(
        "word_length",
        lambda text: ~F.try_divide(text.word_chars(), text.n_words()).between(2, 15),
    ),
    Rule("capitals", lambda text: 2 * text.n_matches(r"\p{Lu}") > text.word_chars()),
    Rule(
        "few_letters",
        lambda text: 100 * text.n_matches(r"[^\p{L}\s\p{M}]") > 60 * text.word_chars(),
    ),
)

QUALITY_METRICS = (
    Text.n_words,
    Text.word_chars,
    Text.n_symbols,
    Text.n_dup_lines,
    Text.n_repeat_words,
)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500
) -> DataFrame:
    """The rows, unchanged, that no rule rejects. Null and empty texts have too few words; repeated rows all stay.

    A rule that gives null does not reject. The sample of at most ``sample_rows`` texts only sets the order of the
    rules, and so their total cost, but never which rows are kept.
    """
    order = [estimate.rule for estimate in profile_rules(docs, rules, sample_rows)]
    return docs.where(_apply_to_text(lambda text: _passes_rules(text, order)))


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500
) -> DataFrame:
    """For every row: ``doc_id``, all of the ``MEASURES``, and whether ``drop_low_quality`` would have ``kept`` it."""
    order = [estimate.rule for estimate in profile_rules(docs, rules, sample_rows)]

    def report(text: Text) -> Column:
        measures = F.struct(
            *(measure(text).alias(measure.__name__) for measure in QUALITY_METRICS)
        )
        return let(
            measures,
            lambda known: known.withField(
                "kept", _passes_rules(text._replace(known=known), order)
            ),
        )

    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", F.inline_outer(F.array(_apply_to_text(report)))
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500
) -> list[RuleEstimate]:
    """Time each rule on a random sample, and list the rules by their rejections per second, the best first.

    For independent rules that order minimises the expected cost of a cascade (Hellerstein and Stonebraker, 1993).
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    with scratch_scope():
        texts = (
            docs.sample(fraction=fraction, seed=1)
            .select(text_or_empty().alias("text"))
            .limit(sample_rows)
        )
        sample = materialize(texts.withColumn("words", _words(F.col("text"))))
        text = Text(F.col("text"), F.col("words"))

        def trial(rejects: Column) -> tuple[float, float]:
            # Every trial reads both columns, so that trials differ only by the rule.
            figures = sample.agg(
                F.avg(F.when(rejects, 1).otherwise(0)),
                F.count("text"),
                F.count("words"),
            )
            started = time.perf_counter()
            share = figures.collect()[0][0]
            return time.perf_counter() - started, share or 0.0

        overhead = min(trial(F.lit(False))[0] for _ in range(2))
        trials = [trial(rule.rejects(text)) for rule in rules]
    estimates = [
        RuleEstimate(rule, max(seconds - overhead, _MIN_SECONDS), share)
        for rule, (seconds, share) in zip(rules, trials)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.seconds,
            estimate.seconds,
        ),
    )


def _passes_rules(text: Text, order: Sequence[Rule]) -> Column:
    """One CASE expression, whose branches Spark evaluates in order and only until one holds."""
    cascade = reduce(
        lambda case, rule: case.when(rule.rejects(text), False),
        order,
        F.when(F.lit(False), False),
    )
    return cascade.otherwise(True)


def _apply_to_text(body: Callable[[Text], Column]) -> Column:
    return let(
        text_or_empty(),
        lambda whole: let(_words(whole), lambda words: body(Text(whole, words))),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def _surplus(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))
