import re
from collections import Counter

from pyspark.sql import functions as F

from pacehouse.llm.quality import (
    RULES,
    Rule,
    assess_quality,
    drop_low_quality,
    profile_rules,
)
from tests.llm.brute_force import merge_windows_into_spans, windows, split_words
from tests.llm.corpora import TextGenerator, sort_rows, check_and_collect_rows
from tests.support import get_query_plan, values


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = windows(tuple(words), 5)
    counts = Counter(ngrams)
    repeated_spans = merge_windows_into_spans(
        [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1], 5
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        sum(span["end"] - span["start"] for span in repeated_spans),
    )


def test_quality_metrics_match_reference(documents, odd):
    generator = TextGenerator(1)
    rows = odd + [
        (
            n,
            "".join(
                generator.choices(
                    ["a ", "b\n", "#", "|\r\n"], k=generator.randrange(80)
                )
            ),
        )
        for n in range(300)
    ]
    metrics_df = assess_quality(documents(rows), rules=[])
    assert values(metrics_df) == sort_rows(
        (doc_id, *reference_quality_metrics(text), True) for doc_id, text in rows
    )


def test_drops_low_quality_text_and_keeps_prose_without_udfs_or_shuffle(documents):
    generator = TextGenerator(2)
    prose = generator.prose(200)
    low_quality_texts = [
        generator.prose(9),
        prose + f" {generator.prose(30)}" * 2,
        "".join(f"{word}\nmenu\nhome\n" for word in generator.words(30)),
        " ".join(f"{word} {word}" for word in generator.words(50)),
        prose.replace(" ", " | "),
        " ".join(generator.prose(8).replace(" ", "") for _ in range(20)),
        prose.upper(),
        " ".join(str(generator.randrange(10**5)) for _ in range(50)),
    ]
    docs_df = documents(
        [
            *enumerate(low_quality_texts),
            (20, None),
            (21, ""),
            (30, prose),
            (30, prose),
            (None, prose),
        ]
    )
    filtered_df = drop_low_quality(docs_df)
    assert len(low_quality_texts) == len(RULES) and check_and_collect_rows(
        filtered_df, docs_df
    ) == [(None, prose), (30, prose), (30, prose)]
    assert not re.search("Python|Arrow|Exchange", get_query_plan(filtered_df))


def test_rules_are_ordered_by_rejections_per_second(documents):
    def expensive_predicate(text):
        return F.length(F.sha2(F.repeat(text.whole, 2_000_000), 512)) > 0

    rules = [
        Rule("useless", lambda text: text.n_words() < 0),
        Rule(
            "costly",
            lambda text: F.when(expensive_predicate(text), text.n_words() <= 6),
        ),
        Rule("cheap", lambda text: text.n_words() <= 5),
    ]
    estimates = profile_rules(documents((n, "word " * n) for n in range(1, 11)), rules)
    assert [(rule.name, rejection_rate) for rule, _, rejection_rate in estimates] == [
        ("cheap", 0.5),
        ("costly", 0.6),
        ("useless", 0),
    ]


def test_rules_short_circuit_after_first_rejection(documents):
    docs_df = documents([(n, "short" if n else "poison") for n in range(400)])
    rules = [
        Rule("fragile", lambda text: F.assert_true(text.whole != "poison").isNotNull()),
        Rule("too_few_words", lambda text: text.n_words() < 10),
    ]
    assert drop_low_quality(docs_df, rules, sample_rows=8).count() == 0


def test_quality_filter_matches_sample_corpus_labels(spark, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    labeled_df = assess_quality(docs_df).join(labels_df, "doc_id")
    pass_rate_by_label = dict(
        values(labeled_df.groupBy("quality").agg(F.expr("avg(int(kept))")))
    )
    assert pass_rate_by_label[0] < 0.05 and pass_rate_by_label[1] > 0.95
