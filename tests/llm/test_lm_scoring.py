from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacehouse.llm.arrays import RaggedArray, lengths_to_offsets
from pacehouse.llm.attention import Adam, AttentionModel, ModelConfig
from pacehouse.llm.lm_scoring import score_documents
from tests.llm.brute_force import split_lowercase_words
from tests.llm.corpora import TextGenerator, sort_rows
from tests.support import values

SMALL_MODEL_SHAPE = ModelConfig(context=8, stride=5, width=6, classes=5, embeddings=8)
EOS_TOKEN_ID = 11


@pytest.fixture
def model():
    return build_model(
        [
            TextGenerator(0).choices(
                range(EOS_TOKEN_ID), weights=range(EOS_TOKEN_ID), k=200
            )
        ],
        SMALL_MODEL_SHAPE,
    )


@pytest.fixture
def weights(model):
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.5, tensor.shape)
        for name, tensor in model.initial_weights().items()
    }


def to_ragged_tokens(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.concatenate([[*row, EOS_TOKEN_ID] for row in rows]),
        lengths_to_offsets(np.array([len(row) + 1 for row in rows])),
    )


def build_model(rows: list[list[int]], config: ModelConfig) -> AttentionModel:
    return AttentionModel(
        lambda key_fn, size: np.bincount(
            key_fn(to_ragged_tokens(rows).values), minlength=size
        ),
        EOS_TOKEN_ID + 1,
        config,
    )


def reference_log_prob(model, weights, context: list[int], subword: int) -> float:
    embeddings = weights["embedding"][model.input_of[context]]
    decay = 0.6 ** np.arange(len(context))[::-1]
    attention = (
        np.exp(
            embeddings @ (embeddings[-1] @ weights["query"]) / SMALL_MODEL_SHAPE.width
        )
        * decay
    )
    hidden_state = (
        embeddings[-1] + attention / attention.sum() @ embeddings @ weights["value"]
    )
    unnormalized_probs = (
        np.exp(hidden_state @ weights["output"])[model.class_of] * 10**model.log_mass
    )
    return log10(unnormalized_probs[subword] / unnormalized_probs.sum())


def test_batched_windows_score_each_subword_once_from_preceding_context(model, weights):
    generator = TextGenerator(1)
    rows = [generator.choices(range(EOS_TOKEN_ID), k=length) for length in range(40)]
    expected = []
    for row in rows:
        for pos, subword in enumerate([*row, EOS_TOKEN_ID]):
            window_start = (
                max(pos - (SMALL_MODEL_SHAPE.context - SMALL_MODEL_SHAPE.stride), 0)
                // SMALL_MODEL_SHAPE.stride
                * SMALL_MODEL_SHAPE.stride
            )
            expected.append(
                reference_log_prob(
                    model,
                    weights,
                    [EOS_TOKEN_ID, *row][window_start : pos + 1],
                    subword,
                )
            )
    assert model.log_probabilities(
        weights, to_ragged_tokens(rows)
    ).values == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("size", [1, 20])
def test_next_subword_probabilities_sum_to_one_even_with_large_weights(
    model, weights, size
):
    weights = {
        name: (size * tensor).astype(np.float32) for name, tensor in weights.items()
    }
    scores = model.log_probabilities(
        weights,
        to_ragged_tokens([[3, 9, subword] for subword in range(EOS_TOKEN_ID + 1)]),
    )
    assert (10 ** scores.values[2::4]).sum() == pytest.approx(
        1, rel=1e-4
    ) and np.isfinite(scores.values).all()


def test_subwords_with_same_predecessors_share_a_class():
    rows = [[0, 1]] * 90 + [[0, 2], [3, 1]] * 9
    classes = build_model(rows, ModelConfig(classes=3)).class_of
    assert classes[0] == classes[3] != classes[1] == classes[2]


def test_gradients_match_finite_differences(model, weights):
    inputs, targets, loss_mask = next(
        model.training_batches(
            to_ragged_tokens([TextGenerator(2).choices(range(EOS_TOKEN_ID), k=20), [4]])
        )
    )

    def compute_loss(overrides) -> float:
        unnormalized_probs = (
            model.forward(weights | overrides, inputs).odds * model.class_mass
        )
        return -np.log(
            unnormalized_probs[np.arange(len(unnormalized_probs)), targets.ravel()]
            / unnormalized_probs.sum(axis=1)
        )[loss_mask.ravel()].mean()

    rng = np.random.default_rng(3)
    for name, gradient in model.gradients(weights, inputs, targets, loss_mask).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_attention_learns_dependencies_beyond_previous_subword():
    generator = TextGenerator(4)
    rows = [[key, 8, 9, key + 4] for key in generator.choices(range(4), k=60_000)]
    model = build_model(rows, ModelConfig(context=8, stride=4))
    optimizer = Adam(model.initial_weights(), 0.02)
    for batch in model.training_batches(to_ragged_tokens(rows)):
        optimizer.step(model.gradients(optimizer.weights, *batch))
    assert (
        10
        ** model.log_probabilities(
            optimizer.weights, to_ragged_tokens(rows[:50])
        ).values[3::5]
    ).min() > 0.9


@pytest.mark.parametrize("common_words", [20, 1 << 21])
def test_base_scores_match_smoothed_unigram_reference(
    documents, odd, tokenizer, as_if_large, common_words
):
    rows = [
        (
            doc_id,
            doc_id is not None and doc_id % 2 == 0,
            [*split_lowercase_words(text), "end"],
        )
        for doc_id, text in odd
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in rows
    )
    actual = values(
        score_documents(
            documents(odd),
            tokenizer,
            F.col("doc_id") % 2 == 0,
            common_words=common_words,
        )
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-np.inf < row[6] < 0 for row in actual)


def test_subword_distribution_is_uniform_without_training_rows(documents, tokenizer):
    (row,) = score_documents(documents([(1, "the")]), tokenizer, F.lit(True)).collect()
    assert row[:6] == (1, True, 2, 0, 0, 0)
    assert row.score == pytest.approx(-2 * log10(tokenizer.size + 1), rel=1e-5)


def test_held_out_texts_score_higher_than_shuffled_texts(documents, tokenizer):
    generator = TextGenerator(5)
    template = [
        ("the", "one"),
        ("red", "old", "big"),
        ("dog", "cat", "bird"),
        ("runs", "sleeps"),
        ("today", "again"),
    ]
    texts = [
        [generator.choice(choices) for choices in template * 40] for _ in range(3000)
    ]
    shuffled_rows = [
        (-1 - n, " ".join(generator.sample(words, len(words))))
        for n, words in enumerate(texts[:50])
    ]
    docs_df = documents([*enumerate(map(" ".join, texts)), *shuffled_rows])
    scores = dict(
        values(
            score_documents(docs_df, tokenizer, F.col("doc_id") < 50), "doc_id", "score"
        )
    )
    assert all(scores[n] > 0.6 * scores[-1 - n] for n in range(50))
