"""A small causal self-attention language model in NumPy, cheap enough to train on and score a whole corpus.

The model is a single-layer, single-head, attention-only transformer whose attention weights decay with distance
(ALiBi; Press, Smith and Lewis, 2022). The query and key projections are stored as their product (Elhage et al., 2021).
It predicts the *class* of the next subword, and corpus counts give the subword's probability within that class
(Goodman, 2001). Classes group subwords with similar predecessors. Probabilities therefore sum to one over the whole
vocabulary, while the softmax runs only over the classes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pacehouse.llm.arrays import RaggedArray, expand_counts

Weights = dict[str, np.ndarray]

# Takes a function mapping subword ids to keys in [0, size), and that size. Returns key counts over the training corpus.
KeyCounter = Callable[[Callable[[np.ndarray], np.ndarray], int], np.ndarray]

# Logits are clipped to this magnitude, but only in the rare batch where a softmax denominator is out of bounds.
_LARGEST_LOGIT, _LARGEST_TOTAL = 30.0, 1e15
_TOKENS_PER_BATCH = 2048

# Subwords are clustered by bigram counts over this many frequent predecessors. The last bucket holds all the others.
_PREDECESSORS = 256
_CLUSTERING_PASSES = 15


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Scoring windows hold ``context`` subwords and advance by ``stride``.

    The ``embeddings`` most frequent subwords each get their own embedding; the rest share one.
    """

    context: int = 32
    stride: int = 24
    width: int = 16
    classes: int = 64
    embeddings: int = 1024

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError(
                "The stride must be positive and at most the context, or subwords would go unscored."
            )
        if self.width % 2 or self.embeddings >= 1 << 16:
            raise ValueError(
                "The width must be even, and there can be at most 65,536 input vectors."
            )


class Batch(NamedTuple):
    """A batch of windows, with the input id, target class and loss mask for each position."""

    inputs: np.ndarray
    classes: np.ndarray
    counted: np.ndarray


class Activations(NamedTuple):
    """Forward pass results. ``attention`` and ``odds`` are unnormalised: scaling their narrower products is cheaper."""

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    attended: np.ndarray
    mixed: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


class AttentionModel:
    """The model and its non-trainable state. Texts are rows of subword ids, each ending in the same end-of-text id."""

    def __init__(self, count_keys: KeyCounter, vocab_size: int, config: ModelConfig):
        counts = count_keys(lambda subwords: subwords, vocab_size)
        unigram_probs = (counts + 0.5) / (counts + 0.5).sum()
        embedding_ids = np.minimum(
            np.argsort(np.argsort(-unigram_probs, kind="stable")), config.embeddings
        )

        def to_bigram_keys(subwords: np.ndarray) -> np.ndarray:
            inputs = embedding_ids.take(subwords)
            return inputs * _PREDECESSORS + np.minimum(
                np.roll(inputs, 1), _PREDECESSORS - 1
            )

        bigram_counts = count_keys(
            to_bigram_keys, (embedding_ids.max() + 1) * _PREDECESSORS
        ).reshape(-1, _PREDECESSORS)
        self.shape = config
        self.input_of = embedding_ids.astype(np.uint16)
        self.class_of = _cluster_rows(bigram_counts, config.classes)[
            embedding_ids
        ].astype(np.uint16)
        self.class_mass = np.bincount(self.class_of, unigram_probs).astype(np.float32)
        self.log_mass = np.log10(unigram_probs)
        distance = np.subtract.outer(
            np.arange(config.context), np.arange(config.context)
        )
        # Causal mask: future positions get zero weight, and past positions decay with distance.
        self.mask = np.tril(0.6 ** np.abs(distance)).astype(np.float32)

    def initial_weights(self) -> Weights:
        """Initialise the weights so that the model predicts the unigram distribution regardless of context."""
        rng = np.random.default_rng(0)
        width = self.shape.width
        num_classes = len(self.class_mass)
        weights = {
            "embedding": rng.normal(0, 0.5, (self.shape.embeddings + 1, width)),
            "query": np.zeros((width, width)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "output": np.zeros((width, num_classes)),
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def log_probabilities(self, weights: Weights, texts: RaggedArray) -> RaggedArray:
        """Return each subword's log10 probability, given its preceding context in the one window that scores it."""
        prob_ratios = []
        for inputs, targets, loss_mask in self._batches(texts, self.shape.stride):
            *_, exp_logits, totals = self.forward(weights, inputs)
            prob_ratios.append(
                (exp_logits.take(_flat_indices(exp_logits, targets)) / totals)[
                    loss_mask.ravel()
                ]
            )
        clipped_ratios = np.maximum(
            np.concatenate(prob_ratios), np.finfo(np.float32).tiny
        )
        return RaggedArray(
            self.log_mass.take(texts.values) + np.log10(clipped_ratios), texts.offsets
        )

    def training_batches(self, texts: RaggedArray) -> Iterator[Batch]:
        """Return batches of shuffled windows that cover every subword exactly once."""
        return self._batches(
            texts, self.shape.context, np.random.default_rng(len(texts.values))
        )

    def forward(self, weights: Weights, inputs: np.ndarray) -> Activations:
        """Run the forward pass on a batch of windows. ``odds`` has one row of class prior multipliers per position."""
        windows = weights["embedding"].take(inputs, axis=0)
        embedded = windows.reshape(inputs.size, -1)
        keys = _transpose(windows)
        queries = (embedded @ (weights["query"] / self.shape.width)).reshape(
            windows.shape
        )
        attention, attention_totals = _softmax_parts(
            queries, keys, np.ones_like(self.mask[0]), self.mask
        )
        scale = 1 / attention_totals[:, None]
        attended = (attention @ windows).reshape(embedded.shape)
        attended *= scale
        mixed = attended @ weights["value"]
        mixed += embedded
        # Per-window matrix products are small enough for BLAS to skip packing its operands.
        exp_logits, totals = _softmax_parts(
            mixed.reshape(windows.shape), weights["output"], self.class_mass
        )
        exp_logits = exp_logits.reshape(inputs.size, -1)
        return Activations(
            embedded,
            keys,
            queries,
            attention,
            scale,
            attended,
            mixed,
            exp_logits,
            totals,
        )

    def gradients(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> Weights:
        """Return the gradients of the mean cross-entropy of ``targets`` over the positions in ``loss_mask``."""
        cache = self.forward(weights, inputs)
        width = self.shape.width
        # Apply the class priors and softmax denominators to the narrow operands instead of these wide rows.
        d_logits, totals = cache.odds, cache.totals
        d_logits.ravel()[
            _flat_indices(d_logits, targets)
        ] -= totals / self.class_mass.take(targets.ravel())
        row_scale = (loss_mask.ravel() / (totals * int(loss_mask.sum())))[:, None]
        d_logits = d_logits.reshape(*inputs.shape, -1)
        d_mixed = (d_logits @ _transpose(weights["output"] * self.class_mass)).reshape(
            cache.mixed.shape
        )
        d_mixed *= row_scale

        d_attended = d_mixed @ _transpose(weights["value"])
        d_attended *= cache.scale
        d_windows = d_attended.reshape(cache.queries.shape)
        d_scores = d_windows @ cache.keys
        d_scores -= _row_sums(d_attended * cache.attended).reshape(*inputs.shape, 1)
        d_scores *= cache.attention
        d_queries = (d_scores @ cache.embedded.reshape(d_windows.shape)).reshape(
            d_mixed.shape
        )

        d_embedded = d_queries @ _transpose(weights["query"] / width)
        for d_input in (
            d_mixed,
            d_scores.mT @ cache.queries,
            cache.attention.mT @ d_windows,
        ):
            d_embedded += d_input.reshape(d_embedded.shape)
        return {
            "embedding": _scatter_add(
                d_embedded, inputs.ravel(), len(weights["embedding"])
            ),
            "query": cache.embedded.T @ d_queries / width,
            "value": cache.attended.T @ d_mixed,
            "output": (
                (cache.mixed * row_scale).reshape(d_windows.shape).mT @ d_logits
            ).sum(axis=0)
            * self.class_mass,
        }

    def _batches(
        self, texts: RaggedArray, stride: int, rng: np.random.Generator | None = None
    ) -> Iterator[Batch]:
        """Yield batches of sliding windows. The loss mask excludes positions covered by an earlier window of the text.

        A text's last window may extend into the next text. The loss mask and causal mask both exclude those positions.
        """
        context = self.shape.context
        overlap = self.shape.context - stride
        rows, window_ids = expand_counts(
            np.maximum(-((overlap - texts.lengths) // stride), 1)
        )
        if rng is not None:
            order = rng.permutation(len(rows))
            rows, window_ids = rows[order], window_ids[order]
        starts = texts.offsets[rows] + window_ids * stride
        pos = np.arange(context)
        # Each text's first input is the previous text's end-of-text id, wrapping around for the first text.
        padded = np.pad(texts.values, (1, context), "wrap")
        windows = Batch(
            sliding_window_view(self.input_of.take(padded), context)[starts],
            sliding_window_view(self.class_of.take(padded), context)[starts + 1],
            ((window_ids == 0)[:, None] | (pos >= overlap))
            & (pos < (texts.offsets[rows + 1] - starts)[:, None]),
        )
        batch_size = max(_TOKENS_PER_BATCH // context, 1)
        for start in range(0, len(rows), batch_size):
            yield Batch(*(field[start : start + batch_size] for field in windows))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its own copy of the weights."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }
        self._rate, self._steps = rate, 0

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            # The epsilon terms keep the moments of unused weights from decaying into slow subnormal floats.
            first_moment += 0.1 * (gradient + 1e-20 - first_moment)
            second_moment += 0.01 * (gradient * gradient + 1e-14 - second_moment)
            self.weights[name] -= step_size * first_moment / np.sqrt(second_moment)


def _cluster_rows(counts: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster rows of counts by k-means on KL divergence. Each of the first k rows seeds a cluster and stays in it."""
    seed_rows = np.arange(min(num_clusters, len(counts)))
    centroids = counts[seed_rows] + 0.1
    for _ in range(_CLUSTERING_PASSES):
        labels = (
            counts @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        labels[seed_rows] = seed_rows
        centroids = (labels == seed_rows[:, None]) @ counts + 0.1
    return labels


def _softmax_parts(
    left: np.ndarray,
    right: np.ndarray,
    priors: np.ndarray,
    mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the masked exponentials of the logits ``left @ right`` and their row sums weighted by ``priors``."""
    with np.errstate(over="ignore", invalid="ignore"):
        for should_clip in (False, True):
            values = left @ right
            np.exp(
                values.clip(-_LARGEST_LOGIT, _LARGEST_LOGIT) if should_clip else values,
                out=values,
            )
            if mask is not None:
                values *= mask
            totals = values.reshape(-1, len(priors)) @ priors
            if 1 / _LARGEST_TOTAL < totals.min() and totals.max() < _LARGEST_TOTAL:
                break
    return values, totals


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum each row using a matrix product, which is several times faster than ``sum`` for short rows."""
    return (
        rows.reshape(-1, rows.shape[-1]) @ np.ones(rows.shape[-1], rows.dtype)
    ).reshape(rows.shape[:-1])


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the selected column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns.ravel()


def _scatter_add(vectors: np.ndarray, indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum ``vectors`` into ``num_rows`` rows by index. Viewing them as complex numbers adds two columns at a time."""
    pairs = vectors.view(np.result_type(vectors, np.complex64))
    sums = np.zeros((num_rows, pairs.shape[1]), pairs.dtype)
    indices = indices.astype(np.intp)
    for column in range(pairs.shape[1]):
        np.add.at(sums[:, column], indices, pairs[:, column])
    return sums.view(vectors.dtype)


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)
