"""A second-order factorization machine over sets of terms (Rendle, 2010)."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from emberline.llm.labels import sigmoid
from emberline.llm.words import expand_ranges, offsets

_MIN_STEPS = 500
_MIN_PASSES = 5
_BATCH_TERMS = 50_000
_WEIGHT_RATE = 1.0
# Factors use a low learning rate because their noise accumulates over all term pairs in a text.
_FACTOR_RATE = 0.03
_DROPOUT = 0.5
# Inference uses all terms of a text, so this fraction of each batch is trained without dropout.
_WHOLE_SHARE = 0.25


class ExampleBatch(NamedTuple):
    """A batch of labelled texts, with flattened `terms` and per-text term `counts`."""

    terms: np.ndarray
    counts: np.ndarray
    labels: np.ndarray


class Machine(NamedTuple):
    """A bias, per-term weights, and latent factors whose dot products are the pairwise weights."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(
        self, doc_idx: np.ndarray, term_idx: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Return the log odds of each text, given sparse (`doc_idx`, `term_idx`) pairs."""
        return self._forward(doc_idx, term_idx, n_docs)[0]

    def gradient(
        self, doc_idx: np.ndarray, term_idx: np.ndarray, labels: np.ndarray
    ) -> "Machine":
        """Return the gradient of the logistic loss, summed over the texts."""
        logits, sums = self._forward(doc_idx, term_idx, len(labels))
        error = sigmoid(logits) - labels
        n_terms = len(self.weights)
        weight_grad = np.bincount(term_idx, error[doc_idx], n_terms)
        factor_grad = [
            np.bincount(term_idx, (error * total)[doc_idx], n_terms) for total in sums
        ]
        factor_grad = (
            np.reshape(factor_grad, self.factors.shape) - self.factors * weight_grad
        )
        return Machine(error.sum(keepdims=True), weight_grad, factor_grad)

    def _forward(
        self, doc_idx: np.ndarray, term_idx: np.ndarray, n_docs: int
    ) -> tuple[np.ndarray, list]:
        # The sum of pairwise interactions is 0.5 * (square of the sum - sum of the squares).
        sums = [
            np.bincount(doc_idx, factor[term_idx], n_docs) for factor in self.factors
        ]
        per_term = self.weights - 0.5 * np.square(self.factors).sum(axis=0)
        pairwise = 0.5 * sum(map(np.square, sums))
        return (
            self.bias + np.bincount(doc_idx, per_term[term_idx], n_docs) + pairwise,
            sums,
        )


def fit_machine(
    read_batches: Callable[[], Iterable[ExampleBatch]],
    doc_freq: np.ndarray,
    penalties: np.ndarray,
    rank: int,
) -> Machine:
    """Fit the model in full epochs over `read_batches()`; with no examples, it predicts 0.5.

    `doc_freq` is the number of texts containing each term. Each term's weight and factor norm are
    shrunk by its penalty (group lasso), so the thousands of neutral terms in a long text contribute
    nothing. Term dropout is applied during training, so that a single predictive term is enough
    even if the training examples had several.
    """
    rng = np.random.default_rng(0)
    bias = _FtrlOptimizer(np.zeros((1, 1)), _WEIGHT_RATE)
    weights = _FtrlOptimizer(np.zeros((len(doc_freq), 1)), _WEIGHT_RATE)
    factors = _FtrlOptimizer(np.zeros((len(doc_freq), rank)), _FACTOR_RATE)
    factors.values[doc_freq > 0] = rng.normal(
        0, 0.05, (np.count_nonzero(doc_freq), rank)
    )

    for batch in _iter_training_batches(read_batches, rng):
        active, term_idx, batch_freq = np.unique(
            batch.terms, return_inverse=True, return_counts=True
        )
        doc_idx = np.repeat(np.arange(len(batch.counts)), batch.counts)
        skip_dropout = rng.random(len(batch.counts)) < _WHOLE_SHARE
        keep_mask = skip_dropout[doc_idx] | (rng.random(len(term_idx)) >= _DROPOUT)
        model = Machine(
            bias.values[0], weights.values[active, 0], factors.values[active].T
        )
        gradient = model.gradient(doc_idx[keep_mask], term_idx[keep_mask], batch.labels)
        # Prorate each term's penalty so that it is applied exactly once per epoch.
        batch_penalties = penalties[active] * batch_freq / doc_freq[active]
        bias.step(np.zeros(1, int), gradient.bias[:, None], np.zeros(1))
        weights.step(active, gradient.weights[:, None], batch_penalties)
        factors.step(active, gradient.factors.T, batch_penalties)
    return Machine(bias.values[0], weights.values[:, 0], factors.values.T.copy())


class _FtrlOptimizer:
    """FTRL-Proximal optimizer (McMahan et al., 2013) with one row of `values` per term.

    A row is exactly zero unless its accumulated gradient exceeds its accumulated penalty. Updates
    are sparse, so the cost of a step depends only on the rows it touches.
    """

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values.astype(np.float32)
        self._rate = learning_rate
        self._pull = np.zeros_like(self.values)
        self._scale, self._paid = np.zeros((2, len(values)))

    def step(
        self, rows: np.ndarray, gradients: np.ndarray, penalties: np.ndarray
    ) -> None:
        prev_scale = self._scale[rows]
        total_penalty = self._paid[rows] + penalties
        scale = np.hypot(np.maximum(prev_scale, 1), _row_norms(gradients))
        proximal = ((scale - prev_scale) / self._rate)[:, None] * self.values.take(
            rows, axis=0
        )
        accumulator = self._pull.take(rows, axis=0) + proximal - gradients
        shrinkage = np.maximum(
            1 - total_penalty / np.maximum(_row_norms(accumulator), 1e-12), 0
        )
        self.values[rows] = (self._rate * shrinkage / scale)[:, None] * accumulator
        self._pull[rows], self._scale[rows], self._paid[rows] = (
            accumulator,
            scale,
            total_penalty,
        )


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def _iter_training_batches(
    read_batches: Callable[[], Iterable[ExampleBatch]], rng: np.random.Generator
) -> Iterator[ExampleBatch]:
    """Yield shuffled mini-batches that cover every text, with all its terms, once per epoch."""
    epochs = steps = 0
    while epochs < _MIN_PASSES or 0 < steps < _MIN_STEPS:
        epochs += 1
        for terms, counts, labels in read_batches():
            bounds, order = offsets(counts), rng.permutation(len(labels))
            n_batches = min(-(-(len(terms) + len(labels)) // _BATCH_TERMS), len(labels))
            steps += n_batches
            for batch in (order[n::n_batches] for n in range(n_batches)):
                _, positions = expand_ranges(bounds[batch], counts[batch])
                yield ExampleBatch(terms[positions], counts[batch], labels[batch])
