"""A quality classifier learned by co-training two views of a document (Blum and Mitchell, 1998).

One logistic model uses only text content and the other only page metadata. In each co-training
round, both score the unlabelled corpus, and each model's most confident predictions become
pseudo-labels for the other. The two calibrated views are then combined as independent evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.labels import sample_labels, sigmoid
from emberline.llm.quality_views import VIEW_WIDTHS, extract_view_features, view_matrix
from emberline.llm.scratch import save_result, scratch_tables

_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which also bound the training data collected to the driver."""

    max_examples: int = 10_000
    exchanges: int = 3
    handed_per_exchange: int = 1000
    confidence: float = 0.95


class _ViewModel(NamedTuple):
    """A calibrated linear model of the log odds that a document is high quality."""

    name: str
    weights: np.ndarray

    def log_odds(self) -> Column:
        def predict(features: pa.Array) -> pa.Array:
            return pa.array(
                _with_intercept(view_matrix(self.name, features)) @ self.weights
            )

        return F.arrow_udf(predict, "double").asNondeterministic()(self.name)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return `doc_id`, `score`, `content_score` and `metadata_score` for each row of `docs`.

    Scores are probabilities of high quality, learned from `labels` (`doc_id`, `quality`). The
    metadata view uses `metadata_cols` as categorical features, plus page length and line count.

    A null text is treated as empty and a null category as a category of its own. Texts are never
    truncated. Null ids and duplicate rows are preserved, and confidence ties are broken by a hash.
    See `sample_labels` for label handling; with no labels, every score is 0.5. Other columns are
    ignored.
    """
    sample = F.broadcast(sample_labels(labels, "quality", config.max_examples))
    with scratch_tables(docs.sparkSession) as save:
        features = save(
            extract_view_features(docs, metadata_cols).join(sample, "doc_id", "left")
        )
        labelled = features.filter(F.col("label").isNotNull()).orderBy("tiebreak")
        gold = (
            labelled.limit(config.max_examples).select(*VIEW_WIDTHS, "label").toArrow()
        )
        positive_rate = (gold["label"].to_numpy().sum() + 1) / (len(gold) + 2)

        views = [_fit_view(name, gold, gold[:0]) for name in VIEW_WIDTHS]
        # Each task emits its own top-k rows, so coalesce to one partition per core.
        cores = docs.sparkSession.sparkContext.defaultParallelism
        unlabelled = features.filter(F.col("label").isNull()).coalesce(cores)
        for round_num in range(1, config.exchanges + 1):
            criteria = (
                round_num * config.handed_per_exchange,
                positive_rate,
                config.confidence,
            )
            pseudo_labels = [
                _select_pseudo_labels(unlabelled, view, *criteria) for view in views
            ]
            views = [
                _fit_view(v.name, gold, pseudo)
                for v, pseudo in zip(views, reversed(pseudo_labels))
            ]

        logits = features.select(
            "doc_id", *(view.log_odds().alias(view.name) for view in views)
        )
        combined = F.col("content") + F.col("metadata") - _logit(positive_rate)
        return save_result(
            logits.select(
                "doc_id",
                _sigmoid(combined).alias("score"),
                *(_sigmoid(F.col(name)).alias(f"{name}_score") for name in VIEW_WIDTHS),
            )
        )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    view: _ViewModel,
    max_rows: int,
    positive_rate: float,
    threshold: float,
) -> pa.Table:
    """Pseudo-label up to `max_rows` documents with `view`, following the gold class balance."""
    scored = unlabelled.withColumn("odds", view.log_odds())
    selected = []
    for label, sign, fraction in ((1, 1, positive_rate), (0, -1, 1 - positive_rate)):
        margin = sign * F.col("odds")
        confident = scored.filter(margin >= _logit(threshold)).orderBy(
            margin.desc(), "tiebreak"
        )
        selected.append(
            confident.limit(round(max_rows * fraction)).withColumn(
                "label", F.lit(label)
            )
        )
    return reduce(DataFrame.union, selected).select(*VIEW_WIDTHS, "label").toArrow()


def _fit_view(name: str, gold: pa.Table, pseudo: pa.Table) -> _ViewModel:
    """Fit on gold and pseudo-labels, then apply Platt scaling using out-of-fold gold examples."""
    features = _with_intercept(
        np.vstack([view_matrix(name, t[name]) for t in (gold, pseudo)])
    )
    labels = np.concatenate([t["label"].to_numpy() for t in (gold, pseudo)])
    weights = _fit_logistic(features, labels, np.zeros(features.shape[1]), ridge=1.0)

    fold_ids = np.concatenate([np.arange(len(gold)) % _FOLDS, np.full(len(pseudo), -1)])
    margins = np.zeros(len(labels))
    for holdout in (fold_ids == fold for fold in range(_FOLDS)):
        fold_weights = _fit_logistic(
            features[~holdout], labels[~holdout], weights, ridge=1.0
        )
        margins[holdout] = features[holdout] @ fold_weights
    gold_labels = labels[: len(gold)]
    margins = margins[: len(gold), None]
    n_positive = gold_labels.sum()
    n_negative = len(gold_labels) - gold_labels.sum()
    targets = np.where(
        gold_labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = _fit_logistic(
        _with_intercept(margins), targets, np.zeros(2), ridge=0.01
    )
    return _ViewModel(
        name, np.append(slope * weights[:-1], slope * weights[-1] + intercept)
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge logistic regression from `weights` by Newton's method with step halving."""
    penalty = np.append(np.full(len(weights) - 1, ridge), 0.01)

    def loss(candidate: np.ndarray) -> float:
        margins = features @ candidate
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + 0.5 * penalty @ candidate**2

    for _ in range(50):
        predicted = sigmoid(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.diag(
            penalty
        )
        step = np.linalg.solve(
            hessian, features.T @ (predicted - targets) + penalty * weights
        )
        if np.abs(step).max() < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 * (1 + F.tanh(0.5 * log_odds))
