"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so an insult combined with the
name of a group can score as more toxic than either term alone.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.blocks import to_list_array, make_text_udf
from emberline.llm.documents import select_id_and_text
from emberline.llm.factorization import ExampleBatch, Machine, fit_machine
from emberline.llm.labels import sample_labels, sigmoid
from emberline.llm.scratch import scratch_tables
from emberline.llm.words import (
    ALPHANUMERIC,
    WordSpans,
    distinct_per_text,
    hash_spans,
    mix64,
)

# Number of hash buckets (terms) for words and stems. Each has a weight and latent factors.
TERMS = 1 << 20
# Approximate number of terms per training partition. Partitions are loaded one at a time.
PART_TERMS = 1 << 24
# A word's leading bytes are also hashed as a stem, so its inflected forms share parameters.
_STEM_BYTES = 4
# Log-likelihood gain that one in a thousand uninformative terms reaches by chance.
_CHANCE_EVIDENCE = 5.4


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000, rank: int = 4
) -> Machine:
    """Train on a deterministic sample of up to `max_examples` rows of `labels` (`doc_id`, `toxic`).

    All words and stems are used as features; a term's association with the label only sets its
    regularization penalty. Spark hashes and counts the terms, and training reads one partition at
    a time, so the sample need not fit in memory. `rank` is the number of latent factors per term;
    0 gives an additive model. See `sample_labels` for how null and duplicate labels are handled.
    If several texts share an id, the lexicographically greatest is used.
    """
    sample = F.broadcast(sample_labels(labels, "toxic", max_examples))
    labelled = (
        select_id_and_text(docs).join(sample, "doc_id").groupBy("doc_id", "label")
    )
    texts = labelled.agg(F.max("text").alias("text"))
    terms = make_text_udf(_list_terms, "terms array<int>")("text")["terms"]
    with scratch_tables(docs.sparkSession) as save:
        examples = save(texts.select("doc_id", "label", terms.alias("terms")))
        doc_freqs, gains = _compute_term_stats(examples)
        n_parts = int(doc_freqs.sum()) // PART_TERMS + 1
        read_part = lru_cache(maxsize=1)(partial(_read_part, examples, n_parts))
        return fit_machine(
            lambda: map(read_part, range(n_parts)), doc_freqs, _penalties(gains), rank
        )


def score_toxicity(docs: DataFrame, model: Machine) -> DataFrame:
    """Return `doc_id` and `score`, the predicted toxicity probability, for each row of `docs`.

    The score depends only on the text, which is never truncated. Null and empty texts are scored
    as having no terms, which gives 0.5 if the model was trained without labels. Null ids and
    duplicate rows are preserved. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: list[bytes]) -> list:
        terms, counts = _hash_terms(texts)
        doc_idx = np.repeat(np.arange(len(texts)), counts)
        return [sigmoid(broadcast_model.value.logits(doc_idx, terms, len(texts)))]

    score = make_text_udf(score_texts, "score double")("text")["score"]
    return select_id_and_text(docs).select("doc_id", score.alias("score"))


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed word and stem terms, and the term count per text."""
    words = WordSpans(texts, ALPHANUMERIC, lower=True)
    stems = hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )
    hashes = np.column_stack([words.hashes(), mix64(stems)]).ravel()
    return distinct_per_text((hashes % TERMS).astype(np.int32), 2 * words.counts)


def _list_terms(texts: list[bytes]) -> list:
    return [to_list_array(*_hash_terms(texts))]


def _read_part(examples: DataFrame, parts: int, part: int) -> ExampleBatch:
    table = (
        examples.filter(F.pmod(F.hash("doc_id"), parts) == part)
        .toArrow()
        .sort_by("doc_id")
    )
    terms = pc.list_flatten(table["terms"])
    counts = pc.list_value_length(table["terms"])
    return ExampleBatch(terms.to_numpy(), counts.to_numpy(), table["label"].to_numpy())


def _compute_term_stats(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's document frequency and the log-likelihood gain from splitting on it."""
    aggs = F.count("*").alias("texts"), F.coalesce(F.sum("label"), F.lit(0)).alias(
        "toxic"
    )
    total_texts, total_toxic = map(F.lit, examples.agg(*aggs).first())
    texts, toxic = F.col("texts"), F.col("toxic")
    split_loglik = _log_likelihood(texts, toxic) + _log_likelihood(
        total_texts - texts, total_toxic - toxic
    )
    gain = (split_loglik - _log_likelihood(total_texts, total_toxic)).alias("gain")
    occurrences = examples.select("label", F.explode("terms").alias("term"))
    stats = (
        occurrences.groupBy("term").agg(*aggs).select("term", "texts", gain).toArrow()
    )
    term = stats["term"].to_numpy()
    doc_freqs = np.zeros(TERMS, np.int64)
    gains = np.zeros(TERMS)
    doc_freqs[term], gains[term] = stats["texts"].to_numpy(), stats["gain"].to_numpy()
    return doc_freqs, gains


def _log_likelihood(texts: Column, toxic: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / texts)).otherwise(0.0)
        for n in (toxic, texts - toxic)
    )


def _penalties(gains: np.ndarray) -> np.ndarray:
    """Compute per-term regularization penalties from log-likelihood gains.

    Terms with chance-level gain are penalized most but can still contribute through interactions.
    """
    return np.minimum(0.02 + (_CHANCE_EVIDENCE / np.maximum(gains, 1)) ** 4, 3)
