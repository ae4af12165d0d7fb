"""Label sampling and holdout splitting for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Return a predicate for the deterministic third of ids held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def sample_labels(labels: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Return a deterministic sample of at most `max_examples` rows (`doc_id`, `label`).

    Null ids and labels are dropped. Multiple labels for one document are resolved by majority vote,
    with ties going to 1.
    """
    votes = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    majority = (
        (F.avg((F.col("label") != 0).cast("int")) >= 0.5).cast("int").alias("label")
    )
    resolved = votes.dropna().groupBy("doc_id").agg(majority)
    return resolved.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))
