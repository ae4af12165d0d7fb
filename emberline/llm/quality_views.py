"""Content and metadata feature views used to train the quality classifier."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.blocks import to_list_array, make_text_udf
from emberline.llm.words import NgramHasher, WordSpans, byte_class, distinct_per_text

_CHARACTER_CLASSES = [
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:]",
        rb"[!?]",
        rb"[#*$%&^~=_@]",
        rb"[|<>{}/\\]",
    )
]
_WORD_BUCKETS = 64
# Scales style features to a typical spread of about 1, as the ridge penalty assumes.
_STYLE_SCALE = 10
VIEW_WIDTHS = {"content": len(_CHARACTER_CLASSES) + 3 + _WORD_BUCKETS, "metadata": 256}


def extract_view_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return (`doc_id`, `tiebreak`, `content`, `metadata`) for each document.

    `content` is a dense feature vector and `metadata` is a list of hashed category indices.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    n_bytes = F.octet_length(text)
    n_lines = n_bytes - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    size_bins = [
        F.floor(F.log2(metric + 1)) for metric in (n_bytes, n_lines, n_bytes / n_lines)
    ]
    categories = [
        F.pmod(F.hash(F.lit(i), category), F.lit(VIEW_WIDTHS["metadata"]))
        for i, category in enumerate([*map(F.col, metadata), *size_bins])
    ]
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", text, *categories).alias("tiebreak"),
        make_text_udf(_extract_content_features, "vector array<float>")(text)[
            "vector"
        ].alias("content"),
        F.array(*categories).alias("metadata"),
    )


def view_matrix(view: str, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an `extract_view_features` column to a dense matrix with one row per document."""
    values = pc.list_flatten(column).to_numpy()
    if view == "content":
        return values.reshape(len(column), VIEW_WIDTHS[view])
    matrix = np.zeros((len(column), VIEW_WIDTHS[view]), np.float32)
    matrix[
        np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy()),
        values,
    ] = 1
    return matrix


def _extract_content_features(texts: list[bytes]) -> list:
    """Compute square-root frequencies of character classes, repeated n-grams and hashed words."""
    words = WordSpans(texts)
    hashes = words.hashes()
    n_bytes = np.diff(words.text_bounds)
    style = [words.counts / n_bytes]
    for char_class in _CHARACTER_CLASSES:
        positions = np.flatnonzero(words.mask(char_class))
        style.append(np.diff(np.searchsorted(positions, words.text_bounds)) / n_bytes)
    hasher = NgramHasher(hashes)
    for length in (2, 4):
        n_ngrams = np.maximum(words.counts - length + 1, 0)
        _, n_distinct = distinct_per_text(
            hasher.at(words.windows(length)[1], length), n_ngrams
        )
        style.append((n_ngrams - n_distinct) / np.maximum(n_ngrams, 1))

    flat_idx = words.owners() * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    word_freqs = np.bincount(flat_idx, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )
    word_freqs = word_freqs / np.maximum(words.counts, 1)[:, None]
    vectors = np.hstack(
        [_STYLE_SCALE * np.sqrt(np.column_stack(style)), np.sqrt(word_freqs)]
    )
    return [
        to_list_array(
            vectors.astype(np.float32).ravel(), np.full(len(texts), vectors.shape[1])
        )
    ]
