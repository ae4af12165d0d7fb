"""Word shingle sets and overlap-based candidate filtering for near-duplicate detection."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from emberline.llm.blocks import to_list_array, make_text_udf, iter_row_blocks
from emberline.llm.documents import join_sparse, total_text_bytes
from emberline.llm.parcels import BucketShuffle, bucket_count
from emberline.llm.words import (
    BYTES_PER_WORD,
    NgramHasher,
    WordSpans,
    distinct_per_text,
    expand_ranges,
    is_repeated,
    count_occurrences,
    offsets,
    find_runs,
)

_SHINGLES_PER_BUCKET = 1 << 20
# 32 fingerprint bits suffice within a bucket: a collision only makes a singleton look shared.
_OCCURRENCE_DTYPE = np.dtype([("shingle", "<u4"), ("key", "<i8"), ("spare", "<u4")])
_SINGLETON_COUNT_DTYPE = np.dtype([("key", "<i8"), ("spare", "<u4"), ("lone", "<u4")])


def find_candidate_keys(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return the `key` of each document that may share at least `min_percent` of its shingles.

    The rest, usually the majority, cannot match any other row: their count of singleton shingles
    (`lone`) exceeds the maximum that the threshold allows (`spare`).
    """
    estimated_shingles = total_text_bytes(texts) // BYTES_PER_WORD
    n_buckets = bucket_count(
        texts.sparkSession, estimated_shingles, _SHINGLES_PER_BUCKET
    )
    shingle_shuffle = BucketShuffle(_OCCURRENCE_DTYPE, n_buckets)
    doc_shuffle = BucketShuffle(_SINGLETON_COUNT_DTYPE, n_buckets)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_row_blocks(batches):
            shingles, sizes = _shingle_sets(block, width)
            # Two occurrences prove a shingle is shared, so cap hot shingles at two per block.
            keep = count_occurrences(shingles)[0] < 2
            shingles = shingles[keep]
            doc_idx = np.repeat(np.arange(len(block)), sizes)[keep]
            key = rows["key"].to_numpy()[doc_idx]
            spare = ((100 - min_percent) * sizes // 100)[doc_idx]
            yield shingle_shuffle.pack(shingles, shingles.astype(np.uint32), key, spare)

    def count_singletons(
        shingle: np.ndarray, key: np.ndarray, spare: np.ndarray
    ) -> pa.RecordBatch:
        is_singleton = ~is_repeated(shingle)
        key = key[is_singleton]
        spare = spare[is_singleton]
        # A document's shingles arrive contiguously, and any partial counts are summed downstream.
        starts, counts = find_runs(key)
        return doc_shuffle.pack(key[starts], key[starts], spare[starts], counts)

    def find_excluded_keys(
        key: np.ndarray, spare: np.ndarray, lone: np.ndarray
    ) -> pa.RecordBatch:
        keys, first_idx, doc_idx = np.unique(
            key, return_index=True, return_inverse=True
        )
        return pa.record_batch(
            {"key": keys[np.bincount(doc_idx, lone) > spare[first_idx]]}
        )

    occurrences = texts.select("key", "text").mapInArrow(
        partition_shingles, shingle_shuffle.schema
    )
    singleton_counts = shingle_shuffle.deliver(
        occurrences, count_singletons, doc_shuffle.schema
    )
    excluded_keys = doc_shuffle.deliver(
        singleton_counts, find_excluded_keys, "key long"
    )
    return texts.select("key").distinct().join(excluded_keys, "key", "left_anti")


def shingle_documents(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Return (`doc_id`, `key`, `size`, `digest`, `shingles`) for each row.

    `digest` is null and `shingles` is empty if the set is empty or the key is not in `candidates`.
    """
    schema = "size long, digest binary, shingles array<long>"
    shingle_set = make_text_udf(partial(_shingle_block, width), schema)(
        "text", "is_linkable"
    ).alias("set")
    flagged = join_sparse(
        texts, candidates.withColumn("is_linkable", F.lit(True)), "key", "left"
    )
    return flagged.select("doc_id", "key", shingle_set).select("doc_id", "key", "set.*")


def _shingle_block(width: int, texts: list[bytes], is_linkable: pa.Array) -> list:
    shingles, sizes = _shingle_sets(texts, width)
    is_candidate = (sizes > 0) & np.asarray(is_linkable.fill_null(False))
    digests = [
        xxh3_128_digest(shingles[start:end].tobytes()) if needs_digest else None
        for (start, end), needs_digest in zip(pairwise(offsets(sizes)), is_candidate)
    ]
    candidate_shingles = shingles[np.repeat(is_candidate, sizes)].view(np.int64)
    return [sizes, digests, to_list_array(candidate_shingles, sizes * is_candidate)]


def _shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans(texts, lower=True)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    doc_idx, starts = expand_ranges(words.first[:-1], counts)
    return distinct_per_text(
        NgramHasher(words.hashes()).at(starts, widths[doc_idx]), counts
    )
