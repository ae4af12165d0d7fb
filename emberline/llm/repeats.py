"""Substring deduplication with a suffix tree that is partitioned by variable-length prefixes.

The word-level tree for the whole corpus is never materialized (cf. Mansour et al., 2011):

1. Prefixes shared by too many suffixes are extended until every group fits in memory.
2. Each group builds its subtree down to the minimum repeat length. Paths at that depth are
   identified by fingerprints, since shuffling each suffix's words would multiply the data volume.
   A node at that depth with two or more leaves is called deep. It starts maximal repeats if it is
   left-diverse (its leaves are preceded by different words); any other deep node only continues
   the repeat that starts one word earlier.
3. Below each node that starts maximal repeats, the tree is built from the actual words, so
   fingerprint collisions never remove text. A leaf's parent is its longest repeat. Each leaf is
   read only up to the next maximal repeat, which keeps the work linear.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from emberline.llm.blocks import to_list_array, make_text_udf, iter_row_blocks
from emberline.llm.documents import (
    DocumentKeys,
    select_id_and_text,
    join_sparse,
    total_text_bytes,
    unique_column_name,
    with_text,
)
from emberline.llm.parcels import BucketShuffle, bucket_count
from emberline.llm.scratch import save_result, scratch_tables
from emberline.llm.words import (
    BYTES_PER_WORD,
    NgramHasher,
    WordSpans,
    is_repeated,
    mix64,
    count_occurrences,
    is_run_start,
    find_runs,
)

# Caps the broadcast size (eight bytes per prefix). Less frequent prefixes are not split.
MAX_SPLIT_PREFIXES = 4_000_000
_PROBES_PER_SPLIT = 32
_PREFIXES_PER_GROUP = 4

_SUFFIX_DTYPE = np.dtype(
    [("path", "<u4"), ("before", "<u4"), ("key", "<i8"), ("start", "<u4")]
)
_DEEP_LEAF_DTYPE = np.dtype([("key", "<i8"), ("start", "<u4"), ("maximal", "?")])
# Sentinel: a `path` known to be deep, or a `before` word treated as distinct from all others.
_SURE = 0
_LEAF_SCHEMA = pa.schema(
    {
        "node": "int64",
        "words": "binary",
        "key": "int64",
        "start": "int64",
        "length": "int64",
    }
)
_REMOVAL_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start: long, length: long>>, "
    "remaining_text string"
)


def find_repeats(
    docs: DataFrame, min_words: int = 35, group_suffixes: int = 1 << 20
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, `spans` and deduplicated `text` for each input row.

    Words are split on ASCII whitespace and compared exactly. Any sequence of at least `min_words`
    words that occurs more than once, even within one document, has all its occurrences removed
    from `text`. `spans` (`start`, `length`) lists the maximal ranges of removed words.

    Null, empty and short texts are unchanged, and long texts are searched in full. Each row counts
    as a document even if its id is null or not unique, so duplicate rows match each other. Other
    columns are ignored. `group_suffixes` sets the in-memory subtree size and never affects results.
    """
    removals = _with_repeat_removals(
        select_id_and_text(docs), "cut", min_words, group_suffixes
    )
    text = F.coalesce("cut.remaining_text", "text").alias("text")
    return removals.select("doc_id", "cut.n_words", "cut.n_removed", "cut.spans", text)


def remove_repeats(
    docs: DataFrame, min_words: int = 35, group_suffixes: int = 1 << 20
) -> DataFrame:
    """Deduplicate like `find_repeats`, keeping all columns but dropping fully removed documents."""
    removal_col = unique_column_name(docs, "cut")
    removal = F.col(removal_col)
    all_removed = (removal["n_removed"] > 0) & (
        removal["n_removed"] == removal["n_words"]
    )
    retained = _with_repeat_removals(
        docs, removal_col, min_words, group_suffixes
    ).where(~all_removed)
    return with_text(retained, removal["remaining_text"]).drop(removal_col)


def _with_repeat_removals(
    docs: DataFrame, output_col: str, depth: int, group_suffixes: int
) -> DataFrame:
    keys = DocumentKeys(docs)
    key_col = unique_column_name(docs, "key")
    repeats = _find_repeat_spans(
        keys.attach(select_id_and_text(docs)).drop("doc_id"), depth, group_suffixes
    )
    joined = join_sparse(
        keys.attach(docs, key_col), repeats.toDF(key_col, output_col), key_col, "left"
    ).drop(key_col)
    return joined.withColumn(
        output_col,
        make_text_udf(_remove_spans, _REMOVAL_SCHEMA)(
            F.col("text").cast("string"), output_col
        ),
    )


def _find_repeat_spans(texts: DataFrame, depth: int, group_suffixes: int) -> DataFrame:
    """Return `key` and a list of (`start`, `length`) spans for each document with repeats."""
    spark = texts.sparkSession
    n_suffixes = total_text_bytes(texts) // BYTES_PER_WORD
    n_groups = bucket_count(spark, n_suffixes, group_suffixes)
    hot_prefixes = plan_prefixes(
        texts, depth, n_suffixes // n_groups // _PREFIXES_PER_GROUP
    )
    group_shuffle = BucketShuffle(_SUFFIX_DTYPE, n_groups)
    doc_shuffle = BucketShuffle(_DEEP_LEAF_DTYPE, n_groups)
    partition_fn = partial(
        _partition_suffixes,
        spark.sparkContext.broadcast(hot_prefixes),
        depth,
        group_shuffle,
    )
    suffixes = texts.mapInArrow(partition_fn, group_shuffle.schema)
    deep_leaves = group_shuffle.deliver(
        suffixes, partial(_find_deep_leaves, doc_shuffle), doc_shuffle.schema
    )
    read_plan = doc_shuffle.deliver(
        deep_leaves, _plan_leaf_reads, "key long, starts array<long>, steps array<long>"
    )

    with scratch_tables(spark) as save:
        # Sort so that a retried task picks the same representative among identical leaves.
        to_read = join_sparse(
            texts, save(read_plan), "key", "inner"
        ).sortWithinPartitions("key")
        leaves = to_read.mapInArrow(
            partial(_read_leaves, depth), from_arrow_schema(_LEAF_SCHEMA)
        )
        sorted_leaves = leaves.repartition("node").sortWithinPartitions("node", "words")
        matches = sorted_leaves.mapInArrow(
            _parent_depths, "key long, start long, length long"
        )
        repeats = matches.where(F.col("length") >= depth).groupBy("key")
        return save_result(
            repeats.agg(F.collect_set(F.struct("start", "length")).alias("repeats"))
        )


def _prefix_lengths(depth: int) -> list[int]:
    return [*(1 << power for power in range((depth - 1).bit_length())), depth]


def plan_prefixes(texts: DataFrame, depth: int, max_suffixes: int) -> pd.Index:
    """Return fingerprints of the prefixes shared by more than roughly `max_suffixes` suffixes.

    As in range partitioning, counts are estimated by sampling the whole input. The estimates only
    affect which group processes a suffix.
    """
    sample_rate = _PROBES_PER_SPLIT / max(max_suffixes, _PROBES_PER_SPLIT)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_row_blocks(batches):
            words = WordSpans(block)
            _, starts = words.windows(depth)
            rng = np.random.default_rng(mix64(rows["key"].to_numpy()[:1]))
            starts, hasher = starts[rng.random(len(starts)) < sample_rate], NgramHasher(
                words.hashes()
            )
            prefixes = np.concatenate(
                [hasher.at(starts, n) for n in _prefix_lengths(depth)]
            )
            yield pa.record_batch({"prefix": prefixes.view(np.int64)})

    counts = texts.mapInArrow(sample_prefixes, "prefix long").groupBy("prefix").count()
    with scratch_tables(texts.sparkSession) as save:
        hot_prefixes = save(counts.where(F.col("count") > _PROBES_PER_SPLIT))
        limit = min(hot_prefixes.count(), MAX_SPLIT_PREFIXES)
        top_prefixes = (
            hot_prefixes.orderBy(F.desc("count"))
            .limit(limit)
            .select("prefix")
            .toArrow()
        )
    return pd.Index(top_prefixes["prefix"].to_numpy().view(np.uint64))


def _partition_suffixes(
    hot_prefixes: Broadcast,
    depth: int,
    group_shuffle: BucketShuffle,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes of at least `depth` words by their shortest unsplit prefix."""
    for rows, block in iter_row_blocks(batches):
        yield group_shuffle.pack(
            *_extract_suffixes(hot_prefixes.value, depth, rows["key"].to_numpy(), block)
        )


def _extract_suffixes(
    hot_prefixes: pd.Index, depth: int, keys: np.ndarray, block: list[bytes]
) -> tuple:
    """Return the partitioning prefix and `_SUFFIX_DTYPE` fields for each suffix in a block."""
    # Two copies of a duplicate row are enough to detect its repeats, so skip the rest.
    words = WordSpans(
        [text if n < 2 else b"" for text, n in zip(block, count_occurrences(keys)[0])]
    )
    hashes = words.hashes()
    hasher = NgramHasher(hashes)
    doc_idx, word_idx = words.windows(depth)
    key = keys[doc_idx]
    start = (word_idx - words.first[doc_idx]).astype(np.uint32)
    before = np.where(start > 0, hashes[word_idx - 1].astype(np.uint32), _SURE)
    del words, hashes, doc_idx
    path = hasher.at(word_idx, depth).astype(np.uint32)

    prefix = np.empty(len(word_idx), np.uint64)
    hot_idx = np.arange(len(word_idx))
    for length in _prefix_lengths(depth):
        prefix[hot_idx] = extended = hasher.at(word_idx[hot_idx], length)
        hot_idx = hot_idx[hot_prefixes.get_indexer(extended) >= 0]
    # A prefix still hot at full depth is known to be deep, so its leaves need not be co-located.
    path[hot_idx] = before[hot_idx] = _SURE
    prefix[hot_idx] += mix64(key[hot_idx])
    return prefix, path, before, key, start


def _find_deep_leaves(
    doc_shuffle: BucketShuffle,
    path: np.ndarray,
    before: np.ndarray,
    key: np.ndarray,
    start: np.ndarray,
) -> pa.RecordBatch:
    """Find the leaves under one group's deep nodes and pack them for a shuffle by document key.

    Leaves are kept in text order, which compresses best.
    """
    is_deep = is_repeated(path) | (path == _SURE)
    maximal = _is_left_diverse(path[is_deep], before[is_deep])
    key = key[is_deep]
    return doc_shuffle.pack(key, key, start[is_deep], maximal)


def _is_left_diverse(path: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Return, for each leaf, whether its node's leaves are preceded by different words."""
    order = np.argsort(path)
    is_diverse = np.empty(len(path), bool)
    run_starts, run_lengths = find_runs(path[order])
    min_hash, max_hash = (
        op.reduceat(before[order], run_starts) for op in (np.minimum, np.maximum)
    )
    is_diverse[order] = np.repeat(
        (min_hash != max_hash) | (min_hash == _SURE), run_lengths
    )
    return is_diverse


def _plan_leaf_reads(
    key: np.ndarray, start: np.ndarray, maximal: np.ndarray
) -> pa.RecordBatch:
    """Return each document's maximal repeat starts and the number of deep leaves each covers."""
    order = np.lexsort((start, key))
    order = order[is_run_start(key[order], start[order])]
    key = key[order]
    start = start[order]
    maximal = maximal[order]
    after_gap = is_run_start(key, start - np.arange(len(start), dtype=start.dtype))
    repeat_idx = np.flatnonzero(maximal | after_gap)
    doc_offsets, counts = find_runs(key[repeat_idx])
    starts = to_list_array(start[repeat_idx].astype(np.int64), counts)
    steps = to_list_array(np.diff(repeat_idx, append=len(start)), counts)
    return pa.record_batch(
        {"key": key[repeat_idx[doc_offsets]], "starts": starts, "steps": steps}
    )


def _read_leaves(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each leaf's words and the repeat `length` already confirmed for it.

    Identical leaves within a block are full repeats of each other, so only one includes its words.
    """
    for rows, block in iter_row_blocks(batches):
        label_counts, leaves = Counter(), []
        read_plan = zip(
            block, *(rows[name].to_pylist() for name in ("key", "starts", "steps"))
        )
        for text, key, starts, steps in read_plan:
            words = text.split()
            for start, step in zip(starts, steps):
                length = depth + step - 1
                label = b" ".join(words[start : start + length]) + b" "
                label_counts[label] += 1
                if label_counts[label] == 1:
                    node = xxh32_intdigest(b" ".join(words[start : start + depth]))
                    leaves.append((node, label, key, start, length))
                else:
                    leaves.append((key, b"", key, start, length))
        records = [
            (*leaf[:4], 0) if label_counts[leaf[1]] == 1 else leaf for leaf in leaves
        ]
        yield pa.record_batch(list(map(list, zip(*records))), schema=_LEAF_SCHEMA)


def _parent_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each sorted leaf's parent depth from its longest common prefix with a neighbour."""
    prev_leaf = _LEAF_SCHEMA.empty_table()
    for batch in batches:
        leaves = pa.concat_tables(
            [prev_leaf, pa.Table.from_batches([batch]).cast(_LEAF_SCHEMA)]
        )
        labels = leaves["words"].to_pylist()
        lcp = np.array([0, *map(_count_common_prefix_words, labels, labels[1:]), 0])
        length = np.maximum.reduce([leaves["length"].to_numpy(), lcp[:-1], lcp[1:]])
        yield from leaves.select(["key", "start"]).append_column(
            "length", [length]
        ).to_batches()
        prev_leaf = leaves[-1:]


def _count_common_prefix_words(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return one.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)


def _remove_spans(texts: list[bytes], repeats: pa.ListArray) -> list:
    words = WordSpans(texts)
    doc_idx = np.repeat(
        np.arange(len(texts)), repeats.value_lengths().fill_null(0).to_numpy()
    )
    start, length = (column.to_numpy() for column in repeats.flatten().flatten())
    is_removed = words.covered(words.first[doc_idx] + start, length)

    removed_idx = np.flatnonzero(is_removed)
    doc_idx = words.owners()[removed_idx]
    run_starts, length = find_runs(doc_idx, removed_idx - np.arange(len(removed_idx)))
    doc_idx = doc_idx[run_starts]
    first_word = removed_idx[run_starts]
    # Remove each span's trailing whitespace with it to preserve the formatting before the span.
    next_word_starts = np.append(words.starts, len(words.data))[first_word + length]
    span_ends = np.minimum(next_word_starts, words.text_bounds[doc_idx + 1] - 1)
    remaining = [None] * len(texts)
    for span, count in zip(*find_runs(doc_idx)):
        doc = doc_idx[span]
        keep_starts = [words.text_bounds[doc], *span_ends[span : span + count]]
        keep_ends = [
            *words.starts[first_word[span : span + count]],
            words.text_bounds[doc + 1] - 1,
        ]
        retained = b"".join(words.data[a:b] for a, b in zip(keep_starts, keep_ends))
        remaining[doc] = retained.rstrip().decode(errors="replace")

    spans = pa.StructArray.from_arrays(
        [first_word - words.first[doc_idx], length], ["start", "length"]
    )
    spans = to_list_array(spans, np.bincount(doc_idx, minlength=len(texts)))
    return [words.counts, words.sum_per_text(is_removed), spans, remaining]
