"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for every suffix of every benchmark item. The corpus is never shuffled. The benchmark is broadcast
in blocks of bounded size, and the corpus is scanned once per block.
"""

from collections.abc import Iterator
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.blocks import BLOCK_BYTES, to_list_array, make_text_udf
from emberline.llm.documents import DocumentKeys, select_id_and_text, unique_column_name
from emberline.llm.suffix_array import HEAD_WORDS, SuffixArray
from emberline.llm.words import ALPHANUMERIC, WordSpans, expand_ranges
from emberline.workspace import materialize

_MATCHES_TYPE = "array<struct<item_id: string, start: long, length: long>>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, matches {_MATCHES_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and `matches` for each row of `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A match (`item_id`, `start`, `length`) is a maximal run of document words that appears verbatim
    in an item of `benchmark` (`item_id`, `text`). It must span at least `min_words` words, or all
    of a shorter item. `n_hit` is the number of words covered by any match.

    Null and empty texts have no words and match nothing. Texts are never truncated. Null ids and
    duplicate rows are preserved, and a duplicated item matches twice. Other columns are ignored.
    `shard_bytes` and `benchmark_block_bytes` do not affect the result.
    """
    annotated = _with_benchmark_matches(
        select_id_and_text(docs),
        "found",
        benchmark,
        min_words,
        shard_bytes,
        benchmark_block_bytes,
    )
    return annotated.select("doc_id", "found.*")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, keeping all columns."""
    result_col = unique_column_name(docs, "found")
    annotated = _with_benchmark_matches(
        docs, result_col, benchmark, min_words, shard_bytes, benchmark_block_bytes
    )
    return annotated.filter(F.col(result_col)["n_hit"] == 0).drop(result_col)


def _with_benchmark_matches(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    min_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column `result_col` to `docs` with the matches from all benchmark blocks."""

    def search_block(items: SimpleNamespace, prior_matches: Column) -> Column:
        items_bc = docs.sparkSession.sparkContext.broadcast(items)
        search_udf = make_text_udf(
            partial(_search_shard, items_bc, min_words),
            _CONTAMINATION_SCHEMA,
            shard_bytes,
        )
        prior_matches = F.coalesce(prior_matches, F.array().cast(_MATCHES_TYPE))
        return search_udf(F.col("text").cast("string"), prior_matches)

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    items, keys, match_dfs = next(blocks), None, []
    for next_items in blocks:
        keys = keys or DocumentKeys(docs)
        matches = search_block(items, F.lit(None))["matches"].alias("matches")
        match_df = (
            keys.attach(select_id_and_text(docs))
            .select("key", matches)
            .filter(F.size("matches") > 0)
        )
        match_dfs.append(materialize(match_df.distinct()))
        items = next_items
    if not match_dfs:
        return docs.withColumn(result_col, search_block(items, F.lit(None)))

    key = unique_column_name(docs, "key")
    prior_matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(F.flatten(F.collect_list("matches")))
    )
    joined = (
        keys.attach(docs, key)
        .join(prior_matches.toDF(key, result_col), key, "left")
        .drop(key)
    )
    return joined.withColumn(result_col, search_block(items, F.col(result_col)))


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[SimpleNamespace]:
    """Yield one or more blocks of at most `max_bytes`; an oversized item gets its own block."""
    rows = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    ids, texts, block_bytes = [], [], 0
    for item_id, text in rows.filter(F.col("text") != "").toLocalIterator():
        text = text.encode()
        item_bytes = len(text) + len(item_id or "")
        if ids and block_bytes + item_bytes > max_bytes:
            yield _hash_items(ids, texts)
            ids, texts, block_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        block_bytes += item_bytes
    yield _hash_items(ids, texts)


def _hash_items(ids: list[str | None], texts: list[bytes]) -> SimpleNamespace:
    words = WordSpans(texts, ALPHANUMERIC, lower=True)
    return SimpleNamespace(
        ids=pa.array(ids, pa.string()),
        hashes=words.hashes(),
        first=words.first,
        counts=words.counts,
    )


def _search_shard(
    shared: Broadcast, min_words: int, texts: list[bytes], prior_matches: pa.ListArray
) -> list:
    items = shared.value
    words = WordSpans(texts, ALPHANUMERIC, lower=True)
    index = SuffixArray(words, items.hashes)
    item, rank, length = _match_lengths(index, items, min_words)
    doc_idx, start = index.locate(rank)

    # Keep only maximal matches: one that ends where the previous match ends is just its suffix.
    order = np.lexsort((start, item, doc_idx))
    is_suffix = np.zeros(len(order), bool)
    is_suffix[1:] = ~np.diff(np.stack([doc_idx, item, start + length])[:, order]).any(
        axis=0
    )
    maximal = order[~is_suffix]
    columns = [items.ids.take(item[maximal]), start[maximal], length[maximal]]
    new_matches = pa.StructArray.from_arrays(
        columns, fields=list(prior_matches.type.value_type)
    )

    matches = pa.concat_arrays([prior_matches.flatten(), new_matches])
    prior_doc_idx = np.repeat(
        np.arange(len(texts)), prior_matches.value_lengths().to_numpy()
    )
    doc_idx = np.concatenate([prior_doc_idx, doc_idx[maximal]])
    match_starts = words.first[doc_idx] + matches.field("start").to_numpy()
    is_covered = words.covered(match_starts, matches.field("length").to_numpy())
    matches_by_doc = matches.take(np.argsort(doc_idx, kind="stable"))
    return [
        words.counts,
        words.sum_per_text(is_covered),
        to_list_array(matches_by_doc, np.bincount(doc_idx, minlength=len(texts))),
    ]


def _match_lengths(
    index: SuffixArray, items: SimpleNamespace, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (item, rank, length) for every training suffix that starts a match with an item.

    `rank` is the position in the suffix array. The item suffix sharing the longest common prefix
    with a training suffix is its predecessor or successor in sort order.
    """
    item, word, low, high = _matching_ranges(index, items, min_words)
    end = items.first[item + 1]
    # Offset ranks into a disjoint range per item, so that one search covers all items.
    offset = item * (len(index) + 1)
    distinct = np.unique(offset + low, return_index=True)[1]
    range_idx, rank = expand_ranges(low[distinct], (high - low)[distinct])
    range_idx = distinct[range_idx]

    insert_pos = index.place(low, high, word, end)
    length = np.zeros(len(rank), np.int64)
    pred_order = np.lexsort(
        (index.common_words(insert_pos, word, end), offset + insert_pos)
    )
    succ_order = np.lexsort(
        (-index.common_words(insert_pos - 1, word, end), offset + insert_pos)
    )
    succ_idx = np.searchsorted(
        (offset + insert_pos)[pred_order], offset[range_idx] + rank, "right"
    )
    for neighbour in (
        pred_order[np.maximum(succ_idx - 1, 0)],
        succ_order[np.minimum(succ_idx, len(item) - 1)],
    ):
        lcp_length = index.common_words(rank, word[neighbour], end[neighbour])
        length = np.maximum(length, lcp_length * (item[neighbour] == item[range_idx]))
    return item[range_idx], rank, length


def _matching_ranges(
    index: SuffixArray, items: SimpleNamespace, min_words: int
) -> np.ndarray:
    """Return (item, word, low, high) for item suffixes whose prefix matches ranks [low, high)."""
    min_length = np.clip(items.counts, 1, min_words)
    item, word = expand_ranges(items.first[:-1], items.counts - min_length + 1)
    is_candidate = index.has_all(word, min_length[item])
    item = item[is_candidate]
    word = word[is_candidate]
    low, high = index.head_ranges(word, min_length[item])
    suffixes = np.stack([item, word, low, high])[:, low < high]
    for depth in range(HEAD_WORDS, min_words):
        item, word, low, high = suffixes
        active = depth < min_length[item]
        low[active], high[active] = index.narrow(
            low[active], high[active], word[active], depth
        )
        suffixes = suffixes[:, low < high]
    return suffixes
