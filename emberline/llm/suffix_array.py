"""A suffix array over the words of one shard of training documents."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from emberline.llm.words import NgramHasher, WordSpans, mix64, offsets, find_runs

# Number of leading symbols packed into one integer for a single comparison.
HEAD_WORDS = 2


class SuffixArray:
    """Sorted index of a shard's suffixes, used to search for the suffixes of `query`.

    The query is a sequence of word hashes. Query suffixes are identified by their `start` offset,
    and shard suffixes by their rank in the array. Each document ends with a unique sentinel symbol.
    """

    def __init__(self, words: WordSpans, query: np.ndarray):
        codes, vocabulary = pd.factorize(words.hashes())
        doc_idx = np.arange(len(words.counts))
        self._document_starts = words.first[:-1] + doc_idx
        self._symbols = np.insert(codes, words.first[1:], len(vocabulary) + doc_idx)
        self._order = sort_suffixes(self._symbols)
        # Out-of-vocabulary words and the end of the query are both encoded as -1.
        self._query = np.append(pd.Index(vocabulary).get_indexer(query), -1)
        self._phrases, self._query_phrases = NgramHasher(
            mix64(self._symbols)
        ), NgramHasher(mix64(self._query))

    def __len__(self) -> int:
        return len(self._order)

    def has_all(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Check whether each query suffix's first `length` words are in the shard's vocabulary."""
        cumulative_missing = offsets(self._query < 0)
        return cumulative_missing[start + length] == cumulative_missing[start]

    def head_ranges(
        self, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank range matching the first `HEAD_WORDS` words of each query suffix.

        Only the first word is matched where `length` is 1.
        """
        size, has_second = len(self), length >= HEAD_WORDS
        heads = (self._symbols * size + np.roll(self._symbols, -1))[self._order]
        lower = self._query[start] * size + self._query[start + 1] * has_second
        return heads.searchsorted(lower), heads.searchsorted(
            lower + np.where(has_second, 1, size)
        )

    def narrow(
        self, low: np.ndarray, high: np.ndarray, start: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range matching `depth` query words to the ranks that also match the next."""
        target = self._query[start + depth]

        def get_symbols(ranks: np.ndarray) -> np.ndarray:
            return self._symbols[self._order[ranks] + depth]

        low = bisect(
            low, high, lambda active, ranks: get_symbols(ranks) < target[active]
        )
        return low, bisect(
            low, high, lambda active, ranks: get_symbols(ranks) <= target[active]
        )

    def place(
        self, low: np.ndarray, high: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the insertion point in each range for the query suffix truncated at `end`."""

        def sorts_before(active: np.ndarray, ranks: np.ndarray) -> np.ndarray:
            lcp = self.common_words(ranks, start[active], end[active])
            mismatch_pos = start[active] + lcp
            is_less = (
                self._symbols[self._order[ranks] + lcp] < self._query[mismatch_pos]
            )
            return is_less & (mismatch_pos < end[active])

        return bisect(low, high, sorts_before)

    def common_words(
        self, ranks: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of shard and query suffixes.

        Lengths are in words, and prefixes are compared by fingerprint.
        """
        positions = self._order[np.clip(ranks, 0, len(self) - 1)]

        def prefixes_match(active: np.ndarray, offset: np.ndarray) -> np.ndarray:
            shard_hashes = self._phrases.at(positions[active], offset + 1)
            return shard_hashes == self._query_phrases.at(start[active], offset + 1)

        return bisect(
            np.zeros_like(positions),
            np.minimum(end - start, len(self) - positions),
            prefixes_match,
        )

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and in-document word offset of the suffix at each rank."""
        positions = self._order[ranks]
        doc_idx = np.searchsorted(self._document_starts, positions, "right") - 1
        return doc_idx, positions - self._document_starts[doc_idx]


def bisect(
    low: np.ndarray,
    high: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Find the first value in each range where `predicate` is false by vectorized binary search."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = predicate(active, mid)
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007).

    Every symbol must be less than `len(symbols)`, and the last symbol must be unique.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    rank, depth = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + depth, size - 1)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        starts, lengths = find_runs(keys[key_order])
        rank[suffixes] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        depth *= 2
    return order
