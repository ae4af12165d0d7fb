"""Vectorized NumPy tokenization and hashing of text batches, avoiding per-word loops in tasks."""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Used only to estimate the word count of a corpus.
BYTES_PER_WORD = 6

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class WordSpans:
    """Byte offsets of the words in a batch of UTF-8 texts. Words are indexed across the batch."""

    def __init__(
        self, texts: Sequence[bytes], word_chars: bytes = NON_SPACE, lower: bool = False
    ):
        data = b"\n".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        in_word = self.mask(word_chars)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_bounds = 1 + offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.first)

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes in the batch that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word n-gram within a text."""
        return expand_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def covered(self, starts: np.ndarray, lengths: int | np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any word index range [start, start + length)."""
        size = len(self.starts) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + lengths, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.diff(offsets(values)[self.first])


class NgramHasher:
    """Compute 64-bit Karp-Rabin fingerprints for word n-grams of any length."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
        self._inverse = np.cumprod(
            np.full(len(word_hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._inverse[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` to 64 bits. `data` must extend 8 bytes past the last span."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        value = chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(value) + remaining.astype(np.uint64))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idx, chunk_idx = expand_ranges(
        np.ones(len(long_spans), np.int64), num_tail_chunks
    )
    tail_hashes = hash_chunks(
        starts[long_spans][span_idx] + 8 * chunk_idx,
        lengths[long_spans][span_idx] - 8 * chunk_idx,
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, offsets(num_tail_chunks)[:-1])
    return hashes


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges [start, start + length) into each element's range index and value."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - offsets(lengths)[:-1])[range_idx],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    repeated = np.zeros(len(values), bool)
    equals_prev = ~is_run_start(values[order])[1:]
    repeated[order[1:][equals_prev]] = repeated[order[:-1][equals_prev]] = True
    return repeated


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of prior occurrences and total occurrences of each element's value."""
    order = np.argsort(values)
    _, lengths = find_runs(values[order])
    duplicate_idx = np.sort(order[np.repeat(lengths > 1, lengths)])
    duplicate_idx = duplicate_idx[np.argsort(values[duplicate_idx], kind="stable")]
    lengths = lengths[lengths > 1]
    prior_counts = np.zeros(len(values), np.int64)
    total_counts = np.ones(len(values), np.int64)
    run_idx, prior_counts[duplicate_idx] = expand_ranges(
        np.zeros(len(lengths), np.int64), lengths
    )
    total_counts[duplicate_idx] = lengths[run_idx]
    return prior_counts, total_counts


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the `counts[i]` values of each text; return new values and counts."""
    values = values.copy()
    for start, end in pairwise(offsets(counts).tolist()):
        values[start:end].sort()
    text_idx = np.repeat(np.arange(len(counts)), counts)
    unique_idx, _ = find_runs(text_idx, values)
    return values[unique_idx], np.bincount(text_idx[unique_idx], minlength=len(counts))
