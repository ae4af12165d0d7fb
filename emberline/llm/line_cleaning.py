"""Line-level quality filtering: drop failing lines, then reject documents that lose too much text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.blocks import make_text_udf
from emberline.llm.documents import select_id_and_text, unique_column_name, with_text
from emberline.llm.words import (
    NgramHasher,
    WordSpans,
    byte_class,
    hash_spans,
    mix64,
    count_occurrences,
    offsets,
)

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_NOISE = byte_class(rb"[#*$%&<>!^~=_{}@\\]")
_CAPITALS = byte_class(rb"[A-Z]")
_NOT_COUNTED = byte_class(rb"[\x20\x09-\x0D\x80-\xBF]")

_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
_MENU_SEPARATOR = r" [|>»›·•/] "
_NAVIGATION = (
    r"(?i)^\W*(home|menu|search|share|print|next( page)?|prev(ious)?( page)?|back to top|read more"
    r"|skip to (main )?content|(log|sign) ?(in|out|up)|page \d+ of \d+|contact us|about us)\W*$"
)
_BOILERPLATE = (
    r"(?i)all rights reserved|(privacy|cookie) (policy|settings)|terms (of use|of service|and cond)"
    r"|(uses?|use of|accept( all)?) cookies|(enable|requires) javascript|lorem ipsum"
    r"|subscribe to our|follow us on|share (this|on) |click here|powered by"
)
_REPEAT_WINDOW = 5
_LINE_RULES = ("punctuation", "navigation", "boilerplate")
_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_share double, "
    + "".join(f"n_{rule}_lines long, " for rule in _LINE_RULES)
    + "cleaned_text string"
)


@dataclass(frozen=True)
class Thresholds:
    """Line and document quality thresholds. Shares are fractions of non-whitespace characters."""

    max_noise_share: float = 0.15
    max_capital_share: float = 0.6
    max_words_per_menu_entry: int = 5
    max_boilerplate_words: int = 25
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def evaluate_documents(
    docs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return `doc_id`, quality metrics, `kept` and `cleaned_text` for each row of `docs`.

    A line fails the punctuation rule if it has no sentence terminator or too many symbols or
    uppercase letters, the navigation rule if it is a menu or link label, and the boilerplate rule
    if it is a short standard notice or duplicates an earlier line. Blank lines never fail.
    `cleaned_text` is the text with failing lines removed, or null if no line failed.

    A document is rejected if line removal drops more than `max_lost_share` of it, or if it is
    `base_failed`: too short, or with too many words in repeated 5-grams. Metrics describe the
    original text. Null and empty texts have no words and are rejected. Long texts are not
    truncated. Rows are evaluated independently, so null IDs and duplicate rows are preserved.
    Other columns are ignored.
    """
    evaluated_df = select_id_and_text(docs).withColumn("report", _report(thresholds))
    return evaluated_df.select("doc_id", "report.*")


def clean_documents(
    docs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return rows that pass `evaluate_documents`, keeping all columns and removing failing lines."""
    report_column = unique_column_name(docs, "report")
    valid_df = docs.withColumn(report_column, _report(thresholds)).filter(
        F.col(report_column)["kept"]
    )
    return with_text(valid_df, F.col(report_column)["cleaned_text"]).drop(report_column)


def _report(thresholds: Thresholds) -> Column:
    return make_text_udf(partial(_evaluate_block, thresholds), _REPORT_SCHEMA)(
        F.col("text").cast("string")
    )


class _Lines:
    """Line-level view of a block of texts. Each line includes its trailing newline."""

    def __init__(self, words: WordSpans):
        self._words = words
        self.bounds = (
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
        )
        self.first = np.searchsorted(self.bounds, words.text_bounds)
        self.n_words = np.diff(np.searchsorted(words.starts, self.bounds))
        self.n_chars = np.diff(self.bounds) - self.count(_NOT_COUNTED)
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(words.data)]
        self.texts = pa.Array.from_buffers(
            pa.large_string(), len(self.n_words), buffers
        )
        text_indices = np.repeat(np.arange(len(words.counts)), np.diff(self.first))
        hashes = hash_spans(words.data, self.bounds[:-1], self.bounds[1:])
        self.repeated = (count_occurrences(hashes + mix64(text_indices))[0] > 0) & (
            self.n_words > 0
        )

    def count(self, char_class: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(self._words.mask(char_class)), self.bounds)
        )

    def match(self, pattern: str, mask: np.ndarray) -> np.ndarray:
        matched = np.zeros(len(mask), bool)
        matched[mask] = np.asarray(
            pc.match_substring_regex(self.texts.filter(mask), pattern)
        )
        return matched

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(offsets(values)[self.first])

    def join(self, text_index: int, mask: np.ndarray) -> str:
        line_slice = slice(self.first[text_index], self.first[text_index + 1])
        lines = (
            self.texts[line_slice]
            .filter(mask[line_slice])
            .cast(pa.large_binary())
            .to_pylist()
        )
        return b"".join(lines)[:-1].decode(errors="replace")


def _evaluate_block(limits: Thresholds, texts: list[bytes]) -> list:
    words = WordSpans(texts)
    lines = _Lines(words)
    failures = _find_line_failures(lines, limits)
    passed = ~np.logical_or.reduce(failures)

    word_chars = lines.sum_per_text(lines.n_chars)
    lost_share = lines.sum_per_text(lines.n_chars * ~passed) / np.maximum(word_chars, 1)
    n_repeat_words = _count_repeated_words(words)
    base_failed = words.counts < limits.min_words
    base_failed |= 100 * n_repeat_words > limits.max_repeat_percent * words.counts
    return [
        words.counts,
        word_chars,
        lines.sum_per_text(lines.count(_SYMBOLS)),
        lines.sum_per_text(lines.repeated),
        n_repeat_words,
        base_failed,
        ~base_failed & (lost_share <= limits.max_lost_share),
        lost_share,
        *map(lines.sum_per_text, failures),
        [
            lines.join(i, passed) if share else None
            for i, share in enumerate(lost_share)
        ],
    ]


def _find_line_failures(lines: _Lines, limits: Thresholds) -> list[np.ndarray]:
    """Return a boolean mask of failing lines for each rule in `_LINE_RULES`."""
    has_words = lines.n_words > 0
    is_short = has_words & (lines.n_words <= limits.max_boilerplate_words)
    # Apply a minimum length, since a few symbols or capitals are normal in short lines like "OK!".
    effective_length = np.maximum(lines.n_chars, 20)
    fails_punctuation = has_words & ~lines.match(_SENTENCE_END, has_words)
    fails_punctuation |= lines.count(_NOISE) > limits.max_noise_share * effective_length
    fails_punctuation |= (
        lines.count(_CAPITALS) > limits.max_capital_share * effective_length
    )

    n_separators = np.asarray(pc.count_substring_regex(lines.texts, _MENU_SEPARATOR))
    words_per_entry = (lines.n_words - n_separators) / (n_separators + 1)
    is_menu = (n_separators >= 2) & (words_per_entry <= limits.max_words_per_menu_entry)
    return [
        fails_punctuation,
        is_menu | lines.match(_NAVIGATION, is_short),
        lines.repeated | lines.match(_BOILERPLATE, is_short),
    ]


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    text_indices, starts = words.windows(_REPEAT_WINDOW)
    _, counts = count_occurrences(
        NgramHasher(words.hashes()).at(starts, _REPEAT_WINDOW) + mix64(text_indices)
    )
    return words.sum_per_text(words.covered(starts[counts > 1], _REPEAT_WINDOW))
