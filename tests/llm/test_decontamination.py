import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline.llm import jobs
from emberline.llm.decontamination import find_contamination, remove_contaminated
from emberline.llm.suffix_array import sort_suffixes
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    split_normalized_words,
    generate_prose,
    collect_row_counts,
    windows,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def hits(text, items, ngram_size):
    """Return the word positions covered by benchmark n-grams and the matching item IDs."""
    words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    ngrams_by_size = {}
    for item_id, item in items:
        item = split_normalized_words(item)
        if size := min(ngram_size, len(item)):
            item_ngrams = set(windows(item, size))
            if size not in ngrams_by_size:
                ngrams_by_size[size] = windows(words, size)
            for start in (
                start
                for start, ngram in enumerate(ngrams_by_size[size])
                if ngram in item_ngrams
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(None if item_id is None else str(item_id))
    return hit_positions, item_ids


@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 300}]
)
def test_hits_match_brute_force(spark, sizes):
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng.randrange(80), n, 4)) for n in range(60)
    ] + make_edge_case_documents()
    items = [(n, generate_prose(rng.randrange(2, 25), 100 + n, 4)) for n in range(8)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (22, "漢字, 😀"),
        (None, generate_prose(45, 9006).upper()),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 5, **sizes
    )
    expected = Counter()
    for doc_id, text in rows:
        hit_positions, item_ids = hits(text, items, 5)
        expected[
            doc_id,
            len(split_normalized_words(text)),
            len(hit_positions),
            frozenset(item_ids),
        ] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            frozenset(match.item_id for match in row.matches),
        )
        for row in result_df.collect()
    )


def test_matches_are_maximal_and_do_not_span_documents(spark):
    item = [f"q{n}" for n in range(30)]
    rows = [
        (1, " ".join(["a", "b", *item[3:20], "c", *item[18:]])),
        (2, " ".join(item[:9])),
        (3, " ".join(item[9:18])),
    ]
    result_df = find_contamination(
        documents(spark, rows, 1), benchmark(spark, [(7, " ".join(item))])
    )
    matches = {
        row.doc_id: [tuple(match) for match in row.matches]
        for row in result_df.collect()
    }
    assert matches == {1: [("7", 2, 17), ("7", 20, 12)], 2: [], 3: []}


def test_overlap_lengths_match_brute_force(spark):
    rows = [(n, generate_prose(60, n, 2)) for n in range(12)]
    items = [(n, generate_prose(70, 100 + n, 2)) for n in range(4)]
    expected = Counter()
    for (doc_id, text), (item_id, item) in product(rows, items):
        words, item, prev_end = (
            split_normalized_words(text),
            " ".join(split_normalized_words(item)),
            0,
        )
        for start in range(len(words)):
            end = max(
                end for end in range(start, 61) if " ".join(words[start:end]) in item
            )
            expected[doc_id, str(item_id), start, end - start] += (
                end - start >= 4 and end > prev_end
            )
            prev_end = end
    result_df = find_contamination(
        documents(spark, rows, 1), benchmark(spark, items), 4
    )
    assert collect_row_counts(result_df, "doc_id", F.inline("matches")) == +expected


def test_handles_long_and_repetitive_items(spark):
    texts = list(enumerate([generate_prose(60_000, 1), "la " * 60_000]))
    result_df = find_contamination(documents(spark, texts), benchmark(spark, texts))
    assert collect_row_counts(result_df, F.inline("matches")) == Counter(
        [("0", 0, 60_000), ("1", 0, 60_000)]
    )


def test_removes_only_contaminated_documents(spark):
    rows = [
        (1, f"Before. {generate_prose(12, 5).upper()} After."),
        *make_edge_case_documents(),
    ]
    cleaned_df = remove_contaminated(
        documents(spark, rows), benchmark(spark, [(0, generate_prose(12, 5))])
    )
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        make_edge_case_documents()
    )
    assert corpus.other_columns_are_intact(cleaned_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    assert (
        remove_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def test_report_matches_brute_force_on_sample_data(spark, data_root):
    folder = str(data_root / "sf0.001")
    items = jobs.read_corpus_table(spark, folder, "benchmark").collect()
    expected = Counter()
    for row in jobs.read_corpus_table(spark, folder, "documents").collect():
        hit_positions, item_ids = hits(row.text, items, 10)
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected[
            row.doc_id, len(hit_positions), len(item_ids), digest, bool(hit_positions)
        ] += 1
    columns = ("doc_id", "n_hit", "n_items", "items_sha256", "contaminated")
    assert (
        collect_row_counts(jobs.benchmark_contamination(spark, folder), *columns)
        == expected
    )
