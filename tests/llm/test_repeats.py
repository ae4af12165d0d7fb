import hashlib
import random
from collections import Counter

import pytest

from emberline.llm import jobs
from emberline.llm.repeats import find_repeats, plan_prefixes, remove_repeats
from emberline.llm.words import NgramHasher, WordSpans
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    collect_row_counts,
    split_on_whitespace,
    windows,
)


def remove_repeated_spans(texts, length):
    texts = [split_on_whitespace(text) for text in texts]
    ngram_counts = Counter(ngram for words in texts for ngram in windows(words, length))
    for words in texts:
        starts = (
            i
            for i, ngram in enumerate(windows(words, length))
            if ngram_counts[ngram] > 1
        )
        removed_indices = {i for start in starts for i in range(start, start + length)}
        yield len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    "length, group_suffixes", [(1, 1 << 20), (6, 400), (12, 1 << 20)]
)
def test_removed_spans_match_brute_force(spark, setting, length, group_suffixes):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(2)
    rows = [
        (n, generate_prose(rng.randrange(90), n, 3)) for n in range(40)
    ] + make_edge_case_documents()
    rows += [
        (
            100 + n,
            f"{generate_prose(n % 7, n)} {generate_prose(20, 0)}\n{generate_prose(n % 5, -n)}",
        )
        for n in range(300)
    ]
    rows += [
        (500, "la " * 700),
        (501, generate_prose(20, 0).replace(" ", "\t \n")),
        (502, "a ab abc " * 4),
    ]
    actual = find_repeats(documents(spark, rows), length, group_suffixes).collect()
    expected = remove_repeated_spans([text for _, text in rows], length)
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, *split_on_whitespace(r.text)) for r in actual
    ) == (
        Counter(
            (row[0], n_words, n_removed, *words)
            for row, (n_words, n_removed, words) in zip(rows, expected)
        )
    )
    assert all(
        sum(span.length for span in row.spans) == row.n_removed for row in actual
    )


def test_small_suffix_groups_match_brute_force(spark):
    rows = [(n, generate_prose(80, n, 3)) for n in range(40)]
    actual = (
        find_repeats(documents(spark, rows), 8, group_suffixes=100)
        .sort("doc_id")
        .collect()
    )
    expected = list(remove_repeated_spans([text for _, text in rows], 8))
    assert [
        (row.n_words, row.n_removed, split_on_whitespace(row.text)) for row in actual
    ] == expected


def test_only_frequent_prefixes_are_extended(spark):
    rows = [(n, f"of the {generate_prose(8, n, 10**6)}") for n in range(2000)]
    split_prefixes = plan_prefixes(
        spark.createDataFrame(rows, "key long, text string"), 8, 200
    )
    words = WordSpans([rows[0][1].encode()])
    prefixes = [
        NgramHasher(words.hashes()).at(words.first[:1], length)[0]
        for length in (1, 2, 4)
    ]
    assert [prefix in split_prefixes for prefix in prefixes] == [True, True, False]


def test_removal_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    passage = generate_prose(40, 1)
    rows = [
        (1, f"One\n\n{passage} two\tthree"),
        (2, passage),
        (3, " clean \n"),
        (4, None),
    ]
    deduplicated_df = remove_repeats(documents(spark, rows))
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "One\n\ntwo\tthree"), *rows[2:]]
    )
    assert corpus.other_columns_are_intact(deduplicated_df)


def test_empty_table(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_report_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = jobs.read_corpus_table(spark, data_dir, "documents").collect()
    expected = Counter(
        (
            row.doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for row, (n_words, n_removed, words) in zip(
            docs, remove_repeated_spans([row.text for row in docs], 35)
        )
    )
    report_df = jobs.repeated_passages(spark, data_dir)
    assert (
        collect_row_counts(report_df, "doc_id", "n_words", "n_removed", "kept_sha256")
        == expected
    )
