import re
from collections import Counter

import pytest

from emberline.llm import jobs
from emberline.llm.line_cleaning import clean_documents, evaluate_documents
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    collect_row_counts,
    split_on_whitespace,
    windows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 5))
    repeat_starts = (
        start
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
    )
    num_repeated_words = len(
        {pos for start in repeat_starts for pos in range(start, start + 5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def test_metrics_match_brute_force(spark, data_root):
    sample_df = jobs.read_corpus_table(spark, str(data_root / "sf0.001"), "documents")
    rows = [
        tuple(row) for row in sample_df.select("doc_id", "text").collect()
    ] + make_edge_case_documents()
    rows += [(-1, "a\n\n \n \na\na\r\n"), (-2, "a b c d e " * 2), (-3, "a b c d e")]
    evaluated_df = evaluate_documents(documents(spark, rows))
    assert collect_row_counts(evaluated_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "line, rule",
    [
        ("best cheap offers online today", "punctuation"),
        ("buy### now$$$ cheap***.", "punctuation"),
        ("THIS WHOLE LINE IS SHOUTED AT THE READER.", "punctuation"),
        ("Home | Our products | Contact.", "navigation"),
        ("Read more...", "navigation"),
        ("This site uses cookies.", "boilerplate"),
    ],
)
def test_removes_failing_line_and_keeps_document(spark, line, rule):
    prefix = generate_prose(20, 1)
    suffix = f"OK!\n\n文章です。\n{generate_prose(20, 2)}"
    row = evaluate_documents(
        documents(spark, [(1, f"{prefix}\n{line}\n{suffix}")], 1)
    ).first()
    assert (row.kept, row.cleaned_text, row[f"n_{rule}_lines"]) == (
        True,
        f"{prefix}\n{suffix}",
        1,
    )


def test_drops_documents_when_too_much_text_is_removed(spark):
    menu = " | ".join(f"entry{n}" for n in range(40))
    clean_rows = [
        (1, generate_prose(30, 1)),
        (1, generate_prose(30, 1)),
        (None, generate_prose(30, 2) + "\n"),
    ]
    rows = [
        *clean_rows,
        (2, f"{menu}\n{generate_prose(12, 3)}"),
        (3, f"Yes.\n{generate_prose(30, 4)}\nYes."),
        (4, None),
    ]
    cleaned_df = clean_documents(documents(spark, rows))
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        [*clean_rows, (3, f"Yes.\n{generate_prose(30, 4)}")]
    )
    assert corpus.other_columns_are_intact(cleaned_df)


def test_handles_empty_table(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []


def test_filter_results_agree_with_quality_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = jobs.read_corpus_table(spark, folder, "labels")
    evaluated_df = (
        jobs.quality_rules(spark, folder)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    confusion = collect_row_counts(evaluated_df, "quality", "kept")
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False]
