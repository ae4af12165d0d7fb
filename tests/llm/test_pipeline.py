from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    collect_row_counts,
)

PASSAGE = generate_prose(60, 100)
QUESTION = generate_prose(14, 101)
ROWS = [
    (1, generate_prose(200, 1)),
    (2, " | ".join(generate_prose(80, 2).split())),
    (3, f"Home | News | Shop\n{generate_prose(200, 3)}"),
    (4, generate_prose(200, 1)),
    (5, f"{generate_prose(200, 1)} More."),
    (6, f"{generate_prose(90, 6)} {PASSAGE}"),
    (7, f"{PASSAGE} {generate_prose(90, 7)}"),
    (8, f"{generate_prose(90, 8)} {QUESTION}"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame([(0, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_returns_expected_rows_and_preserves_other_columns(spark, folder):
    edge_cases = [
        row
        for row in make_edge_case_documents()
        if len(corpus.split_on_whitespace(row[1])) >= 10
    ]
    cleaned_row = (3, generate_prose(200, 3))
    trimmed_rows = [(6, generate_prose(90, 6)), (7, generate_prose(90, 7))]
    expected = [
        [ROWS[0], cleaned_row, *ROWS[3:], *edge_cases],
        [ROWS[0], cleaned_row, *ROWS[5:], *set(edge_cases)],
        [ROWS[0], cleaned_row, *trimmed_rows, ROWS[7], *set(edge_cases)],
        [ROWS[0], cleaned_row, *trimmed_rows, *set(edge_cases)],
    ]
    docs_df = documents(spark, ROWS + make_edge_case_documents())
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert collect_row_counts(docs_df, "doc_id", "text") == Counter(
            expected_rows
        ), name
        assert corpus.other_columns_are_intact(docs_df), name
    first_segments_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).filter(
        "start = 0"
    )
    assert collect_row_counts(first_segments_df, "doc_id") == Counter(
        row[:1] for row in expected[-1]
    )


def test_run_returns_no_rows_when_all_documents_are_filtered_out(spark, folder):
    documents(spark, ROWS[1:2]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
