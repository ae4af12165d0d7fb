import random
import re
from collections import Counter
from importlib.resources import files

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import jobs
from emberline.llm.license_rules import RULES, Rule
from emberline.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    split_normalized_words,
    collect_row_counts,
)

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT\nLicense.": ["mit"],
    "GNU Lesser General Public License, v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Apache License, Version 2.0. Tous droits RÉSERVÉS.": [
        "apache-2.0",
        "all-rights-reserved",
    ],
    "Submit license forms to the general public; mit licenses, mité license": [],
}


def brute_force(text, rules):
    """Apply every rule without the keyword prefilter, then suppress overlaps pairwise."""
    text = " ".join(split_normalized_words(text))
    matches = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()),
            (-rule.priority, n),
        )
        for n, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]

    def is_subsumed_by(a, b):
        return b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b[2] < a[2])

    def overlaps_higher_priority(a, b):
        return b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2]

    for is_suppressed_by in (is_subsumed_by, overlaps_higher_priority):
        matches = [
            a for a in matches if not any(is_suppressed_by(a, b) for b in matches)
        ]
    return sorted((start, end, n) for start, end, (_, n) in matches)


def test_most_specific_rule_takes_precedence(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES))).orderBy("doc_id")
    labels = [row.label for row in scanned_df.select("detections.label").collect()]
    assert labels == [*NOTICES.values()]


def test_suppression_matches_brute_force(spark):
    rng = random.Random(7)
    patterns = [
        "a",
        "a b",
        "b a",
        "a b",
        "c a c?",
        "a (?:[bc] )+a",
        "(?:b )+a",
        "a c b",
    ]
    rules = [Rule(pattern, rng.randrange(3), "a", pattern) for pattern in patterns]
    rows = [(n, ", ".join(rng.choices("aAbBcd", k=n % 40))) for n in range(300)]
    rows += make_edge_case_documents()
    scanned_rows = scan_licenses(documents(spark, rows), rules).collect()
    actual = Counter(
        (r.doc_id, r.n_words, *(d[:3] for d in r.detections)) for r in scanned_rows
    )
    assert actual == Counter(
        (doc_id, len(split_normalized_words(text)), *brute_force(text, rules))
        for doc_id, text in rows
    )


@settings(max_examples=1200, deadline=None)
@given(st.sampled_from(RULES), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    assert rule.keyword in data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(
        " "
    )


def test_handles_many_matches_and_empty_table(spark):
    row = scan_licenses(
        documents(spark, [(1, "under the MIT license " * 30_000)])
    ).first()
    assert len(row.detections) == 30_000
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, data_root, capsys
):
    folder = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(str(folder / "documents.parquet")).create_view("documents")
    expected = connection.sql(
        files("emberline.llm").joinpath("license_families.sql").read_text()
    )
    report_df = jobs.license_scan(spark, str(folder))
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert collect_row_counts(report_df, *expected.columns) == Counter(
        expected.fetchall()
    )
    for row in report_df.where("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )
