import random
from collections import Counter
from itertools import combinations

import pytest

from emberline.llm import jaccard_join, salting
from emberline.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from emberline.llm.link_classes import find_connected_components
from emberline.llm.scratch import scratch_tables
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_documents,
    generate_prose,
    collect_row_counts,
    split_on_whitespace,
    windows,
)


def brute_force(rows, shingle_size, threshold_percent):
    tokenized_texts = [split_on_whitespace(lower(text)) for _, text in rows]
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_texts
    ]
    components = [{n} for n in range(len(rows))]
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return Counter(
        (
            row[0],
            len(shingles),
            min({rows[n][0] for n in members} - {None}, default=None),
        )
        for row, shingles, members in zip(rows, shingle_sets, components)
    )


def apply_random_edits(text, num_edits, rng, vocab_size=3):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = [f"e{rng.randrange(vocab_size)}"]
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 7)
    rng = random.Random(percent)
    texts = [generate_prose(percent + 5 * n - 40, n, 40) for n in range(8)]
    for _ in range(400):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(5), rng))
    texts += ["a b", "A\tB", "a", "Ä", "ä", "x y " * 9, "y x " * 20]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    components_df = find_similarity_components(documents(spark, rows), width, percent)
    assert collect_row_counts(components_df, "*") == brute_force(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(40)]
    rows = list(
        enumerate(map(" ".join, (words[:20], words[:17], words[20:], words[24:])))
    )
    components_df = find_similarity_components(documents(spark, rows), 1, 85)
    assert collect_row_counts(components_df, "doc_id", "component_id") == Counter(
        [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_deduplicates_large_group_without_enumerating_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    rng = random.Random(5)
    near_duplicates = [
        (n, apply_random_edits(generate_prose(300, 1), 1, rng, 10**6))
        for n in range(10, 1010)
    ]
    unique_rows = [
        (1, None),
        (2, None),
        (3, generate_prose(300, 2)),
        (None, generate_prose(300, 3)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*near_duplicates, *unique_rows, unique_rows[2]])
    )
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [near_duplicates[0], *unique_rows]
    )
    assert corpus.other_columns_are_intact(deduplicated_df)
    assert sum(pair_counts) < 20 * len(near_duplicates)


def test_handles_empty_table(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_edges_exceeding_task_limit_are_merged_in_multiple_passes(spark):
    edges = [(n, n + 2) for n in range(200)] + [(-1, n) for n in range(1000, 1100)]
    with scratch_tables(spark) as materialize:
        roots_df = find_connected_components(
            materialize(spark.createDataFrame(edges, "a long, b long")),
            materialize,
            100,
        )
        components = {}
        for node, root in sorted(roots_df.collect()):
            components.setdefault(root, []).append(node)
    expected = [[-1, *range(1000, 1100)], [*range(0, 202, 2)], [*range(1, 202, 2)]]
    assert sorted(components.values()) == expected
