from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm.words import is_repeated, count_occurrences, find_runs

VALUES = st.lists(st.sampled_from([0, 1, 2, 3, 2**32, 2**64 - 1]), max_size=12)


@settings(deadline=None)
@given(VALUES)
def test_occurrence_counts_match_brute_force(values):
    array = np.array(values, np.uint64)
    prior_counts, total_counts = count_occurrences(array)
    assert prior_counts.tolist() == [
        values[:i].count(value) for i, value in enumerate(values)
    ]
    assert total_counts.tolist() == list(map(values.count, values))
    assert is_repeated(array).tolist() == [values.count(value) > 1 for value in values]


@settings(deadline=None)
@given(VALUES)
def test_find_runs_matches_itertools_groupby(values):
    starts, lengths = find_runs(np.array(values, np.uint64))
    actual = [(values[start], length) for start, length in zip(starts, lengths)]
    assert actual == [(value, len(list(run))) for value, run in groupby(values)]
