import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm import jobs
from emberline.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_documents,
    pack_examples,
    place,
)
from emberline.llm.tokens import WordCachingTokenizer
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    collect_row_counts,
)

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
    encoding="utf-8"
)
LIBRARY = Tokenizer.from_str(TOKENIZER_JSON)
CACHING = WordCachingTokenizer(TOKENIZER_JSON)
FRAGMENTS = [
    *"   \n\n\t\r'.<1aé\x1c\x85\xa0\u2003\u3000漢😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(segments):
    """Group segments by sequence in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(texts):
    ids, offsets = CACHING.encode([text.encode() for text in texts])
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_every_token_is_packed_once_with_little_padding(spark):
    rows = [
        (n, generate_prose(230, n)) for n in range(150)
    ] + make_edge_case_documents()
    segments = pack_documents(documents(spark, rows)).collect()
    packed = Counter(
        (segment.doc_id, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    examples = [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    expected = (
        (doc_id, len(ids), *token)
        for doc_id, ids in examples
        for token in enumerate(ids)
    )
    assert packed == Counter(expected)
    lengths = sorted(
        sum(segment.length for segment in sequence)
        for sequence in group_by_sequence(segments)
    )
    assert lengths[1] >= 1016 and lengths[-1] == 1024


def test_dot_product_heuristic_pairs_complementary_examples():
    # Packing by length alone would place the two loss-heavy examples last, in separate sequences.
    placements = place(np.array([5, 5, 5, 5]), np.array([5, 5, 0, 0]), (10, 4, 5), None)
    assert {segment: sequence for segment, _, _, sequence, _ in placements} == {
        2: 0,
        0: 0,
        3: 1,
        1: 1,
    }


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    randrange = random.Random(3).randrange
    # Synthetic prompts and responses.
    rows = [
        (n, generate_prose(randrange(18), n), generate_prose(randrange(12), -n))
        for n in range(400)
    ]
    rows += [(400, None, None), (401, generate_prose(100, 1), generate_prose(100, 2))]
    examples_df = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    options = {
        "limits": SequenceLimits(128, 4, 48),
        "prompt_column": "prompt",
        "pool_bytes": 200_000,
    }
    segments_df = pack_examples(examples_df, **options)
    assert {
        segment.doc_id
        for segment in segments_df.filter("length < doc_tokens").collect()
    } == {401}

    sequences = assemble_sequences(segments_df).collect()
    loss_token_counts = [
        sum(row.segment_lengths) - sum(row.loss_starts) for row in sequences
    ]
    assert all(
        len(row.ids) == 4 * sum(row.segment_lengths) <= 4 * 128 for row in sequences
    )
    assert (
        max(len(row.segment_lengths) for row in sequences) <= 4
        and max(loss_token_counts) <= 48
    )
    assert (
        sum(loss_token_counts)
        == sum(len(encode(text)) + 1 for *_, text in rows)
        > 0.9 * 48 * len(loss_token_counts)
    )

    layout_columns = ("doc_id", "start", "sequence_id", "offset")
    repartitioned_df = pack_examples(examples_df.repartition(3), **options)
    assert collect_row_counts(repartitioned_df, *layout_columns) == collect_row_counts(
        segments_df, *layout_columns
    )


def test_duplicate_rows_are_distributed_across_pools_regardless_of_batch_size(
    spark, setting
):
    rows = [(None, "Again.")] * 1200 + [(n % 150, "Twice.") for n in range(300)]
    examples_df, layouts = documents(spark, rows), []
    for batch_size in ("5", "1000"):
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        segments_df = pack_examples(examples_df, pool_bytes=50_000)
        layouts.append(
            collect_row_counts(segments_df, "sequence_id", "offset", "doc_id")
        )
    pool_sizes = Counter(sequence_id >> 32 for sequence_id, *_ in layouts[0].elements())
    assert pool_sizes.total() == 1500 and max(pool_sizes.values()) < 100
    assert layouts[0] == layouts[1]


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packed_sequences_report_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = jobs.read_corpus_table(spark, data_dir, "documents").collect()
    token_ids = {row.doc_id: np.array([*encode(row.text), 0], "<u4") for row in docs}
    segments = jobs.packed_sequences(spark, data_dir).collect()
    assert all(
        s.ids_crc32 == zlib.crc32(token_ids[s.doc_id][s.start :][: s.length])
        for s in segments
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(segment.length for segment in segments)
        == total_tokens
        > 0.98 * 1024 * len(group_by_sequence(segments))
    )
