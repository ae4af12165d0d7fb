"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from emberline.llm.chat import (
    format_conversations,
    parse_turns,
    summarize_formatted_conversations,
)
from tests.llm.corpus import collect_row_counts

FRAGMENTS = [
    *"\\\\##:: /<\n😀é",
    "###",
    "### assistant: ",
    "</turn>",
    "</turn>\n",
    "turn>",
    "$1",
]


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(("part", "safe", "end", "turns", "formatted"), F.lit(1))
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(6)

    def generate_noise():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    roles = [rng.choice(["user", "assistant", generate_noise()]) for _ in range(3000)]
    rows = [(n % 90, n, role, generate_noise()) for n, role in enumerate(roles)]
    rows += [
        (100, 0, "user", None),
        (100, None, "assistant", "last"),
        (100, 1, None, "no role"),
    ]
    rows += [
        (101, 0, "assistant", "b"),
        *[(101, 0, "assistant", "a")] * 2,
        (101, -999, "user", ""),
    ]
    rows += [(None, 0, "assistant", "</turn>\\ " * 100_000)]
    expected = Counter()
    for conv_id in {row[0] for row in rows}:
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        conv_turns = sorted(
            (n is None, n, role or "", text or "") for n, role, text in conv_turns
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected[
            conv_id,
            len(conv_turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
            True,
        ] += 1
    report_df = summarize_formatted_conversations(
        format_conversations(turns(spark, rows))
    )
    assert collect_row_counts(report_df.drop("formatted_chars"), "*") == expected


def test_escapes_only_conflicting_content_and_loss_mask_covers_assistant_turns(spark):
    messages = [
        ("user", r"C:\temp #1"),
        ("assistant", r"\### </turn>"),
        ("user", r"\#"),
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(messages)]
    row = format_conversations(turns(spark, rows)).first()
    assert row.formatted.splitlines() == [
        r"### user: C:\temp #1</turn>",
        r"### assistant: \\#\## <\/turn></turn>",
        r"### user: \\#</turn>",
    ]
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == [r"\\#\## <\/turn>"]


def test_parser_rejects_malformed_input(spark):
    malformed = [
        "### user: open",
        "user: a</turn>\n",
        "### user</turn>\n",
        "### a: ### b: c</turn>\n",
    ]
    parsed = (
        spark.range(1)
        .select(F.array(*(parse_turns(F.lit(text)) for text in malformed)))
        .first()
    )
    assert parsed[0] == [None, [None], [None], [None]]


def test_long_conversation_is_formatted_in_chunks(spark):
    chunks_df = format_conversations(
        turns(spark, [(1, n, "user", "hi") for n in range(1000)])
    )
    assert sorted(row.formatted.count("\n") for row in chunks_df.collect()) == [
        232,
        256,
        256,
        256,
    ]


def test_handles_empty_table_and_uses_no_python_udfs(spark, capsys):
    report_df = summarize_formatted_conversations(
        format_conversations(turns(spark, []))
    )
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert report_df.collect() == []
