"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLLIDING_COLUMNS = (
    "key",
    "cut",
    "found",
    "report",
    "count",
    "n_words",
    "score",
    "size",
    "kept",
    "a.b",
)


def generate_prose(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]
    return " ".join(
        f"{word}." if (num_words - n) % 9 == 1 else word for n, word in enumerate(words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty and very long texts, null and shared IDs, and a duplicate."""
    duplicate_row = (9003, generate_prose(60, 9003))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        duplicate_row,
        duplicate_row,
        (9004, generate_prose(50, 9004)),
        (9004, generate_prose(70, 9005)),
        (None, generate_prose(45, 9006)),
        (None, generate_prose(55, 9007)),
        (None, None),
        (-(2**63), generate_prose(60_000, 9008, 10**6)),
        (2**63 - 1, "x" * 300_000),
        (9009, "ÄÖ ü ß 漢字 😀 \x00 KK İ\u0085  end"),
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Create a (`doc_id`, `text`) DataFrame plus columns that collide with operator columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
    data = [(*row, *COLLIDING_COLUMNS) for row in rows]
    return spark.createDataFrame(
        data, f"doc_id long, text string, {extra_schema}"
    ).coalesce(num_partitions)


def collect_row_counts(df, *columns) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def other_columns_are_intact(df) -> bool:
    columns_match = df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    return columns_match and all(
        tuple(row)[2:] == COLLIDING_COLUMNS for row in df.collect()
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words: list[str], ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
