"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on total tokens, segments and loss tokens. It is filled greedily with the
example whose demand vector has the largest dot product with the remaining capacity (Panigrahy et
al., 2011). Examples are hash-partitioned into bounded-size pools, and only the last sequence in
each pool is underfilled. The result depends on input partitioning only when a row has hundreds of
duplicates, which are salted with a per-partition counter to spread them across pools.
"""

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.blocks import limit_arrow_batch_size, iter_row_blocks
from emberline.llm.parcels import assign_buckets
from emberline.llm.salting import hot_keys
from emberline.llm.scratch import scratch_tables
from emberline.llm.tokens import WordCachingTokenizer
from emberline.llm.words import mix64

ID_BYTES = 4
# Per-example overhead added to the text size, which caps the number of examples in a pool.
_EXAMPLE_BYTES = 1024
_PIECE_FIELDS = dict.fromkeys(
    ("doc_id", "start", "length", "doc_tokens", "prompt_tokens"), "int64"
)
_POOLED_SCHEMA = pa.schema({**_PIECE_FIELDS, "ids": "binary", "pool": "int64"})
_PACKED_SCHEMA = pa.schema(
    {**_PIECE_FIELDS, "ids": "binary", "sequence_id": "int64", "offset": "int64"}
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    max_padding: int | None = None,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize examples (`doc_id`, `text`) and pack them into training sequences.

    Returns one row per piece of an example, with its `sequence_id` and `offset`. An example has
    `doc_tokens` tokens: the optional prompt, the text and `eos_token_id`. The first `prompt_tokens`
    are masked from the loss. A piece holds `length` tokens beginning at `start`, stored in `ids` as
    little-endian 32-bit integers. An example is split only if it cannot fit in an empty sequence
    or, when `max_padding` is set, to fill a sequence that would otherwise exceed that padding.

    Null and empty texts encode to just `eos_token_id`, and long texts produce multiple pieces. Null
    IDs and duplicate rows are packed like any other example. Ties are broken deterministically.
    Other columns are ignored. The tokenizer defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    limit_arrow_batch_size(examples.sparkSession)
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer_json = examples.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    prompt, text = (
        F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))
        for column in (
            F.col(prompt_column) if prompt_column else F.lit(""),
            F.col("text"),
        )
    )
    keyed_df = examples.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", prompt, text).alias("key"),
        F.octet_length(prompt).alias("prompt_bytes"),
        F.concat(prompt, text).alias("text"),
    )
    total_bytes, skewed_keys = _collect_pool_stats(keyed_df)
    capacity = (limits.tokens, limits.segments, limits.loss_tokens)
    tokenize = partial(
        _tokenize,
        tokenizer_json,
        capacity,
        eos_token_id,
        -(-total_bytes // pool_bytes),
        skewed_keys,
    )

    def pack_pool(pieces: pa.Table) -> pa.Table:
        return _pack_pool(pieces, capacity, max_padding)

    pools = keyed_df.mapInArrow(tokenize, from_arrow_schema(_POOLED_SCHEMA)).groupBy(
        "pool"
    )
    return pools.applyInArrow(pack_pool, from_arrow_schema(_PACKED_SCHEMA))


def pack_documents(
    docs: DataFrame, tokens: int = 1024, tokenizer_file: str | None = None
) -> DataFrame:
    """Run `pack_examples` on plain text with no loss masking, splitting to keep padding below 1%."""
    limits = SequenceLimits(tokens=tokens, loss_tokens=tokens)
    return pack_examples(
        docs, limits, max_padding=tokens // 128, tokenizer_file=tokenizer_file
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, segment lengths and per-segment loss offsets."""
    loss_start = F.greatest(
        F.least(F.col("prompt_tokens") - F.col("start"), "length"), F.lit(0)
    )
    segment = F.struct("offset", "length", loss_start.alias("loss_start"), "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("s")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("s.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("s.length").alias("segment_lengths"),
        F.col("s.loss_start").alias("loss_starts"),
    )


def _collect_pool_stats(df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the total bytes including overhead, and the keys too frequent for a single pool."""
    size_bytes = F.sum(F.octet_length("text") + _EXAMPLE_BYTES).alias("weight")
    with scratch_tables(df.sparkSession) as materialize:
        key_stats = materialize(
            df.groupBy("key").agg(F.count("*").alias("count"), size_bytes)
        )
        skewed_keys = hot_keys(key_stats, "key").toArrow()["key"].to_numpy()
        return key_stats.agg(F.sum("weight")).first()[0] or 1, skewed_keys


def _salt_duplicate_keys(
    keys: np.ndarray, skewed_keys: np.ndarray, key_counts: Counter
) -> np.ndarray:
    """Hash each key, salting the skewed ones. A partition yields the same hashes in any row order."""
    salts = np.zeros(len(keys), np.int64)
    partition_id = TaskContext.get().partitionId()
    for i in np.flatnonzero(np.isin(keys, skewed_keys)):
        key_counts[keys[i]] += 1
        salts[i] = partition_id << 32 | key_counts[keys[i]]
    return mix64(keys + salts)


def _tokenize(
    tokenizer_json: Broadcast,
    room: tuple,
    eos_token_id: int,
    n_pools: int,
    skewed_keys: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize examples, split them into pieces that fit an empty sequence, and assign pools."""
    # A reused worker still holds Arrow buffers from earlier tasks, which the tokenizer can't use.
    pa.default_memory_pool().release_unused()
    tokenizer = WordCachingTokenizer(tokenizer_json.value)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")
    key_counts = Counter()
    for block, texts in iter_row_blocks(batches):
        splits = zip(texts, block["prompt_bytes"].to_pylist())
        parts = [part for text, size in splits for part in (text[:size], text[size:])]
        ids, bounds = tokenizer.encode(parts)
        bounds = bounds.tolist()
        keys = block["key"].to_numpy()
        pieces, row_indices = [], []
        for i, doc_id in enumerate(block["doc_id"].to_pylist()):
            begin, prompt_end, end = bounds[2 * i : 2 * i + 3]
            data = ids[begin:end].tobytes() + eos_bytes
            prompt_tokens = prompt_end - begin
            doc_tokens = end - begin + 1
            start = 0
            while start < doc_tokens:
                length = min(
                    doc_tokens - start, _token_capacity(room, prompt_tokens - start)
                )
                pieces.append(
                    (
                        doc_id,
                        start,
                        length,
                        doc_tokens,
                        prompt_tokens,
                        _slice_token_ids(data, start, length),
                    )
                )
                row_indices.append(i)
                start += length
        columns = list(map(list, zip(*pieces)))
        piece_keys = _salt_duplicate_keys(keys, skewed_keys, key_counts)[
            row_indices
        ] + np.array(columns[1], np.uint64)
        yield pa.record_batch(
            [*columns, assign_buckets(piece_keys, n_pools).tolist()],
            schema=_POOLED_SCHEMA,
        )


def _pack_pool(pieces: pa.Table, room: tuple, max_padding: int | None) -> pa.Table:
    pieces = pieces.sort_by([(name, "ascending") for name in _POOLED_SCHEMA.names])
    rows = list(zip(*(column.to_pylist() for column in pieces.columns)))
    masked_tokens = pieces["prompt_tokens"].to_numpy() - pieces["start"].to_numpy()
    placements = place(pieces["length"].to_numpy(), masked_tokens, room, max_padding)
    packed_rows = []
    for piece_index, piece_offset, length, sequence_index, offset in placements:
        doc_id, start, _, doc_tokens, prompt_tokens, ids, pool = rows[piece_index]
        ids = _slice_token_ids(ids, piece_offset, length)
        sequence_id = pool << 32 | sequence_index
        packed_rows.append(
            (
                doc_id,
                start + piece_offset,
                length,
                doc_tokens,
                prompt_tokens,
                ids,
                sequence_id,
                offset,
            )
        )
    return pa.table(list(map(list, zip(*packed_rows))), schema=_PACKED_SCHEMA)


def place(
    lengths: np.ndarray,
    masked_tokens: np.ndarray,
    limits: tuple,
    max_padding: int | None,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield placements: (piece index, offset in piece, length, sequence index, offset in sequence).

    `masked_tokens` is the number of leading tokens in each piece that are excluded from the loss.
    `limits` is the sequence capacity as (tokens, segments, loss tokens).
    """
    demand = np.stack(
        [lengths, np.ones_like(lengths), lengths - np.clip(masked_tokens, 0, lengths)]
    )
    # Normalize demand and remaining capacity by the limits, weighting the scarcest resource highest.
    weights = demand.sum(axis=1) / np.array(limits) ** 3.0
    full_pieces = np.flatnonzero(lengths == limits[0]).tolist()
    yield from (
        (piece_index, 0, limits[0], i, 0) for i, piece_index in enumerate(full_pieces)
    )

    pending = np.flatnonzero(lengths < limits[0]).tolist()
    sequence_index = len(full_pieces)
    demand = np.ascontiguousarray(demand[:, pending], float)
    while pending:
        remaining = limits
        while pending and remaining[0] and remaining[1]:
            score = (weights * remaining) @ demand
            fits = (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            if not fits[best := (score * fits).argmax()]:
                if (
                    max_padding is None
                    or remaining[0] <= max_padding
                    or not remaining[2]
                ):
                    break
                best = score.argmax()
            piece_index, (tokens, _, loss_tokens) = pending[best], map(
                int, demand[:, best]
            )
            placed_tokens = min(
                tokens, _token_capacity(remaining, tokens - loss_tokens)
            )
            placed_loss_tokens = max(placed_tokens - (tokens - loss_tokens), 0)
            yield piece_index, int(
                lengths[piece_index]
            ) - tokens, placed_tokens, sequence_index, limits[0] - remaining[0]
            remaining = (
                remaining[0] - placed_tokens,
                remaining[1] - 1,
                remaining[2] - placed_loss_tokens,
            )
            if placed_tokens < tokens:
                demand[:, best] -= (placed_tokens, 0, placed_loss_tokens)
            else:
                demand[:, best], pending[best] = demand[:, -1], pending[-1]
                demand = demand[:, :-1]
                pending.pop()
        sequence_index += 1


def _token_capacity(room: tuple, masked_tokens: int) -> int:
    return min(room[0], max(masked_tokens, 0) + room[2])


def _slice_token_ids(ids: bytes, start: int, length: int) -> bytes:
    return ids[ID_BYTES * start : ID_BYTES * (start + length)]
