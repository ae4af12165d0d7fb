"""Helpers for document tables, which must have an integer `doc_id` and a `text` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.workspace import materialize

# Maximum number of rows in the `split_by_keys` bitmap, each holding one 64-bit word.
_BITMAP_WORDS = 1 << 21


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already used in `docs`."""
    existing = {column.lower() for column in docs.columns}
    while name in existing:
        name += "_"
    return name


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` where `new_text` is not null, and update `n_chars` if that column exists."""
    columns = {"text": F.coalesce(new_text, F.col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast("long")
        columns["n_chars"] = F.coalesce(length, F.col("n_chars").try_cast("long"))
    return docs.withColumns(columns)


def split_by_keys(
    docs: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Only the former need their texts shuffled for a join. Membership is tested with a bitmap of
    bounded size, which saturates beyond roughly a hundred million documents and then produces more
    false positives.
    """
    index_col = unique_column_name(docs, "place")
    mask_col = unique_column_name(docs, "mask")
    word_idx = F.pmod(F.xxhash64(F.shiftright(key, 6)), F.lit(_BITMAP_WORDS))
    bit = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmap = keys_df.groupBy(word_idx.alias(index_col)).agg(
        F.bit_or(bit).alias(mask_col)
    )
    joined = docs.join(F.broadcast(bitmap), word_idx == F.col(index_col), "left")
    may_match = F.zeroifnull(mask_col).bitwiseAND(bit) != 0
    return joined.filter(may_match).drop(index_col, mask_col), joined.filter(
        ~may_match
    ).drop(index_col, mask_col)


def join_sparse(docs: DataFrame, sparse_df: DataFrame, key: str, how: str) -> DataFrame:
    """Inner or left join `docs` to a table that has rows for only a minority of the documents.

    `sparse_df` is never broadcast, because it grows with the corpus and its file size is a poor
    estimate of its size in memory.
    """
    candidates, unmatched = split_by_keys(docs, sparse_df, key)
    joined = candidates.join(sparse_df.hint("merge"), key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


class DocumentKeys:
    """Integer surrogate keys that identify a document's id and text without shuffling the text.

    The key is normally `doc_id`, which compresses well. For null or non-unique ids it is a hash of
    id and text, so that duplicate rows share a key and different texts get different keys.
    """

    def __init__(self, docs: DataFrame):
        id_counts = select_id_and_text(docs).groupBy("doc_id").count()
        self._shared_ids = materialize(
            id_counts.filter("count > 1").select("doc_id").dropna()
        )

    def attach(self, docs: DataFrame, key_col: str = "key") -> DataFrame:
        doc_id = F.col("doc_id").cast("long")
        text = F.col("text").cast("string")
        joined = docs.join(
            self._shared_ids.toDF(key_col), doc_id == F.col(key_col), "left"
        )
        has_unique_id = doc_id.isNotNull() & F.col(key_col).isNull()
        # All-null input would hash to the seed, which is small enough to collide with a real id.
        hashed = F.xxhash64(doc_id, F.coalesce(text, F.lit("")))
        return joined.withColumn(
            key_col, F.when(has_unique_id, doc_id).otherwise(hashed)
        )
