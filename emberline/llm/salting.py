"""Salted join for skewed data, with the number of salts per key scaled to its row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 200
# Caps the broadcast size. Any key beyond the cap has less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000
MAX_SALTS = 10_000


def hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return the rows of `counts` (`key`, `count`) that need salting, capped for broadcasting."""
    skewed = counts.filter(F.col("count") > ROWS_PER_SALT)
    return skewed.orderBy(F.desc("count"), key).limit(MAX_SALTED_KEYS)


def join_salted(
    skewed: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join on `key`, salting hot keys in `skewed` by a hash of its `salt_by` column.

    Pass `counts` (`key`, `count`) if the per-key row counts of `skewed` are already available.
    """
    counts = skewed.groupBy(key).count() if counts is None else counts
    salts_needed = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    salt_counts = F.broadcast(
        hot_keys(counts, key).select(key, salts_needed.alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    skewed = skewed.join(salt_counts, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    lookup = lookup.join(salt_counts, key, "left").withColumn("_salt", all_salts)
    return (
        skewed.drop("_salts").join(lookup.drop("_salts"), [key, "_salt"]).drop("_salt")
    )
