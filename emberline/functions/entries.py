"""Tag and field lists of time-series points, as arrays of (key, value) entries."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.values import as_column, is_finite


def entry(key: Column, value: Column) -> Column:
    """Build a (key, value) struct for a tag or field list."""
    return F.struct(key.alias("key"), value.alias("value"))


def deduplicate_by_key(entries: Column) -> Column:
    """Keep the last entry for each key, sorted by key in code point order."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda e, i: ~e["key"].eqNullSafe(F.get(sorted_entries, i + 1)["key"]),
        )

    def compare_keys(left: Column, right: Column) -> Column:
        return (
            F.when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .otherwise(0)
        )

    def deduplicate(items: Column) -> Column:
        # The sort is stable, so entries with the same key keep their original order.
        deduplicated = _evaluate_once(
            F.array_sort(items, compare_keys), keep_last_per_key
        )
        return F.when(F.size(items) > 1, deduplicated).otherwise(items)

    return _evaluate_once(entries, deduplicate)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` without Spark re-evaluating `value` for each reference."""
    return F.transform(F.array(value), func)[0]


def _normalize_entries(pairs: Column | str, value_type: str) -> Column:
    renamed = as_column(pairs).cast(f"array<struct<key: string, value: {value_type}>>")
    return F.coalesce(renamed, F.array())


def normalize_tags(tag_set: Column | str = "tag_set") -> Column:
    """Return a point's identifying tags: non-empty key and value, deduplicated by key, sorted."""
    tags = _normalize_entries(tag_set, "string")
    return deduplicate_by_key(
        F.filter(tags, lambda e: (e["key"] != "") & (e["value"] != ""))
    )


def filter_valid_float_fields(fields: Column | str = "float_fields") -> Column:
    """Keep float fields with a non-empty key and a finite value, preserving order."""
    return F.filter(
        _normalize_entries(fields, "double"),
        lambda e: (e["key"] != "") & is_finite(e["value"]),
    )


def filter_valid_int_fields(fields: Column | str = "int_fields") -> Column:
    """Keep integer fields with a non-empty key and a non-null value, preserving order."""
    return F.filter(
        _normalize_entries(fields, "bigint"),
        lambda e: (e["key"] != "") & e["value"].isNotNull(),
    )


def serialize_tags(tags: Column) -> Column:
    """Serialize sorted tags as `key=value,key=value`, escaped so distinct sets never collide."""

    def escape(text: Column) -> Column:
        needs_escaping = text.contains("\\") | text.contains(",") | text.contains("=")
        return F.when(
            needs_escaping, F.regexp_replace(text, r"[\\,=]", r"\\$0")
        ).otherwise(text)

    pairs = F.transform(
        tags, lambda e: F.concat_ws("=", escape(e["key"]), escape(e["value"]))
    )
    return F.array_join(pairs, ",")
