"""Detect licenses in text with ordered signature rules, using only Spark SQL functions.

Each text is normalized to lowercase words, and a rule's pattern is evaluated only if the text
contains its keyword. Overlaps are resolved in two steps: matches contained in another match are
dropped, then any remaining overlaps are resolved by priority. All work is done per row, in time
near linear in the text length, so the corpus is never shuffled.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.documents import select_id_and_text
from emberline.llm.expressions import let
from emberline.llm.license_rules import RULES, Rule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_TYPE = "array<struct<rule: int, label: string, priority: int, keyword: string, pattern: string>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, `matches` and `detections` for each row of `docs`.

    `matches` holds every rule match, and `detections` those left after overlap resolution. Both are
    arrays of (`start`, `end`, `rule`, `label`, `priority`), where `start` and `end` are inclusive,
    zero-based word positions and `rule` is an index into `rules`. Priority ties go to the earlier
    rule.

    Null and empty texts produce zero words and empty arrays. Long texts are not truncated. Null
    IDs and duplicate rows are preserved. Other columns are ignored.
    """
    indexed_rules = [
        {**rule._asdict(), "rule": index} for index, rule in enumerate(rules)
    ]
    rules_array = F.from_json(F.lit(json.dumps(indexed_rules)), _RULES_TYPE)
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    df = select_id_and_text(docs).select("doc_id", words.alias("words"))
    keywords = F.array_distinct(rules_array["keyword"])
    df = df.withColumn("keywords", F.array_intersect("words", keywords))

    candidate_rules = F.filter(
        rules_array, lambda rule: F.array_contains("keywords", rule["keyword"])
    )
    sorted_matches = let(
        F.array_join("words", " "),
        lambda text: F.sort_array(
            F.flatten(
                F.transform(candidate_rules, lambda rule: _match_rule(text, rule))
            )
        ),
    )
    matches = (
        F.when(F.size("keywords") > 0, sorted_matches)
        .otherwise(F.array())
        .alias("matches")
    )
    df = df.select("doc_id", F.size("words").cast("long").alias("n_words"), matches)
    return df.withColumn(
        "detections", let(_drop_contained(F.col("matches")), _drop_lower_priority)
    )


def _match_rule(text: Column, rule: Column) -> Column:
    """Return the word spans in `text` that match `rule`.

    Matches are wrapped in `<` and `>`, which cannot occur in normalized words, so the markers
    identify the first and last word of each span.
    """
    whole_word_pattern = F.concat(
        F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(")(?![^ ])")
    )
    rule_fields = [rule[name].alias(name) for name in ("rule", "label", "priority")]

    def extract_spans(words: Column) -> Column:
        starts = F.array_compact(
            F.transform(words, lambda w, i: F.when(w.startswith("<"), i))
        )
        ends = F.array_compact(
            F.transform(words, lambda w, i: F.when(w.endswith(">"), i))
        )
        return F.zip_with(
            starts,
            ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end"), *rule_fields),
        )

    marked_text = F.regexp_replace(text, whole_word_pattern, F.lit("<$0>"))
    marked_text = let(marked_text, lambda m: F.when(m.contains("<"), m).otherwise(""))
    return let(F.split(marked_text, " "), extract_spans)


def _drop_contained(matches: Column) -> Column:
    """Drop matches that are fully contained in another match.

    A match is contained if its last word is covered by another match that starts no later.
    """
    return _resolve_overlaps(
        matches,
        rank=lambda m: [m["start"], -m["end"], -m["priority"], m["rule"]],
        decides=lambda m, position: position == m["end"],
    )


def _drop_lower_priority(matches: Column) -> Column:
    return _resolve_overlaps(
        matches,
        rank=lambda m: [-m["priority"], m["rule"]],
        decides=lambda m, position: F.lit(True),
    )


def _resolve_overlaps(
    matches: Column,
    rank: Callable[[Column], list[Column]],
    decides: Callable[[Column, Column], Column],
) -> Column:
    """Drop each match that is not first by `rank` at some word position where `decides` is true.

    Expanding matches into per-word entries and sorting them avoids a pairwise comparison.
    """

    def expand_match(match: Column, index: Column) -> Column:
        return F.transform(
            F.sequence(match["start"], match["end"]),
            lambda position: F.struct(
                position.alias("word"),
                F.array(*rank(match)).alias("rank"),
                F.when(decides(match, position), index).alias("at_stake"),
            ),
        )

    def find_suppressed(entries: Column) -> Column:
        outranked = F.filter(
            entries, lambda entry, i: F.get(entries, i - 1)["word"] == entry["word"]
        )
        return outranked["at_stake"]

    suppressed_indices = let(
        F.sort_array(F.flatten(F.transform(matches, expand_match))), find_suppressed
    )
    retained_indices = F.array_except(
        F.transform(matches, lambda _, index: index), suppressed_indices
    )
    return F.transform(retained_indices, lambda index: matches[index])
