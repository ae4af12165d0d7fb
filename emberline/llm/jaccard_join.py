"""An exact Jaccard self-join on word shingles by grouped prefix filtering (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share one of their first few
shingles, the prefix. Sets with the same size and prefix pass or fail every filter together, so they
form a group. Group pairs are filtered first, and only those that pass are expanded into member
pairs and verified.

A group of near-duplicates would still produce a quadratic number of pairs, so the join runs in two
passes. The first compares each group with one anchor per prefix shingle, which connects most of a
cluster. The second considers all candidate pairs that are still in different components, so no
edge that could merge two components is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.documents import (
    DocumentKeys,
    select_id_and_text,
    split_by_keys,
    unique_column_name,
)
from emberline.llm.link_classes import find_connected_components
from emberline.llm.salting import join_salted
from emberline.llm.scratch import save_result, scratch_tables
from emberline.llm.shingles import find_candidate_keys, shingle_documents
from emberline.workspace import Materializer


def find_similarity_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A document's shingles are its
    distinct runs of `shingle_words` words, stored as 64-bit fingerprints; a shorter document is a
    single shingle. Two documents are linked if their Jaccard similarity is at least `percent`
    percent. `component_id` is the smallest `doc_id` in the document's connected component.

    Null and empty texts match nothing, and texts are never truncated. Each row is a document, so
    duplicate rows are linked to each other. A component with only null ids has a null
    `component_id`. Other columns are ignored.
    """
    components = _assign_components(
        DocumentKeys(docs).attach(select_id_and_text(docs)), shingle_words, percent
    )
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per `find_similarity_components` component.

    The row with the smallest id is kept. Among rows with null or non-unique ids, the choice is
    arbitrary but deterministic.
    """
    keys = DocumentKeys(docs)
    key = unique_column_name(docs, "key")
    components = _assign_components(
        keys.attach(select_id_and_text(docs)), shingle_words, percent
    )
    key_counts = components.groupBy(F.col("key").alias(key), "first_key").count()
    is_duplicate = F.col(key) != F.col("first_key")
    affected = save_result(key_counts.filter(is_duplicate | (F.col("count") > 1)))
    candidates, unaffected = split_by_keys(keys.attach(docs, key), affected, key)
    deduped = candidates.dropDuplicates([key]).join(
        affected.filter(is_duplicate), key, "left_anti"
    )
    return unaffected.unionByName(deduped).drop(key)


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return (`doc_id`, `key`, `size`) per row, plus its component's id and `first_key`."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity 1 to 100 percent"
        )
    with scratch_tables(docs.sparkSession) as save:
        shingled = save(
            shingle_documents(
                docs, save(find_candidate_keys(docs, width, percent)), width
            )
        )
        candidates = shingled.filter(F.col("digest").isNotNull())
        sets = save(
            candidates.groupBy("digest", "size").agg(
                F.min("key").alias("node"),
                F.min("doc_id").alias("first_doc"),
                F.count("*").alias("count"),
                F.first("shingles").alias("shingles"),
            )
        )
        members = save(_group_by_prefix(sets, percent, save))
        anchor_edges = _verify(
            save(_anchor_pairs(members, percent, save)), sets, percent
        )
        roots = find_connected_components(save(anchor_edges), save)
        pairs = _cross_component_pairs(_with_roots(members, roots), percent, save)
        roots = find_connected_components(
            save(roots.union(_verify(save(pairs), sets, percent))), save
        )

        set_roots = _with_roots(sets.select("digest", "node", "first_doc"), roots)
        components = set_roots.groupBy("root").agg(
            F.min("first_doc").alias("component_id"),
            F.min("node").alias("first_key"),
            F.count("*").alias("count"),
        )
        assignments = join_salted(
            set_roots.select("digest", "root"), components, "root", "digest", components
        )
        doc_cols = ("doc_id", "key", "size")
        linked = join_salted(
            candidates.drop("shingles"), assignments, "digest", "key", sets
        )
        singletons = shingled.filter(F.col("digest").isNull()).select(
            *doc_cols, "doc_id", "key"
        )
        return save_result(
            linked.select(*doc_cols, "component_id", "first_key").union(singletons)
        )


def _group_by_prefix(sets: DataFrame, percent: int, save: Materializer) -> DataFrame:
    """Return (`node`, `size`, `prefix`, `group`); prefixes omit shingles unique to one set."""
    exploded = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_counts = save(exploded.groupBy("shingle").count().filter("count > 1"))
    rare_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    with_counts = join_salted(
        exploded, shared_counts, "shingle", "node", shared_counts
    ).repartition("node")
    ordered = with_counts.groupBy("node", "size").agg(rare_first.alias("shared"))
    length = F.size("shared") - _min_overlap(percent) + 1
    prefixed = ordered.filter(length > 0).withColumn(
        "prefix", F.slice("shared", 1, length)
    )
    return prefixed.select(
        "node", "size", "prefix", F.xxhash64("size", "prefix").alias("group")
    )


def _min_overlap(percent: int) -> Column:
    return F.expr(f"({percent} * size + 99) div 100").cast("int")


def _build_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Emit a row per prefix shingle; `reach` bounds the overlap if it is the first shared one."""
    postings = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    max_overlap = F.size("prefix") + _min_overlap(percent) - 1 - F.col("position")
    return postings.withColumn("reach", max_overlap.cast("long")).drop(
        "prefix", "position"
    )


def _meets_threshold(overlap: Column, percent: int) -> Column:
    return (100 + percent) * overlap.cast("long") >= percent * (
        F.col("size") + F.col("other_size")
    )


def _passes_positional_filter(percent: int) -> Column:
    """Return the positional filter predicate, which subsumes the size filter."""
    return _meets_threshold(F.least("reach", "other_reach"), percent)


def _anchor_pairs(members: DataFrame, percent: int, save: Materializer) -> DataFrame:
    """Pair each group's members with one anchor set per prefix shingle.

    The anchor is the set with the highest possible overlap relative to its size.
    """
    groups = members.groupBy("group", "size", "prefix").agg(
        F.min("node").alias("leader")
    )
    postings = _build_postings(groups, percent)
    anchor_struct = F.struct(
        (F.col("reach") / F.col("size")).alias("centrality"),
        F.col("leader").alias("other"),
        F.col("size").alias("other_size"),
        F.col("reach").alias("other_reach"),
    )
    aggs = F.max(anchor_struct).dropFields("centrality").alias("anchor"), F.count(
        "*"
    ).alias("count")
    anchors = save(
        postings.groupBy("shingle").agg(*aggs).select("shingle", "count", "anchor.*")
    )
    candidates = join_salted(postings, anchors, "shingle", "group", anchors).filter(
        _passes_positional_filter(percent)
    )
    candidates = candidates.select("group", "other").distinct()
    expanded = join_salted(members.select("group", "node"), candidates, "group", "node")
    return expanded.select("node", "other").filter("node != other")


def _cross_component_pairs(
    members: DataFrame, percent: int, save: Materializer
) -> DataFrame:
    """Return all pairs of sets in different components whose groups pass the filters.

    A cell is the subset of a group within one component. For each shingle, cells of the largest
    component are excluded from the probe side, so they are never joined with each other.
    """
    members = save(members.withColumn("cell", F.xxhash64("group", "root")))
    postings = _build_postings(
        members.select("cell", "root", "size", "prefix").distinct(), percent
    )
    component_counts = postings.groupBy("shingle", "root").count().groupBy("shingle")
    shared_shingles = component_counts.agg(
        F.max_by("root", "count").alias("largest"),
        F.sum("count").alias("count"),
        F.count("*").alias("classes"),
    )
    shared_shingles = save(shared_shingles.filter("classes > 1").drop("classes"))
    postings = save(
        join_salted(
            postings, shared_shingles.drop("count"), "shingle", "cell", shared_shingles
        )
    )

    probes = postings.filter("root != largest").select(
        "shingle",
        *(F.col(c).alias(f"other_{c}") for c in ("cell", "root", "size", "reach")),
    )
    is_cross_component = (F.col("root") == F.col("largest")) | (
        F.col("root") < F.col("other_root")
    )
    pairs = join_salted(postings, probes, "shingle", "cell", shared_shingles)
    pairs = (
        pairs.filter(is_cross_component & _passes_positional_filter(percent))
        .select("cell", "other_cell")
        .distinct()
    )
    cells = members.select("cell", "node")
    left_expanded = join_salted(cells, pairs, "cell", "node")
    left_expanded = left_expanded.select(
        F.col("other_cell").alias("cell"), F.col("node").alias("other")
    )
    return join_salted(cells, left_expanded, "cell", "node").select("node", "other")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter the materialized `pairs` (`node`, `other`) to those meeting the Jaccard threshold."""
    sets = sets.select("node", "size", "shingles")
    other_sets = sets.toDF("other", "other_size", "other_shingles")
    joined = join_salted(pairs, sets, "node", "other")
    joined = join_salted(
        joined, other_sets, "other", "node", pairs.groupBy("other").count()
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    return joined.filter(_meets_threshold(overlap, percent)).select("node", "other")


def _with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    return sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
