"""Jobs that run each corpus operator on a full table in a data directory and return a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.cotraining import score_quality
from emberline.llm.decontamination import find_contamination
from emberline.llm.jaccard_join import find_similarity_components
from emberline.llm.labels import held_out
from emberline.llm.license_rules import FAMILY_PHRASES
from emberline.llm.licenses import scan_licenses
from emberline.llm.line_cleaning import evaluate_documents
from emberline.llm.packing import pack_documents
from emberline.llm.repeats import find_repeats
from emberline.llm.toxicity import fit_toxicity, score_toxicity
from emberline.sources.recorded import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents share ten consecutive words with a benchmark item, and where."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return find_contamination(docs, benchmark, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
        F.array_min("matches.start").alias("first_hit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words, and hash each document's remaining words."""
    deduped = find_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level quality rules, and report each document's result and underlying metrics."""
    return evaluate_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "cleaned_text"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. Plain mentions of common license families always count."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["rule"] < len(FAMILY_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        _to_sorted_csv(base_matches["label"]).alias("base_labels"),
        _to_sorted_csv(F.concat(base_matches["label"], "detections.label")).alias(
            "labels"
        ),
        (F.coalesce(F.array_max("detections.priority"), F.lit(0)) / 100).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train on two thirds of the quality labels, and score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    is_high_quality = F.col("score") >= 0.5
    return score_quality(docs, labels.filter(~held_out())).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        is_high_quality.cast("int").alias("predicted"),
        is_high_quality.alias("kept"),
        "content_score",
        "metadata_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the toxicity labels, and flag documents that score 0.7 or more."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out())))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list each chunk with a checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokens=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset"
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_similarity_components(docs, shingle_words=4, percent=85)


def _to_sorted_csv(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
