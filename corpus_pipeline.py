"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns. See the individual operators for edge cases; in short, null and empty
texts are dropped in the first stage and duplicate rows in the second, other nulls and extra columns
pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.decontamination import remove_contaminated
from emberline.llm.jaccard_join import drop_near_duplicates
from emberline.llm.jobs import read_corpus_table
from emberline.llm.line_cleaning import clean_documents
from emberline.llm.packing import pack_documents
from emberline.llm.repeats import remove_repeats
from emberline.llm.scratch import save_result, scratch_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    return clean_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated spans of at least 35 words and drop documents that end up empty."""
    return remove_repeats(docs, min_words=35)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), min_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, adding a checksum per chunk."""
    return pack_documents(docs, tokens=1024).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return save_result(final_stage(spark, docs, sf_dir))
