import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import jobs, toxicity
from emberline.llm.cotraining import CoTrainingConfig, score_quality
from emberline.llm.labels import held_out, sample_labels
from emberline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose

LABELS_SCHEMA = "doc_id long, toxic int, quality int"
JOBS = [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")]
SCORERS = {
    "toxicity": lambda docs, labels: score_toxicity(docs, fit_toxicity(docs, labels)),
    "quality": lambda docs, labels: score_quality(
        docs, labels, ["size"], CoTrainingConfig(exchanges=1)
    ),
}


@pytest.mark.parametrize("job, label", JOBS)
def test_held_out_error_rates_are_low(spark, data_root, job, label):
    folder = str(data_root / "sf0.1")
    labels = jobs.read_corpus_table(spark, folder, "labels")
    rows = job(spark, folder).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    # Low-quality documents derived from toxic text keep the label but often lose all toxic words.
    eval_rows = (
        row for row in rows if label == "quality" or row.quality or not row.toxic
    )
    confusion = Counter(
        (row[label], row.predicted) for row in eval_rows if row.held_out
    )
    assert (
        confusion[1, 0] <= 0.05 * confusion[1, 1]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


@pytest.mark.parametrize("job, label", JOBS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_root, tmp_path, job, label
):
    folder = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    flipped_label = F.when(held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels = jobs.read_corpus_table(spark, str(folder), "labels").withColumn(
        label, flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    before_df, after_df = (
        job(spark, str(path)).select("doc_id", "score") for path in (folder, tmp_path)
    )
    assert dict(after_df.collect()) == pytest.approx(
        dict(before_df.collect()), abs=1e-9
    )


@pytest.mark.parametrize("vocabulary", [50, 50_000])
def test_factorization_machine_learns_interactions_that_linear_model_cannot(
    spark, vocabulary
):
    # Synthetic XOR data: each of two remarks is toxic only when paired with one of two groups.
    pairs = [
        ("grubs elves", 1),
        ("weeds trolls", 1),
        ("grubs trolls", 0),
        ("weeds elves", 0),
    ]
    rows = [
        (n, f"{generate_prose(10, n, vocabulary)} {pairs[n % 4][0]}")
        for n in range(1600)
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(
        [(n, pairs[n % 4][1], 1) for n in range(1200)], LABELS_SCHEMA
    )

    def compute_accuracy(rank):
        scored_df = score_toxicity(
            docs.filter("doc_id >= 1200"), fit_toxicity(docs, labels, rank=rank)
        )
        return (
            sum((score > 0.5) == pairs[n % 4][1] for n, score in scored_df.collect())
            / 400
        )

    assert compute_accuracy(rank=4) > 0.98 and compute_accuracy(rank=0) < 0.8


def test_learns_large_toxic_vocabulary(spark):
    # Synthetic data: every fourth text has one of 1,500 insults, each with a distinct stem.
    insults = [f"{n // 4 % 1500:04}x" if n % 4 == 0 else "" for n in range(42_000)]
    docs = documents(
        spark,
        [(n, f"{generate_prose(10, n)} {insult}") for n, insult in enumerate(insults)],
    )
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0), 1) for n in range(36_000)], LABELS_SCHEMA
    )
    scored_rows = score_toxicity(
        docs.filter("doc_id >= 36000"), fit_toxicity(docs, labels)
    ).collect()
    confusion = Counter((n % 4 == 0, score >= 0.7) for n, score in scored_rows)
    assert (
        confusion[1, 0] <= 0.01 * confusion[1, 1]
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_chunked_training_reads_every_example(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_TERMS", 1000)
    rows = [(n, " ".join(f"{20 * n + k:04}" for k in range(20))) for n in range(60)]
    labels = spark.createDataFrame([(n, n % 2, 1) for n in range(60)], LABELS_SCHEMA)
    monkeypatch.setattr(
        toxicity,
        "fit_machine",
        lambda read_chunks, term_counts, *_: (list(read_chunks()), term_counts),
    )
    chunks, term_counts = fit_toxicity(documents(spark, rows), labels)
    assert len(chunks) == 3 and sum(len(chunk.labels) for chunk in chunks) == 60
    terms = np.concatenate([chunk.terms for chunk in chunks])
    assert (
        len(terms) == 60 * 40
        and (np.bincount(terms, minlength=len(term_counts)) == term_counts).all()
    )


def test_cotraining_generalizes_to_unlabelled_sites(spark):
    # Synthetic data: only pages from the "paper" and "farm" sites are labelled.
    sites = [("paper", str), ("farm", str.upper), ("journal", str), ("mill", str.upper)]
    rng = random.Random(4)
    pages = enumerate(sites * 150)
    rows = [
        (n, transform(generate_prose(rng.randrange(30, 90), n)), site)
        for n, (site, transform) in pages
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    labels = spark.createDataFrame(
        [(n, 0, 1 - n % 4) for n in range(300) if n % 4 < 2], LABELS_SCHEMA
    )

    def compute_site_scores(num_rounds):
        scored_df = score_quality(
            docs, labels, ["site"], CoTrainingConfig(exchanges=num_rounds)
        )
        return dict(
            scored_df.join(docs, "doc_id")
            .groupBy("site")
            .avg("metadata_score")
            .collect()
        )

    baseline_scores = compute_site_scores(0)
    cotrained_scores = compute_site_scores(2)
    assert abs(baseline_scores["journal"] - baseline_scores["mill"]) < 0.1
    assert cotrained_scores["journal"] > 0.9 and cotrained_scores["mill"] < 0.1


@pytest.mark.parametrize("scorer", SCORERS.values(), ids=SCORERS)
def test_handles_edge_case_rows_and_empty_tables(spark, scorer):
    docs = documents(spark, make_edge_case_documents())
    label_rows = [
        (9000, 0, 0),
        (9003, 1, 1),
        (9004, 0, 1),
        (9001, None, None),
        (None, 1, 1),
        (5, 1, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    scored_rows = scorer(docs, labels).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scorer(docs, labels.limit(0)).collect()} == {0.5}
    assert scorer(docs.limit(0), labels).collect() == []


def test_label_sample_is_bounded_and_resolves_conflicts(spark):
    label_rows = [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    assert dict(sample_labels(labels, "toxic", 9).collect()) == {1: 1, 2: 0}
    assert sample_labels(labels, "toxic", 1).count() == 1
