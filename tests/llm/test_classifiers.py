import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from evenkeel.llm import jobs
from evenkeel.llm.classifiers.additive import fit_additive
from evenkeel.llm.classifiers.examples import sample_labelled_documents
from evenkeel.llm.classifiers.ordinal import fit_ordinal
from evenkeel.llm.classifiers.quality import fit_quality_model, predict_quality
from evenkeel.llm.classifiers.toxicity import fit_severity_model, predict_severity
from evenkeel.llm.common.arrays import lengths_to_offsets
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import records, rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [(None, 1, 1), (0, None, None), (999_999, 0, 1)]
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (None, "nameless"),
    (-3, "twice"),
    (-3, "twice"),
]
# Synthetic placeholders for insults.
TOXIC_WORDS = ("grak", "snerd", "blorf")


def collect_scores(docs, score):
    return dict(rows(docs.select("doc_id", score)))


def test_pairwise_term_learns_feature_interaction():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    labels = ((features[:, 1] > 0.4) != (features[:, 3] > 0.6)).astype(int)
    baseline_model, pairwise_model = (
        fit_additive(features[:4000], labels[:4000], num_pairs) for num_pairs in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert (
        np.mean((pairwise_model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        > 0.95
    )
    assert (
        np.mean((baseline_model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        < 0.85
    )


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, len(weights))) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = np.nonzero(features)[1], lengths_to_offsets(features.sum(axis=1))
    fitted_params = fit_ordinal(*sparse_features, grades, len(weights), 0)
    assert np.concatenate(fitted_params) == pytest.approx(
        np.append(weights, thresholds), abs=0.1
    )
    assert fit_ordinal(*sparse_features, grades, len(weights), 150)[0][3] == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = table(spark, [(doc_id // 2, f"text {doc_id}") for doc_id in range(100)])
    labels = table(
        spark, [(doc_id, 1) for doc_id in range(1000)] * 2, "doc_id long, label int"
    )
    samples = [
        rows(sample_labelled_documents(df, labels, col("text"), 10, "doc_id", "text"))
        for df in (docs, docs.coalesce(1))
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == len(samples[0]) == 10


def test_quality_model_handles_edge_cases_and_scores_full_text(spark):
    rng = random.Random(0)
    spam_words = [f"{word}$$$ " for word in generate_text(rng, 300).upper().split()]
    examples = [
        (
            i,
            (
                generate_text(rng, 50 + i)
                if i % 3
                else "".join(rng.choices(spam_words, k=50 + i))
            ),
        )
        for i in range(300)
    ]
    labels = table(
        spark,
        [(i, int(i % 3 > 0), 0) for i in range(300)] + [(1, 7, 0), *EDGE_CASE_LABELS],
        LABEL_SCHEMA,
    )
    long_docs = [
        (-4, generate_text(rng, 100_000)),
        (-5, generate_text(rng, 3000) + "".join(rng.choices(spam_words, k=100_000))),
    ]
    docs = with_conflicting_columns(table(spark, examples + EDGE_CASE_DOCS + long_docs))
    scores = collect_scores(
        docs, predict_quality(fit_quality_model(docs, with_conflicting_columns(labels)))
    )
    assert all(0 < score < 1 for score in scores.values()) and scores[-1] == scores[-2]
    assert scores[-5] < 0.7 <= scores[-4]
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(300))


def test_severity_model_learns_ordered_grades(spark):
    rng = random.Random(0)
    examples = [
        (i, " ".join([generate_text(rng, 40), *rng.sample(TOXIC_WORDS, i % 4)]))
        for i in range(500)
    ]
    labels = table(
        spark, [(i, 1, i % 4 * 2) for i in range(400)] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )
    long_docs = [
        (-4, generate_text(rng, 100_000)),
        (-5, generate_text(rng, 100_000) + " “GRAK”!"),
    ]
    docs = with_conflicting_columns(table(spark, examples + EDGE_CASE_DOCS + long_docs))
    model = fit_severity_model(docs, with_conflicting_columns(labels))
    predictions = {
        row["doc_id"]: row["s"]
        for row in records(docs.select("doc_id", predict_severity(model).alias("s")))
    }
    assert (
        model.grades.tolist() == [0, 2, 4, 6] and (np.diff(model.thresholds) > 0).all()
    )
    assert all(
        predictions[i]["grade"] == i % 4 * 2 == round(predictions[i]["expected"])
        for i in range(400, 500)
    )
    assert all(
        sum(prediction["probabilities"]) == pytest.approx(1)
        for prediction in predictions.values()
    )
    assert predictions[-1] == predictions[-2] and [
        predictions[i]["grade"] for i in (-1, -4, -5)
    ] == [0, 0, 2]


def test_empty_training_set_yields_default_scores(spark):
    empty_df = table(spark, [])
    labels = table(spark, EDGE_CASE_LABELS, LABEL_SCHEMA)
    docs = table(spark, EDGE_CASE_DOCS)
    quality = predict_quality(fit_quality_model(empty_df, labels))
    toxicity = predict_severity(fit_severity_model(empty_df, labels))
    assert set(rows(docs.select(quality, toxicity["expected"], toxicity["score"]))) == {
        (0.5, 0, 0)
    }
    assert rows(empty_df.select(quality, toxicity)) == []


def test_jobs_are_accurate_on_held_out_labels(spark, sample_root):
    # Smaller datasets have too few examples of toxic words in the rarer languages.
    data_dir = str(sample_root / "sf0.1")
    labels = jobs.read_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "flagged"
    )
    quality_df = jobs.quality_scores(spark, data_dir)
    assert quality_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    predictions = quality_df.join(
        jobs.toxicity_grades(spark, data_dir).drop("score"), ["doc_id", "held_out"]
    )
    predictions = records(predictions.join(labels, "doc_id"))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert {row["grade"] for row in predictions} == {0, 1, 2, 3}
    held_out_rows = [row for row in predictions if row["held_out"]]
    assert (
        np.mean([row["predicted"] == row["quality"] for row in held_out_rows]) >= 0.95
    )
    assert np.mean([row["toxic"] == row["flagged"] for row in held_out_rows]) >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped = when(jobs.held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = jobs.read_table(spark, small_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = jobs.read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(jobs.quality_scores(spark, str(tmp_path))) == rows(
        jobs.quality_scores(spark, small_dir)
    )
