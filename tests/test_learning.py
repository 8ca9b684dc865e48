"""Evaluate the models on held-out rows and injected anomalies."""

import math
from collections import Counter
from statistics import median

import numpy as np
import pytest

from evenkeel.learning import jobs, segments
from evenkeel.learning.creditor_types import suggest_creditor_types
from evenkeel.learning.holdout import MODEL_QUALITY
from evenkeel.plans.staging import clean_debts
from evenkeel.policy import CREDITOR_TYPES
from tests.support import (
    add_parquet_file,
    debt,
    form,
    records,
    rows,
    run_sql_spec,
    table,
)


def reported(store) -> dict:
    store.refresh()
    return dict(rows(store[MODEL_QUALITY].select("measure", "value")))


def test_creditor_type_model_beats_majority_class_baseline(spark, medium_dir, store):
    predictions = records(
        jobs.suggest_creditor_type(spark, medium_dir, store_dir=store.root)
    )
    debts = records(run_sql_spec(medium_dir, "clean_debts"))
    labelled = [row for row in debts if row["creditor_type"] in CREDITOR_TYPES]
    train_rows = [
        row for row in labelled if not (row["debt_id"] or "").endswith(("0", "5"))
    ]
    test_rows = [row for row in predictions if row["row_use"] == "test"]
    assert (len(predictions), len(test_rows)) == (
        len(debts) - len(train_rows),
        len(labelled) - len(train_rows),
    )

    [(majority_class, _)] = Counter(
        row["creditor_type"] for row in train_rows
    ).most_common(1)
    errors = sum(row["suggested_type"] != row["creditor_type"] for row in test_rows)
    baseline_errors = sum(majority_class != row["creditor_type"] for row in test_rows)
    assert errors <= 0.25 * baseline_errors
    assert reported(store) == {
        "test_rows": len(test_rows),
        "errors": errors,
        "baseline_errors": baseline_errors,
    }


def test_holdout_labels_do_not_leak_into_training(spark):
    debts = [debt(f"D{i}1", "P", kind="banco") for i in range(5)]
    debts += [debt(f"D{i}5", "P", kind="varejo") for i in range(50)]
    suggestions_df, metrics = suggest_creditor_types(
        clean_debts(table(spark, "raw_debts", debts))
    )
    assert set(rows(suggestions_df.select("suggested_type"))) == {("banco",)}
    assert metrics["errors"] == 50


def test_expected_expense_beats_median_baseline(spark, medium_dir, store):
    predictions = records(
        jobs.expected_expense(spark, medium_dir, store_dir=store.root)
    )
    train_median = median(
        float(row["basic_expense"]) for row in predictions if row["row_use"] == "train"
    )
    test_rows = [row for row in predictions if row["row_use"] == "test"]
    median_error = median(
        abs(float(row["basic_expense"]) - row["expected_expense"]) for row in test_rows
    )
    assert median_error <= 0.75 * median(
        abs(float(row["basic_expense"]) - train_median) for row in test_rows
    )
    assert all(
        row["needs_review"] == (row["basic_expense"] > 2 * row["expected_expense"])
        for row in predictions
    )
    assert reported(store)["median_error"] == pytest.approx(median_error, rel=0.02)


def test_expected_expense_scales_with_income_and_is_robust_to_outliers(spark, tmp_path):
    incomes = [*range(2000, 8000, 20), 50_000, 100_000, 120_000, 1_000_000]
    forms = [
        form(f"P{i}", str(income), str(income * 2 // 5))
        for i, income in enumerate(incomes)
    ]
    outliers = [form(f"M{i}", "3.50" if i % 2 else "350000", "1400") for i in range(30)]
    add_parquet_file(tmp_path, "raw_forms", forms + outliers)
    predictions = records(
        jobs.expected_expense(spark, str(tmp_path)).filter("person_id like 'P%'")
    )
    assert [
        row["expected_expense"] / float(row["net_income"]) for row in predictions
    ] == pytest.approx([0.4] * 304, 0.1)
    assert not any(row["needs_review"] for row in predictions)


def test_income_outlier_does_not_cause_empty_segments(spark, tmp_path):
    incomes = [*range(3000, 3300), 300_000_000]
    add_parquet_file(
        tmp_path, "raw_forms", [form(f"P{income}", str(income)) for income in incomes]
    )
    add_parquet_file(
        tmp_path, "raw_debts", [debt(f"D{income}", f"P{income}") for income in incomes]
    )
    assert rows(
        jobs.debtor_segments(spark, str(tmp_path)).select("segment_no").distinct()
    ) == [(1,), (2,), (3,), (4,)]


def test_empty_cluster_centroid_is_replaced(spark, small_dir, monkeypatch):
    monkeypatch.setattr(segments, "_find_centres", lambda *_: [[0.0] * 3, [99.0] * 3])
    assert (
        jobs.debtor_segments(spark, small_dir).select("segment_no").distinct().count()
        == 4
    )


def test_segments_have_lower_inertia_than_bands(spark, medium_dir, store):
    def get_key(row):
        return row["person_id"], row["ref_month"], row["department"]

    cases_by_key = {
        get_key(row): row for row in records(run_sql_spec(medium_dir, "person_month"))
    }
    assignments = records(jobs.debtor_segments(spark, medium_dir, store_dir=store.root))
    assert len(assignments) == len(cases_by_key)
    matched_cases = [cases_by_key[get_key(row)] for row in assignments]
    points = np.log(
        np.array(
            [
                (c["net_income"], c["total_debt"], 1 + c["burden_pct"])
                for c in matched_cases
            ],
            float,
        )
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroid_distances(column):
        _, labels = np.unique([row[column] for row in assignments], return_inverse=True)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        return (
            centroids,
            distances[np.arange(len(points)), labels],
            distances.min(axis=1),
        )

    centroids, assigned_distances, nearest_distances = compute_centroid_distances(
        "segment_no"
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert [row["centre_distance"] for row in assignments] == pytest.approx(
        list(assigned_distances)
    )
    assert np.mean(assigned_distances == nearest_distances) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.8 * np.sum(
        compute_centroid_distances("band")[1] ** 2
    )
    store.refresh()
    assert np.array(
        [row[2:] for row in rows(store["segment_centres"])]
    ) == pytest.approx(centroids)


def test_risk_scores_meet_holdout_auc_threshold(spark, medium_dir, store):
    predictions = records(
        jobs.screen_unmatched_people(spark, medium_dir, store_dir=store.root)
    )
    capacity = {
        row["person_id"]: row["capacity"]
        for row in records(run_sql_spec(medium_dir, "current_forms"))
    }
    for row in predictions:
        has_form = row["person_id"] in capacity
        assert row["over_capacity"] == (
            row["current_installment"] > capacity[row["person_id"]]
            if has_form
            else None
        )
        assert (row["row_use"] == "screen") != has_form
    positive_scores, negative_scores = (
        np.array(
            [
                row["risk_score"]
                for row in predictions
                if row["row_use"] == "test" and row["over_capacity"] is label
            ]
        )
        for label in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert auc >= 0.8
    assert reported(store)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_anomalies_are_scored_per_creditor(spark, tmp_path):
    def make_debt(debt_id, creditor, balance, count=12):
        return debt(
            debt_id,
            "P",
            f"{balance:.2f}",
            f"{balance / 10:.2f}",
            creditor=creditor,
            count=str(count),
        )

    normal_debts = [make_debt(f"small {i}", "Banco Miúdo", 100 + i) for i in range(300)]
    normal_debts += [
        make_debt(f"large {i}", "Banco Grande", 50_000 + 500 * i) for i in range(300)
    ]
    anomalies = [
        make_debt("large for this bank", "BANCO MIUDO", 90_000),
        make_debt("endless", "Banco Grande", 90_000, 1200),
    ]
    add_parquet_file(tmp_path, "raw_debts", normal_debts + anomalies)
    ranked_df = jobs.anomalous_debts(spark, str(tmp_path))
    assert rows(ranked_df.select("anomaly_rank")) == [(rank,) for rank in range(1, 603)]
    assert rows(
        ranked_df.filter("anomaly_rank <= 2").select("debt_id", "direction")
    ) == [
        ("endless", "high"),
        ("large for this bank", "high"),
    ]


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (jobs.suggest_creditor_type, "confidence", 1),
        (jobs.expected_expense, "expected_expense", math.inf),
        (jobs.debtor_segments, "centre_distance", math.inf),
        (jobs.screen_unmatched_people, "risk_score", 1),
        (jobs.anomalous_debts, "anomaly_score", math.inf),
    ],
)
def test_edge_case_scores_are_finite_and_in_range(
    spark, awkward_dir, job, column, highest
):
    scores = [row[column] for row in records(job(spark, awkward_dir))]
    assert scores and all(
        math.isfinite(score) and 0 <= score <= highest for score in scores
    )
